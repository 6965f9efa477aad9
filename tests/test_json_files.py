"""Files of JSON objects, read in small parts. The records are made up for the tests."""

import json

import pytest
from helpers import assert_same_rows, spark_rows

from carelake.operators.loads import load_json_lines_into
from carelake.sources.files import read_json_objects

DDL = "id BIGINT, note STRING, inner STRUCT<a: STRING>, list ARRAY<STRUCT<b: BIGINT>>"
NOTES = ["plain", "}{ ", 'a "quoted" }', "back\\slash\\", "[{,}]", "line\nend", "", None, "Zoë 中 }"]
RECORDS = [{"id": i, "note": NOTES[i % len(NOTES)], "inner": {"a": "}" * (i % 3)} if i % 4 else None, "list": [{"b": i}, {"b": None}][: i % 3]} for i in range(300)]


@pytest.mark.parametrize("layout", ["array", "pretty array", "one after another"])
def test_one_large_file_is_split_over_tasks(spark, tmp_path, layout):
    texts = [json.dumps(r, ensure_ascii=i % 2 == 0, indent=2 if i % 3 == 0 else None) for i, r in enumerate(RECORDS)]
    text = {"array": json.dumps(RECORDS), "pretty array": "[\n" + ",\n".join(texts) + "\n]\n", "one after another": "\n".join(texts)}[layout]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/records.json").write_text(text, encoding="utf-8")
    (tmp_path / "in/empty.json").write_text("[]")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        got = read_json_objects(spark, str(tmp_path / "in"), DDL, str(tmp_path / "work"))
        assert spark.read.parquet(str(tmp_path / "work/pieces")).select("_file", "_block").distinct().count() > 10
        want = spark.read.schema(DDL).json(spark.createDataFrame([(json.dumps(r),) for r in RECORDS], "value string").rdd.map(lambda r: r.value))
        assert_same_rows(spark_rows(got), spark_rows(want))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("text", ['[{"id": 1}, {"id": 2', '{"id": 1} x {"id": 2}', '[{"id": 1}] rest'])
def test_malformed_files_fail(spark, tmp_path, text):
    (tmp_path / "in.json").write_text(text)
    with pytest.raises(Exception, match="(?i)malformed"):
        read_json_objects(spark, str(tmp_path / "in.json"), DDL, str(tmp_path / "work")).collect()


def test_a_malformed_line_appends_nothing(spark, tmp_path):
    for name, text in (("good", '{"id": 1}\n{"id": 2}\n'), ("bad", '{"id": 3}\n{"id": \n')):
        (tmp_path / name).write_text(text)
    table = load_json_lines_into(spark, str(tmp_path / "good"), "id BIGINT", "json_lines_of_test", str(tmp_path / "table"))
    with pytest.raises(Exception, match="(?i)malformed"):
        load_json_lines_into(spark, str(tmp_path / "bad"), "id BIGINT", "json_lines_of_test", str(tmp_path / "table"))
    assert table.count() == 2
