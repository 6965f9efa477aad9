"""Creating a typed table and inserting rows, from literal tuples or from a DataFrame."""

from helpers import assert_same_rows, spark_rows

from carelake.operators import loads
from carelake.session import new_run_dir

DDL = "id BIGINT, name STRING"
# Small rows built for the test, with a repeat, a NULL name and a non-ASCII name.
ROWS = [(1, "Ann"), (1, "Ann"), (2, None), (3, "Zoë")]


def _fresh(spark, job):
    run = new_run_dir(spark, job)
    return "db_" + run.rsplit("/", 1)[-1], run


def test_literal_rows_are_inserted_with_repeats(spark):
    db, run = _fresh(spark, "literal_insert")
    got = loads.create_table_insert(spark, db, run, "seen", DDL, ROWS)
    assert got.schema.simpleString() == "struct<id:bigint,name:string>"
    assert_same_rows(spark_rows(got), ROWS)


def test_dataframe_rows_are_inserted_by_position_and_cast(spark):
    db, run = _fresh(spark, "frame_insert")
    frame = spark.createDataFrame([(1, "Ann"), (1, "Ann"), (2, None), (3, "Zoë")], "encounter_id INT, provider_name STRING")
    got = loads.create_table_insert(spark, db, run, "seen", DDL, frame)
    assert_same_rows(spark_rows(got), ROWS)
    again = loads.create_table_insert(spark, db, run, "seen", DDL, frame)
    assert again.count() == 8
