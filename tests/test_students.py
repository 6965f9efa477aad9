import pytest
from helpers import assert_matches_sql

from carelake.plans import students as jobs

CASES = [
    ("csv_parse_strict", jobs.CSV_PARSE_STRICT_SQL),
    ("csv_parse_lenient", jobs.CSV_PARSE_LENIENT_SQL),
    ("passed_filter_project", jobs.PASSED_FILTER_PROJECT_SQL),
    ("effort_score", jobs.EFFORT_SCORE_SQL),
    ("students_to_table", jobs.STUDENTS_TO_TABLE_SQL),
    ("students_to_report", jobs.STUDENTS_TO_REPORT_SQL),
    ("text_report_sink", jobs.TEXT_REPORT_SINK_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, sql):
    base = request.getfixturevalue(folder)
    assert_matches_sql(getattr(jobs, name)(spark, base), sql, base)


GOOD = "GP,F,18,U,GT3,T,0,2,teacher,other,course,mother,1,3,1,yes,no,yes,no,yes,no,yes,no,1,2,3,4,5,3,0,{}"


def student_frame(spark, lines):
    rows = [("students/s.csv", i + 2, line, None) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string, arrived_at timestamp")


# Made-up student lines covering each parse rule.
ODD_LINES = [
    GOOD.format(" YES "),                       # passing, padded flag
    GOOD.format("yes") + ",extra",              # 32 fields: kept, extra ignored
    GOOD.format("Yes\t"),                      # passing, tab after the flag
    ",".join(GOOD.format("yes").split(",")[:30]),  # 30 fields: too short for strict, no flag in lenient
    "GP,M,16,U,GT3",                            # 5 fields: rejected by lenient
    GOOD.format("yes").replace(",18,", ",abc,", 1),  # bad age
    GOOD.format("yes").replace(",1,3,1,", ",1,x,1,", 1),  # bad study time
    GOOD.format("no"),
    GOOD.format("y"),
]


def test_table_is_replaced_not_appended(spark, tmp_path):
    lines = student_frame(spark, ODD_LINES)
    first = jobs.write_student_table(spark, lines, "students_twice", str(tmp_path / "t")).count()
    second = jobs.write_student_table(spark, lines, "students_twice", str(tmp_path / "t")).count()
    assert first == second == 3


def test_report_rejects_and_round_trip(spark, tmp_path):
    out = jobs.write_student_report(spark, student_frame(spark, ODD_LINES), str(tmp_path / "r"))
    assert out.count() == 4
    rejects = spark.read.json(str(tmp_path / "r" / "rejects"))
    assert sorted(r.line_no for r in rejects.collect()) == [6, 8]
