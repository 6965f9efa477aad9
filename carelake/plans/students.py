"""Student jobs over a folder holding ``landing_lines.parquet``.

The table and text jobs write under the session's shared work folder
(``spark.checkpoint.dir``) in a folder of their own for each run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import students as st
from carelake.schemas import STUDENT_TABLE
from carelake.session import new_run_dir
from carelake.sources import sinks
from carelake.sources.landing import student_lines
from carelake.sources.tables import read_table


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return student_lines(read_table(spark, base_dir, "landing_lines"))


def csv_parse_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    return st.parse_strict(_lines(spark, base_dir))


def csv_parse_lenient(spark: SparkSession, base_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Lenient parse; lines too short to parse are written to ``rejects_path`` (a fresh run folder by default)."""
    rows, rejects = st.parse_lenient(_lines(spark, base_dir))
    sinks.write_json_lines(rejects, rejects_path or new_run_dir(spark, "csv_parse_lenient") + "/rejects")
    return rows


def passed_filter_project(spark: SparkSession, base_dir: str) -> DataFrame:
    return st.passed_filter_project(csv_parse_strict(spark, base_dir))


def effort_score(spark: SparkSession, base_dir: str) -> DataFrame:
    rows, _ = st.parse_lenient(_lines(spark, base_dir))
    return st.effort_score(rows)


def write_student_table(spark: SparkSession, lines: DataFrame, table: str, location: str) -> DataFrame:
    """Strict parse, keep passing students, replace the four-column table (never append)."""
    return sinks.replace_table(spark, st.student_table_rows(st.parse_strict(lines)), table, STUDENT_TABLE, location)


def students_to_table(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "students_to_table")
    table = "students_" + run.rsplit("/", 1)[-1]
    return write_student_table(spark, _lines(spark, base_dir), table, run + "/table")


def write_student_report(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Lenient parse, keep passing students, score them and write report lines as text shards.

    Lines under 15 fields and passing rows that cannot be scored go to
    ``<out_dir>/rejects`` as JSON lines with file name, line number and text.
    """
    rows, short = st.parse_lenient(lines, keep_line=True)
    rejects = short.unionByName(st.unscorable_rejects(rows))
    sinks.write_json_lines(rejects, f"{out_dir}/rejects")
    report = st.effort_score(rows.drop("line")).select("report_line")
    sinks.write_text_shards(report, f"{out_dir}/report", "report_line")
    return sinks.read_text_lines(spark, f"{out_dir}/report")


def students_to_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_student_report(spark, _lines(spark, base_dir), new_run_dir(spark, "students_to_report"))


def text_report_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the effort report lines as text shards and read every line back."""
    path = new_run_dir(spark, "text_report_sink") + "/lines"
    sinks.write_text_shards(effort_score(spark, base_dir), path, "report_line")
    return sinks.read_text_lines(spark, path)


def _int(x: str) -> str:
    return (
        f"CASE WHEN regexp_matches({x}, '^\\s*[+-]?[0-9]+\\s*$') "
        f"THEN TRY_CAST(regexp_replace({x}, '^\\s+|\\s+$', '', 'g') AS BIGINT) END"
    )


_STUDENT_LINES = """
SELECT file_name, line_no, line, string_split(line, ',') AS p FROM landing_lines
WHERE line_no > 1 AND starts_with(file_name, 'students/')
"""

_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_PASSING = f"coalesce(lower(regexp_replace(passed, '^{_WS}+|{_WS}+$', '', 'g')) = 'yes', false)"


def _strict_sql() -> str:
    from carelake.schemas import STUDENT_FIELDS, STUDENT_INT_FIELDS

    cols = []
    for i, name in enumerate(STUDENT_FIELDS, start=1):
        cols.append(f"{_int(f'p[{i}]')} AS {name}" if name in STUDENT_INT_FIELDS else f"p[{i}] AS {name}")
    return f"""
SELECT * FROM (SELECT file_name, line_no, {', '.join(cols)} FROM ({_STUDENT_LINES}) WHERE len(p) >= 31)
WHERE age IS NOT NULL AND studytime IS NOT NULL AND failures IS NOT NULL
"""


CSV_PARSE_STRICT_SQL = _strict_sql()

CSV_PARSE_LENIENT_SQL = f"""
SELECT file_name, line_no, sex, CASE WHEN failures IS NOT NULL THEN age END AS age, age_text, studytime, failures,
       passed, (failures IS NOT NULL AND age IS NOT NULL) AS parse_ok
FROM (SELECT file_name, line_no, p[2] AS sex, {_int('p[3]')} AS age, p[3] AS age_text, st AS studytime,
             CASE WHEN st IS NOT NULL THEN {_int('p[15]')} END AS failures, p[31] AS passed
      FROM (SELECT *, {_int('p[14]')} AS st FROM ({_STUDENT_LINES}) WHERE len(p) >= 15))
"""

PASSED_FILTER_PROJECT_SQL = f"""
SELECT file_name, line_no, age AS student_age, sex, studytime AS study_time, 'PASS' AS grade_status
FROM ({CSV_PARSE_STRICT_SQL}) WHERE {_PASSING}
"""

EFFORT_SCORE_SQL = f"""
SELECT file_name, line_no, 10 * studytime - 5 * failures AS effort_score,
       'Student (' || sex || ', ' || coalesce(CAST(age AS VARCHAR), age_text) || 'y) | StudyTime: '
       || CAST(studytime AS VARCHAR) || ' | Effort Score: ' || CAST(10 * studytime - 5 * failures AS VARCHAR)
       AS report_line
FROM ({CSV_PARSE_LENIENT_SQL}) WHERE {_PASSING} AND studytime IS NOT NULL AND failures IS NOT NULL
"""

STUDENTS_TO_TABLE_SQL = f"SELECT student_age, sex, study_time, grade_status FROM ({PASSED_FILTER_PROJECT_SQL})"

STUDENTS_TO_REPORT_SQL = f"SELECT report_line AS line FROM ({EFFORT_SCORE_SQL})"

TEXT_REPORT_SINK_SQL = STUDENTS_TO_REPORT_SQL
