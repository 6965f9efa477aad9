"""Staging and appending employee rows from landed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import employees as ops
from carelake.schemas import LATEST_HIRE
from carelake.session import new_run_dir
from carelake.sources import sinks
from carelake.sources.landing import department_rows, employee_rows, read_text_files
from carelake.sources.tables import read_table

STAGING = (
    "source_file STRING, line_no BIGINT, emp_id BIGINT, first_name STRING, last_name STRING, "
    "dept_id BIGINT, join_date DATE"
)


def load_employee_files(spark: SparkSession, folder: str, table: str, location: str) -> DataFrame:
    """Replace the staging table with the rows of the employee CSV files below ``folder``.

    Each file starts with a header. A field that is empty or does not convert is NULL.
    """
    lines = read_text_files(spark, folder, f"{new_run_dir(spark, 'employee-files')}/lines")
    return sinks.replace_table(spark, employee_rows(lines), table, STAGING, location)


def insert_select(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the newest hire per department into an existing table by column list."""
    lines = read_table(spark, base_dir, "landing_lines")
    rows = ops.latest_hire_per_dept(ops.latest_per_key(employee_rows(lines)), department_rows(lines))
    run = new_run_dir(spark, "insert_select")
    table = "latest_hire_" + run.rsplit("/", 1)[-1]
    sinks.create_table(spark, table, LATEST_HIRE, run)
    sinks.append_by_columns(spark, rows, table, rows.columns)
    spark.catalog.refreshTable(table)
    return spark.table(table)
