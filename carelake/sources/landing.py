"""Typed rows from text files that are dropped into a landing folder.

A landed line is a row ``file_name, line_no, line, arrived_at``; line 1 of each file is its header.
``read_text_files`` makes such rows from the files themselves. The other helpers split the data
lines of the employee, department, project and student files into typed columns. All of it is column
expressions, so it runs as one narrow stage next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelake import schemas
from carelake.functions import csv_field, parse_long

EMPLOYEE_PREFIX = "employees/"
STUDENT_PREFIX = "students/"
DEPARTMENT_FILE = "departments/departments.csv"
PROJECT_FILE = "projects/projects.csv"


def data_lines(lines: DataFrame, prefix: str | None = None, file_name: str | None = None) -> DataFrame:
    """Lines after the header, of files under ``prefix`` or of one named file."""
    cond = F.col("line_no") > 1
    if prefix is not None:
        cond = cond & F.col("file_name").startswith(prefix)
    if file_name is not None:
        cond = cond & (F.col("file_name") == file_name)
    return lines.where(cond)


def _split(df: DataFrame) -> DataFrame:
    return df.withColumn("_parts", F.split(F.col("line"), ",", -1))


def parse_date(c) -> F.Column:
    return F.try_to_date(c, "yyyy-MM-dd")


def typed_fields(parts: Column, ddl: str) -> list[Column]:
    """The fields of a split line under a declared schema; an empty or unconvertible one is NULL, text stays as written."""
    convert = {"bigint": parse_long, "date": parse_date, "string": lambda c: c}
    fields = StructType.fromDDL(ddl).fields
    return [convert[f.dataType.simpleString()](csv_field(parts, i)).alias(f.name) for i, f in enumerate(fields)]


def employee_rows(lines: DataFrame, prefix: str = EMPLOYEE_PREFIX) -> DataFrame:
    """``source_file, line_no, arrived_at`` and the five typed employee fields."""
    rows = _split(data_lines(lines, prefix=prefix))
    return rows.select(F.col("file_name").alias("source_file"), "line_no", "arrived_at", *typed_fields(F.col("_parts"), schemas.EMPLOYEES))


def department_rows(lines: DataFrame, file_name: str = DEPARTMENT_FILE) -> DataFrame:
    return _split(data_lines(lines, file_name=file_name)).select(*typed_fields(F.col("_parts"), schemas.DEPARTMENTS))


def project_rows(lines: DataFrame, file_name: str = PROJECT_FILE) -> DataFrame:
    return _split(data_lines(lines, file_name=file_name)).select(*typed_fields(F.col("_parts"), schemas.PROJECTS))


def student_lines(lines: DataFrame, prefix: str = STUDENT_PREFIX) -> DataFrame:
    return data_lines(lines, prefix=prefix).select("file_name", "line_no", "line", "arrived_at")


def text_lines(spark: SparkSession, source: DataFrame, folder: str) -> DataFrame:
    """Lines of a text source on ``folder``, batch or stream, each with its file and the part of the file it was read from.

    ``file_name`` is the path below the folder; ``_block`` is where the part begins.
    """
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(root).toUri().getPath()
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    below = F.substring(F.regexp_replace(path, "^[^/:]+:(//[^/]*)?", ""), len(root.rstrip("/")) + 2, 1 << 30)
    return source.select(
        below.alias("file_name"), F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"), F.col("_metadata.file_modification_time").alias("arrived_at"),
    )


def in_reading_order(lines: DataFrame) -> DataFrame:
    """``text_lines`` with ``_at``, which counts the lines that a task reads. Store the result before using it twice."""
    return lines.withColumn("_at", F.monotonically_increasing_id())


def number_lines(lines: DataFrame) -> DataFrame:
    """Landed lines from stored lines ``in_reading_order``: each file's lines are numbered from 1.

    Only the parts of a file are put in order, not its lines, so a large file is numbered by many tasks.
    """
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("file_name", "_block").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    parts = parts.select("file_name", "_block", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return lines.join(parts, ["file_name", "_block"]).select("file_name", (F.col("_at") + F.col("_shift")).alias("line_no"), "line", "arrived_at")


def read_text_files(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """The landed lines of all text files below ``folder``, stored under ``work`` on the way."""
    lines = in_reading_order(text_lines(spark, spark.read.option("recursiveFileLookup", "true").text(folder), folder))
    lines.write.parquet(work)
    return number_lines(spark.read.schema(lines.schema).parquet(work))
