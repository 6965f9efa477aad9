"""Writing results: catalog tables, snapshots, JSON lines and text shards.

Tables are Parquet tables in the session catalog at an explicit location.
Parquet tables support neither ``UPDATE`` nor ``MERGE``, so a changed table
is written as a new snapshot folder and the catalog entry is pointed at it
with ``ALTER TABLE ... SET LOCATION``: readers see the old rows or the new
ones, never a half-written folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelake.sources.tables import conform


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def create_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def create_table(spark: SparkSession, table: str, ddl: str, location: str | None = None) -> None:
    """Create a Parquet table with a declared schema unless it exists."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(table)} ({ddl}) USING parquet{loc}")


def replace_table(spark: SparkSession, df: DataFrame, table: str, ddl: str, location: str) -> DataFrame:
    """Create ``table`` if missing, then replace all of its rows with ``df``.

    Rows are cast to the declared schema by name; repeated rows are kept. They are written to a new
    folder under ``location`` before the table is pointed at it, so a failed write leaves the old rows.
    """
    create_table(spark, table, ddl, location)
    return publish_snapshot(spark, conform(df, ddl), table, location)


def append_by_columns(spark: SparkSession, df: DataFrame, table: str, columns: list[str]) -> None:
    """``INSERT INTO table (columns) SELECT ...``: append by the listed column names."""
    view = f"_append_{uuid.uuid4().hex}"
    df.select(*columns).createOrReplaceTempView(view)
    try:
        cols = ", ".join(f"`{c}`" for c in columns)
        spark.sql(f"INSERT INTO {_quote(table)} ({cols}) SELECT {cols} FROM `{view}`")
    finally:
        spark.catalog.dropTempView(view)


def publish_snapshot(spark: SparkSession, df: DataFrame, table: str, root: str) -> DataFrame:
    """Write ``df`` as a new snapshot under ``root`` and point ``table`` at it atomically."""
    location = f"{root.rstrip('/')}/snapshot={uuid.uuid4().hex}"
    df.write.parquet(location)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {_quote(table)} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=location, source="parquet")
    return spark.table(table)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines, NULL fields kept, dates ISO, timestamps ISO with microseconds."""
    (
        df.write.option("ignoreNullFields", "false")
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .json(path)
    )


def to_json_record(*cols: str) -> F.Column:
    """One JSON object per row with NULL fields written as null."""
    return F.to_json(
        F.struct(*cols),
        {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "dateFormat": "yyyy-MM-dd"},
    )


def write_text_shards(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row into a folder of part files (one per partition)."""
    lines.select(F.col(column).cast("string").alias("value")).write.text(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(F.col("value").alias("line"))


def schema_of(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)
