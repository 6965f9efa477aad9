"""Loading files into catalog tables, and creating typed tables with given rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.sources import sinks
from carelake.sources.files import read_json_lines
from carelake.sources.tables import conform


def load_json_lines_into(spark: SparkSession, path: str, ddl: str, table: str, location: str) -> DataFrame:
    """Append JSON lines read under a declared schema to ``table`` (created if missing).

    A malformed line fails the read inside the write job, so the job
    aborts before committing and nothing is appended.
    """
    sinks.create_table(spark, table, ddl, location)
    conform(read_json_lines(spark, path, ddl), ddl).write.insertInto(table)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def create_table_insert(
    spark: SparkSession, database: str, location: str, table: str, ddl: str, rows: Iterable[tuple] | DataFrame
) -> DataFrame:
    """Create the database and the typed table if missing, then insert the rows (repeats kept).

    ``rows`` is either a short list of literal tuples or a DataFrame whose
    columns are taken by position; a DataFrame is inserted by the executors,
    so large inputs never pass through the driver.
    """
    sinks.create_database(spark, database, location)
    name = f"{database}.{table}"
    sinks.create_table(spark, name, ddl)
    if isinstance(rows, DataFrame):
        target = spark.table(name).schema
        rows.select(*[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(rows.columns, target.fields)]).write.insertInto(name)
    else:
        spark.createDataFrame(list(rows), ddl).write.insertInto(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)
