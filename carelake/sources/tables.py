"""Reading the input tables under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

from carelake import schemas


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the declared columns by name and cast them to the declared types.

    Wall-clock timestamps (``timestamp_ntz``) are read as UTC instants.
    Only the declared columns are selected, so the scan reads only those.
    Raises ValueError if one is missing.
    """
    target = StructType.fromDDL(ddl)
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in target.fields:
        c = F.col(field.name)
        src = have.get(field.name)
        if src is None:
            raise ValueError(f"column {field.name} is missing; there are {', '.join(sorted(have))}")
        if isinstance(src, TimestampNTZType) and isinstance(field.dataType, TimestampType):
            c = F.from_utc_timestamp(c.cast("timestamp"), F.current_timezone())
        elif src != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` under the declared schema of ``name``."""
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    return conform(df, schemas.TABLES[name])


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, base_dir, n) for n in names}
