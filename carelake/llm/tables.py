"""Storing intermediate tables, and the connected components of a graph of links."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.session import new_run_dir

#: Bytes of texts that travel to a Python worker at once; a longer text travels alone.
BATCH_BYTES = 2 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def bound_batches(spark: SparkSession, most: int = BATCH_BYTES) -> None:
    """Keep the session's Arrow batches at ``most`` bytes or less.

    Batches otherwise hold thousands of texts, of which a worker needs several copies at a time.
    A smaller limit that the session already has stays.
    """
    limit = spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch()
    if not 0 < limit <= most:
        spark.conf.set(_BATCH_SETTING, str(most))


def stored(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that losing an executor costs no earlier step.

    The shuffle files behind ``df`` are of no use after that, so Spark removes them at once. Otherwise
    they would stay until the session happens to collect garbage, and pile up over the steps of a job.
    """
    before = spark.conf.get(_CLEANUP_SETTING, None)
    spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP_SETTING)
        else:
            spark.conf.set(_CLEANUP_SETTING, before)
    return spark.read.schema(df.schema).parquet(path)


def set_aside(docs: DataFrame, names: Sequence[str], keep: Sequence[str] = ()) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``docs`` with columns called like one of ``names`` renamed, and a function that gives them their names back.

    An operator can then use ``names`` for columns of its own. Columns in ``keep`` are left alone.
    """
    own = {n.lower() for n in names}
    new = {c: f"set aside {c}" for c in docs.columns if c.lower() in own and c not in keep}
    return docs.withColumnsRenamed(new), lambda out: out.withColumnsRenamed({v: k for k, v in new.items()})


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``; the component is its smallest id.

    Alternates two kinds of rounds: link every larger neighbour to the smallest one, then
    every smaller neighbour. The links turn into stars within a number of rounds that grows
    with the logarithm of the longest path. A hot id only costs rows, never a collected group.
    """
    work = new_run_dir(spark, "components")
    links = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low").distinct()
    before, turn = None, 0
    links = stored(spark, links, f"{work}/{turn}")
    while True:
        both = links.union(links.select("low", "high")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        links = both.where("v > u").join(least, "u").select(F.col("v").alias("high"), F.col("m").alias("low")).distinct()
        least = links.groupBy("high").agg(F.min("low").alias("m"))
        lower = links.join(least, "high")
        links = lower.select(F.col("low").alias("high"), F.col("m").alias("low")).union(lower.select("high", "m")).where("high > low").distinct()
        turn += 1
        links = stored(spark, links, f"{work}/{turn}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.union(links.select("low", "low")).distinct().toDF("id", "component")
