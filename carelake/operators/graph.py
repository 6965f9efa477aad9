"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.session import new_run_dir


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``; the component is its smallest id.

    Alternates two kinds of rounds: link every larger neighbour to the smallest one, then
    every smaller neighbour. The links turn into stars within a number of rounds that grows
    with the logarithm of the longest path. A hot id only costs rows, never a collected group.
    Each round's links are written to the shared work folder, so a lost executor costs one round.
    """
    work = new_run_dir(spark, "components")

    def stored(df: DataFrame, turn: int) -> DataFrame:
        df.write.parquet(f"{work}/{turn}")
        return spark.read.schema(df.schema).parquet(f"{work}/{turn}")

    links = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    before, turn = None, 0
    # A link from an id to itself says nothing to the rounds, but its id is in the result.
    every = stored(links.distinct(), turn)
    links = every.where("high > low")
    while True:
        both = links.union(links.select("low", "high")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        links = both.where("v > u").join(least, "u").select(F.col("v").alias("high"), F.col("m").alias("low")).distinct()
        least = links.groupBy("high").agg(F.min("low").alias("m"))
        lower = links.join(least, "high")
        links = lower.select(F.col("low").alias("high"), F.col("m").alias("low")).union(lower.select("high", "m")).where("high > low").distinct()
        turn += 1
        links = stored(links, turn)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    alone = every.where("high = low").select("high", "low").join(links, "high", "left_anti")
    return links.union(links.select("low", "low")).union(alone).distinct().toDF("id", "component")
