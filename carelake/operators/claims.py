"""Claim versions: keeping the latest version of each resent claim, and billed-amount quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.ranking import first_per_key


def version_order(columns: list[str]) -> list:
    """Latest ``lastUpdatedAt`` first (NULL loses); exact ties broken by a hash of the whole row.

    The hash makes the choice among differing rows with the same timestamp
    deterministic, so re-running or merging in another order picks the same row.
    """
    return [F.col("lastUpdatedAt").desc_nulls_last(), F.xxhash64(*columns).asc()]


def claims_latest_version(claims: DataFrame) -> DataFrame:
    """One row per claim ``Id``: its most recently updated version."""
    cols = claims.columns
    return first_per_key(claims, ["Id"], version_order(cols)).select(*cols)


def merge_versions(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of claim rows into the current latest versions.

    Equal to ``claims_latest_version`` over the union: a newer version
    replaces an older one, an older one never replaces a newer one.
    """
    return claims_latest_version(current.unionByName(batch.select(*current.columns)))


def billed_amount_quantiles(latest: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per place of service: count and approximate median and 90th percentile of billed amount.

    ``percentile_approx`` keeps a bounded sketch per group, so a group with a
    third of all rows costs no more memory than any other; with
    ``accuracy = 10000`` the rank error is at most 1/10000 of the count.
    """
    q = F.percentile_approx("billedAmount", [0.5, 0.9], accuracy)
    return (
        latest.where(F.col("billedAmount").isNotNull())
        .groupBy("placeOfServiceCode")
        .agg(F.count("*").alias("n"), q.alias("_q"))
        .select("placeOfServiceCode", "n", F.get("_q", 0).alias("p50"), F.get("_q", 1).alias("p90"))
    )
