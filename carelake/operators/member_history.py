"""Building the nested member history, one row per member, year and condition, from claims."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import false_if_null, normalize_code
from carelake.operators.conditions import current_versions

_KEY = ["memberId", "serviceYear", "hccCode"]


def member_history(claims: DataFrame) -> DataFrame:
    """Each condition that allowable current claims document, with its descriptions and the encounters behind it.

    Encounters hold their claims, and claims their providers. The nesting is built from the inside
    out, one grouping a level: the claims of a member with very many of them are first reduced by many tasks.
    Arrays are sorted and never NULL; repeated rows change nothing.
    """
    rows = current_versions(claims.select(
        "Id", "lastUpdatedAt", "allowable", "memberId", "serviceYear", "serviceEndDate", "claimNumber", "icdDetails",
        F.get("renderingProviderNpi", F.lit(0)).alias("renderingNPI"), "renderingProviderName",
    )).where("allowable AND memberId IS NOT NULL")
    provider = F.when(F.coalesce("renderingNPI", "renderingProviderName").isNotNull(), F.struct("renderingNPI", "renderingProviderName"))
    level = ["memberId", "serviceYear", "serviceEndDate", "claimNumber", "provider"]
    rows = rows.select("*", provider.alias("provider"), F.explode("icdDetails").alias("d")).where(~false_if_null(F.col("d.isDeleted")))
    rows = rows.select(*level, F.explode("d.hccDetails").alias("h")).withColumn("hccCode", normalize_code("h.hccCode")).where("hccCode IS NOT NULL")
    detail = F.struct("hccCode", F.col("h.hccDescription").alias("hccDescription"), F.col("h.hccModelVersion").alias("hccModelVersion"))

    merged = F.array_distinct(F.flatten(F.collect_list("details"))).alias("details")
    per_claim = rows.groupBy(*_KEY, "serviceEndDate", "claimNumber").agg(F.sort_array(F.collect_set("provider")).alias("providerDetails"), F.collect_set(detail).alias("details"))
    per_date = per_claim.groupBy(*_KEY, "serviceEndDate").agg(F.sort_array(F.collect_list(F.struct("claimNumber", "providerDetails"))).alias("claimDetails"), merged)
    encounter = F.struct(F.lit("claims").alias("dataSource"), F.struct("serviceEndDate").alias("dosDetails"), "claimDetails")
    return per_date.groupBy(*_KEY).agg(F.sort_array(F.collect_list(encounter)).alias("encounter"), merged).select(*_KEY, F.sort_array("details").alias("hccDetails"), "encounter")
