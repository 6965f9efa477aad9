"""Encounter history from nested member records, and the dismissed-gap history report.

``member_gaps`` rows nest encounters, their claims and the claims'
providers two arrays deep. Everything here flattens with ``explode`` and
higher-order array functions (``filter``, ``transform``, ``array_min``), so
the nesting is resolved row by row inside the scan stage; the only shuffle
is the final per-member grouping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions import full_name, sorted_distinct_join, strip_ws

DEFAULT_YEARS = (2023, 2024, 2025)
DEFAULT_VERSION_PRIORITY = ("v28", "v24", "v08")


def _encounter_rows(member_gaps: DataFrame, years: Sequence[int], *extra: Column) -> DataFrame:
    """One row per encounter element of rows in ``years``; empty or NULL arrays give none."""
    return member_gaps.where(F.col("serviceYear").isin(*years)).select(
        "memberId", "serviceYear", *extra, F.explode("encounter").alias("e")
    )


def flatten_encounters(member_gaps: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    return _encounter_rows(member_gaps, years).select(
        "memberId",
        "serviceYear",
        F.col("e.dataSource").alias("dataSource"),
        F.col("e.dosDetails.serviceEndDate").alias("serviceEndDate"),
    )


def preferred_entry(details: Column, priority: Sequence[str] = DEFAULT_VERSION_PRIORITY) -> Column:
    """The element of an array of condition structs with the best model-version rank.

    Ranks follow ``priority`` (case-sensitive); anything else ranks last.
    Ties go to the earliest array position. NULL for an empty or NULL array.
    """

    def rank(v: Column) -> Column:
        r = F.lit(len(priority) + 1)
        for i, p in reversed(list(enumerate(priority, start=1))):
            r = F.when(v == p, i).otherwise(r)
        return r

    best = F.array_min(
        F.transform(details, lambda x, i: F.named_struct(F.lit("r"), rank(x["hccModelVersion"]), F.lit("i"), i))
    )
    return F.get(details, best["i"])


def preferred_model_version(member_gaps: DataFrame, priority: Sequence[str] = DEFAULT_VERSION_PRIORITY) -> DataFrame:
    best = preferred_entry(F.col("hccDetails"), priority)
    return member_gaps.select(
        "memberId",
        "serviceYear",
        best["hccCode"].alias("hccCode"),
        best["hccDescription"].alias("hccDescription"),
        best["hccModelVersion"].alias("hccModelVersion"),
    )


def first_provider_claim(claims: Column) -> Column:
    """The first claim whose provider list is non-empty, NULL if none."""
    return F.get(F.filter(claims, lambda c: F.size(c["providerDetails"]) > 0), 0)


def _claim_provider_columns(e: Column) -> list[Column]:
    claim = first_provider_claim(e["claimDetails"])
    provider = F.get(claim["providerDetails"], 0)
    return [
        claim["claimNumber"].alias("claimNumber"),
        provider["renderingNPI"].alias("renderingNPI"),
        provider["renderingProviderName"].alias("renderingProviderName"),
    ]


def first_claim_provider(member_gaps: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    rows = _encounter_rows(member_gaps, years)
    return rows.select(
        "memberId", "serviceYear", F.col("e.dataSource").alias("dataSource"), *_claim_provider_columns(F.col("e"))
    )


def union_year_tagged(member_gaps: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Encounter histories of all ``years`` in one scan, each row tagged with its year.

    The per-year histories differ only in the year filter, so one
    ``isin`` scan tagged by ``serviceYear`` equals their union.
    """
    best = preferred_entry(F.col("hccDetails"))
    rows = _encounter_rows(member_gaps, years, best.alias("h"))
    return rows.select(
        F.col("serviceYear").alias("year_tag"),
        "memberId",
        F.col("e.dataSource").alias("dataSource"),
        F.col("h.hccCode").alias("hccCode"),
        F.col("h.hccModelVersion").alias("hccModelVersion"),
        *_claim_provider_columns(F.col("e")),
    )


def history_code(c: Column | str) -> Column:
    return F.upper(strip_ws(c))


def history_version(c: Column | str) -> Column:
    """Model version as a join key: every lower-case 'v' removed, trimmed, upper-cased."""
    return F.upper(strip_ws(F.replace(F.col(c) if isinstance(c, str) else c, F.lit("v"), F.lit(""))))


def history_year_pivot(tagged: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Per member, code and version: encounter count, sources and NPIs for each year and overall."""
    y = F.col("year_tag")
    aggs = []
    for yr in years:
        aggs.append(F.count_if(y == yr).alias(f"count_{yr}"))
    for yr in years:
        aggs.append(sorted_distinct_join(F.when(y == yr, F.col("dataSource")), ", ").alias(f"sources_{yr}"))
    for yr in years:
        aggs.append(sorted_distinct_join(F.when(y == yr, F.col("renderingNPI")), " || ").alias(f"provider_npi_{yr}"))
    aggs.append(sorted_distinct_join("dataSource", ", ").alias("aggregated_sources"))
    aggs.append(sorted_distinct_join("renderingNPI", ", ").alias("aggregated_provider_npi"))
    return tagged.groupBy(
        "memberId",
        history_code("hccCode").alias("hcc_code"),
        history_version("hccModelVersion").alias("hcc_model_version"),
    ).agg(*aggs)


def report_dismissed_history(records_v2: DataFrame, pivot: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Dismissed Known gaps, each with its per-year encounter history (counts default to 0)."""
    r = records_v2.where((F.col("decision_category") == "DISMISSED") & (F.col("hccGapType") == "Known")).alias("r")
    p = pivot.alias("p")
    on = (
        (F.col("r.memberId") == F.col("p.memberId"))
        & (history_code(F.col("r.hccCode")) == F.col("p.hcc_code"))
        & (history_code(F.col("r.hccModelVersion")) == F.col("p.hcc_model_version"))
    )
    per_year = []
    for yr in years:
        per_year += [
            F.coalesce(F.col(f"p.count_{yr}"), F.lit(0)).cast("bigint").alias(f"count_{yr}"),
            F.col(f"p.sources_{yr}"),
            F.col(f"p.provider_npi_{yr}"),
        ]
    return r.join(p, on, "left").select(
        "r.memberId", "r.hccCode", "r.hccModelVersion", "r.hccGapType", "r.hccGapStatus",
        "r.decision_category", "r.actionReason",
        full_name(F.col("r.userFirstName"), F.col("r.userLastName")).alias("providerName"),
        F.col("r.userNpi").alias("providerNPI"),
        *per_year,
    )
