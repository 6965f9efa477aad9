"""Conditions that claims document: recapture from year to year, and evidence for open care gaps.

Claims hold conditions two levels down, in the diagnoses' ``hccDetails``. They are unnested once to
distinct (claim, member, year, condition) rows; everything else joins on equal keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions import false_if_null, normalize_code, path_segment


def current_versions(claims: DataFrame) -> DataFrame:
    """The rows of each claim Id with its greatest ``lastUpdatedAt``."""
    latest = claims.groupBy("Id").agg(F.max("lastUpdatedAt").alias("_latest"))
    return claims.join(latest, "Id").where(F.col("lastUpdatedAt") == F.col("_latest")).drop("_latest")


def documented_conditions(claims: DataFrame) -> DataFrame:
    """Distinct ``(Id, memberId, serviceYear, serviceStartDate, version, code)`` of allowable current claims.

    Deleted diagnoses don't count, nor do conditions without a model version or a code. Both are
    upper-cased and stripped of surrounding white space.
    """
    wanted = ["Id", "memberId", "serviceYear", "serviceStartDate"]
    rows = current_versions(claims.select(*wanted, "lastUpdatedAt", "allowable", "icdDetails")).where("allowable AND memberId IS NOT NULL")
    kept = F.filter("icdDetails", lambda d: ~false_if_null(d["isDeleted"]))
    conditions = F.flatten(F.transform(kept, lambda d: F.coalesce(d["hccDetails"], F.array().cast("array<struct<hccModelVersion:string,hccCode:string,hccDescription:string>>"))))
    rows = rows.select(*wanted, F.explode(conditions).alias("c"))
    rows = rows.select(*wanted, normalize_code("c.hccModelVersion").alias("version"), normalize_code("c.hccCode").alias("code"))
    return rows.where("version IS NOT NULL AND code IS NOT NULL").distinct()


def recapture_worklist(claims: DataFrame) -> DataFrame:
    """Every condition that is due: documented for a member in the year before, with whether ``service_year`` has it too.

    Only years with any evidence of their own are looked at.
    """
    held = documented_conditions(claims).where("serviceYear IS NOT NULL").select("memberId", "version", "code", "serviceYear").distinct()
    due = held.withColumn("serviceYear", F.col("serviceYear") + 1)
    again = held.withColumn("_again", F.lit(True))
    years = held.select("serviceYear").distinct()
    due = due.join(again, ["memberId", "version", "code", "serviceYear"], "left").join(years, "serviceYear")
    return due.select("memberId", F.col("serviceYear").alias("service_year"), "version", "code", false_if_null(F.col("_again")).alias("recaptured"))


def recapture_rates(worklist: DataFrame, member_year: DataFrame) -> DataFrame:
    """Per market and year: conditions due, those recaptured, and their share.

    A member counts in every market it has in the year, or in the NULL market if it has none.
    """
    per_member = worklist.groupBy("memberId", "service_year").agg(F.count("*").alias("due"), F.count_if("recaptured").alias("recaptured"))
    markets = member_year.select("memberId", F.col("paymentYear").alias("service_year"), "market").distinct()
    per_market = per_member.join(markets, ["memberId", "service_year"], "left").groupBy("market", "service_year")
    sums = per_market.agg(F.sum("due").alias("due"), F.sum("recaptured").alias("recaptured"))
    return sums.withColumn("recapture_share", F.col("recaptured") / F.col("due"))


def is_closed(status: Column | str) -> Column:
    """Whether a gap status, upper-cased but not trimmed, is CLOSED. NULL is open."""
    return false_if_null(F.upper(status) == "CLOSED")


def open_gap_claim_evidence(gaps: DataFrame, kept_patients: DataFrame, claims: DataFrame) -> DataFrame:
    """Open gaps whose condition a claim of the same member documents in the gap's year of service.

    One row per gap and member with such claims: their number, and the latest service date among them.
    A path names one gap, so rows that repeat it must repeat its condition and year.
    """
    open_gaps = gaps.where(~is_closed("gapStatus")).select(
        "path", path_segment("path", 1).alias("patient_key"), "yos",
        normalize_code("hccModelVersion").alias("version"), normalize_code("hccCode").alias("code"),
    )
    members = kept_patients.where("memberId IS NOT NULL").select("patient_key", "memberId").distinct()
    wanted = open_gaps.join(members, "patient_key").select("path", "memberId", "yos", "version", "code").distinct()
    # A member's claims for one condition and year are summed up before they meet its gaps.
    found = documented_conditions(claims).groupBy("memberId", F.col("serviceYear").cast("string").alias("yos"), "version", "code")
    found = found.agg(F.count_distinct("Id").alias("supporting_claims"), F.max("serviceStartDate").alias("last_service_date"))
    return wanted.join(found, ["memberId", "yos", "version", "code"]).select("path", "memberId", "supporting_claims", "last_service_date")
