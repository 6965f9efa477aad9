"""How much of the care of a provider group's members other groups deliver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.conditions import current_versions


def network_leakage(claims: DataFrame, attribution: DataFrame, providers: DataFrame) -> DataFrame:
    """Per home group (TIN) and year: its members' claims and payments, split by who delivered the care.

    A member's home groups in a year are those of the attributed provider. A claim is inside if its first
    rendering provider belongs to the home group, outside if only to others, and unplaced if to none.
    Claims are summed up per member, year and provider before they meet the groups.
    """
    fields = ["Id", "memberId", "serviceYear", F.get("renderingProviderNpi", F.lit(0)).alias("npi"), "paidAmount"]
    current = current_versions(claims.select(*fields, "lastUpdatedAt")).select("Id", "memberId", "serviceYear", "npi", "paidAmount").distinct()
    sums = [F.count("*").alias("claims"), F.sum(F.coalesce("paidAmount", F.lit(0.0))).alias("paid")]
    per_member = current.groupBy("memberId", F.col("serviceYear").alias("service_year"), "npi").agg(*sums)

    member_of = providers.where("TIN IS NOT NULL").select(F.col("providerNPI").alias("npi"), F.col("TIN").alias("tin")).distinct()
    homes = attribution.join(member_of, F.col("providerNPI") == F.col("npi")).select("memberId", F.col("attributedYear").alias("service_year"), "tin").distinct()
    per_provider = per_member.join(homes, ["memberId", "service_year"]).groupBy("tin", "service_year", "npi").agg(F.sum("claims").alias("claims"), F.sum("paid").alias("paid"))

    placed = per_provider.join(member_of.withColumn("_inside", F.lit(True)), ["npi", "tin"], "left").join(member_of.select("npi").distinct().withColumn("_listed", F.lit(True)), "npi", "left")
    inside, outside = F.col("_inside").isNotNull(), F.col("_inside").isNull() & F.col("_listed").isNotNull()
    part = lambda value, which: F.coalesce(F.sum(F.when(which, F.col(value))), F.lit(0))
    out = placed.groupBy("tin", "service_year").agg(
        F.sum("claims").alias("claims"), part("claims", inside).alias("inside_claims"), part("claims", outside).alias("outside_claims"),
        part("claims", F.col("_listed").isNull()).alias("unplaced_claims"), F.sum("paid").alias("paid"), part("paid", outside).alias("outside_paid"),
    )
    return out.withColumn("outside_share", F.try_divide("outside_paid", "paid"))
