"""Everyday queries over ``encounters`` and synced patients: preview, filters, sorts and joins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.sources.tables import read_table


def table_preview(spark: SparkSession, base_dir: str, table: str = "encounters", n: int = 10) -> DataFrame:
    """Any ``n`` rows of a table, unchanged."""
    return read_table(spark, base_dir, table).limit(n)


def project_filter(
    spark: SparkSession, base_dir: str, after: dt.date = dt.date(2025, 6, 30), member_id: str | None = None
) -> DataFrame:
    """Encounters after a date, optionally of one member; both filters reach the Parquet scan."""
    e = read_table(spark, base_dir, "encounters")
    cond = F.col("encounter_dos") > F.lit(after)
    if member_id is not None:
        cond = cond & (F.col("memberId") == member_id)
    return e.where(cond).select("encounter_id", "memberId", "encounter_dos")


def filter_sort(spark: SparkSession, base_dir: str, member_id: str = "M00000000001") -> DataFrame:
    e = read_table(spark, base_dir, "encounters")
    return e.where(F.col("memberId") == member_id).orderBy(
        F.col("encounter_dos").desc_nulls_last(), F.col("encounter_id").desc()
    )


def self_left_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each synced patient record with every record sharing its member id, itself included."""
    p = read_table(spark, base_dir, "gap_patients")
    left, right = p.alias("l"), p.alias("r")
    return left.join(right, F.col("l.memberId") == F.col("r.memberId"), "left").select(
        F.col("l.path").alias("left_path"),
        F.col("l.memberId").alias("memberId"),
        F.col("r.path").alias("right_path"),
        F.col("r.firstName").alias("right_firstName"),
        F.col("r.lastName").alias("right_lastName"),
    )


def right_join(spark: SparkSession, base_dir: str) -> DataFrame:
    p = read_table(spark, base_dir, "gap_patients").alias("p")
    e = read_table(spark, base_dir, "encounters").alias("e")
    return p.join(e, F.col("p.memberId") == F.col("e.memberId"), "right").select(
        "e.encounter_id",
        F.col("e.memberId").alias("memberId"),
        F.col("p.path").alias("patient_path"),
        "p.firstName",
        "p.lastName",
    )


PROJECT_FILTER_SQL = "SELECT encounter_id, memberId, encounter_dos FROM encounters WHERE encounter_dos > DATE '2025-06-30'"

FILTER_SORT_SQL = """
SELECT * FROM encounters WHERE memberId = 'M00000000001' ORDER BY encounter_dos DESC NULLS LAST, encounter_id DESC
"""

SELF_LEFT_JOIN_SQL = """
SELECT l.path AS left_path, l.memberId, r.path AS right_path, r.firstName AS right_firstName,
       r.lastName AS right_lastName
FROM gap_patients l LEFT JOIN gap_patients r ON l.memberId = r.memberId
"""

RIGHT_JOIN_SQL = """
SELECT e.encounter_id, e.memberId, p.path AS patient_path, p.firstName, p.lastName
FROM gap_patients p RIGHT JOIN encounters e ON p.memberId = e.memberId
"""
