"""Claim-matching jobs over a folder holding ``encounters``, ``claims``,
``member_provider`` and ``providers`` as Parquet."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import matching as m
from carelake.sources.tables import read_table


def _inputs(spark: SparkSession, base_dir: str):
    return read_table(spark, base_dir, "encounters"), read_table(spark, base_dir, "claims")


def _names(spark: SparkSession, base_dir: str) -> DataFrame:
    return m.member_provider_names(read_table(spark, base_dir, "member_provider"), read_table(spark, base_dir, "providers"))


def claims_same_day_match(spark: SparkSession, base_dir: str) -> DataFrame:
    return m.claims_same_day_match(*_inputs(spark, base_dir))


def name_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    return m.name_similarity(*_inputs(spark, base_dir))


def claims_tiered_match(spark: SparkSession, base_dir: str) -> DataFrame:
    return m.claims_tiered_match(*_inputs(spark, base_dir))


def claims_fuzzy_match(spark: SparkSession, base_dir: str) -> DataFrame:
    return m.claims_fuzzy_match(*_inputs(spark, base_dir), _names(spark, base_dir))


def claims_fuzzy_match_any_member(spark: SparkSession, base_dir: str) -> DataFrame:
    return m.claims_fuzzy_match_any_member(*_inputs(spark, base_dir), _names(spark, base_dir))


def claims_fuzzy_match_any_member_window(spark: SparkSession, base_dir: str, threshold: int = m.FUZZY_WINDOW_RULES.threshold) -> DataFrame:
    rules = replace(m.FUZZY_WINDOW_RULES, threshold=threshold)
    return m.claims_fuzzy_match_any_member(*_inputs(spark, base_dir), _names(spark, base_dir), rules)


def encounters_without_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    return m.encounters_without_claims(*_inputs(spark, base_dir))


# Every same-day claim of the same member, flagged by NPI membership.
CLAIMS_SAME_DAY_MATCH_SQL = """
SELECT e.encounter_id, c.Id, c.serviceStartDate AS claimDos, c.renderingProviderNpi AS claimProviderNPI,
       e.encounter_dos AS encounterDos, e.encounter_npi AS encounterNPI,
       CASE WHEN coalesce(list_contains(c.renderingProviderNpi, e.encounter_npi), false)
            THEN 'perfect_match' ELSE 'review_required' END AS match_status,
       NOT coalesce(list_contains(c.renderingProviderNpi, e.encounter_npi), false) AS review_required
FROM encounters e JOIN claims c ON e.memberId = c.memberId AND c.serviceStartDate = e.encounter_dos
"""

ENCOUNTERS_WITHOUT_CLAIMS_SQL = """
SELECT e.encounter_id, e.memberId, e.encounter_dos FROM encounters e
WHERE e.memberId IS NOT NULL AND e.encounter_dos IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM claims c WHERE c.memberId = e.memberId
                  AND abs(date_diff('day', c.serviceStartDate, e.encounter_dos)) <= 7)
"""
