"""Claim-version jobs and the whole matching job, over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import claims as cl
from carelake.operators import matching as m
from carelake.session import new_run_dir
from carelake.sources.sinks import to_json_record, write_json_lines
from carelake.sources.tables import read_table


def claims_latest_version(spark: SparkSession, base_dir: str) -> DataFrame:
    return cl.claims_latest_version(read_table(spark, base_dir, "claims"))


def billed_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return cl.billed_amount_quantiles(claims_latest_version(spark, base_dir))


def match_requests(
    encounters: DataFrame, claims: DataFrame, names: DataFrame, out_dir: str
) -> DataFrame:
    """Match a batch of encounter requests and write each result as a JSON line.

    Requests without a date of service are written to ``<out_dir>/rejects``;
    results go to ``<out_dir>/results`` as ``{"encounter_id", "json"}`` lines,
    where ``json`` holds the match with NULL fields kept.
    """
    rejects = encounters.where(F.col("encounter_dos").isNull()).withColumn(
        "reject_reason", F.lit("encounter_dos is missing")
    )
    write_json_lines(rejects, f"{out_dir}/rejects")
    best = m.claims_fuzzy_match(encounters.where(F.col("encounter_dos").isNotNull()), claims, names)
    out = best.select("encounter_id", to_json_record(*m.FUZZY_COLUMNS[1:]).alias("json"))
    write_json_lines(out, f"{out_dir}/results")
    return out.sparkSession.read.schema("encounter_id bigint, json string").json(f"{out_dir}/results")


def claim_match_export(spark: SparkSession, base_dir: str) -> DataFrame:
    names = m.member_provider_names(read_table(spark, base_dir, "member_provider"), read_table(spark, base_dir, "providers"))
    return match_requests(
        read_table(spark, base_dir, "encounters"),
        read_table(spark, base_dir, "claims"),
        names,
        new_run_dir(spark, "claim_match_export"),
    )
