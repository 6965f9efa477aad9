"""Jobs on documented conditions and on the ages of care gaps, over a folder of synced tables and claims."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from carelake.operators import acceptance, ageing, conditions
from carelake.operators import gaps as g
from carelake.operators import reports as r
from carelake.plans.care_gaps import EXCLUDE_KEYS_SQL, GAP_PARTS_SQL, GAP_RECORDS_SQL, MEMBER_YEAR_ENRICH_SQL, REPORT_DECISION_RATES_SQL, _seg, _strip, gap_inputs, gap_records_v2, latest_feedback, member_year_enrich
from carelake.session import new_run_dir
from carelake.sources.tables import read_table

AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
SCORE_FROM = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def hcc_recapture_report(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Recapture rates per market and year; due conditions that were not recaptured go to ``<out>/worklist``, by year and member."""
    out = out or new_run_dir(spark, "hcc_recapture_report")
    conditions.recapture_worklist(read_table(spark, base_dir, "claims")).write.parquet(f"{out}/due")
    due = spark.read.parquet(f"{out}/due")
    due.where("NOT recaptured").drop("recaptured").repartition("service_year", "memberId").sortWithinPartitions("memberId").write.partitionBy("service_year").parquet(f"{out}/worklist")
    return conditions.recapture_rates(due, read_table(spark, base_dir, "member_year"))


def open_gap_claim_evidence(spark: SparkSession, base_dir: str) -> DataFrame:
    kept = g.exclude_keys(read_table(spark, base_dir, "gap_patients"))
    return conditions.open_gap_claim_evidence(read_table(spark, base_dir, "hcc_gaps"), kept, read_table(spark, base_dir, "claims"))


def gap_ageing_report(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    gaps, log = read_table(spark, base_dir, "hcc_gaps"), read_table(spark, base_dir, "gap_status_log")
    return ageing.gap_ageing(gaps, member_year_enrich(spark, base_dir), log, as_of)


def reviewer_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    return ageing.reviewer_latency(latest_feedback(spark, base_dir), read_table(spark, base_dir, "gap_status_log"))


def gap_source_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    t = gap_inputs(spark, base_dir)
    latest = g.latest_feedback(t.feedback)
    return g.gap_source_drift(t.gaps, latest, g.gap_evidence(t.gaps, t.dx, latest))


def report_decision_rates_v2(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.report_decision_rates(gap_records_v2(spark, base_dir))


def gap_acceptance_score(spark: SparkSession, base_dir: str, cutoff: dt.datetime = SCORE_FROM, out: str | None = None) -> DataFrame:
    """The chance of acceptance of each gap that had no feedback at ``cutoff``, learned from the decisions before it.

    The model is saved as ``<out>/model``; ``acceptance.score_acceptance`` applies it to the features of later gaps.
    """
    out = out or new_run_dir(spark, "gap_acceptance_score")
    past = acceptance.before(read_table(spark, base_dir, "gap_feedback"), cutoff)
    acceptance.gap_features(read_table(spark, base_dir, "hcc_gaps"), read_table(spark, base_dir, "dx_codes")).write.parquet(f"{out}/features")
    features = spark.read.parquet(f"{out}/features")
    acceptance.train_acceptance(acceptance.decisions(features, past)).save(f"{out}/model")
    return acceptance.score_acceptance(PipelineModel.load(f"{out}/model"), acceptance.unreviewed(features, past))


# ---------------------------------------------------------------------------
# The same results in plain SQL.

_CONDITIONS = f"""
current AS (
  SELECT c.* FROM claims c JOIN (SELECT Id, max(lastUpdatedAt) AS latest FROM claims GROUP BY Id) l ON c.Id = l.Id AND c.lastUpdatedAt = l.latest
  WHERE allowable AND memberId IS NOT NULL),
diagnoses AS (SELECT Id, memberId, serviceYear, serviceStartDate, unnest(icdDetails) AS d FROM current),
conditions AS (
  SELECT Id, memberId, serviceYear, serviceStartDate, upper({_strip('h.hccModelVersion')}) AS version, upper({_strip('h.hccCode')}) AS code
  FROM (SELECT *, unnest(d.hccDetails) AS h FROM diagnoses WHERE d.isDeleted IS NOT TRUE))
"""

HCC_RECAPTURE_REPORT_SQL = f"""
WITH {_CONDITIONS},
held AS (SELECT DISTINCT memberId, version, code, serviceYear AS y FROM conditions WHERE version IS NOT NULL AND code IS NOT NULL),
due AS (
  SELECT p.memberId, p.y + 1 AS y, p.version, p.code, EXISTS (
    SELECT 1 FROM held n WHERE n.memberId = p.memberId AND n.version = p.version AND n.code = p.code AND n.y = p.y + 1) AS again
  FROM held p WHERE p.y + 1 IN (SELECT y FROM held))
SELECT m.market, due.y AS service_year, count(*) AS due, count(*) FILTER (again) AS recaptured, count(*) FILTER (again) / count(*) AS recapture_share
FROM due LEFT JOIN (SELECT DISTINCT memberId, paymentYear, market FROM member_year) m ON m.memberId = due.memberId AND m.paymentYear = due.y
GROUP BY ALL
"""

OPEN_GAP_CLAIM_EVIDENCE_SQL = f"""
WITH {_CONDITIONS}, kept AS ({EXCLUDE_KEYS_SQL})
SELECT g.path, k.memberId, count(DISTINCT c.Id) AS supporting_claims, max(c.serviceStartDate) AS last_service_date
FROM hcc_gaps g JOIN kept k ON k.patient_key = {_seg('g.path', 2)}
JOIN conditions c ON c.memberId = k.memberId AND CAST(c.serviceYear AS VARCHAR) = g.yos
  AND c.version = upper({_strip('g.hccModelVersion')}) AND c.code = upper({_strip('g.hccCode')})
WHERE upper(g.gapStatus) IS DISTINCT FROM 'CLOSED' GROUP BY ALL
"""

GAP_AGEING_REPORT_SQL = f"""
WITH log AS (SELECT path, changedAt AS t, upper(gapStatus) IS NOT DISTINCT FROM 'CLOSED' AS closed FROM gap_status_log WHERE changedAt <= TIMESTAMP '2026-01-01'),
history AS (
  SELECT l.path, any_value(b.created) AS created, any_value(b.latest) AS latest, bool_or(l.closed) AS closed
  FROM log l JOIN (SELECT path, min(t) AS created, max(t) AS latest FROM log GROUP BY path) b ON b.path = l.path AND b.latest = l.t GROUP BY l.path),
places AS (SELECT DISTINCT path, market, TIN AS tin FROM ({MEMBER_YEAR_ENRICH_SQL})),
ages AS (
  SELECT p.market, p.tin, h.closed, epoch_us(CASE WHEN h.closed THEN h.latest ELSE TIMESTAMP '2026-01-01' END) - epoch_us(h.created) AS us
  FROM places p LEFT JOIN history h ON h.path = p.path)
SELECT market, tin, count(*) FILTER (NOT closed) AS open_gaps, median(us / 86400000000) FILTER (NOT closed) AS median_open_days,
       count(*) FILTER (closed) AS closed_gaps, median(us / 86400000000) FILTER (closed) AS median_days_to_close, count(*) FILTER (closed IS NULL) AS unlogged_gaps
FROM ages GROUP BY ALL
"""

REVIEWER_LATENCY_SQL = GAP_PARTS_SQL + f""",
created AS (SELECT {_seg('path', 2)} AS p, {_seg('path', 4)} AS k, min(changedAt) AS t FROM gap_status_log GROUP BY ALL),
spans AS (
  SELECT userNpi, CASE WHEN updateTimestamp >= t THEN (epoch_us(updateTimestamp) - epoch_us(t)) / 86400000000 END AS days
  FROM latest LEFT JOIN created ON p = patient_key AND k = hcc_key)
SELECT userNpi, count(days) AS measured_gaps, count(*) - count(days) AS unmeasured_gaps, avg(days) AS avg_days, median(days) AS median_days, max(days) AS max_days
FROM spans GROUP BY userNpi
"""

GAP_SOURCE_DRIFT_SQL = GAP_PARTS_SQL + """,
both_versions AS (
  SELECT DISTINCT a.hcc_path, a.feedback_path, a.hcc_calculated_source AS source_v1, b.hcc_calculated_source AS source_v2
  FROM source_v1 a JOIN source_v2 b ON a.hcc_path = b.hcc_path AND a.feedback_path IS NOT DISTINCT FROM b.feedback_path)
SELECT *, source_v1 <> source_v2 AS changed,
       (SELECT count(DISTINCT hcc_path) FROM both_versions o WHERE o.source_v1 = v.source_v1 AND o.source_v2 = v.source_v2) AS pair_gaps,
       (SELECT count(DISTINCT hcc_path) FROM both_versions WHERE source_v1 <> source_v2) AS changed_gaps
FROM both_versions v
"""

REPORT_DECISION_RATES_V2_SQL = GAP_RECORDS_SQL + REPORT_DECISION_RATES_SQL[len(GAP_RECORDS_SQL) :].replace("records_v1", "records_v2")
