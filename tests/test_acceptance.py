"""The acceptance model against plain shares of past decisions, and on made-up decisions with a known pattern."""

import datetime as dt
import math
import os
import random

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from carelake.operators import acceptance
from carelake.plans.conditions import SCORE_FROM, gap_acceptance_score
from carelake.schemas import DX_CODES, GAP_FEEDBACK, HCC_GAPS
from carelake.sources.tables import read_table


def log_loss(pairs):
    return sum(-math.log(max(p if a else 1 - p, 1e-15)) for a, p in pairs) / len(pairs)


def shares(past, by):
    groups = {}
    for r in past:
        groups.setdefault(by(r), []).append(r.accepted)
    return {k: sum(v) / len(v) for k, v in groups.items()}


def assert_no_worse_than_shares(scores, past, now):
    """Log loss of ``scores`` on decisions made since, against that of accepted shares overall, by condition and by gap type."""
    later = [r for r in now if r.path in scores]
    ours = log_loss([(r.accepted, scores[r.path]) for r in later])
    for by in (lambda r: 0, lambda r: r.hccCode, lambda r: r.gapType):
        known, overall = shares(past, by), shares(past, lambda r: 0)[0]
        assert ours <= 1.02 * log_loss([(r.accepted, known.get(by(r), overall)) for r in later])


def decided(gaps, features, feedback):
    return acceptance.decisions(features, feedback).join(gaps.select("path", "hccCode", "gapType"), "path").collect()


def test_scores_are_no_worse_than_shares(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    gaps, dx, feedback = (read_table(spark, base, n) for n in ("hcc_gaps", "dx_codes", "gap_feedback"))
    rows = gap_acceptance_score(spark, base).collect()
    scores = {r.path: r.acceptance for r in rows}
    early = acceptance.before(feedback, SCORE_FROM)
    reviewed = {tuple(r.path.split("/")[1:4:2]) for r in early.select("path").collect()}
    assert len(scores) == len(rows) and set(scores) == {r.path for r in gaps.collect() if tuple(r.path.split("/")[1:4:2]) not in reviewed}
    features = acceptance.gap_features(gaps, dx)
    past, now = decided(gaps, features, early), decided(gaps, features, feedback)
    assert len(past) > 1000
    assert_no_worse_than_shares(scores, past, now)


def made_up_tables(spark, n=3000):
    """Gaps whose acceptance depends on their condition, half of them reviewed before the cutoff and half after."""
    rng = random.Random(5)
    gaps, feedback = [], []
    for i in range(n):
        code = rng.choice("ABCD")
        path = f"patients/p{i}/gaps/g"
        gaps.append((path, "Known", "OPEN", False, "2024", code, code, "v28"))
        reason = "ADD" if rng.random() < {"A": 0.9, "B": 0.6, "C": 0.3, "D": 0.05}[code] else "PATIENT_UNQUALIFIED"
        feedback.append((f"{path}/feedback/f", reason, dt.datetime(2024 + i % 2, 6, 1, tzinfo=dt.timezone.utc), None, None, None, None, None, None))
    return spark.createDataFrame(gaps, HCC_GAPS), spark.createDataFrame([], DX_CODES), spark.createDataFrame(feedback, GAP_FEEDBACK)


def write(folder, gaps, dx, feedback):
    for name, df in {"hcc_gaps": gaps, "dx_codes": dx, "gap_feedback": feedback}.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_a_pattern_is_learned_and_later_entries_change_nothing(spark, tmp_path):
    gaps, dx, feedback = made_up_tables(spark)
    out = str(tmp_path / "out")
    scores = {r.path: r.acceptance for r in gap_acceptance_score(spark, write(tmp_path / "a", gaps, dx, feedback), out=out).collect()}
    features = acceptance.gap_features(gaps, dx)
    assert len(scores) == 1500
    assert_no_worse_than_shares(scores, decided(gaps, features, acceptance.before(feedback, SCORE_FROM)), decided(gaps, features, feedback))

    late = F.col("updateTimestamp") >= F.lit(SCORE_FROM)
    changed = feedback.withColumn("actionReason", F.when(late, "ADD").otherwise(F.col("actionReason")))
    again = gap_acceptance_score(spark, write(tmp_path / "b", gaps.withColumn("gapStatus", F.lit("CLOSED")), dx, changed)).collect()
    assert {r.path for r in again} == set(scores) and all(abs(r.acceptance - scores[r.path]) < 1e-6 for r in again)

    saved = acceptance.score_acceptance(PipelineModel.load(f"{out}/model"), features.where("path = 'patients/p1/gaps/g'")).first()
    assert abs(saved.acceptance - scores["patients/p1/gaps/g"]) < 1e-9


def test_without_decisions_every_gap_scores_one_half(spark, tmp_path):
    gaps, dx, feedback = made_up_tables(spark, 5)
    rows = gap_acceptance_score(spark, write(tmp_path / "none", gaps, dx, feedback.limit(0))).collect()
    assert len(rows) == 5 and all(abs(r.acceptance - 0.5) < 1e-6 for r in rows)
