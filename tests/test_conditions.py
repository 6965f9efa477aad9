"""Documented conditions and gap ages against SQL statements of the same, and small made-up histories."""

import datetime as dt
from statistics import median

import pytest
from helpers import assert_matches_sql

from carelake.operators import ageing
from carelake.plans import conditions as jobs

NAMES = ["hcc_recapture_report", "open_gap_claim_evidence", "gap_ageing_report", "reviewer_latency", "gap_source_drift", "report_decision_rates_v2"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    assert_matches_sql(getattr(jobs, name)(spark, base), getattr(jobs, f"{name.upper()}_SQL"), base)


def test_the_worklist_holds_what_was_not_recaptured(spark, sf001, tmp_path):
    rates = jobs.hcc_recapture_report(spark, sf001, str(tmp_path / "out")).collect()
    left = spark.read.parquet(str(tmp_path / "out/worklist"))
    assert left.columns == ["memberId", "version", "code", "service_year"]
    due = spark.read.parquet(str(tmp_path / "out/due"))
    assert 0 < left.count() == due.where("NOT recaptured").count() <= sum(r.due - r.recaptured for r in rates)


def test_exact_medians(spark):
    groups = {"odd": [1.5, 1.25, 9.0], "even": [3.0, 1.0, 2.5, 2.25], "ties": [4.0] * 4, None: [7.75], "far": [-8.5, 100.0], "none": [None]}
    df = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in vs], "k string, v double")
    got = {r.k: r["median"] for r in ageing.exact_medians(df, ["k"], "v").collect()}
    assert got == {k: median(vs) for k, vs in groups.items() if k != "none"}


def test_a_gap_is_closed_if_any_latest_entry_closes_it(spark):
    day = [dt.datetime(2025, 1, n, tzinfo=dt.timezone.utc) for n in range(1, 9)]
    log = [("a", "OPEN", day[0]), ("a", "closed", day[2]), ("a", "OPEN", day[2]), ("b", "CLOSED", day[0]), ("b", None, day[1]), ("b", "CLOSED", day[7]), ("c", "closed ", day[1]), ("d", "CLOSED", None)]
    rows = ageing.gap_histories(spark.createDataFrame(log, "path string, gapStatus string, changedAt timestamp"), day[4]).collect()
    assert sorted((r.path, r.closed, r.created.day, r.changedAt.day) for r in rows) == [("a", True, 1, 3), ("b", False, 1, 2), ("c", False, 2, 2)]
