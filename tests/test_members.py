"""Jobs on members against SQL statements of the same, and small made-up records."""

import pytest
from helpers import assert_matches_sql, plan_counts
from pyspark.sql import functions as F

from carelake.operators import sync_audit
from carelake.operators.graph import connected_components
from carelake.operators.identity import patient_master_index
from carelake.plans import members as jobs

NAMES = ["patient_master_index", "member_history_build", "network_leakage_report", "gap_sync_audit"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    assert_matches_sql(getattr(jobs, name)(spark, base), getattr(jobs, f"{name.upper()}_SQL"), base)


def test_a_built_history_fits_the_stored_one(spark, sf001):
    built = jobs.member_history_build(spark, sf001)
    stored = spark.read.parquet(f"{sf001}/member_gaps.parquet")
    assert {f.name: f.dataType.simpleString() for f in built.schema if f.name != "hccCode"} == {f.name: f.dataType.simpleString() for f in stored.schema}


def test_the_audit_counts_every_row(spark, odd, tmp_path):
    problems = jobs.gap_sync_audit(spark, odd, str(tmp_path / "out")).groupBy("table_name", "problem").sum("copies").collect()
    summary = {r.table_name: r for r in spark.read.parquet(str(tmp_path / "out/summary")).collect()}
    assert len(summary) == 5
    for name, row in summary.items():
        assert row.rows_checked == spark.read.parquet(f"{odd}/{name}.parquet").count()
        want = {r.problem.lower(): r["sum(copies)"] for r in problems if r.table_name == name}
        assert {p: row[p] for p in ("bad_path", "no_parent", "shared_key")} == {"bad_path": 0, "no_parent": 0, "shared_key": 0} | want


def test_long_chains_form_one_component(spark):
    chain = [(f"{i:03d}", f"{i + 1:03d}") for i in range(150)]
    got = {r.id: r.component for r in connected_components(spark, spark.createDataFrame([*reversed(chain), ("x", "x"), ("z", "y")], "a string, b string")).collect()}
    assert got == {f"{i:03d}": "000" for i in range(151)} | {"x": "x", "y": "y", "z": "y"}


def test_persons(spark):
    # Made-up records. d links to a by name and date, b to a by member, c to b by a second record of b.
    rows = [
        ("b", "M1", "Ann", "Lee", "1990-02-03"), ("a", "M1", " ann ", "LEE", None), ("b", "M2", None, None, None), ("c", "M2", "Bo", "Ek", "01-31-1980"),
        ("d", None, "bo", "ek ", "1980-01-31"), ("e", "  ", "Bo", "Ek", "1980-31-01"), ("f", "  ", "Bo", "Ek", "1980-31-01"), ("g", "m1", "", "Ek", "1980-01-31"), ("h", None, "", "Ek", "1980-01-31"),
    ]
    got = patient_master_index(spark, spark.createDataFrame(rows + rows, "patient_key string, memberId string, firstName string, lastName string, dob string")).collect()
    alone = {("e", "e", 1, 0), ("f", "f", 1, 0), ("g", "g", 1, 1), ("h", "h", 1, 0)}
    assert len(got) == 8 and {tuple(r) for r in got} == {(k, "a", 4, 2) for k in "abcd"} | alone


def test_the_audit_moves_each_path_once(spark):
    """Made-up rows: 300 dx codes of one gap that exists."""
    path = {"gap_patients": "patients/p", "hcc_gaps": "patients/p/gaps/g"}
    tables = {n: spark.range(1 if n in path else 0).select(F.lit(path.get(n)).alias("path")) for n in sync_audit.PATH_FORMS}
    tables["dx_codes"] = spark.range(300).select(F.concat(F.lit("patients/p/gaps/g/dx/"), "id").alias("path"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert sum(plan_counts(sync_audit.gap_sync_audit(tables), "shuffleRecordsWritten")) < 400
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
