"""Claim matching checked against a brute-force pairing of every claim with every encounter."""

from dataclasses import replace

import pytest
from helpers import assert_matches_sql, assert_same_rows, plan_counts, spark_rows
from pyspark.sql import functions as F

from carelake.operators import matching as m
from carelake.operators.ranking import first_per_key
from carelake.plans import matching as jobs
from carelake.sources.tables import read_table


def brute_force(encounters, claims, rules, names=None, by_member=True):
    e = encounters.where(F.col("encounter_dos").isNotNull())
    if by_member:
        e = e.where(F.col("memberId").isNotNull())
    c = claims.select(
        F.col("Id"), F.col("memberId").alias("c_member"), "serviceStartDate", "renderingProviderNpi",
        "renderingProviderName", "memberState", "lastUpdatedAt",
    )
    if names is not None:
        c = c.join(names.withColumnRenamed("memberId", "c_member"), "c_member", "left")
    else:
        c = c.withColumn("name", F.col("renderingProviderName"))
    pairs = e.join(c, F.col("memberId") == F.col("c_member"), "inner") if by_member else e.crossJoin(c)
    d = F.abs(F.datediff("serviceStartDate", "encounter_dos"))
    npi1 = F.get("renderingProviderNpi", 0)
    a = F.col("name")
    b = F.col("provider_name")
    dist = F.levenshtein(F.lower(a), F.lower(b)) if rules.fold_case else F.levenshtein(a, b)
    score = F.when(a.isNotNull() & b.isNotNull(), 1 - dist / F.greatest(F.length(a), F.lit(1)))
    s = F.when((d == 0) & (npi1 == F.col("encounter_npi")), "PERFECT_MATCH").when(
        (d > 0) & (d <= rules.threshold), "NEAREST_CLAIM_FOUND"
    )
    for minimum, label, needs_state in rules.name_tiers:
        cond = score >= minimum
        if needs_state:
            cond = cond & (F.col("memberState") == F.col("encounter_state"))
        s = s.when(cond, label)
    s = s.otherwise("NO_RELATED_CLAIM")
    scored = pairs.select(
        "encounter_id", "Id", "serviceStartDate", "lastUpdatedAt", "name",
        npi1.alias("npi1"), d.cast("bigint").alias("d"), score.alias("score"), s.alias("status"),
    ).withColumn("tier", F.when(F.col("status") == "PERFECT_MATCH", 1).when(F.col("status") == "NEAREST_CLAIM_FOUND", 2).otherwise(3))
    order = [F.col("tier"), F.col("d").asc_nulls_first(), F.col("score").desc_nulls_last(), F.col("Id"), F.col("lastUpdatedAt").desc()]
    if names is not None:
        order += [F.col("name").asc_nulls_first(), F.col("serviceStartDate")]
    return first_per_key(scored, ["encounter_id"], order)


@pytest.fixture(params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def test_tiered_matches_brute_force(spark, base):
    enc, claims = read_table(spark, base, "encounters"), read_table(spark, base, "claims")
    want = brute_force(enc, claims, m.TIERED_RULES).select(
        "encounter_id", "Id", "serviceStartDate", "npi1", "status", "d", "score", F.col("status") != "PERFECT_MATCH"
    )
    assert_same_rows(spark_rows(m.claims_tiered_match(enc, claims)), spark_rows(want))


def test_fuzzy_matches_brute_force(spark, base):
    enc, claims = read_table(spark, base, "encounters"), read_table(spark, base, "claims")
    names = jobs._names(spark, base)
    want = brute_force(enc, claims, m.FUZZY_RULES, names).select(
        "encounter_id", "Id", "serviceStartDate", "name", "status", "score", F.col("status") != "PERFECT_MATCH"
    )
    assert_same_rows(spark_rows(m.claims_fuzzy_match(enc, claims, names)), spark_rows(want))


def test_fuzzy_any_member_matches_brute_force(spark, base):
    enc, claims = read_table(spark, base, "encounters"), read_table(spark, base, "claims")
    names = jobs._names(spark, base)
    want = brute_force(enc, claims, m.FUZZY_RULES, names, by_member=False).select(
        "encounter_id", "Id", "serviceStartDate", "name", "status", "score", F.col("status") != "PERFECT_MATCH"
    )
    assert_same_rows(spark_rows(m.claims_fuzzy_match_any_member(enc, claims, names)), spark_rows(want))


def test_fuzzy_any_member_without_undated_claims_matches_brute_force(spark, base):
    enc, claims = read_table(spark, base, "encounters"), read_table(spark, base, "claims")
    claims = claims.where(F.col("serviceStartDate").isNotNull())
    names = jobs._names(spark, base)
    want = brute_force(enc, claims, m.FUZZY_RULES, names, by_member=False).select(
        "encounter_id", "Id", "serviceStartDate", "name", "status", "score", F.col("status") != "PERFECT_MATCH"
    )
    assert_same_rows(spark_rows(m.claims_fuzzy_match_any_member(enc, claims, names)), spark_rows(want))


@pytest.mark.parametrize("threshold,sparse", [(7, False), (1, True)])
def test_near_dates_of_any_member_match_brute_force(spark, base, threshold, sparse):
    enc, claims = read_table(spark, base, "encounters"), read_table(spark, base, "claims")
    if sparse:  # so few days with claims that many encounters have none near them
        claims = claims.where(F.col("serviceStartDate").isNull() | (F.dayofmonth("serviceStartDate") % 9 == 0))
    names = jobs._names(spark, base)
    rules = replace(m.FUZZY_WINDOW_RULES, threshold=threshold)
    want = brute_force(enc, claims, rules, names, by_member=False).select(
        "encounter_id", "Id", "serviceStartDate", "name", "status", "score", F.col("status") != "PERFECT_MATCH"
    )
    got = spark_rows(m.claims_fuzzy_match_any_member(enc, claims, names, rules))
    assert_same_rows(got, spark_rows(want))
    assert len({r[4] for r in got}) > (2 if sparse else 1)


def test_name_scores(spark):
    e = spark.createDataFrame([(1, "m", "Ann Lee"), (2, "m", None)], "encounter_id long, memberId string, provider_name string")
    c = spark.createDataFrame([("c1", "m", "ANN LEA"), ("c2", "m", ""), ("c3", "m", None)], "Id string, memberId string, renderingProviderName string")
    day = F.lit("2025-01-01").cast("date")
    got = {(r.encounter_id, r.Id): (r.score_exact, r.score_folded) for r in m.name_similarity(e.withColumn("encounter_dos", day), c.withColumn("serviceStartDate", day)).collect()}
    assert got[1, "c1"] == (pytest.approx(1 - 4 / 7), pytest.approx(1 - 1 / 7)) and got[1, "c2"] == (-6, -6)
    assert {got[k] for k in got if k not in {(1, "c1"), (1, "c2")}} == {(None, None)}


def test_same_day_matches_sql(spark, base):
    assert_matches_sql(jobs.claims_same_day_match(spark, base), jobs.CLAIMS_SAME_DAY_MATCH_SQL, base)


def test_without_claims_matches_sql(spark, base):
    assert_matches_sql(jobs.encounters_without_claims(spark, base), jobs.ENCOUNTERS_WITHOUT_CLAIMS_SQL, base)


def test_no_cartesian_product_in_member_matching(spark, sf001):
    plan = jobs.claims_fuzzy_match(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
    plan = jobs.claims_tiered_match(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def _brute_best_name(queries, pool, keys, fold_case):
    pairs = queries.select(*keys, "provider_name").distinct().join(pool, keys, "inner") if keys else (
        queries.select("provider_name").distinct().crossJoin(pool)
    )
    return m._best_named(pairs, [*keys, "provider_name"], fold_case)


@pytest.mark.parametrize("keys", [[], ["k"]])
@pytest.mark.parametrize("fold_case", [True, False])
def test_best_by_name_equals_scoring_every_pair(spark, keys, fold_case):
    import datetime as dt

    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1)
    pool = spark.createDataFrame(
        [
            (1, "Anna Lee", "c1", t1), (1, "anna lee", "c0", t1), (1, "ANNA LEE", "c0", t2), (1, None, "a0", t1),
            (1, "Bob", "c2", t1), (1, "Roberto Carlos Mendes", "c3", t1), (1, "", "c4", t1), (1, "Zoë Ångström", "c5", None),
            (2, None, "z1", t1), (2, None, "z0", t2), (3, "Dr. Who", None, t1), (3, "Dr Who", "w1", t1),
        ],
        "k int, name string, Id string, lastUpdatedAt timestamp",
    )
    queries = spark.createDataFrame(
        [
            (1, "anna lee"), (1, "Ana Le"), (1, None), (1, "Roberto"), (1, "zoe angstrom"), (1, "x" * 40), (1, ""),
            (2, "Anyone"), (2, None), (3, "dr who"), (4, "Nobody"),
        ],
        "k int, provider_name string",
    )
    if not keys:
        pool = pool.drop("k")
    got = m.best_by_name(queries, pool, keys, fold_case)
    want = _brute_best_name(queries, pool, keys, fold_case)
    assert_same_rows(spark_rows(got.select(*keys, "provider_name", "name", "Id")), spark_rows(want.select(*keys, "provider_name", "name", "Id")))


@pytest.fixture
def busy_member(spark):
    """Made-up rows: one member with 100 claims on each of 5 days, 60 provider names and 50 encounters."""
    day = F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 5).cast("int"))
    claims = spark.range(500).select(
        F.concat(F.lit("c"), "id").alias("Id"), F.lit("m").alias("memberId"), day.alias("serviceStartDate"), F.array(F.col("id").cast("string")).alias("renderingProviderNpi"),
        F.lit(None).cast("string").alias("renderingProviderName"), F.lit("GA").alias("memberState"), F.lit("2024-02-01").cast("timestamp").alias("lastUpdatedAt"),
    )
    person = F.concat(F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 8), F.lit(" "), F.col("id"))
    encounters = spark.range(50).select(
        F.col("id").alias("encounter_id"), F.lit("m").alias("memberId"), day.alias("encounter_dos"), (F.col("id") * 2).cast("string").alias("encounter_npi"),
        F.upper(person).alias("provider_name"), F.lit("GA").alias("encounter_state"),
    )
    return encounters, claims, spark.range(60).select(F.lit("m").alias("memberId"), person.alias("name"))


@pytest.mark.parametrize("by_member", [True, False])
def test_claims_of_a_busy_member_are_not_paired_with_all_its_names(busy_member, by_member):
    match = m.claims_fuzzy_match if by_member else m.claims_fuzzy_match_any_member
    want = brute_force(*busy_member[:2], m.FUZZY_RULES, busy_member[2], by_member=by_member).select(
        "encounter_id", "Id", "serviceStartDate", "name", "status", "score", F.col("status") != "PERFECT_MATCH"
    )
    assert_same_rows(spark_rows(match(*busy_member)), spark_rows(want))
    assert max(plan_counts(match(*busy_member), "numOutputRows")) < 20_000


def test_only_members_with_many_names_are_looked_up_by_letters(busy_member, monkeypatch):
    enc, claims, names = busy_member
    other = enc.limit(1).withColumns({"encounter_id": F.lit(-1).cast("long"), "memberId": F.lit("other")})
    looked_up = []

    def spy(queries, *rest):
        looked_up.extend(r.memberId for r in queries.select("memberId").distinct().collect())
        return best_by_name(queries, *rest)

    best_by_name = m.best_by_name
    monkeypatch.setattr(m, "best_by_name", spy)
    m.claims_fuzzy_match(enc.unionByName(other), claims, names)
    many = names.groupBy("memberId").count().where(F.col("count") > m.MANY_NAMES)
    assert looked_up == [r.memberId for r in many.collect()] != []
