import datetime as dt
import json

import pytest
from helpers import assert_matches_sql, spark_rows
from pyspark.sql import functions as F

from carelake.operators import documents as d
from carelake.plans import claims as claim_jobs
from carelake.plans import documents as jobs
from carelake.plans import encounters as enc_jobs
from carelake.sources.tables import read_table

CASES = [
    (jobs.document_search, jobs.DOCUMENT_SEARCH_SQL, False),
    (jobs.keyset_page, jobs.KEYSET_PAGE_SQL, True),
    (jobs.delete_where, jobs.DELETE_WHERE_SQL, False),
    (enc_jobs.project_filter, enc_jobs.PROJECT_FILTER_SQL, False),
    (enc_jobs.filter_sort, enc_jobs.FILTER_SORT_SQL, True),
    (enc_jobs.self_left_join, enc_jobs.SELF_LEFT_JOIN_SQL, False),
    (enc_jobs.right_join, enc_jobs.RIGHT_JOIN_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql, ordered):
    base = request.getfixturevalue(folder)
    if job is jobs.keyset_page:
        ordered = True
    assert_matches_sql(job(spark, base), sql, base, ordered=ordered)


def test_bulk_touch(spark, odd):
    stamp = dt.datetime(2025, 5, 5, tzinfo=dt.timezone.utc)
    assert_matches_sql(jobs.bulk_touch(spark, odd, stamp), jobs.BULK_TOUCH_SQL.replace("$now", "TIMESTAMP '2025-05-05'"), odd)
    assert jobs.bulk_touch(spark, odd).where("created_at != updated_at OR created_at < current_timestamp() - INTERVAL 1 HOUR").isEmpty()


def test_the_first_of_several_patches_counts(spark, odd):
    docs = read_table(spark, odd, "patient_docs")
    key = docs.first().doc_id
    patches = spark.createDataFrame([(key, "B-", 1), (key, "A+", 2), (key, "O+", 3)], "doc_id string, blood_group string, billed_amount int")
    now = dt.datetime(2025, 5, 5)
    assert {r.blood_group for r in d.patch_documents(docs, patches, now).where(F.col("doc_id") == key).collect()} == {"A+"}
    assert {r.blood_group for r in d.patch_documents(docs, patches, now, [F.col("billed_amount").desc()]).where(F.col("doc_id") == key).collect()} == {"O+"}


@pytest.mark.parametrize("per_page", [1, 7, 10])
def test_keyset_pages_list_every_document_once(spark, odd, per_page):
    docs = read_table(spark, odd, "patient_docs")
    listed = {r.doc_id for r in docs.where(F.col("patient_id").isNotNull()).collect()}
    seen, cursor = [], None
    for _ in range(len(listed) + 2):
        page = d.keyset_page(docs, cursor, per_page).collect()
        seen += [r.doc_id for r in page]
        if not page or not page[-1].has_more:
            break
        cursor = page[-1].next_cursor
    assert sorted(seen) == sorted(listed)


def test_unknown_cursor_restarts(spark, odd):
    docs = read_table(spark, odd, "patient_docs")
    assert spark_rows(d.keyset_page(docs, "no-such-doc", 5)) == spark_rows(d.keyset_page(docs, None, 5))


def test_json_export_round_trips(spark, odd):
    docs = read_table(spark, odd, "patient_docs")
    out = jobs.json_records_export(spark, odd)
    parsed = out.select("doc_id", F.from_json("json", docs.schema).alias("r")).select("r.*")
    assert sorted(spark_rows(parsed), key=repr) == sorted(spark_rows(docs), key=repr)
    sample = json.loads(out.first().json)
    assert set(sample) == set(d.DOCUMENT_COLUMNS)


def test_table_preview(spark, sf001):
    rows = enc_jobs.table_preview(spark, sf001).collect()
    allrows = set(spark_rows(read_table(spark, sf001, "encounters")))
    assert len(rows) == 10 and set(spark_rows(enc_jobs.table_preview(spark, sf001))) <= allrows


# Made-up insert requests covering each validation rule.
REQUESTS = [
    ("r1", "Ana", "Diaz", "P1", "O+", ["E11.9"], '{"a": 1}', "1990-01-01", 10.0),
    ("r2", None, "Diaz", "P1", "O+", ["E11.9"], '{"a": 1}', "1990-01-01", 10.0),
    ("r3", "Ana", "Diaz", "P1", "O+", ["E11.9", None], '{"a": 1}', "1990-01-01", 10.0),
    ("r4", "Ana", "Diaz", "P1", "O+", ["E11.9"], "[1, 2]", "1990-01-01", 10.0),
    ("r5", "Ana", "Diaz", "P1", "O+", ["E11.9"], "{not json", "1990-01-01", 10.0),
    ("r6", "Ana", "Diaz", "P1", "O+", [], "{}", "1990-01-01", 0.0),
]
REQUEST_DDL = (
    "request_id string, first_name string, last_name string, patient_id string, blood_group string, "
    "icd_code array<string>, patient_details string, date_of_birth string, billed_amount double"
)


def test_insert_documents_validates_and_assigns_ids(spark):
    now = dt.datetime(2026, 1, 1)
    docs, rejects = d.insert_documents(spark.createDataFrame(REQUESTS, REQUEST_DDL), now, batch="b1")
    got = docs.collect()
    assert sorted(r.first_name + r.patient_details for r in got) == ["Ana{\"a\": 1}", "Ana{}"]
    assert len({r.doc_id for r in got}) == 2 and all(r.created_at == now and r.updated_at is None for r in got)
    assert sorted(r.request_id for r in rejects.collect()) == ["r2", "r3", "r4", "r5"]
    again, _ = d.insert_documents(spark.createDataFrame(REQUESTS, REQUEST_DDL), now, batch="b2")
    assert not {r.doc_id for r in got} & {r.doc_id for r in again.collect()}


def test_upsert_is_idempotent_but_restamps(spark):
    reqs = spark.createDataFrame(
        [("d1", "Lee", "reports/a", "P1", dt.datetime(2024, 1, 1)), ("d1", "Lee", "reports/b", "P1", None),
         ("d2", None, "reports/c", "P2", None)],
        "parent_doc_id string, name string, report_link string, patient_id string, requested_at timestamp",
    )
    empty = spark.createDataFrame([], "parent_doc_id string, report_id string, name string, report_link string, patient_id string, updated_at timestamp")
    first, rejects = d.upsert_child_report(empty, reqs, dt.datetime(2026, 1, 1))
    second, _ = d.upsert_child_report(first, reqs, dt.datetime(2026, 2, 1))
    assert [(r.parent_doc_id, r.report_link) for r in second.collect()] == [("d1", "reports/a")]
    assert second.first().updated_at == dt.datetime(2026, 2, 1) and rejects.count() == 1


def test_claims_latest_version_laws(spark, odd):
    from carelake.operators.claims import claims_latest_version, merge_versions

    claims = read_table(spark, odd, "claims")
    latest = claims_latest_version(claims)
    assert latest.count() == claims.select("Id").distinct().count()
    assert sorted(spark_rows(claims_latest_version(latest)), key=repr) == sorted(spark_rows(latest), key=repr)
    a, b = claims.where(F.pmod(F.xxhash64("Id", "lastUpdatedAt"), F.lit(2)) == 0), claims.where(
        F.pmod(F.xxhash64("Id", "lastUpdatedAt"), F.lit(2)) == 1
    )
    merged = merge_versions(claims_latest_version(a), b)
    assert sorted(spark_rows(merged), key=repr) == sorted(spark_rows(latest), key=repr)


def test_quantiles_within_rank_error(spark, sf001):
    import duckdb

    got = {r.placeOfServiceCode: r for r in claim_jobs.billed_amount_quantiles(spark, sf001).collect()}
    latest = claim_jobs.claims_latest_version(spark, sf001).where(F.col("billedAmount").isNotNull())
    values = {}
    for r in latest.select("placeOfServiceCode", "billedAmount").collect():
        values.setdefault(r.placeOfServiceCode, []).append(r.billedAmount)
    assert set(got) == set(values)
    for k, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[k].n == n
        for q, v in ((0.5, got[k].p50), (0.9, got[k].p90)):
            lo = sum(x < v for x in vs)
            hi = sum(x <= v for x in vs)
            target = q * n
            assert v in vs and lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_json_object_check_reads_the_whole_text(spark):
    objects = ["{}", ' {"a": 1}\n', '{"a": 1, "a": 2}', '{"a": {"b": [1, "}"]}}']
    others = [None, "", "[1]", '"{}"', "1", "null", "{not json", '{"a": 1', '{"a": 1} x', "{} {}", "{}, {}", "{}]", "{'a': 1}"]
    df = spark.createDataFrame([(t,) for t in objects + others], "t string")
    passed = df.where(d.is_json_object(F.col("t"))).collect()
    assert sorted(r.t for r in passed) == sorted(objects)
