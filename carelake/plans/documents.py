"""Patient-document jobs over a folder holding ``patient_docs.parquet``.

Jobs that change the collection write the new snapshot under the
session's shared work folder and return it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import documents as docs_ops
from carelake.session import new_run_dir
from carelake.sources.sinks import publish_snapshot
from carelake.sources.tables import read_table


def _docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "patient_docs")


def publish_collection(spark: SparkSession, snapshot: DataFrame, job: str) -> DataFrame:
    run = new_run_dir(spark, job)
    return publish_snapshot(spark, snapshot, "collection_" + run.rsplit("/", 1)[-1], run)


def document_search(spark: SparkSession, base_dir: str) -> DataFrame:
    return docs_ops.document_search(_docs(spark, base_dir))


def keyset_page(spark: SparkSession, base_dir: str, last_doc_id: str | None = None, per_page: int = 10) -> DataFrame:
    return docs_ops.keyset_page(_docs(spark, base_dir), last_doc_id, per_page)


def json_records_export(spark: SparkSession, base_dir: str) -> DataFrame:
    return docs_ops.json_records(_docs(spark, base_dir))


def bulk_touch(spark: SparkSession, base_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Stamp all documents with ``now``, by default the current time."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return publish_collection(spark, docs_ops.bulk_touch(_docs(spark, base_dir), now), "bulk_touch")


def delete_where(spark: SparkSession, base_dir: str) -> DataFrame:
    out = docs_ops.delete_where(_docs(spark, base_dir), F.col("billed_amount") < 100)
    return publish_collection(spark, out, "delete_where")


DOCUMENT_SEARCH_SQL = """
SELECT * FROM patient_docs
WHERE coalesce(blood_group = 'O+', false) AND coalesce(billed_amount >= 10000, false)
      AND coalesce(list_contains(icd_code, 'E11.9'), false)
   OR coalesce(patient_id = 'P0-0000001', false)
"""

KEYSET_PAGE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY patient_id DESC, doc_id DESC) AS BIGINT) AS position, doc_id, patient_id,
       last(doc_id) OVER (ORDER BY patient_id DESC, doc_id DESC ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
         AS next_cursor,
       count(*) OVER () = 10 AS has_more
FROM (SELECT doc_id, patient_id FROM patient_docs WHERE patient_id IS NOT NULL
      ORDER BY patient_id DESC, doc_id DESC LIMIT 10)
"""

BULK_TOUCH_SQL = """
SELECT doc_id, first_name, last_name, patient_id, blood_group, icd_code, patient_details, date_of_birth,
       billed_amount, $now AS created_at, $now AS updated_at
FROM patient_docs
"""

DELETE_WHERE_SQL = "SELECT * FROM patient_docs WHERE NOT coalesce(billed_amount < 100, false)"
