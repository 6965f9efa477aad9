"""A patient-document collection: search, paging and set-based changes.

Single-document calls become set operations over DataFrames: inserts are
unions, updates are left joins, deletes are anti joins. Each change returns
the next snapshot of the collection; the caller writes it to a new
location (see ``carelake.sources.sinks.publish_snapshot``).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import false_if_null
from carelake.operators.ranking import first_per_key

DOCUMENT_COLUMNS = [
    "doc_id", "first_name", "last_name", "patient_id", "blood_group", "icd_code", "patient_details",
    "date_of_birth", "billed_amount", "created_at", "updated_at",
]
REQUIRED_FIELDS = [
    "first_name", "last_name", "patient_id", "blood_group", "icd_code", "patient_details", "date_of_birth",
    "billed_amount",
]
REPORT_COLUMNS = ["parent_doc_id", "report_id", "name", "report_link", "patient_id", "updated_at"]


def _ts(now: dt.datetime | Column) -> Column:
    return now if isinstance(now, Column) else F.lit(now).cast("timestamp")


def document_search(
    docs: DataFrame,
    blood_group: str | None = "O+",
    icd_code: str | None = "E11.9",
    patient_id: str | None = "P0-0000001",
    min_billed: float | None = 10000,
) -> DataFrame:
    """``(blood group AND billed >= min AND codes contain code) OR patient id``.

    Comparisons are exact; a NULL value or an omitted argument makes its
    comparison false.
    """

    def cmp(value, build) -> Column:
        return F.lit(False) if value is None else false_if_null(build(value))

    left = (
        cmp(blood_group, lambda v: F.col("blood_group") == v)
        & cmp(min_billed, lambda v: F.col("billed_amount") >= v)
        & cmp(icd_code, lambda v: F.exists("icd_code", lambda x: x == v))
    )
    return docs.where(left | cmp(patient_id, lambda v: F.col("patient_id") == v)).select(*DOCUMENT_COLUMNS)


def keyset_page(docs: DataFrame, last_doc_id: str | None = None, per_page: int = 10) -> DataFrame:
    """One page by ``patient_id`` descending, then ``doc_id`` descending, after a cursor document.

    The cursor's sort key is looked up with a one-row query and the page is
    a seek predicate plus a top-``per_page`` sort, so only ``per_page`` rows
    leave each task. An unknown cursor starts at the first page.
    """
    listed = docs.where(F.col("patient_id").isNotNull()).select("doc_id", "patient_id")
    cursor = None
    if last_doc_id is not None:
        cursor = listed.where(F.col("doc_id") == last_doc_id).select("patient_id", "doc_id").limit(1).collect()
    if cursor:
        pid, did = cursor[0]
        after = (F.col("patient_id") < pid) | ((F.col("patient_id") == pid) & (F.col("doc_id") < did))
        listed = listed.where(after)
    page = listed.orderBy(F.col("patient_id").desc(), F.col("doc_id").desc()).limit(per_page)
    w = Window.orderBy(F.col("patient_id").desc(), F.col("doc_id").desc())
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return page.select(
        F.row_number().over(w).cast("bigint").alias("position"),
        "doc_id",
        "patient_id",
        F.last("doc_id").over(whole).alias("next_cursor"),
        (F.count("*").over(whole) == per_page).alias("has_more"),
    )


def is_json_object(c: Column) -> Column:
    """Whether the whole text is one JSON object; keys may repeat.

    Spark's parsers ignore what follows the first value. The text is therefore parsed as the
    first of two array elements, and the second, a hash of the text, has to be found behind it.
    """
    mark = F.xxhash64(c).cast("string")
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(F.concat(F.lit("["), c, F.lit(","), mark, F.lit("]")), "array<string>", strict)
    return false_if_null(F.btrim(c, F.lit(" \t\r\n")).startswith("{") & (F.size(parsed) == 2) & (F.get(parsed, F.lit(1)) == mark))


def validate_documents(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split requests into valid ones and rejects with a reason.

    Valid: all eight fields present, no NULL diagnosis code, and
    ``patient_details`` a JSON object.
    """
    missing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_FIELDS]), lambda x: x.isNotNull()
    )
    reason = (
        F.when(F.size(missing) > 0, F.concat(F.lit("missing: "), F.array_join(missing, ", ")))
        .when(F.exists("icd_code", lambda x: x.isNull()), F.lit("icd_code holds a NULL"))
        .when(~is_json_object(F.col("patient_details")), F.lit("patient_details is not a JSON object"))
    )
    checked = requests.withColumn("reject_reason", reason)
    return checked.where(F.col("reject_reason").isNull()).drop("reject_reason"), checked.where(
        F.col("reject_reason").isNotNull()
    )


def insert_documents(
    requests: DataFrame, now: dt.datetime | Column, request_key: str = "request_id", batch: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Validate requests and turn valid ones into new documents; returns (documents, rejects).

    ``doc_id`` is derived from a per-call batch token and the request's
    unique ``request_key``, so it is stable if a task is retried and never
    repeats across calls. ``created_at`` is ``now``; ``updated_at`` is NULL.
    """
    token = batch or uuid.uuid4().hex
    valid, rejects = validate_documents(requests)
    docs = valid.select(
        F.sha2(F.concat_ws("/", F.lit(token), F.col(request_key).cast("string")), 256).alias("doc_id"),
        *REQUIRED_FIELDS,
        _ts(now).alias("created_at"),
        F.lit(None).cast("timestamp").alias("updated_at"),
    )
    return docs, rejects


def append_documents(collection: DataFrame, new_docs: DataFrame) -> DataFrame:
    return collection.select(*DOCUMENT_COLUMNS).unionByName(new_docs.select(*DOCUMENT_COLUMNS))


def upsert_child_report(
    reports: DataFrame, requests: DataFrame, now: dt.datetime | Column, report_id: str = "report1"
) -> tuple[DataFrame, DataFrame]:
    """Create or replace child ``report_id`` of each requested document; returns (reports, rejects).

    Requests carry ``parent_doc_id, name, report_link, patient_id,
    requested_at``. A request without a name is rejected. Per parent the
    latest request wins (NULL earliest, ties to the greatest link); it
    replaces any existing child with the same keys and is stamped ``now``.
    """
    ok = requests.where(F.col("name").isNotNull())
    rejects = requests.where(F.col("name").isNull()).withColumn("reject_reason", F.lit("name is missing"))
    winners = first_per_key(
        ok, ["parent_doc_id"], [F.col("requested_at").desc_nulls_last(), F.col("report_link").desc_nulls_last()]
    ).select(
        "parent_doc_id",
        F.lit(report_id).alias("report_id"),
        "name",
        "report_link",
        "patient_id",
        _ts(now).alias("updated_at"),
    )
    kept = reports.select(*REPORT_COLUMNS).join(winners.select("parent_doc_id", "report_id"), ["parent_doc_id", "report_id"], "left_anti")
    return kept.unionByName(winners), rejects


def patch_documents(docs: DataFrame, patches: DataFrame, now: dt.datetime | Column, order: Sequence[Column] = ()) -> DataFrame:
    """Set the patched fields of existing documents by ``doc_id`` and stamp ``updated_at``.

    ``patches`` holds ``doc_id`` and the columns to set. A document is
    patched even when its value does not change; patches for unknown ids
    change nothing. Of several patches for one document the first by ``order``
    counts, then the one with the smallest values.
    """
    fields = [c for c in patches.columns if c != "doc_id"]
    patches = first_per_key(patches, ["doc_id"], [*order, *(F.col(c).asc_nulls_last() for c in patches.columns)]).select("doc_id", *fields)
    p = patches.select("doc_id", *[F.col(c).alias(f"_new_{c}") for c in fields]).withColumn("_patched", F.lit(True))
    joined = docs.join(p, "doc_id", "left")
    hit = F.coalesce(F.col("_patched"), F.lit(False))
    cols = []
    for c in DOCUMENT_COLUMNS:
        if c in fields:
            cols.append(F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.when(hit, _ts(now)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def bulk_touch(docs: DataFrame, now: dt.datetime | Column) -> DataFrame:
    ts = _ts(now)
    return docs.withColumns({"created_at": ts, "updated_at": ts}).select(*DOCUMENT_COLUMNS)


def delete_by_key(docs: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Documents whose id is not among ``ids``; child reports are left alone."""
    return docs.join(ids.select(key).distinct(), key, "left_anti")


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is false or unknown."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def json_records(docs: DataFrame, key: str = "doc_id", columns: Sequence[str] = DOCUMENT_COLUMNS) -> DataFrame:
    """``key`` and one JSON object per row: all columns, NULLs as null, ISO timestamps."""
    from carelake.sources.sinks import to_json_record

    return docs.select(key, to_json_record(*columns).alias("json"))
