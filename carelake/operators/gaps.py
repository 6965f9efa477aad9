"""Care-gap attribution: which data source supports each gap, and what the provider decided.

Synced documents arrive as rows whose ``path`` encodes the hierarchy
``patients/<patient>/gaps/<gap>/dx/<dx>`` (or ``.../feedback/<f>``). Keys
are path segments, so every join below is an equi-join on a derived key.

Two rule versions exist. They share the source lists but disagree on the
regulator sources and on one action reason, so each is a ``Rules`` preset
and every list is a parameter.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions import false_if_null, normalize_code, path_segment
from carelake.operators.ranking import first_per_key

# Default source lists (lower-case source labels) and the action reasons of each decision category.
CLIENT_SOURCES = [
    "chart review", "clinic suspects", "ehr feed", "client gap", "poc",
    "practice upload", "annual wellness", "registry sync", "care plan", "portal entry",
]
VENDOR_SOURCES = [
    "vendor nlp", "vendor retro", "vendor ai", "vendor assist",
    "mao004 - disallowed", "medical claims - not allowable", "medical claims - plan b",
]
REGULATOR_SOURCES = ["mao004", "final-mor", "initial-mor", "midyear-mor"]
ACCEPTED_REASONS = ["ADD", "AUTO_RESOLVED"]
VALID_REASONS = ["AGREE_WITHOUT_WRITEBACK", "PENDING_ADDITIONAL_TESTING_OR_CONSULT", "WILL_EVALUATE_NEXT_VISIT"]
DISMISSED_REASONS = ["CONDITION_RESOLVED_OR_NOT_PRESENT", "PATIENT_UNQUALIFIED"]
MISSING_INFO_REASON = "OTHER_/_MISSING_INFORMATION"

DEFAULT_EXCLUDED = ["zQ0testPatientAAAA01", "zQ0testPatientAAAA02", "zQ0testPatientAAAA03"]

BUCKETS_V2 = ["CMS", "CLAIMS", "VENDOR", "CLIENT"]


@dataclass(frozen=True)
class Rules:
    """One rule version: source buckets and decision categories."""

    version: int
    client: Sequence[str] = field(default_factory=lambda: list(CLIENT_SOURCES))
    vendor: Sequence[str] = field(default_factory=lambda: list(VENDOR_SOURCES))
    regulator: Sequence[str] = field(default_factory=lambda: list(REGULATOR_SOURCES))
    cms_source: str = "cms"
    claims_source: str = "medical claims"

    def bucket(self, source: Column) -> Column:
        """Bucket of a raw source label: lower-cased, not trimmed."""
        s = F.lower(source)
        if self.version == 1:
            return (
                F.when(s.isin(*self.client) | s.isin(*self.regulator), "CLIENT")
                .when(s.isin(*self.vendor), "VENDOR")
                .otherwise("Other")
            )
        return (
            F.when(s.isin(*self.client), "CLIENT")
            .when(s.isin(*self.vendor), "VENDOR")
            .when(s.isin(*self.regulator) | (s == self.cms_source), "CMS")
            .when(s == self.claims_source, "CLAIMS")
            .otherwise("OTHER")
        )

    def category(self, reason: Column) -> Column:
        """Decision category of an action reason: exact, case-sensitive match."""
        missing = "DISMISSED" if self.version == 1 else "VALID"
        return (
            F.when(reason.isin(*ACCEPTED_REASONS), "ACCEPTED")
            .when(reason.isin(*VALID_REASONS), "VALID")
            .when(reason.isin(*DISMISSED_REASONS), "DISMISSED")
            .when(reason == MISSING_INFO_REASON, missing)
            .otherwise("UNCATEGORIZED")
        )


RULES_V1 = Rules(1)
RULES_V2 = Rules(2)


def with_path_keys(df: DataFrame, path: str = "path") -> DataFrame:
    """Add ``patient_key``, ``hcc_key`` and ``dx_key`` (segments 2, 4 and 6; NULL when absent)."""
    return df.withColumns(
        {
            "patient_key": path_segment(path, 1),
            "hcc_key": path_segment(path, 3),
            "dx_key": path_segment(path, 5),
        }
    )


def path_keys(dx: DataFrame) -> DataFrame:
    return with_path_keys(dx).select("path", "icdCode", "source", "patient_key", "hcc_key", "dx_key")


def exclude_keys(patients: DataFrame, excluded: Sequence[str] = DEFAULT_EXCLUDED) -> DataFrame:
    """Synced patients without the excluded keys and without rows lacking a patient key."""
    key = path_segment("path", 1)
    return (
        patients.withColumn("patient_key", key)
        .where(F.col("patient_key").isNotNull() & ~F.col("patient_key").isin(*excluded))
        .select("patient_key", "memberId", "firstName", "lastName", "dob")
    )


def source_bucket(dx: DataFrame, v1: Rules = RULES_V1, v2: Rules = RULES_V2) -> DataFrame:
    return dx.select(
        "path",
        path_segment("path", 3).alias("hcc_key"),
        "icdCode",
        "source",
        normalize_code("icdCode").alias("normalized_code"),
        v1.bucket(F.col("source")).alias("bucket_v1"),
        v2.bucket(F.col("source")).alias("bucket_v2"),
    )


def decision_category(feedback: DataFrame, v1: Rules = RULES_V1, v2: Rules = RULES_V2) -> DataFrame:
    r = F.col("actionReason")
    return feedback.select("path", "actionReason", v1.category(r).alias("category_v1"), v2.category(r).alias("category_v2"))


FEEDBACK_COLUMNS = [
    "path", "actionReason", "updateTimestamp", "selectedMedicalCodes", "gapType", "source",
    "userFirstName", "userLastName", "userNpi",
]
LATEST_FEEDBACK_COLUMNS = ["patient_key", "hcc_key", *FEEDBACK_COLUMNS, "decision_category_v1", "decision_category_v2"]


def feedback_order() -> list[Column]:
    """Most recent first; NULL timestamps lose; ties go to the smallest path.

    Repeated paths with differing content are ordered further by reason,
    reviewer NPI, source, gap type, reviewer name and selected codes, so
    the choice is deterministic however the rows are batched.
    """
    return [
        F.col("updateTimestamp").desc_nulls_last(),
        F.col("path").asc_nulls_last(),
        F.col("actionReason").asc_nulls_last(),
        F.col("userNpi").asc_nulls_last(),
        F.col("source").asc_nulls_last(),
        F.col("gapType").asc_nulls_last(),
        F.col("userFirstName").asc_nulls_last(),
        F.col("userLastName").asc_nulls_last(),
        F.col("selectedMedicalCodes").asc_nulls_last(),
    ]


def with_decision_categories(feedback: DataFrame, v1: Rules = RULES_V1, v2: Rules = RULES_V2) -> DataFrame:
    r = F.col("actionReason")
    return feedback.withColumns({"decision_category_v1": v1.category(r), "decision_category_v2": v2.category(r)})


def latest_feedback(feedback: DataFrame, v1: Rules = RULES_V1, v2: Rules = RULES_V2) -> DataFrame:
    """The latest feedback row per (patient_key, hcc_key), with both decision categories."""
    keyed = feedback.select(
        path_segment("path", 1).alias("patient_key"), path_segment("path", 3).alias("hcc_key"), *FEEDBACK_COLUMNS
    )
    latest = first_per_key(keyed, ["patient_key", "hcc_key"], feedback_order())
    return with_decision_categories(latest, v1, v2).select(*LATEST_FEEDBACK_COLUMNS)


def explode_selected_codes(latest: DataFrame) -> DataFrame:
    """One row per selected code of the latest feedback, normalised; empty or NULL arrays give none."""
    return latest.select(
        "patient_key", "hcc_key", F.explode("selectedMedicalCodes").alias("_code")
    ).select("patient_key", "hcc_key", normalize_code("_code").alias("selected_code"))


def _gap_keys(gaps: DataFrame) -> DataFrame:
    return gaps.select(path_segment("path", 3).alias("hcc_key")).distinct()


NO_DX_LABEL = "No-Code (No-Source)"
_MATCHES, _ANY = ([f"{b.lower()}_{kind}" for b in BUCKETS_V2] for kind in ("match", "any"))
EVIDENCE_COLUMNS = ["total", "matched", "sources", "dx_source_count", *_MATCHES, *_ANY]


def _dx_per_gap(dx: DataFrame, rules: Rules = RULES_V2) -> DataFrame:
    """Per gap key, its distinct dx ``entries``: raw code and source, normalised code and source bucket.

    Repeated rows shrink before the shuffle. What is left of a gap is bounded by the different codes and
    source labels in use, not by its number of rows.
    """
    keyed = dx.select(path_segment("path", 3).alias("hcc_key"), F.struct("icdCode", "source", normalize_code("icdCode").alias("code"), rules.bucket(F.col("source")).alias("bucket")).alias("entry"))
    return keyed.where(F.col("hcc_key").isNotNull()).groupBy("hcc_key").agg(F.collect_set("entry").alias("entries"))


def _verification(entries: str) -> Column:
    """Sorted distinct ``code (source)`` labels joined with ``' | '``."""
    def label(e: Column) -> Column:
        return F.concat(F.coalesce(e["icdCode"], F.lit("No-Code")), F.lit(" ("), F.coalesce(e["source"], F.lit("No-Source")), F.lit(")"))

    return F.coalesce(F.array_join(F.array_sort(F.array_distinct(F.transform(entries, label))), " | "), F.lit(NO_DX_LABEL))


def _distinct_sources(entries: Column) -> Column:
    return F.size(F.array_distinct(F.filter(F.transform(entries, lambda e: e["source"]), lambda s: s.isNotNull())))


def gap_facts(gaps: DataFrame, dx: DataFrame, latest: DataFrame, rules: Rules = RULES_V2) -> DataFrame:
    """Per gap key: the measures of ``gap_evidence`` and the text of ``dx_verification``, from one pass over the dx rows.

    A gap's dx entries and the codes that providers selected for it meet as two small arrays, so no
    dx-times-codes product is formed.
    """
    selected = explode_selected_codes(latest).where(F.col("selected_code").isNotNull())
    selected = selected.groupBy("hcc_key").agg(F.collect_set("selected_code").alias("codes"))
    both = _gap_keys(gaps).join(selected, "hcc_key", "left").join(_dx_per_gap(dx, rules), "hcc_key", "left")
    codes = F.coalesce("codes", F.array().cast("array<string>"))
    both = both.select("hcc_key", codes.alias("codes"), "entries", _verification("entries").alias("dx_source_verification"))
    both = both.withColumn("hits", F.filter("entries", lambda e: false_if_null(F.array_contains("codes", e["code"]))))

    def flag(entries: str, bucket: str) -> Column:
        return F.exists(entries, lambda e: e["bucket"] == bucket)

    measures = {
        "total": F.size("codes"), "matched": F.size(F.array_distinct(F.transform("hits", lambda e: e["code"]))),
        "sources": _distinct_sources(F.col("hits")), "dx_source_count": _distinct_sources(F.col("entries")),
        **{c: flag("hits", b) for c, b in zip(_MATCHES, BUCKETS_V2, strict=True)}, **{c: flag("entries", b) for c, b in zip(_ANY, BUCKETS_V2, strict=True)},
    }
    has_dx = F.col("entries").isNotNull()
    counted = [F.when(has_dx | F.lit(c == "total"), m.cast("bigint")).otherwise(0) for c, m in measures.items()]
    return both.select("hcc_key", *(F.coalesce(m, F.lit(0)).cast("bigint").alias(c) for c, m in zip(measures, counted, strict=True)), "dx_source_verification")


def gap_evidence(gaps: DataFrame, dx: DataFrame, latest: DataFrame, rules: Rules = RULES_V2) -> DataFrame:
    """Per gap key: selected and matched code counts, source counts and bucket flags."""
    return gap_facts(gaps, dx, latest, rules).select("hcc_key", *EVIDENCE_COLUMNS)


def dx_verification(gaps: DataFrame, dx: DataFrame) -> DataFrame:
    """Per gap key: sorted distinct ``code (source)`` labels joined with ``' | '``."""
    return _gap_keys(gaps).join(_dx_per_gap(dx), "hcc_key", "left").select("hcc_key", _verification("entries").alias("dx_source_verification"))


def provider_attribution(member_provider: DataFrame) -> DataFrame:
    """Per member and year of ``effectiveDate``, the assignment with the latest ``endDate``.

    The year is the last four characters of ``effectiveDate`` (rows where
    they are not digits are left out). ``endDate`` is month-day-year text
    with optional zero padding; NULL or unreadable dates sort last, and
    ties go to the smallest ``providerNPI``.
    """
    year_text = F.right(F.col("effectiveDate"), F.lit(4))
    rows = member_provider.where(year_text.rlike("^[0-9]{4}$")).withColumns(
        {
            "attributedYear": year_text.cast("bigint"),
            "_end": F.try_to_date(F.col("endDate"), "M-d-yyyy"),
        }
    )
    chosen = first_per_key(
        rows,
        ["memberId", "attributedYear"],
        [
            F.col("_end").desc_nulls_last(),
            F.col("providerNPI").asc_nulls_last(),
            F.col("effectiveDate").asc_nulls_last(),
            F.col("endDate").asc_nulls_last(),
        ],
    )
    return chosen.select("memberId", "attributedYear", "providerNPI", "effectiveDate", "endDate")


def provider_dim_distinct(attribution: DataFrame, providers: DataFrame) -> DataFrame:
    a, p = attribution.alias("a"), providers.alias("p")
    return (
        a.join(p, F.col("a.providerNPI") == F.col("p.providerNPI"), "left")
        .select("a.memberId", "a.attributedYear", "a.providerNPI", "p.TIN", "p.ProviderGroupName", "p.providerName", "p.Tier")
        .distinct()
    )


def _with_gap_keys(gaps: DataFrame) -> DataFrame:
    return gaps.withColumns({"patient_key": path_segment("path", 1), "hcc_key": path_segment("path", 3)})


def _join_year_dims(df: DataFrame, member_year: DataFrame, provider_dim: DataFrame, row_key: str) -> DataFrame:
    """Left-join TIN and market on member and year of service, comparing years as text.

    Rows without a member match nothing. They get a key of their own, by a hash of ``row_key``, so
    that they do not all meet in one task.
    """
    no_member = F.concat(F.lit("\0"), F.xxhash64(row_key).cast("string"))
    keys = ["_member", "_year"]
    df = df.withColumns({"_member": F.coalesce("memberId", no_member), "_year": F.col("yos")})
    tins = provider_dim.select(F.col("memberId").alias("_member"), F.col("attributedYear").cast("string").alias("_year"), "TIN")
    markets = member_year.select(F.col("memberId").alias("_member"), F.col("paymentYear").cast("string").alias("_year"), "market")
    return df.join(tins, keys, "left").join(markets, keys, "left").drop(*keys)


def member_year_enrich(
    gaps: DataFrame, kept_patients: DataFrame, member_year: DataFrame, provider_dim: DataFrame
) -> DataFrame:
    g = _with_gap_keys(gaps).select("path", "patient_key", "yos")
    g = g.join(kept_patients.select("patient_key", "memberId"), "patient_key", "left")
    g = _join_year_dims(g, member_year, provider_dim, "path")
    return g.select("path", "memberId", "yos", "market", "TIN")


def _gaps_with_feedback(gaps: DataFrame, latest: DataFrame, evidence: DataFrame) -> DataFrame:
    g = _with_gap_keys(gaps).select(F.col("path").alias("hcc_path"), "hcc_key", F.col("gapType").alias("_gap_type"))
    fb = latest.select("hcc_key", F.col("path").alias("feedback_path"), F.col("gapType").alias("_fb_type"))
    return g.join(fb, "hcc_key", "left").join(evidence, "hcc_key", "left").fillna(0, subset=evidence.columns[1:])


def _attribute_v1(c) -> Column:
    closed = c("feedback_path").isNotNull()
    closed_src = (
        F.when(c("matched") < c("total"), "VENDOR")
        .when((c("sources") > 1) & (c("vendor_match") == 1), "VENDOR")
        .otherwise("CLIENT")
    )
    open_src = F.when(c("vendor_any") == 1, "VENDOR").otherwise("CLIENT")
    return F.when(closed, closed_src).otherwise(open_src)


def _attribute_v2(c) -> Column:
    closed = c("feedback_path").isNotNull()
    t = F.lower(c("_gap_type"))
    fb_t = F.lower(c("_fb_type"))
    known = (
        F.when(c("cms_match") == 1, "CMS")
        .when(c("claims_match") == 1, "CLAIMS")
        .when(c("vendor_match") == 1, "VENDOR")
        .when(c("client_match") == 1, "CLIENT")
        .when((c("cms_any") == 1) & fb_t.contains("known"), "CMS")
        .otherwise("VENDOR")
    )
    closed_suspect = (
        F.when(c("matched") < c("total"), "VENDOR")
        .when(c("vendor_match") == 1, "VENDOR")
        .when(c("client_match") == 1, "CLIENT")
        .otherwise("VENDOR")
    )
    open_suspect = F.when(c("vendor_any") == 1, "VENDOR").when(c("client_any") == 1, "CLIENT").otherwise("VENDOR")
    other = (
        F.when(c("cms_any") == 1, "CMS")
        .when(c("claims_any") == 1, "CLAIMS")
        .when(c("vendor_any") == 1, "VENDOR")
        .when(c("client_any") == 1, "CLIENT")
        .otherwise("VENDOR")
    )
    return (
        F.when(closed & t.contains("known"), known)
        .when(closed & t.contains("suspect"), closed_suspect)
        .when(~closed & t.contains("suspect"), open_suspect)
        .otherwise(other)
    )


def gap_source(gaps: DataFrame, latest: DataFrame, evidence: DataFrame, version: int, keep: Sequence[str] = ()) -> DataFrame:
    """Attribute every gap row (fanned out by feedback sharing its key) to a source bucket; ``keep`` columns of ``evidence`` come along."""
    df = _gaps_with_feedback(gaps, latest, evidence)
    rule = _attribute_v1 if version == 1 else _attribute_v2
    return df.select("hcc_path", "feedback_path", "hcc_key", rule(F.col).alias("hcc_calculated_source"), *keep)


def gap_source_drift(gaps: DataFrame, latest: DataFrame, evidence: DataFrame) -> DataFrame:
    """Per gap and latest feedback: the sources under both rule versions, and how many gaps share that pair or changed at all."""
    df = _gaps_with_feedback(gaps, latest, evidence)
    pair = ["source_v1", "source_v2"]
    df = df.select("hcc_path", "feedback_path", _attribute_v1(F.col).alias("source_v1"), _attribute_v2(F.col).alias("source_v2")).distinct()
    df = df.withColumn("changed", F.col("source_v1") != F.col("source_v2"))
    per_gap = df.select("hcc_path", *pair).distinct()
    pairs = per_gap.groupBy(*pair).agg(F.count("*").alias("pair_gaps"))
    changed = per_gap.where("source_v1 != source_v2").agg(F.count_distinct("hcc_path").alias("changed_gaps"))
    # At most one row per pair of labels, and one row in all.
    return df.join(F.broadcast(pairs), pair).join(F.broadcast(changed)).select("hcc_path", "feedback_path", *pair, "changed", "pair_gaps", "changed_gaps")


GAP_RECORD_COLUMNS = [
    "memberId", "firstName", "lastName", "dob", "yos", "hccCode", "hccDescription", "hccModelVersion",
    "hccGapType", "hccGapStatus", "hccPath", "hcc_level_source", "dx_source_verification",
    "actionReason", "updateTimestamp", "selectedMedicalCodes", "userFirstName", "userLastName", "userNpi",
    "feedbackGapType", "feedbackSource", "decision_category", "TIN", "market", "source_bucket",
]


@dataclass(frozen=True)
class GapInputs:
    patients: DataFrame
    gaps: DataFrame
    dx: DataFrame
    feedback: DataFrame
    member_provider: DataFrame
    providers: DataFrame
    member_year: DataFrame


def gap_records(t: GapInputs, version: int, excluded: Sequence[str] = DEFAULT_EXCLUDED) -> DataFrame:
    """The wide gap record: patient, latest feedback, attribution, verification, TIN and market.

    Each gap row left-joins, in turn, kept patients on patient key, TIN and
    market on member and year of service, latest feedback on gap key alone,
    and the attribution and verification on gap key. Every match multiplies
    rows; misses leave NULLs.
    """
    latest = latest_feedback(t.feedback)
    facts = gap_facts(t.gaps, t.dx, latest)
    attribution = gap_source(t.gaps, latest, facts, version, keep=["dx_source_verification"]).withColumnRenamed("hcc_calculated_source", "hcc_level_source")
    attribution = attribution.drop("hcc_path", "feedback_path")
    provider_dim = provider_dim_distinct(provider_attribution(t.member_provider), t.providers)
    kept = exclude_keys(t.patients, excluded)

    g = _with_gap_keys(t.gaps).select(
        "patient_key", "hcc_key", "yos", "hccCode", "hccDescription", "hccModelVersion",
        F.col("gapType").alias("hccGapType"), F.col("gapStatus").alias("hccGapStatus"), F.col("path").alias("hccPath"),
    )
    fb = latest.select(
        "hcc_key", "actionReason", "updateTimestamp", "selectedMedicalCodes", "userFirstName", "userLastName",
        "userNpi", F.col("gapType").alias("feedbackGapType"), F.col("source").alias("feedbackSource"),
        F.col(f"decision_category_v{version}").alias("decision_category"),
    )
    g = _join_year_dims(g.join(kept, "patient_key", "left"), t.member_year, provider_dim, "hccPath")
    df = g.join(fb, "hcc_key", "left").join(attribution, "hcc_key", "left")
    return df.withColumn("source_bucket", F.col("hcc_level_source")).select(*GAP_RECORD_COLUMNS)
