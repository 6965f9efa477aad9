"""Care-gap jobs over a folder of synced tables.

Each job takes ``(spark, base_dir)``; ``base_dir`` holds the synced tables
``gap_patients``, ``hcc_gaps``, ``dx_codes``, ``gap_feedback``,
``member_provider``, ``providers``, ``member_year`` and ``member_gaps`` as
Parquet. The SQL constants state the same results in plain SQL over
tables of those names, written the straightforward way (selected codes
multiplied into dx rows, one history scan per year) so that they check the
rewrites used by the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import gaps as g
from carelake.operators import history as h
from carelake.operators import reports as r
from carelake.sources.tables import read_table

GAP_TABLES = ["gap_patients", "hcc_gaps", "dx_codes", "gap_feedback", "member_provider", "providers", "member_year"]


def gap_inputs(spark: SparkSession, base_dir: str) -> g.GapInputs:
    t = {n: read_table(spark, base_dir, n) for n in GAP_TABLES}
    return g.GapInputs(
        patients=t["gap_patients"],
        gaps=t["hcc_gaps"],
        dx=t["dx_codes"],
        feedback=t["gap_feedback"],
        member_provider=t["member_provider"],
        providers=t["providers"],
        member_year=t["member_year"],
    )


def path_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.path_keys(read_table(spark, base_dir, "dx_codes"))


def exclude_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.exclude_keys(read_table(spark, base_dir, "gap_patients"))


def source_bucket(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.source_bucket(read_table(spark, base_dir, "dx_codes"))


def decision_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.decision_category(read_table(spark, base_dir, "gap_feedback"))


def latest_feedback(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.latest_feedback(read_table(spark, base_dir, "gap_feedback"))


def explode_selected_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.explode_selected_codes(latest_feedback(spark, base_dir))


def gap_evidence(spark: SparkSession, base_dir: str) -> DataFrame:
    t = gap_inputs(spark, base_dir)
    return g.gap_evidence(t.gaps, t.dx, g.latest_feedback(t.feedback))


def dx_verification(spark: SparkSession, base_dir: str) -> DataFrame:
    t = gap_inputs(spark, base_dir)
    return g.dx_verification(t.gaps, t.dx)


def provider_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.provider_attribution(read_table(spark, base_dir, "member_provider"))


def provider_dim_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.provider_dim_distinct(provider_attribution(spark, base_dir), read_table(spark, base_dir, "providers"))


def member_year_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    t = gap_inputs(spark, base_dir)
    dim = g.provider_dim_distinct(g.provider_attribution(t.member_provider), t.providers)
    return g.member_year_enrich(t.gaps, g.exclude_keys(t.patients), t.member_year, dim)


def _gap_source(spark: SparkSession, base_dir: str, version: int) -> DataFrame:
    t = gap_inputs(spark, base_dir)
    latest = g.latest_feedback(t.feedback)
    return g.gap_source(t.gaps, latest, g.gap_evidence(t.gaps, t.dx, latest), version)


def gap_source_v1(spark: SparkSession, base_dir: str) -> DataFrame:
    return _gap_source(spark, base_dir, 1)


def gap_source_v2(spark: SparkSession, base_dir: str) -> DataFrame:
    return _gap_source(spark, base_dir, 2)


def gap_records_v1(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.gap_records(gap_inputs(spark, base_dir), 1)


def gap_records_v2(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.gap_records(gap_inputs(spark, base_dir), 2)


def report_decision_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.report_decision_rates(gap_records_v1(spark, base_dir))


def report_reason_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.report_reason_breakdown(gap_records_v1(spark, base_dir))


def report_code_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.report_code_summary(gap_records_v1(spark, base_dir))


def report_gap_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.report_gap_mix(gap_records_v1(spark, base_dir))


def report_suspects_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.report_suspects_by_source(gap_records_v1(spark, base_dir))


def report_scope_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.report_scope_counts(gap_records_v1(spark, base_dir))


def report_provider_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.report_provider_scorecard(gap_records_v1(spark, base_dir))


def members_by_market_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.members_by_market_approx(gap_records_v1(spark, base_dir))


def _member_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "member_gaps")


def flatten_encounters(spark: SparkSession, base_dir: str) -> DataFrame:
    return h.flatten_encounters(_member_gaps(spark, base_dir))


def preferred_model_version(spark: SparkSession, base_dir: str) -> DataFrame:
    return h.preferred_model_version(_member_gaps(spark, base_dir))


def first_claim_provider(spark: SparkSession, base_dir: str) -> DataFrame:
    return h.first_claim_provider(_member_gaps(spark, base_dir))


def union_year_tagged(spark: SparkSession, base_dir: str) -> DataFrame:
    return h.union_year_tagged(_member_gaps(spark, base_dir))


def history_year_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    return h.history_year_pivot(h.union_year_tagged(_member_gaps(spark, base_dir)))


def report_dismissed_history(spark: SparkSession, base_dir: str) -> DataFrame:
    pivot = h.history_year_pivot(h.union_year_tagged(_member_gaps(spark, base_dir)))
    return h.report_dismissed_history(gap_records_v2(spark, base_dir), pivot)


# ---------------------------------------------------------------------------
# The same results in plain SQL.

# Unicode white space, as a regular-expression character class.
_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _seg(x: str, i: int) -> str:
    return f"string_split({x}, '/')[{i}]"


def _in(x: str, values: list[str]) -> str:
    return f"{x} IN ({', '.join(repr(v) for v in values)})"


_BUCKET_V1 = (
    f"CASE WHEN {_in('lower(source)', g.CLIENT_SOURCES + g.REGULATOR_SOURCES)} THEN 'CLIENT' "
    f"WHEN {_in('lower(source)', g.VENDOR_SOURCES)} THEN 'VENDOR' ELSE 'Other' END"
)
_BUCKET_V2 = (
    f"CASE WHEN {_in('lower(source)', g.CLIENT_SOURCES)} THEN 'CLIENT' "
    f"WHEN {_in('lower(source)', g.VENDOR_SOURCES)} THEN 'VENDOR' "
    f"WHEN {_in('lower(source)', g.REGULATOR_SOURCES + ['cms'])} THEN 'CMS' "
    "WHEN lower(source) = 'medical claims' THEN 'CLAIMS' ELSE 'OTHER' END"
)


def _category(missing: str) -> str:
    return (
        "CASE WHEN actionReason IN ('ADD', 'AUTO_RESOLVED') THEN 'ACCEPTED' "
        "WHEN actionReason IN ('AGREE_WITHOUT_WRITEBACK', 'PENDING_ADDITIONAL_TESTING_OR_CONSULT', "
        "'WILL_EVALUATE_NEXT_VISIT') THEN 'VALID' "
        "WHEN actionReason IN ('CONDITION_RESOLVED_OR_NOT_PRESENT', 'PATIENT_UNQUALIFIED') THEN 'DISMISSED' "
        f"WHEN actionReason = 'OTHER_/_MISSING_INFORMATION' THEN '{missing}' ELSE 'UNCATEGORIZED' END"
    )


PATH_KEYS_SQL = f"""
SELECT path, icdCode, source, {_seg('path', 2)} AS patient_key, {_seg('path', 4)} AS hcc_key,
       {_seg('path', 6)} AS dx_key
FROM dx_codes
"""

EXCLUDE_KEYS_SQL = f"""
SELECT patient_key, memberId, firstName, lastName, dob FROM (
  SELECT *, {_seg('path', 2)} AS patient_key FROM gap_patients)
WHERE patient_key IS NOT NULL
  AND patient_key NOT IN ('zQ0testPatientAAAA01', 'zQ0testPatientAAAA02', 'zQ0testPatientAAAA03')
"""

SOURCE_BUCKET_SQL = f"""
SELECT path, {_seg('path', 4)} AS hcc_key, icdCode, source, upper({_strip('icdCode')}) AS normalized_code,
       {_BUCKET_V1} AS bucket_v1, {_BUCKET_V2} AS bucket_v2
FROM dx_codes
"""

DECISION_CATEGORY_SQL = f"""
SELECT path, actionReason, {_category('DISMISSED')} AS category_v1, {_category('VALID')} AS category_v2
FROM gap_feedback
"""

# Latest feedback, selected codes, evidence, verification and provider attribution.
GAP_PARTS_SQL = f"""
WITH latest AS (
  SELECT patient_key, hcc_key, path, actionReason, updateTimestamp, selectedMedicalCodes, gapType, source,
         userFirstName, userLastName, userNpi,
         {_category('DISMISSED')} AS decision_category_v1, {_category('VALID')} AS decision_category_v2
  FROM (SELECT *, row_number() OVER (PARTITION BY patient_key, hcc_key
                  ORDER BY updateTimestamp DESC NULLS LAST, path ASC,
                           actionReason ASC NULLS LAST, userNpi ASC NULLS LAST, source ASC NULLS LAST,
                           gapType ASC NULLS LAST, userFirstName ASC NULLS LAST, userLastName ASC NULLS LAST,
                           selectedMedicalCodes ASC NULLS LAST) AS rn
        FROM (SELECT {_seg('path', 2)} AS patient_key, {_seg('path', 4)} AS hcc_key, * FROM gap_feedback))
  WHERE rn = 1
),
selected AS (
  SELECT patient_key, hcc_key, upper({_strip('code')}) AS selected_code
  FROM (SELECT patient_key, hcc_key, unnest(selectedMedicalCodes) AS code FROM latest)
),
dx AS (
  SELECT {_seg('path', 4)} AS hcc_key, icdCode, source, upper({_strip('icdCode')}) AS normalized_code,
         {_BUCKET_V2} AS bucket
  FROM dx_codes
),
gap_keys AS (SELECT DISTINCT {_seg('path', 4)} AS hcc_key FROM hcc_gaps),
pairs AS (
  SELECT d.*, s.selected_code, (d.normalized_code = s.selected_code) IS TRUE AS m
  FROM dx d LEFT JOIN selected s ON d.hcc_key = s.hcc_key
),
per_gap AS (
  SELECT hcc_key,
    count(DISTINCT CASE WHEN m THEN normalized_code END) AS matched,
    count(DISTINCT CASE WHEN m THEN source END) AS sources,
    count(DISTINCT source) AS dx_source_count,
    max(CASE WHEN m AND bucket = 'CMS' THEN 1 ELSE 0 END) AS cms_match,
    max(CASE WHEN m AND bucket = 'CLAIMS' THEN 1 ELSE 0 END) AS claims_match,
    max(CASE WHEN m AND bucket = 'VENDOR' THEN 1 ELSE 0 END) AS vendor_match,
    max(CASE WHEN m AND bucket = 'CLIENT' THEN 1 ELSE 0 END) AS client_match,
    max(CASE WHEN bucket = 'CMS' THEN 1 ELSE 0 END) AS cms_any,
    max(CASE WHEN bucket = 'CLAIMS' THEN 1 ELSE 0 END) AS claims_any,
    max(CASE WHEN bucket = 'VENDOR' THEN 1 ELSE 0 END) AS vendor_any,
    max(CASE WHEN bucket = 'CLIENT' THEN 1 ELSE 0 END) AS client_any
  FROM pairs GROUP BY hcc_key
),
totals AS (SELECT hcc_key, count(DISTINCT selected_code) AS total FROM selected GROUP BY hcc_key),
evidence AS (
  SELECT k.hcc_key,
    CAST(coalesce(t.total, 0) AS BIGINT) AS total, CAST(coalesce(p.matched, 0) AS BIGINT) AS matched,
    CAST(coalesce(p.sources, 0) AS BIGINT) AS sources, CAST(coalesce(p.dx_source_count, 0) AS BIGINT) AS dx_source_count,
    CAST(coalesce(p.cms_match, 0) AS BIGINT) AS cms_match, CAST(coalesce(p.claims_match, 0) AS BIGINT) AS claims_match,
    CAST(coalesce(p.vendor_match, 0) AS BIGINT) AS vendor_match, CAST(coalesce(p.client_match, 0) AS BIGINT) AS client_match,
    CAST(coalesce(p.cms_any, 0) AS BIGINT) AS cms_any, CAST(coalesce(p.claims_any, 0) AS BIGINT) AS claims_any,
    CAST(coalesce(p.vendor_any, 0) AS BIGINT) AS vendor_any, CAST(coalesce(p.client_any, 0) AS BIGINT) AS client_any
  FROM gap_keys k LEFT JOIN totals t ON k.hcc_key = t.hcc_key LEFT JOIN per_gap p ON k.hcc_key = p.hcc_key
),
verification AS (
  SELECT k.hcc_key, coalesce(v.labels, 'No-Code (No-Source)') AS dx_source_verification
  FROM gap_keys k LEFT JOIN (
    SELECT hcc_key, string_agg(DISTINCT label, ' | ' ORDER BY label) AS labels FROM (
      SELECT hcc_key, coalesce(icdCode, 'No-Code') || ' (' || coalesce(source, 'No-Source') || ')' AS label FROM dx)
    GROUP BY hcc_key) v ON k.hcc_key = v.hcc_key
),
gap_fb AS (
  SELECT gp.path AS hcc_path, l.path AS feedback_path, gp.hcc_key, gp.gapType AS gap_type, l.gapType AS fb_type,
         e.* EXCLUDE (hcc_key)
  FROM (SELECT *, {_seg('path', 4)} AS hcc_key FROM hcc_gaps) gp
  LEFT JOIN latest l ON gp.hcc_key = l.hcc_key
  LEFT JOIN evidence e ON gp.hcc_key = e.hcc_key
),
source_v1 AS (
  SELECT hcc_path, feedback_path, hcc_key,
    CASE WHEN feedback_path IS NOT NULL THEN
           CASE WHEN coalesce(matched, 0) < coalesce(total, 0) THEN 'VENDOR'
                WHEN sources > 1 AND vendor_match = 1 THEN 'VENDOR' ELSE 'CLIENT' END
         ELSE CASE WHEN vendor_any = 1 THEN 'VENDOR' ELSE 'CLIENT' END END AS hcc_calculated_source
  FROM gap_fb
),
source_v2 AS (
  SELECT hcc_path, feedback_path, hcc_key,
    CASE WHEN feedback_path IS NOT NULL AND lower(gap_type) LIKE '%known%' THEN
           CASE WHEN cms_match = 1 THEN 'CMS' WHEN claims_match = 1 THEN 'CLAIMS'
                WHEN vendor_match = 1 THEN 'VENDOR' WHEN client_match = 1 THEN 'CLIENT'
                WHEN cms_any = 1 AND lower(fb_type) LIKE '%known%' THEN 'CMS' ELSE 'VENDOR' END
         WHEN feedback_path IS NOT NULL AND lower(gap_type) LIKE '%suspect%' THEN
           CASE WHEN coalesce(matched, 0) < coalesce(total, 0) THEN 'VENDOR' WHEN vendor_match = 1 THEN 'VENDOR'
                WHEN client_match = 1 THEN 'CLIENT' ELSE 'VENDOR' END
         WHEN feedback_path IS NULL AND lower(gap_type) LIKE '%suspect%' THEN
           CASE WHEN vendor_any = 1 THEN 'VENDOR' WHEN client_any = 1 THEN 'CLIENT' ELSE 'VENDOR' END
         ELSE CASE WHEN cms_any = 1 THEN 'CMS' WHEN claims_any = 1 THEN 'CLAIMS' WHEN vendor_any = 1 THEN 'VENDOR'
                   WHEN client_any = 1 THEN 'CLIENT' ELSE 'VENDOR' END
    END AS hcc_calculated_source
  FROM gap_fb
),
attribution AS (
  SELECT memberId, attributedYear, providerNPI, effectiveDate, endDate FROM (
    SELECT *, row_number() OVER (PARTITION BY memberId, attributedYear
             ORDER BY try_strptime(endDate, '%m-%d-%Y') DESC NULLS LAST, providerNPI ASC NULLS LAST,
                      effectiveDate ASC NULLS LAST, endDate ASC NULLS LAST) AS rn
    FROM (SELECT *, CAST(right(effectiveDate, 4) AS BIGINT) AS attributedYear FROM member_provider
          WHERE regexp_matches(right(effectiveDate, 4), '^[0-9]{{4}}$')))
  WHERE rn = 1
),
provider_dim AS (
  SELECT DISTINCT a.memberId, a.attributedYear, a.providerNPI, p.TIN, p.ProviderGroupName, p.providerName, p.Tier
  FROM attribution a LEFT JOIN providers p ON a.providerNPI = p.providerNPI
),
kept AS ({EXCLUDE_KEYS_SQL})
"""


def _records_sql(version: int) -> str:
    return f"""
records_v{version} AS (
  SELECT k.memberId, k.firstName, k.lastName, k.dob, gp.yos, gp.hccCode, gp.hccDescription, gp.hccModelVersion,
         gp.gapType AS hccGapType, gp.gapStatus AS hccGapStatus, gp.path AS hccPath,
         s.hcc_calculated_source AS hcc_level_source, v.dx_source_verification,
         l.actionReason, l.updateTimestamp, l.selectedMedicalCodes, l.userFirstName, l.userLastName, l.userNpi,
         l.gapType AS feedbackGapType, l.source AS feedbackSource, l.decision_category_v{version} AS decision_category,
         pd.TIN, my.market, s.hcc_calculated_source AS source_bucket
  FROM (SELECT *, {_seg('path', 2)} AS patient_key, {_seg('path', 4)} AS hcc_key FROM hcc_gaps) gp
  LEFT JOIN kept k ON gp.patient_key = k.patient_key
  LEFT JOIN latest l ON gp.hcc_key = l.hcc_key
  LEFT JOIN source_v{version} s ON gp.hcc_key = s.hcc_key
  LEFT JOIN verification v ON gp.hcc_key = v.hcc_key
  LEFT JOIN provider_dim pd ON k.memberId = pd.memberId AND gp.yos = CAST(pd.attributedYear AS VARCHAR)
  LEFT JOIN member_year my ON k.memberId = my.memberId AND gp.yos = CAST(my.paymentYear AS VARCHAR)
)
"""


GAP_RECORDS_SQL = GAP_PARTS_SQL + "," + _records_sql(1) + "," + _records_sql(2)

LATEST_FEEDBACK_SQL = GAP_PARTS_SQL + "SELECT * FROM latest"
EXPLODE_SELECTED_CODES_SQL = GAP_PARTS_SQL + "SELECT * FROM selected"
GAP_EVIDENCE_SQL = GAP_PARTS_SQL + "SELECT * FROM evidence"
DX_VERIFICATION_SQL = GAP_PARTS_SQL + "SELECT * FROM verification"
PROVIDER_ATTRIBUTION_SQL = GAP_PARTS_SQL + "SELECT * FROM attribution"
PROVIDER_DIM_DISTINCT_SQL = GAP_PARTS_SQL + "SELECT * FROM provider_dim"
GAP_SOURCE_V1_SQL = GAP_PARTS_SQL + "SELECT * FROM source_v1"
GAP_SOURCE_V2_SQL = GAP_PARTS_SQL + "SELECT * FROM source_v2"
GAP_RECORDS_V1_SQL = GAP_RECORDS_SQL + "SELECT * FROM records_v1"
GAP_RECORDS_V2_SQL = GAP_RECORDS_SQL + "SELECT * FROM records_v2"

MEMBER_YEAR_ENRICH_SQL = (
    GAP_PARTS_SQL
    + f"""
SELECT gp.path, k.memberId, gp.yos, my.market, pd.TIN
FROM (SELECT *, {_seg('path', 2)} AS patient_key FROM hcc_gaps) gp
LEFT JOIN kept k ON gp.patient_key = k.patient_key
LEFT JOIN member_year my ON k.memberId = my.memberId AND gp.yos = CAST(my.paymentYear AS VARCHAR)
LEFT JOIN provider_dim pd ON k.memberId = pd.memberId AND gp.yos = CAST(pd.attributedYear AS VARCHAR)
"""
)


def _pct(n: str, d: str) -> str:
    return f"CAST(round(CAST({n} AS DECIMAL(20,0)) * 100 / CAST({d} AS DECIMAL(20,0)), 2) AS DOUBLE)"


def _cnt(cond: str) -> str:
    return f"count(*) FILTER (WHERE {cond})"


REPORT_DECISION_RATES_SQL = (
    GAP_RECORDS_SQL
    + f"""
SELECT market, tin, hccGapType, count_accepted, count_valid, count_dismissed,
       {_pct('count_accepted', 'n')} AS pct_accepted, {_pct('count_valid', 'n')} AS pct_valid,
       {_pct('count_dismissed', 'n')} AS pct_dismissed
FROM (SELECT market, TIN AS tin, hccGapType, count(*) AS n,
             {_cnt("decision_category = 'ACCEPTED'")} AS count_accepted,
             {_cnt("decision_category = 'VALID'")} AS count_valid,
             {_cnt("decision_category = 'DISMISSED'")} AS count_dismissed
      FROM records_v1 WHERE hccGapType IN ('Known', 'Suspected') GROUP BY ALL)
"""
)

def _reason_breakdown_sql() -> str:
    cols = []
    for total, cat, reasons in r.REASON_COLUMNS:
        cols.append(_cnt(f"decision_category = '{cat}'") + f" AS {total}")
        cols.extend(_cnt(f"actionReason = '{reason}'") + f" AS {name}" for name, reason in reasons)
    return (
        GAP_RECORDS_SQL
        + "SELECT source_bucket, hccGapType, "
        + ", ".join(cols)
        + " FROM records_v1 GROUP BY source_bucket, hccGapType"
    )


REPORT_REASON_BREAKDOWN_SQL = _reason_breakdown_sql()

_DECISION_MEASURES_SQL = f"""
count(*) AS total_codes,
string_agg(DISTINCT actionReason, ', ' ORDER BY actionReason) AS action_reasons_present,
{_cnt("decision_category = 'ACCEPTED'")} AS accept_count,
{_cnt("decision_category = 'VALID'")} AS valid_count,
{_cnt("decision_category = 'DISMISSED'")} AS dismissed_count
"""

REPORT_CODE_SUMMARY_SQL = (
    GAP_RECORDS_SQL
    + f"""
SELECT hccCode, hccDescription, {_DECISION_MEASURES_SQL}
FROM records_v1 GROUP BY hccCode, hccDescription
ORDER BY total_codes DESC, hccCode ASC NULLS FIRST, hccDescription ASC NULLS FIRST
"""
)

REPORT_GAP_MIX_SQL = (
    GAP_RECORDS_SQL
    + f"""
SELECT market, tin, total_suspects, {_pct('total_suspects', 'n')} AS suspect_pct,
       total_known, {_pct('total_known', 'n')} AS known_pct, total_closed
FROM (SELECT market, TIN AS tin, count(*) AS n,
             {_cnt("hccGapType = 'Suspected'")} AS total_suspects,
             {_cnt("hccGapType = 'Known'")} AS total_known,
             {_cnt("upper(hccGapStatus) = 'CLOSED'")} AS total_closed
      FROM records_v1 GROUP BY ALL)
"""
)

REPORT_SUSPECTS_BY_SOURCE_SQL = (
    GAP_RECORDS_SQL
    + """
SELECT source_bucket, count(*) AS suspect_count FROM records_v1 WHERE hccGapType = 'Suspected'
GROUP BY source_bucket ORDER BY suspect_count DESC, source_bucket ASC NULLS FIRST
"""
)

REPORT_SCOPE_COUNTS_SQL = (
    GAP_RECORDS_SQL
    + f"""
, decided AS (SELECT * FROM records_v1 WHERE decision_category IS NOT NULL AND decision_category <> 'UNCATEGORIZED'),
scoped AS (
  SELECT market, TIN AS tin, 'TOTAL' AS category_scope, decision_category FROM decided
  UNION ALL SELECT market, TIN, 'SUSPECTS', decision_category FROM decided WHERE hccGapType = 'Suspected'
  UNION ALL SELECT market, TIN, 'KNOWN', decision_category FROM decided WHERE hccGapType = 'Known'
)
SELECT market, tin, category_scope,
       {_cnt("decision_category = 'ACCEPTED'")} AS count_accepted,
       {_cnt("decision_category = 'VALID'")} AS count_valid,
       {_cnt("decision_category = 'DISMISSED'")} AS count_dismissed
FROM scoped GROUP BY market, tin, category_scope
"""
)

REPORT_PROVIDER_SCORECARD_SQL = (
    GAP_RECORDS_SQL
    + f"""
SELECT userFirstName || ' ' || userLastName AS providerFullName, userNpi, {_DECISION_MEASURES_SQL}
FROM records_v1 WHERE decision_category IS NOT NULL AND decision_category <> 'UNCATEGORIZED'
GROUP BY 1, 2 ORDER BY total_codes DESC, providerFullName ASC NULLS FIRST, userNpi ASC NULLS FIRST
"""
)

_YEARS = (2023, 2024, 2025)

FLATTEN_ENCOUNTERS_SQL = """
SELECT memberId, serviceYear, e.dataSource AS dataSource, e.dosDetails.serviceEndDate AS serviceEndDate
FROM (SELECT memberId, serviceYear, unnest(encounter) AS e FROM member_gaps WHERE serviceYear IN (2023, 2024, 2025))
"""

# Position of the preferred condition entry: lowest rank, then earliest position.
_PREFERRED = """
(SELECT min_by(x.i, x.r * 100000 + x.i) FROM (
   SELECT i, CASE WHEN hccDetails[i].hccModelVersion = 'v28' THEN 1 WHEN hccDetails[i].hccModelVersion = 'v24' THEN 2
                  WHEN hccDetails[i].hccModelVersion = 'v08' THEN 3 ELSE 4 END AS r
   FROM range(1, len(hccDetails) + 1) t(i)) x)
"""

PREFERRED_MODEL_VERSION_SQL = f"""
SELECT memberId, serviceYear, hccDetails[p].hccCode AS hccCode, hccDetails[p].hccDescription AS hccDescription,
       hccDetails[p].hccModelVersion AS hccModelVersion
FROM (SELECT *, {_PREFERRED} AS p FROM member_gaps)
"""

_FIRST_CLAIM = """
(SELECT c FROM (SELECT unnest(e.claimDetails) AS c, generate_subscripts(e.claimDetails, 1) AS k)
 WHERE len(c.providerDetails) > 0 ORDER BY k LIMIT 1)
"""


def _history_year_sql(year: int) -> str:
    return f"""
SELECT {year} AS year_tag, memberId, e.dataSource AS dataSource, hccDetails[p].hccCode AS hccCode,
       hccDetails[p].hccModelVersion AS hccModelVersion, fc.claimNumber AS claimNumber,
       fc.providerDetails[1].renderingNPI AS renderingNPI,
       fc.providerDetails[1].renderingProviderName AS renderingProviderName
FROM (SELECT *, {_FIRST_CLAIM} AS fc FROM (
        SELECT memberId, hccDetails, {_PREFERRED} AS p, unnest(encounter) AS e FROM member_gaps
        WHERE serviceYear = {year}))
"""


UNION_YEAR_TAGGED_SQL = " UNION ALL ".join(f"({_history_year_sql(y)})" for y in _YEARS)

FIRST_CLAIM_PROVIDER_SQL = f"""
SELECT memberId, serviceYear, e.dataSource AS dataSource, fc.claimNumber AS claimNumber,
       fc.providerDetails[1].renderingNPI AS renderingNPI,
       fc.providerDetails[1].renderingProviderName AS renderingProviderName
FROM (SELECT *, {_FIRST_CLAIM} AS fc FROM (
        SELECT memberId, serviceYear, unnest(encounter) AS e FROM member_gaps
        WHERE serviceYear IN (2023, 2024, 2025)))
"""


def _pivot_sql() -> str:
    parts = []
    for y in _YEARS:
        parts.append(f"count(*) FILTER (WHERE year_tag = {y}) AS count_{y}")
    for y in _YEARS:
        parts.append(f"string_agg(DISTINCT dataSource, ', ' ORDER BY dataSource) FILTER (WHERE year_tag = {y}) AS sources_{y}")
    for y in _YEARS:
        parts.append(
            f"string_agg(DISTINCT renderingNPI, ' || ' ORDER BY renderingNPI) FILTER (WHERE year_tag = {y}) "
            f"AS provider_npi_{y}"
        )
    parts.append("string_agg(DISTINCT dataSource, ', ' ORDER BY dataSource) AS aggregated_sources")
    parts.append("string_agg(DISTINCT renderingNPI, ', ' ORDER BY renderingNPI) AS aggregated_provider_npi")
    return f"""
SELECT memberId, upper({_strip('hccCode')}) AS hcc_code,
       upper({_strip("replace(hccModelVersion, 'v', '')")}) AS hcc_model_version,
       {', '.join(parts)}
FROM ({UNION_YEAR_TAGGED_SQL}) GROUP BY 1, 2, 3
"""


HISTORY_YEAR_PIVOT_SQL = _pivot_sql()

REPORT_DISMISSED_HISTORY_SQL = (
    GAP_RECORDS_SQL
    + f"""
, hist_pivot AS ({HISTORY_YEAR_PIVOT_SQL})
SELECT r.memberId, r.hccCode, r.hccModelVersion, r.hccGapType, r.hccGapStatus, r.decision_category, r.actionReason,
       r.userFirstName || ' ' || r.userLastName AS providerName, r.userNpi AS providerNPI,
       """
    + ",\n       ".join(
        f"coalesce(p.count_{y}, 0) AS count_{y}, p.sources_{y}, p.provider_npi_{y}" for y in _YEARS
    )
    + f"""
FROM records_v2 r LEFT JOIN hist_pivot p
  ON r.memberId = p.memberId AND upper({_strip('r.hccCode')}) = p.hcc_code
 AND upper({_strip('r.hccModelVersion')}) = p.hcc_model_version
WHERE r.decision_category = 'DISMISSED' AND r.hccGapType = 'Known'
"""
)
