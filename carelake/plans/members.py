"""Jobs on members and on the quality of what was synced about them, over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import identity, leakage, member_history, sync_audit
from carelake.plans.care_gaps import EXCLUDE_KEYS_SQL, GAP_PARTS_SQL, _strip, exclude_keys, provider_attribution
from carelake.session import new_run_dir
from carelake.sources.tables import read_table, read_tables


def patient_master_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return identity.patient_master_index(spark, exclude_keys(spark, base_dir))


def member_history_build(spark: SparkSession, base_dir: str) -> DataFrame:
    return member_history.member_history(read_table(spark, base_dir, "claims"))


def network_leakage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return leakage.network_leakage(read_table(spark, base_dir, "claims"), provider_attribution(spark, base_dir), read_table(spark, base_dir, "providers"))


def gap_sync_audit(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write the records with problems to ``<out>/problems`` and the counts per table to ``<out>/summary``; return the former."""
    out = out or new_run_dir(spark, "gap_sync_audit")
    tables = read_tables(spark, base_dir, *sync_audit.PATH_FORMS)
    sync_audit.gap_sync_audit(tables).write.parquet(f"{out}/problems")
    problems = spark.read.parquet(f"{out}/problems")
    sync_audit.audit_summary(tables, problems).write.parquet(f"{out}/summary")
    return problems


# ---------------------------------------------------------------------------
# The same results in plain SQL.

PATIENT_MASTER_INDEX_SQL = f"""
WITH RECURSIVE kept AS ({EXCLUDE_KEYS_SQL}),
records AS (
  SELECT patient_key, CASE WHEN {_strip('memberId')} <> '' THEN memberId END AS member,
         nullif(lower({_strip('firstName')}), '') AS f, nullif(lower({_strip('lastName')}), '') AS l,
         CASE WHEN regexp_full_match(dob, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(dob AS DATE)
              WHEN regexp_full_match(dob, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') THEN TRY_CAST(dob[7:] || '-' || dob[:5] AS DATE) END AS born
  FROM kept),
links AS (
  SELECT a.patient_key AS a, b.patient_key AS b FROM records a JOIN records b ON a.member = b.member
  UNION SELECT a.patient_key, b.patient_key FROM records a JOIN records b ON a.f = b.f AND a.l = b.l AND a.born = b.born),
reach AS (
  SELECT patient_key AS a, patient_key AS b FROM records
  UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a),
persons AS (SELECT a AS patient_key, min(b) AS person_key FROM reach GROUP BY a)
SELECT p.patient_key, p.person_key, s.patient_keys, s.member_ids
FROM persons p JOIN (
  SELECT person_key, count(DISTINCT patient_key) AS patient_keys, count(DISTINCT member) AS member_ids
  FROM persons JOIN records USING (patient_key) GROUP BY person_key) s USING (person_key)
"""

_CURRENT_CLAIMS = "SELECT * FROM claims c WHERE lastUpdatedAt = (SELECT max(lastUpdatedAt) FROM claims o WHERE o.Id = c.Id)"

MEMBER_HISTORY_BUILD_SQL = f"""
WITH diagnoses AS (
  SELECT memberId, serviceYear, serviceEndDate, claimNumber, renderingProviderNpi[1] AS npi, renderingProviderName AS name, unnest(icdDetails) AS d
  FROM ({_CURRENT_CLAIMS}) WHERE allowable AND memberId IS NOT NULL),
conditions AS (SELECT *, unnest(d.hccDetails) AS h FROM diagnoses WHERE d.isDeleted IS NOT TRUE),
rows AS (
  SELECT DISTINCT memberId, serviceYear, upper({_strip('h.hccCode')}) AS hccCode, h.hccDescription AS description, h.hccModelVersion AS version,
         serviceEndDate AS day, claimNumber, npi, name
  FROM conditions WHERE h.hccCode IS NOT NULL),
details AS (
  SELECT memberId, serviceYear, hccCode,
         list({{hccCode: hccCode, hccDescription: description, hccModelVersion: version}} ORDER BY description NULLS FIRST, version NULLS FIRST) AS hccDetails
  FROM (SELECT DISTINCT memberId, serviceYear, hccCode, description, version FROM rows) GROUP BY ALL),
per_claim AS (
  SELECT memberId, serviceYear, hccCode, day, claimNumber,
         coalesce(list({{renderingNPI: npi, renderingProviderName: name}} ORDER BY npi NULLS FIRST, name NULLS FIRST) FILTER (npi IS NOT NULL OR name IS NOT NULL), []) AS providers
  FROM (SELECT DISTINCT memberId, serviceYear, hccCode, day, claimNumber, npi, name FROM rows) GROUP BY ALL),
per_day AS (
  SELECT memberId, serviceYear, hccCode, day, list({{claimNumber: claimNumber, providerDetails: providers}} ORDER BY claimNumber NULLS FIRST) AS claims
  FROM per_claim GROUP BY ALL),
encounters AS (
  SELECT memberId, serviceYear, hccCode, list({{dataSource: 'claims', dosDetails: {{serviceEndDate: day}}, claimDetails: claims}} ORDER BY day NULLS FIRST) AS encounter
  FROM per_day GROUP BY ALL)
SELECT memberId, serviceYear, hccCode, hccDetails, encounter FROM details JOIN encounters USING (memberId, serviceYear, hccCode)
"""

NETWORK_LEAKAGE_REPORT_SQL = GAP_PARTS_SQL + f""",
care AS (SELECT DISTINCT Id, memberId, serviceYear, renderingProviderNpi[1] AS npi, paidAmount FROM ({_CURRENT_CLAIMS})),
homes AS (
  SELECT DISTINCT a.memberId, a.attributedYear, p.TIN AS tin FROM attribution a JOIN providers p ON p.providerNPI = a.providerNPI WHERE p.TIN IS NOT NULL),
placed AS (
  SELECT h.tin, c.serviceYear AS service_year, coalesce(c.paidAmount, 0) AS amount,
         CASE WHEN EXISTS (SELECT 1 FROM providers p WHERE p.providerNPI = c.npi AND p.TIN = h.tin) THEN 'inside'
              WHEN EXISTS (SELECT 1 FROM providers p WHERE p.providerNPI = c.npi AND p.TIN IS NOT NULL) THEN 'outside' ELSE 'unplaced' END AS place
  FROM care c JOIN homes h ON h.memberId = c.memberId AND h.attributedYear = c.serviceYear)
SELECT tin, service_year, count(*) AS claims, count(*) FILTER (place = 'inside') AS inside_claims, count(*) FILTER (place = 'outside') AS outside_claims,
       count(*) FILTER (place = 'unplaced') AS unplaced_claims, sum(amount) AS paid, coalesce(sum(amount) FILTER (place = 'outside'), 0) AS outside_paid,
       coalesce(sum(amount) FILTER (place = 'outside'), 0) / nullif(sum(amount), 0) AS outside_share
FROM placed GROUP BY tin, service_year
"""

_FORMS = " UNION ALL ".join(f"SELECT '{n}' AS table_name, path, regexp_full_match(path, '{form}') AS good FROM {n}" for n, form in sync_audit.PATH_FORMS.items())

GAP_SYNC_AUDIT_SQL = f"""
WITH paths AS (SELECT table_name, path, good, string_split(path, '/') AS s, count(*) AS copies FROM ({_FORMS}) GROUP BY ALL)
SELECT table_name, path, 'BAD_PATH' AS problem, copies FROM paths WHERE NOT good
UNION ALL
SELECT table_name, path, 'NO_PARENT', copies FROM paths WHERE good AND table_name <> 'gap_patients' AND CASE table_name
  WHEN 'hcc_gaps' THEN 'patients/' || s[2] NOT IN (SELECT path FROM gap_patients)
  ELSE 'patients/' || s[2] || '/gaps/' || s[4] NOT IN (SELECT path FROM hcc_gaps) END
UNION ALL
SELECT table_name, path, 'SHARED_KEY', copies FROM paths p WHERE good AND table_name = 'hcc_gaps'
  AND EXISTS (SELECT 1 FROM paths o WHERE o.good AND o.table_name = 'hcc_gaps' AND o.s[4] = p.s[4] AND o.s[2] <> p.s[2])
"""
