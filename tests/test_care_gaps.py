import pytest
from helpers import assert_matches_sql

from carelake.plans import care_gaps as jobs

CASES = [
    ("path_keys", jobs.PATH_KEYS_SQL),
    ("exclude_keys", jobs.EXCLUDE_KEYS_SQL),
    ("source_bucket", jobs.SOURCE_BUCKET_SQL),
    ("decision_category", jobs.DECISION_CATEGORY_SQL),
    ("latest_feedback", jobs.LATEST_FEEDBACK_SQL),
    ("explode_selected_codes", jobs.EXPLODE_SELECTED_CODES_SQL),
    ("gap_evidence", jobs.GAP_EVIDENCE_SQL),
    ("dx_verification", jobs.DX_VERIFICATION_SQL),
    ("provider_attribution", jobs.PROVIDER_ATTRIBUTION_SQL),
    ("provider_dim_distinct", jobs.PROVIDER_DIM_DISTINCT_SQL),
    ("member_year_enrich", jobs.MEMBER_YEAR_ENRICH_SQL),
    ("gap_source_v1", jobs.GAP_SOURCE_V1_SQL),
    ("gap_source_v2", jobs.GAP_SOURCE_V2_SQL),
    ("gap_records_v1", jobs.GAP_RECORDS_V1_SQL),
    ("gap_records_v2", jobs.GAP_RECORDS_V2_SQL),
    ("report_decision_rates", jobs.REPORT_DECISION_RATES_SQL),
    ("report_reason_breakdown", jobs.REPORT_REASON_BREAKDOWN_SQL),
    ("report_code_summary", jobs.REPORT_CODE_SUMMARY_SQL),
    ("report_gap_mix", jobs.REPORT_GAP_MIX_SQL),
    ("report_suspects_by_source", jobs.REPORT_SUSPECTS_BY_SOURCE_SQL),
    ("report_scope_counts", jobs.REPORT_SCOPE_COUNTS_SQL),
    ("report_provider_scorecard", jobs.REPORT_PROVIDER_SCORECARD_SQL),
    ("flatten_encounters", jobs.FLATTEN_ENCOUNTERS_SQL),
    ("preferred_model_version", jobs.PREFERRED_MODEL_VERSION_SQL),
    ("first_claim_provider", jobs.FIRST_CLAIM_PROVIDER_SQL),
    ("union_year_tagged", jobs.UNION_YEAR_TAGGED_SQL),
    ("history_year_pivot", jobs.HISTORY_YEAR_PIVOT_SQL),
    ("report_dismissed_history", jobs.REPORT_DISMISSED_HISTORY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, sql):
    base = request.getfixturevalue(folder)
    assert_matches_sql(getattr(jobs, name)(spark, base), sql, base)
