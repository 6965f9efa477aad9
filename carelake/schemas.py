"""Declared schemas of the input tables, as Spark DDL strings."""

from __future__ import annotations

GAP_PATIENTS = "path STRING, memberId STRING, firstName STRING, lastName STRING, dob STRING"

HCC_GAPS = (
    "path STRING, gapType STRING, gapStatus STRING, isDeleted BOOLEAN, yos STRING, "
    "hccCode STRING, hccDescription STRING, hccModelVersion STRING"
)

DX_CODES = "path STRING, icdCode STRING, source STRING"

GAP_FEEDBACK = (
    "path STRING, actionReason STRING, updateTimestamp TIMESTAMP, "
    "selectedMedicalCodes ARRAY<STRING>, gapType STRING, source STRING, "
    "userFirstName STRING, userLastName STRING, userNpi STRING"
)

GAP_STATUS_LOG = "path STRING, gapStatus STRING, changedAt TIMESTAMP"

PROVIDERS = "providerNPI STRING, TIN STRING, ProviderGroupName STRING, providerName STRING, Tier STRING"

MEMBER_PROVIDER = "memberId STRING, providerNPI STRING, effectiveDate STRING, endDate STRING"

MEMBER_YEAR = "memberId STRING, paymentYear BIGINT, market STRING"

MEMBER_GAPS = (
    "memberId STRING, serviceYear BIGINT, "
    "hccDetails ARRAY<STRUCT<hccCode: STRING, hccDescription: STRING, hccModelVersion: STRING>>, "
    "encounter ARRAY<STRUCT<dataSource: STRING, dosDetails: STRUCT<serviceEndDate: DATE>, "
    "claimDetails: ARRAY<STRUCT<claimNumber: STRING, "
    "providerDetails: ARRAY<STRUCT<renderingNPI: STRING, renderingProviderName: STRING>>>>>>"
)

CLAIMS = (
    "Id STRING, memberId STRING, formTypeCode STRING, claimNumber STRING, "
    "placeOfServiceCode STRING, serviceYear BIGINT, "
    "icdDetails ARRAY<STRUCT<icdModelVersion: STRING, icdCode: STRING, isDeleted: BOOLEAN, "
    "lastDeletedAt: TIMESTAMP, hccDetails: ARRAY<STRUCT<hccModelVersion: STRING, "
    "hccCode: STRING, hccDescription: STRING>>>>, "
    "visitType ARRAY<STRING>, procedureCodes ARRAY<STRING>, "
    "renderingProviderTin ARRAY<STRING>, billingProviderTin ARRAY<STRING>, "
    "renderingProviderNpi ARRAY<STRING>, billingProviderNpi ARRAY<STRING>, "
    "allowable BOOLEAN, allowedDisallowedReasonCode STRING, "
    "allowedAmount DOUBLE, billedAmount DOUBLE, paidAmount DOUBLE, chargedAmount DOUBLE, "
    "adjudicationDate DATE, serviceStartDate DATE, serviceEndDate DATE, "
    "claimCategory STRING, typeOfBillCode STRING, batchId STRING, "
    "timestamp TIMESTAMP, lastUpdatedAt TIMESTAMP, "
    "renderingProviderName STRING, memberState STRING"
)

ENCOUNTERS = (
    "encounter_id BIGINT, memberId STRING, encounter_dos DATE, encounter_npi STRING, "
    "provider_name STRING, encounter_state STRING"
)

LANDING_LINES = "file_name STRING, line_no BIGINT, line STRING, arrived_at TIMESTAMP"

PATIENT_DOCS = (
    "doc_id STRING, first_name STRING, last_name STRING, patient_id STRING, "
    "blood_group STRING, icd_code ARRAY<STRING>, patient_details STRING, "
    "date_of_birth STRING, billed_amount DOUBLE, created_at TIMESTAMP, updated_at TIMESTAMP"
)

REPORTS = (
    "parent_doc_id STRING, report_id STRING, name STRING, report_link STRING, "
    "patient_id STRING, updated_at TIMESTAMP"
)

EMPLOYEES = "emp_id BIGINT, first_name STRING, last_name STRING, dept_id BIGINT, join_date DATE"

DEPARTMENTS = "dept_id BIGINT, dept_name STRING, location STRING, budget BIGINT"

PROJECTS = "proj_id BIGINT, proj_name STRING, dept_id BIGINT"

STUDENT_TABLE = "student_age BIGINT, sex STRING, study_time BIGINT, grade_status STRING"

LATEST_HIRE = (
    "id BIGINT, first_name STRING, last_name STRING, dept_name STRING, join_date DATE, "
    "dept_id BIGINT, latest_hire_dept BIGINT"
)

# The 31 fields of a student line, in file order.
STUDENT_FIELDS = [
    "school", "sex", "age", "address", "famsize", "Pstatus", "Medu", "Fedu", "Mjob", "Fjob",
    "reason", "guardian", "traveltime", "studytime", "failures", "schoolsup", "famsup", "paid",
    "activities", "nursery", "higher", "internet", "romantic", "famrel", "freetime", "goout",
    "Dalc", "Walc", "health", "absences", "passed",
]
STUDENT_INT_FIELDS = ["age", "studytime", "failures"]
STUDENTS = ", ".join(f"{name} {'BIGINT' if name in STUDENT_INT_FIELDS else 'STRING'}" for name in STUDENT_FIELDS)

TABLES = {
    "gap_patients": GAP_PATIENTS,
    "hcc_gaps": HCC_GAPS,
    "dx_codes": DX_CODES,
    "gap_feedback": GAP_FEEDBACK,
    "gap_status_log": GAP_STATUS_LOG,
    "providers": PROVIDERS,
    "member_provider": MEMBER_PROVIDER,
    "member_year": MEMBER_YEAR,
    "member_gaps": MEMBER_GAPS,
    "claims": CLAIMS,
    "encounters": ENCOUNTERS,
    "landing_lines": LANDING_LINES,
    "patient_docs": PATIENT_DOCS,
}
