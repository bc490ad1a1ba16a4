"""Each job against its reference SQL run in DuckDB over the same tables.

Runs over the small table copy with nulls, repeated rows and repeated keys when it is
present next to the scale folders, else over sf0.001.
"""

from __future__ import annotations

import os

import pytest

from grantlens import jobs
from grantlens.operators import (
    applications_sql,
    cleaning_sql,
    feature_checks_sql,
    financials_sql,
    invoices_sql,
    portfolio_sql,
    preparation_sql,
    relationships_sql,
    versions_sql,
)

from .compare import diff, duck_connection
from .conftest import data_root

CASES = [
    ("valid_invoices", versions_sql.VALID_INVOICES_SQL),
    ("current_invoice_lines", versions_sql.CURRENT_INVOICE_LINES_SQL),
    ("latest_version", versions_sql.LATEST_VERSION_SQL),
    ("latest_revision", versions_sql.LATEST_REVISION_SQL),
    ("closing_supersedes", versions_sql.CLOSING_SUPERSEDES_SQL),
    ("exclude_closed", versions_sql.EXCLUDE_CLOSED_SQL),
    ("latest_assessment", versions_sql.LATEST_ASSESSMENT_SQL),
    ("latest_claim_event", versions_sql.LATEST_CLAIM_EVENT_SQL),
    ("distinct_rows", versions_sql.DISTINCT_CLAIM_EVENTS_SQL),
    ("drop_all_duplicates", versions_sql.SINGLE_OCCURRENCE_APPLICATIONS_SQL),
    ("first_per_key", versions_sql.FIRST_LINE_PER_SUPPLIER_SQL),
    ("supplier_line_counts", invoices_sql.SUPPLIER_LINE_COUNTS_SQL),
    ("spend_totals", invoices_sql.SPEND_TOTALS_SQL),
    ("spend_shares", invoices_sql.SPEND_SHARES_SQL),
    ("supplier_share_ineligible", invoices_sql.SUPPLIER_SHARE_INELIGIBLE_SQL),
    ("ineligible_label", invoices_sql.INELIGIBLE_LABEL_SQL),
    ("audit_sample_flags", invoices_sql.AUDIT_SAMPLE_FLAGS_SQL),
    ("supplier_origin", invoices_sql.SUPPLIER_ORIGIN_SQL),
    ("closing_flag", invoices_sql.CLOSING_FLAG_SQL),
    ("invoice_enrichment", invoices_sql.INVOICE_ENRICHMENT_SQL),
    ("supplier_reach", invoices_sql.SUPPLIER_REACH_SQL),
    ("supplier_pairs", invoices_sql.SUPPLIER_PAIRS_SQL),
    ("repeated_pair_flag", invoices_sql.REPEATED_PAIR_FLAG_SQL),
    ("funding_mix", applications_sql.FUNDING_MIX_SQL),
    ("activity_lookup", applications_sql.ACTIVITY_LOOKUP_SQL),
    ("principal_activity", applications_sql.PRINCIPAL_ACTIVITY_SQL),
    ("activity_tie_stats", applications_sql.ACTIVITY_TIE_STATS_SQL),
    ("shareholder_features", applications_sql.SHAREHOLDER_FEATURES_SQL),
    ("default_sole_owner", applications_sql.DEFAULT_SOLE_OWNER_SQL),
    ("presence_pivot", applications_sql.PRESENCE_PIVOT_SQL),
    ("company_profile", applications_sql.COMPANY_PROFILE_SQL),
    ("fill_null_category", applications_sql.FILL_NULL_CATEGORY_SQL),
    ("one_hot", applications_sql.ONE_HOT_SQL),
    ("ordinal_encode", applications_sql.ORDINAL_ENCODE_SQL),
    ("tax_id_check", applications_sql.TAX_ID_CHECK_SQL),
    ("project_attributes", applications_sql.PROJECT_ATTRIBUTES_SQL),
    ("check_lookup_coverage", applications_sql.MISSING_ACTIVITY_GROUPS_SQL),
    ("filings_ingest", financials_sql.TYPED_FILINGS_SQL),
    ("lagged_filings", financials_sql.LAGGED_FILINGS_SQL),
    ("asof_filings", financials_sql.ASOF_FILINGS_SQL),
    ("missing_filing_flags", financials_sql.MISSING_FILING_FLAGS_SQL),
    ("supplier_age", financials_sql.SUPPLIER_AGE_SQL),
    ("supplier_is_shareholder", relationships_sql.SUPPLIER_IS_SHAREHOLDER_SQL),
    ("applicant_as_consultant", relationships_sql.APPLICANT_AS_CONSULTANT_SQL),
    ("applicant_as_supplier", relationships_sql.APPLICANT_AS_SUPPLIER_SQL),
    ("consultant_reach", relationships_sql.CONSULTANT_REACH_SQL),
    ("supplier_is_consultant", relationships_sql.SUPPLIER_IS_CONSULTANT_SQL),
    ("normalize_dates", cleaning_sql.NORMALIZE_DATES_SQL),
    ("check_parseable", cleaning_sql.CHECK_PARSEABLE_SQL),
    ("normalize_amounts", cleaning_sql.NORMALIZE_AMOUNTS_SQL),
    ("date_fallbacks", cleaning_sql.DATE_FALLBACKS_SQL),
    ("repair_payment_year", cleaning_sql.REPAIR_PAYMENT_YEAR_SQL),
    ("payment_delay", cleaning_sql.PAYMENT_DELAY_SQL),
    ("infer_consultant", cleaning_sql.INFER_CONSULTANT_SQL),
    ("invoice_lines_ingest", cleaning_sql.INVOICE_LINES_INGEST_SQL),
    ("fill_known_zero", preparation_sql.FILL_KNOWN_ZERO_SQL),
    ("l2_normalize_rows", preparation_sql.L2_NORMALIZE_ROWS_SQL),
    ("impute_min_minus_mean", preparation_sql.IMPUTE_MIN_MINUS_MEAN_SQL),
    ("impute_zero", preparation_sql.IMPUTE_ZERO_SQL),
    ("drop_sparse_columns", preparation_sql.DROP_SPARSE_COLUMNS_SQL),
    ("complete_cases", preparation_sql.COMPLETE_CASES_SQL),
    ("model_population", preparation_sql.MODEL_POPULATION_SQL),
    ("class_balance", preparation_sql.CLASS_BALANCE_SQL),
    ("attach_text_features", preparation_sql.ATTACH_TEXT_FEATURES_SQL),
    ("check_unique_key", preparation_sql.REPEATED_LINE_KEYS_SQL),
    ("null_counts", preparation_sql.NULL_COUNTS_SQL),
    ("numeric_profile", preparation_sql.NUMERIC_PROFILE_SQL),
    ("completeness_profile", preparation_sql.COMPLETENESS_PROFILE_SQL),
    ("value_frequencies", preparation_sql.VALUE_FREQUENCIES_SQL),
    ("frequency_extremes", preparation_sql.FREQUENCY_EXTREMES_SQL),
    ("pruning_report", preparation_sql.PRUNING_REPORT_SQL),
    ("linked_projects", portfolio_sql.LINKED_PROJECTS_SQL),
    ("related_suppliers", portfolio_sql.RELATED_SUPPLIERS_SQL),
    ("feature_power", feature_checks_sql.FEATURE_POWER_SQL),
    ("feature_drift", feature_checks_sql.FEATURE_DRIFT_SQL),
    ("supplier_track_record", portfolio_sql.SUPPLIER_TRACK_RECORD_SQL),
    ("review_changes", portfolio_sql.REVIEW_CHANGES_SQL),
    ("investment_execution", portfolio_sql.INVESTMENT_EXECUTION_SQL),
    ("double_claimed_invoices", portfolio_sql.DOUBLE_CLAIMED_INVOICES_SQL),
    ("spend_report", portfolio_sql.SPEND_REPORT_SQL),
    ("audit_selection", portfolio_sql.AUDIT_SELECTION_SQL),
]


@pytest.fixture(scope="module")
def tables() -> str:
    root = data_root()
    odd = os.path.join(root, "odd")
    return odd if os.path.isdir(odd) else os.path.join(root, "sf0.001")


@pytest.fixture(scope="module")
def con(tables):
    return duck_connection(tables)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, tables, con, name, sql):
    problem = diff(getattr(jobs, name)(spark, tables), con, sql)
    assert problem is None, problem
