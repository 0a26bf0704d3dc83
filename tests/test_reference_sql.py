"""Every query with reference SQL returns the same rows as the SQL, on two samples.

The sample at scale 0.01 and the small copy with NULLs, repeated rows and
repeated keys are both checked.  The SQL states the result the plain way
(windows, correlated subqueries, recursion), independently of the Spark plans.
"""

from __future__ import annotations

import pytest

from cardwise.plans import jobs, models, warehouse
from cardwise.reference_sql import reference_queries
from cardwise.streaming import jobs as streams
from tests.conftest import assert_same_rows, duck, odd_folder

# Query name -> library function of (spark, folder).
QUERIES = {
    "clean_branches": jobs.clean_branches,
    "clean_transactions": jobs.clean_transactions,
    "clean_customers": jobs.clean_customers,
    "dedup_by_key": jobs.dedup_by_key,
    "enrich_customer_phone": jobs.enrich_customer_phone,
    "txns_by_zip_month": jobs.txns_by_zip_month,
    "type_totals": jobs.type_totals,
    "txns_by_type": jobs.txns_by_type,
    "state_type_totals": jobs.state_type_totals,
    "state_type_totals_all": jobs.state_type_totals_all,
    "txns_by_branch_state": jobs.txns_by_branch_state,
    "customer_lookup": jobs.customer_lookup,
    "monthly_bill_lines": jobs.monthly_bill_lines,
    "monthly_bill_total": jobs.monthly_bill_total,
    "customer_txns_between": jobs.customer_txns_between,
    "type_ranking": jobs.type_ranking,
    "customers_by_state": jobs.customers_by_state,
    "top_customers": jobs.top_customers,
    "top_months": jobs.top_months,
    "healthcare_by_branch": jobs.healthcare_by_branch,
    "top_healthcare_branches": jobs.top_healthcare_branches,
    "self_employed_approval": jobs.self_employed_approval,
    "married_male_rejection": jobs.married_male_rejection,
    "approved_self_employed": jobs.approved_self_employed,
    "loan_approval_by_segment": jobs.loan_approval_by_segment,
    "customer_state_type_totals": jobs.customer_state_type_totals,
    "type_month_growth": jobs.type_month_growth,
    "bill_running_balance": jobs.bill_running_balance,
    "branch_share_of_state": jobs.branch_share_of_state,
    "dormant_customers": jobs.dormant_customers,
    "top_customers_by_state": jobs.top_customers_by_state,
    "customer_spend_profile": jobs.customer_spend_profile,
    "txn_outliers": jobs.txn_outliers,
    "zip_month_activity": jobs.zip_month_activity,
    "monthly_statements": warehouse.monthly_statements_table,
    "branch_month_type_totals": jobs.branch_month_type_totals,
    "type_month_pivot": jobs.type_month_pivot,
    "late_arrivals": jobs.late_arrivals,
    "validate_formats": warehouse.validate_and_split,
    "stage_counts": jobs.stage_counts,
    "txn_quarantine": warehouse.quarantine_transactions,
    "orphan_transactions": jobs.orphan_transactions,
    "column_profile": jobs.column_profile,
    "card_owner_mismatch": jobs.card_owner_mismatch,
    "duplicate_txn_conflicts": jobs.duplicate_txn_conflicts,
    "customers_without_branch": jobs.customers_without_branch,
    "idle_branches": jobs.idle_branches,
    "scan_json": warehouse.stage_feed,
    "parse_json_records": jobs.parse_json_records,
    "ingest_loans": warehouse.ingest_loan_table,
    "payload_errors": jobs.payload_errors,
    "ingest_status": jobs.ingest_status,
    "changed_customers": jobs.changed_customers,
    "edit_rejects": jobs.edit_rejects,
    "apply_customer_changes": warehouse.apply_customer_changes,
    "load_warehouse": warehouse.load_warehouse,
    "write_fact_by_month": warehouse.write_fact_by_month,
    "merge_txn_delta": warehouse.merge_txn_delta,
    "customer_history": warehouse.customer_history,
    "loan_table_refresh": warehouse.loan_table_refresh,
    "shared_card_households": jobs.shared_card_households,
    "stream_txn_feed": streams.stream_txn_feed,
    "stream_txn_upsert": streams.stream_txn_upsert,
    "stream_branch_daily_totals": streams.stream_branch_daily_totals,
    "stream_card_daily_alerts": streams.stream_card_daily_alerts,
    "stream_customer_changes": streams.stream_customer_changes,
    "feed_file_audit": jobs.feed_file_audit,
    "title_case": jobs.title_case,
    "lower_case": jobs.lower_case,
    "full_address": jobs.full_address,
    "format_phone": jobs.format_phone,
    "default_zip": jobs.default_zip,
    "date_from_parts": jobs.date_from_parts,
    "cohort_retention": jobs.cohort_retention,
    "txn_address_as_of": jobs.txn_address_as_of,
    "possible_duplicate_customers": jobs.possible_duplicate_customers,
    "bill_restatements": warehouse.bill_restatements,
}

SQL = reference_queries()


def test_every_reference_query_has_a_function():
    assert set(SQL) <= set(QUERIES)
    assert models.loan_approval_model is not None


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, sf001, duck_sf001, name):
    got = QUERIES[name](spark, sf001).collect()
    assert_same_rows(got, duck_sf001.execute(SQL[name]).fetchall())


ODD = odd_folder()


@pytest.mark.skipif(ODD is None, reason="no odd sample beside the scale folders")
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_on_odd_rows(spark, name):
    got = QUERIES[name](spark, ODD).collect()
    assert_same_rows(got, duck(ODD).execute(SQL[name]).fetchall())
