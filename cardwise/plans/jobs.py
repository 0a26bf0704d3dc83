"""Job entry points: read the raw extracts from a folder and run one report.

Each function takes a SparkSession and the folder holding the extracts
(``bank_branches.parquet``, ``card_txns.parquet``, ...) and returns a lazy
DataFrame.  They compose the cleaning steps with the reports; a deployment
that keeps the cleaned warehouse tables would call the reports in
``cardwise.operators`` on those tables directly.

Lookups that concern a few rows (one customer, one card, one ZIP) narrow the
transaction cleaning to the ids that can match, so they do not deduplicate
the whole fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.functions import columns as C
from cardwise.functions import params as P
from cardwise.operators import analytics, approx, cleanse, customers as people, households, loans, quality, reports, updates
from cardwise.session import work_root
from cardwise.sources import feed, http, payloads
from cardwise.sources.tables import read_table

# Default parameters of the parameterised reports.
DEFAULT_STATE = "WA"
DEFAULT_TYPE = "Gas"
DEFAULT_SSN = 100000001
DEFAULT_CARD = "4000000000000017"
DEFAULT_ZIP = "39252"
DEFAULT_YEAR, DEFAULT_MONTH = 2021, 6
DEFAULT_START, DEFAULT_END = "2019-01-01", "2022-12-31"


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def credit(spark: SparkSession, folder: str) -> DataFrame:
    return cleanse.clean_transactions(_t(spark, folder, "card_txns"))


def customers(spark: SparkSession, folder: str) -> DataFrame:
    return cleanse.clean_customers(_t(spark, folder, "card_customers"), _t(spark, folder, "bank_branches"))


# ---------------------------------------------------------------- cleaning

def clean_branches(spark: SparkSession, folder: str) -> DataFrame:
    return cleanse.clean_branches(_t(spark, folder, "bank_branches"))


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return credit(spark, folder)


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customers(spark, folder)


def dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return cleanse.latest_customers(_t(spark, folder, "card_customers"))


def enrich_customer_phone(spark: SparkSession, folder: str) -> DataFrame:
    return cleanse.enrich_customer_phone(_t(spark, folder, "card_customers"), _t(spark, folder, "bank_branches"))


# -------------------------------------------------------------- menu reports

def txns_by_zip_month(spark: SparkSession, folder: str, zip_code: str = DEFAULT_ZIP,
                      year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    z = P.zip_code(zip_code)
    cust = customers(spark, folder).where(F.col("CUST_ZIP") == F.lit(z))
    raw = _t(spark, folder, "card_txns")
    # Only ids that have a delivery in that month can end up in it.
    txn = cleanse.clean_transactions(raw, touching=(F.col("YEAR") == int(year)) & (F.col("MONTH") == int(month)))
    return reports.txns_by_zip_month(cust, txn, z, year, month)


def type_totals(spark: SparkSession, folder: str, txn_type: str = DEFAULT_TYPE) -> DataFrame:
    return reports.type_totals(credit(spark, folder), txn_type)


def txns_by_type(spark: SparkSession, folder: str, txn_type: str = DEFAULT_TYPE, n: int = 20) -> DataFrame:
    return reports.txns_by_type(credit(spark, folder), txn_type, n)


def state_type_totals(spark: SparkSession, folder: str, state: str = DEFAULT_STATE) -> DataFrame:
    return reports.state_type_totals(_t(spark, folder, "bank_branches"), credit(spark, folder), state)


def state_type_totals_all(spark: SparkSession, folder: str) -> DataFrame:
    return reports.state_type_totals_all(_t(spark, folder, "bank_branches"), credit(spark, folder))


def txns_by_branch_state(spark: SparkSession, folder: str, state: str = DEFAULT_STATE) -> DataFrame:
    """The branches of one state with their transactions.

    Only transactions that touch those branches are deduplicated; they are
    checkpointed, since both the lines and the idle branches come from them.
    """
    branches = clean_branches(spark, folder)
    codes = reports.branches_in_state(branches, state).select("BRANCH_CODE")
    work_root(spark)
    local = cleanse.clean_transactions(_t(spark, folder, "card_txns"), touching=codes).join(codes, "BRANCH_CODE", "left_semi")
    return reports.txns_by_branch_state(branches, local.checkpoint(), state)


def customer_lookup(spark: SparkSession, folder: str, ssn=DEFAULT_SSN) -> DataFrame:
    return reports.customer_lookup(customers(spark, folder), ssn)


def monthly_bill_lines(spark: SparkSession, folder: str, card: str = DEFAULT_CARD,
                       year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    c = P.card_number(card)
    txn = cleanse.clean_transactions(_t(spark, folder, "card_txns"), touching=F.col("CREDIT_CARD_NO") == F.lit(c))
    return reports.monthly_bill_lines(txn, c, year, month)


def monthly_bill_total(spark: SparkSession, folder: str, card: str = DEFAULT_CARD,
                       year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    c = P.card_number(card)
    txn = cleanse.clean_transactions(_t(spark, folder, "card_txns"), touching=F.col("CREDIT_CARD_NO") == F.lit(c))
    return reports.monthly_bill_total(txn, c, year, month)


def customer_txns_between(spark: SparkSession, folder: str, ssn=DEFAULT_SSN,
                          start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    s = P.ssn(ssn)
    txn = cleanse.clean_transactions(_t(spark, folder, "card_txns"), touching=F.col("CUST_SSN") == F.lit(s))
    return reports.customer_txns_between(txn, s, start, end)


def type_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return reports.type_ranking(credit(spark, folder))


def customers_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customers_by_state(customers(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_customers(credit(spark, folder))


def top_months(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_months(credit(spark, folder))


def healthcare_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    return reports.healthcare_by_branch(credit(spark, folder))


def top_healthcare_branches(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_healthcare_branches(credit(spark, folder))


# ------------------------------------------------------------------ loans

def self_employed_approval(spark: SparkSession, folder: str) -> DataFrame:
    return loans.self_employed_approval(_t(spark, folder, "loan_apps"))


def married_male_rejection(spark: SparkSession, folder: str) -> DataFrame:
    return loans.married_male_rejection(_t(spark, folder, "loan_apps"))


def approved_self_employed(spark: SparkSession, folder: str) -> DataFrame:
    return loans.approved_self_employed(_t(spark, folder, "loan_apps"))


def loan_approval_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return loans.loan_approval_by_segment(_t(spark, folder, "loan_apps"))


# -------------------------------------------------------------- analytics

def _raw(spark: SparkSession, folder: str):
    return (_t(spark, folder, "card_customers"), _t(spark, folder, "bank_branches"), _t(spark, folder, "card_txns"))


def customer_state_type_totals(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_state_type_totals(customers(spark, folder), credit(spark, folder))


def type_month_growth(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.type_month_growth(credit(spark, folder))


def bill_running_balance(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.bill_running_balance(credit(spark, folder))


def branch_share_of_state(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.branch_share_of_state(_t(spark, folder, "bank_branches"), credit(spark, folder))


def dormant_customers(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.dormant_customers(customers(spark, folder), credit(spark, folder))


def top_customers_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_customers_by_state(customers(spark, folder), credit(spark, folder))


def customer_spend_profile(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_spend_profile(customers(spark, folder), credit(spark, folder))


def txn_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.txn_outliers(credit(spark, folder))


def zip_month_activity(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.zip_month_activity(customers(spark, folder), credit(spark, folder))


def monthly_statements(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_statements(credit(spark, folder))


def branch_month_type_totals(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.branch_month_type_totals(credit(spark, folder))


def type_month_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.type_month_pivot(credit(spark, folder))


def late_arrivals(spark: SparkSession, folder: str, days: int = 3) -> DataFrame:
    return analytics.late_arrivals(_t(spark, folder, "card_txns"), days)


# ---------------------------------------------------------------- quality

def validate_formats(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_formats(customers(spark, folder), clean_branches(spark, folder), credit(spark, folder))


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    raw_c, raw_b, raw_t = _raw(spark, folder)
    # The extracts guarantee that rows equal on these keys are copies.
    return quality.stage_counts([
        ("raw_customer", raw_c, ["SSN", "LAST_UPDATED"]), ("clean_customer", customers(spark, folder), ["SSN"]),
        ("raw_branch", raw_b, ["BRANCH_CODE"]), ("clean_branch", clean_branches(spark, folder), ["BRANCH_CODE"]),
        ("raw_credit", raw_t, ["TRANSACTION_ID", "LOADED_AT"]), ("clean_credit", credit(spark, folder), ["TRANSACTION_ID"])])


def txn_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    raw_c, raw_b, _ = _raw(spark, folder)
    return quality.txn_quarantine(credit(spark, folder), raw_c, raw_b)


def orphan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    raw_c, raw_b, _ = _raw(spark, folder)
    return quality.orphan_transactions(credit(spark, folder), raw_c, raw_b)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.column_profile([("card_customers", _t(spark, folder, "card_customers")),
                                   ("card_txns", _t(spark, folder, "card_txns"))])


def card_owner_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return quality.card_owner_mismatch(customers(spark, folder), credit(spark, folder))


def duplicate_txn_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_txn_conflicts(_t(spark, folder, "card_txns"))


def customers_without_branch(spark: SparkSession, folder: str) -> DataFrame:
    return quality.customers_without_branch(customers(spark, folder), _t(spark, folder, "bank_branches"))


def idle_branches(spark: SparkSession, folder: str) -> DataFrame:
    return quality.idle_branches(_t(spark, folder, "bank_branches"), _t(spark, folder, "card_txns"))


# ------------------------------------------------------- feed and payloads

def scan_json(spark: SparkSession, folder: str) -> DataFrame:
    return feed.scan_feed(_t(spark, folder, "txn_feed_lines"))


def parse_json_records(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.parse_json_records(_t(spark, folder, "loan_payloads"))


def ingest_loans(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.ingest_loans(_t(spark, folder, "loan_payloads"))


def payload_errors(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.payload_errors(_t(spark, folder, "loan_payloads"))


def ingest_status(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.ingest_status(_t(spark, folder, "loan_payloads"))


def loan_table_refresh_view(spark: SparkSession, folder: str) -> DataFrame:
    """Received plus ingested applications, one row per id (not written)."""
    return loans.combine_loan_tables(_t(spark, folder, "loan_apps"),
                                     payloads.ingest_loans(_t(spark, folder, "loan_payloads")))


# ---------------------------------------------------------------- updates

def apply_customer_changes_view(spark: SparkSession, folder: str) -> DataFrame:
    """The customer snapshot after the change requests (not written)."""
    return updates.apply_customer_changes(customers(spark, folder), _t(spark, folder, "cust_edits"))


def changed_customers(spark: SparkSession, folder: str) -> DataFrame:
    return updates.changed_customers(customers(spark, folder), _t(spark, folder, "cust_edits"))


def edit_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return updates.edit_rejects(customers(spark, folder), _t(spark, folder, "cust_edits"))


# ---------------------------------------------------------- graphs, sketches

def shared_card_households(spark: SparkSession, folder: str) -> DataFrame:
    return households.shared_card_households(customers(spark, folder), credit(spark, folder))


def approx_distinct_cards(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_cards(credit(spark, folder))


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_value_quantiles(credit(spark, folder))


def approx_heavy_cards(spark: SparkSession, folder: str) -> DataFrame:
    return approx.heavy_cards(credit(spark, folder))


def sample_txns_by_type(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return approx.sample_txns_by_type(credit(spark, folder), fraction, seed)


def ingest_http_json(spark: SparkSession, folder: str, timeout: float = 5.0) -> DataFrame:
    """Call every API URL recorded in the stored loan responses again, on the executors."""
    return http.fetch_urls(_t(spark, folder, "loan_payloads"), timeout=timeout)


def approx_distinct_cards_yearly(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_cards_yearly(credit(spark, folder))


def feed_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    return feed.feed_file_audit(_t(spark, folder, "txn_feed_lines"))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return people.cohort_retention(credit(spark, folder))


def txn_address_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return people.txn_address_as_of(_t(spark, folder, "card_txns"), _t(spark, folder, "card_customers"))


def possible_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    return people.possible_duplicate_customers(customers(spark, folder))


# ---------------------------------------------------------- column rules
# Each applies one cleaning rule to every row of its extract, showing the raw
# value beside the result; useful to review a rule on the whole table.

def title_case(spark: SparkSession, folder: str) -> DataFrame:
    raw = _t(spark, folder, "card_customers")
    return raw.select("SSN", "LAST_UPDATED", "FIRST_NAME", "LAST_NAME",
                      C.title_case("FIRST_NAME").alias("FIRST_NAME_TITLE"), C.title_case("LAST_NAME").alias("LAST_NAME_TITLE"))


def lower_case(spark: SparkSession, folder: str) -> DataFrame:
    raw = _t(spark, folder, "card_customers")
    return raw.select("SSN", "LAST_UPDATED", "MIDDLE_NAME", C.lower_case("MIDDLE_NAME").alias("MIDDLE_NAME_LOWER"))


def full_address(spark: SparkSession, folder: str) -> DataFrame:
    raw = _t(spark, folder, "card_customers")
    return raw.select("SSN", "LAST_UPDATED", "APT_NO", "STREET_NAME",
                      C.full_street_address("APT_NO", "STREET_NAME").alias("FULL_STREET_ADDRESS"))


def format_phone(spark: SparkSession, folder: str) -> DataFrame:
    raw = _t(spark, folder, "bank_branches")
    return raw.select("BRANCH_CODE", "BRANCH_PHONE", C.mask_phone("BRANCH_PHONE").alias("BRANCH_PHONE_MASKED"))


def default_zip(spark: SparkSession, folder: str) -> DataFrame:
    raw = _t(spark, folder, "bank_branches")
    return raw.select("BRANCH_CODE", "BRANCH_ZIP", C.five_char_zip("BRANCH_ZIP").alias("BRANCH_ZIP_TEXT"))


def date_from_parts(spark: SparkSession, folder: str) -> DataFrame:
    raw = _t(spark, folder, "card_txns")
    return raw.select("TRANSACTION_ID", "LOADED_AT", "YEAR", "MONTH", "DAY",
                      C.date_from_parts("YEAR", "MONTH", "DAY").alias("TIMEID"))
