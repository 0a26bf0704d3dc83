"""Plan shapes that matter at scale: pruning, pushdown, top-k, no Python in the hot path."""

from __future__ import annotations

from cardwise.operators import cleanse, quality
from cardwise.plans import jobs
from cardwise.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_read_only_the_columns_they_use(spark, sf001):
    text = plan(jobs.type_totals(spark, sf001))
    scan = [line for line in text.splitlines() if "card_txns" in line and "ReadSchema" in line]
    assert scan, text
    assert "CUST_SSN" not in scan[0] and "CREDIT_CARD_NO" not in scan[0]


def test_lookups_push_the_key_filter_to_the_scan(spark, sf001):
    text = plan(jobs.customer_txns_between(spark, sf001))
    assert "EqualTo(CUST_SSN,100000001)" in text
    text = plan(jobs.customer_lookup(spark, sf001))
    assert "EqualTo(SSN,100000001)" in text


def test_top_k_is_not_a_full_sort(spark, sf001):
    assert "TakeOrderedAndProject" in plan(jobs.txns_by_type(spark, sf001))


def test_deduplication_combines_on_the_map_side(spark, sf001):
    text = plan(cleanse.clean_transactions(read_table(spark, sf001, "card_txns")))
    assert "partial_max_by" in text


def test_no_python_in_batch_reports(spark, sf001):
    for name in ["clean_customers", "state_type_totals_all", "bill_running_balance", "top_customers_by_state",
                 "scan_json", "ingest_loans", "validate_formats"]:
        text = plan(getattr(jobs, name)(spark, sf001))
        assert "Python" not in text and "ArrowEval" not in text, name


def test_month_reports_on_the_partitioned_fact_table_read_one_month(spark, sf001):
    from cardwise.operators import reports
    from cardwise.plans import warehouse
    warehouse.write_fact_by_month(spark, sf001).collect()
    fact = warehouse.open_fact_by_month(spark, sf001)
    bill = reports.monthly_bill_lines(fact, "4000000000000017", 2021, 6)
    text = plan(bill)
    assert "PartitionFilters: [isnotnull(year" in text and "(year" in text and "= 2021)" in text
    assert sorted(bill.collect()) == sorted(jobs.monthly_bill_lines(spark, sf001, "4000000000000017", 2021, 6).collect())


def test_home_branch_lookup_is_broadcast_after_measuring_it(spark, sf001):
    df = jobs.clean_customers(spark, sf001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in final
    assert "BroadcastHashJoin" in final and "SortMergeJoin" not in final


def test_running_balance_keeps_pieces_in_range_partitions(spark, sf001):
    text = plan(jobs.bill_running_balance(spark, sf001))
    assert "rangepartitioning(_piece" in text
    # Only the small per-piece table is hashed (by bill); the bill lines never are.
    assert not [line for line in text.splitlines() if "hashpartitioning(" in line and "_piece" in line]


def test_close_names_never_send_all_customers_to_every_executor(spark, sf0001):
    df = jobs.possible_duplicate_customers(spark, sf0001)
    df.collect()
    assert "Broadcast" not in plan(df)


def test_column_profile_holds_one_column_at_a_time(spark, sf0001):
    """A task that gathers distinct values then needs memory for one column of its rows only."""
    text = plan(jobs.column_profile(spark, sf0001))
    read = [line.rpartition("ReadSchema: struct<")[2] for line in text.splitlines() if "ReadSchema" in line]
    assert len(read) == 24 and all("," not in columns for columns in read), text


def test_column_profile_has_a_row_for_every_column_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "n bigint, t string")
    assert sorted(map(tuple, quality.column_profile([("e", empty)]).collect())) == [("e", "n", 0, 0, 0), ("e", "t", 0, 0, 0)]
