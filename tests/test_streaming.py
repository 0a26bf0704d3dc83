"""Streams give the batch result however the input is split and however often they restart."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from cardwise.plans.storage import TableStore
from cardwise.reference_sql import reference_queries
from cardwise.sources.tables import SCHEMAS
from cardwise.streaming import jobs as streams
from tests.conftest import assert_same_rows, duck

STREAMED = ["card_txns", "txn_feed_lines", "cust_edits"]
STATIC = ["card_customers", "bank_branches"]
PIECES = 4


def _split(src: str, dst_folder: str, name: str, pieces: range, total: int = PIECES) -> None:
    table = pq.read_table(os.path.join(src, f"{name}.parquet"))
    step = -(-table.num_rows // total)
    os.makedirs(os.path.join(dst_folder, f"{name}.parquet"), exist_ok=True)
    for i in pieces:
        target = os.path.join(dst_folder, f"{name}.parquet", f"part-{i:03d}.parquet")
        if not os.path.exists(target):
            pq.write_table(table.slice(i * step, step), target)


@pytest.fixture(scope="module")
def arriving(sf0001):
    """A folder whose streamed tables receive their first half of files now and the rest later."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in STATIC:
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), folder)
    for name in STREAMED:
        _split(sf0001, folder, name, range(0, PIECES // 2))
    return folder


def _deliver_rest(src: str, folder: str) -> None:
    for name in STREAMED:
        _split(src, folder, name, range(PIECES // 2, PIECES))


JOBS = [
    ("stream_txn_upsert", streams.stream_txn_upsert),
    ("stream_txn_feed", streams.stream_txn_feed),
    ("stream_branch_daily_totals", streams.stream_branch_daily_totals),
    ("stream_card_daily_alerts", streams.stream_card_daily_alerts),
    ("stream_customer_changes", streams.stream_customer_changes),
]


def test_streams_survive_restarts_and_match_the_batch_result(spark, sf0001, arriving):
    first_wave = {name: job(spark, arriving, max_files_per_trigger=1).count() for name, job in JOBS}
    assert all(n >= 0 for n in first_wave.values())
    _deliver_rest(sf0001, arriving)
    sql = reference_queries()
    expected = duck(sf0001)
    for name, job in JOBS:
        result = job(spark, arriving, max_files_per_trigger=1).collect()
        assert_same_rows(result, expected.execute(sql[name]).fetchall())
        again = job(spark, arriving, max_files_per_trigger=1).collect()
        assert_same_rows(again, result)


def test_late_rows_go_to_the_side_output(spark, sf0001, arriving):
    late = streams.late_deliveries(spark, arriving)
    assert late.count() > 0
    assert late.where("datediff(to_date(LOADED_AT), TIMEID) <= 3").count() == 0


def _txn(i: int, card: str, value: float, hour: int) -> tuple:
    """A transaction of 5 March 2018, delivered that day at ``hour``."""
    return (i, 1, card, 7, "Bills", value, 5, 3, 2018, dt.datetime(2018, 3, 5, hour))


def test_alerts_are_sent_once_and_amounts_follow_the_batch_rule(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    columns = ["TRANSACTION_ID", "CUST_SSN", "CREDIT_CARD_NO", "BRANCH_CODE", "TRANSACTION_TYPE", "TRANSACTION_VALUE",
               "DAY", "MONTH", "YEAR", "LOADED_AT"]

    def deliver(*rows):
        data = spark.createDataFrame(rows, columns)
        fields = [data[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS["card_txns"]]
        data.select(*fields).coalesce(1).write.mode("append").parquet(f"{folder}/card_txns.parquet")
        result = streams.stream_card_daily_alerts(spark, folder)
        sent = streams.sent_alerts(spark, folder)
        return [sorted((r.CREDIT_CARD_NO, float(r.day_total), r.txn_count) for r in t.collect()) for t in (result, sent)]

    # 1e17 does not fit the amount column and counts as NULL.
    assert deliver(_txn(1, "a", 1500.0, 9), _txn(2, "b", 1e17, 9), _txn(3, "c", 2500.0, 9)) == [[("c", 2500, 1)]] * 2
    assert deliver(_txn(4, "a", 600.0, 10), _txn(5, "c", 1.0, 10)) == [
        [("a", 2100, 2), ("c", 2501, 2)], [("a", 2100, 2), ("c", 2500, 1)]]
    # A later correction does not count; an earlier delivery that arrives late replaces the one counted so far.
    assert deliver(_txn(5, "c", 900.0, 11), _txn(3, "b", 3000.0, 8)) == [
        [("a", 2100, 2), ("b", 3000, 2)], [("a", 2100, 2), ("b", 3000, 2), ("c", 2500, 1)]]
    totals = streams.stream_branch_daily_totals(spark, folder).collect()
    assert [(r.BRANCH_CODE, float(r.total_value), r.txn_count) for r in totals] == [(7, 5101, 5)]


def test_table_store_replaces_only_complete_versions(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    a = spark.createDataFrame([(1,)], "k int")
    b = spark.createDataFrame([(2,), (3,)], "k int")
    p1 = store.write("t", a, fingerprint="f1")
    assert store.write("t", b, fingerprint="f1") == p1
    assert [r.k for r in store.read("t").collect()] == [1]
    store.write("t", b, fingerprint="f2")
    assert sorted(r.k for r in store.read("t").collect()) == [2, 3]
    os.makedirs(os.path.join(store.root.replace("file:", ""), "t", "v=9999999999999-unfinished-f3"))
    assert sorted(r.k for r in store.read("t").collect()) == [2, 3]


def test_stream_side_outputs_match_the_batch_rules(spark, sf0001, arriving):
    from cardwise.operators import cleanse, updates
    from cardwise.sources import feed
    from cardwise.sources.tables import read_table
    _deliver_rest(sf0001, arriving)
    streams.stream_txn_feed(spark, arriving)
    expected_bad = feed.quarantined_lines(read_table(spark, sf0001, "txn_feed_lines"))
    assert sorted(streams.feed_quarantine(spark, arriving).collect()) == sorted(expected_bad.collect())
    streams.stream_customer_changes(spark, arriving)
    customers = cleanse.clean_customers(read_table(spark, sf0001, "card_customers"), read_table(spark, sf0001, "bank_branches"))
    expected_rejects = updates.edit_rejects(customers, read_table(spark, sf0001, "cust_edits"))
    assert sorted(streams.streamed_edit_rejects(spark, arriving).collect()) == sorted(expected_rejects.collect())


def test_stored_warehouse_reopens_for_reports(spark, sf0001):
    from cardwise.plans import warehouse
    counts = {r.table_name: r.row_count for r in warehouse.load_warehouse(spark, sf0001).collect()}
    stored = warehouse.open_warehouse(spark, sf0001)
    assert {name: df.count() for name, df in stored.items()} == counts
    again = {r.table_name: r.row_count for r in warehouse.load_warehouse(spark, sf0001).collect()}
    assert again == counts
    from cardwise.operators import analytics, reports
    from cardwise.plans import jobs
    on_store = reports.state_type_totals_all(stored["branch"], stored["credit"]).collect()
    assert sorted(on_store) == sorted(jobs.state_type_totals_all(spark, sf0001).collect())
    top = analytics.top_customers_by_state(stored["customer"], stored["credit"]).collect()
    assert sorted(top) == sorted(jobs.top_customers_by_state(spark, sf0001).collect())


def test_customer_snapshot_refuses_to_overwrite_its_source(spark, sf0001):
    from cardwise.plans import warehouse
    with pytest.raises(ValueError):
        warehouse.apply_customer_changes(spark, sf0001, source_table="customer", target_table="customer")


def test_continuous_mode_keeps_running_and_reaches_the_batch_result(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in STATIC:
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), folder)
    _split(sf0001, folder, "card_txns", range(0, PIECES))
    streams.stream_txn_upsert(spark, folder, max_files_per_trigger=1, trigger_every="1 second")
    query = [q for q in spark.streams.active if q.name.startswith("cardwise_txn_upsert_")][0]
    try:
        query.processAllAvailable()
        assert query.isActive
        sql = reference_queries()["stream_txn_upsert"]
        assert_same_rows(streams.current_credit(spark, folder).collect(), duck(sf0001).execute(sql).fetchall())
    finally:
        query.stop()
