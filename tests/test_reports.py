"""Reports on small hand-written tables: parameters, ties, empty groups, ordering."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cardwise.functions import params as P
from cardwise.operators import analytics, loans, reports
from cardwise.operators.ranking import top_k_per_group
from cardwise.sources.tables import BRANCH_SCHEMA, LOAN_SCHEMA

CREDIT = ("TRANSACTION_ID long, CUST_SSN long, CREDIT_CARD_NO string, BRANCH_CODE long, TRANSACTION_TYPE string, "
          "TRANSACTION_VALUE decimal(18,2), TIMEID date")


def credit(spark, rows):
    return spark.createDataFrame(rows, CREDIT)


def c(tid, ttype="Gas", value="1.00", branch=1, ssn=100000001, day=dt.date(2021, 3, 1), card="4000000000000001"):
    return (tid, ssn, card, branch, ttype, None if value is None else Decimal(value), day)


def test_parameters_are_normalised_or_refused():
    assert P.transaction_type(" gAs ") == "Gas"
    assert P.state("ny") == "NY"
    with pytest.raises(ValueError):
        P.transaction_type("fuel")
    with pytest.raises(ValueError):
        P.transaction_type("gas\t")
    with pytest.raises(ValueError):
        P.state("N1")
    with pytest.raises(ValueError):
        P.zip_code("1234")
    with pytest.raises(ValueError):
        P.card_number("400000000000000")
    with pytest.raises(ValueError):
        P.ssn("１２３４５６７８９")  # full-width digits are not ASCII
    assert P.year_month(2021, 12) == (dt.date(2021, 12, 1), dt.date(2022, 1, 1))


def test_state_totals_for_idle_state_and_unlisted_types(spark):
    branches = spark.createDataFrame([(1, "B", "s", "c", "NY", 10001, "1", "t"), (2, "B", "s", "c", "MT", 59001, "1", "t")],
                                     BRANCH_SCHEMA)
    df = credit(spark, [c(1, "Gas", "1.10"), c(2, "Fuel", "2.00"), c(3, None, None), c(4, "gas", "5.00")])
    ny = reports.state_type_totals(branches, df, "ny").collect()
    assert [r.TRANSACTION_TYPE for r in ny] == ["Education", "Entertainment", "Healthcare", "Grocery", "Test", "Gas",
                                                 "Bills", "ALL"]
    got = {r.TRANSACTION_TYPE: (r.txn_count, r.total_value) for r in ny}
    assert got["Gas"] == (1, Decimal("1.10"))
    assert got["ALL"] == (4, Decimal("8.10"))
    assert got["Bills"] == (0, None)
    mt = reports.state_type_totals(branches, df, "MT").collect()
    assert len(mt) == 8 and all(r.txn_count == 0 and r.total_value is None for r in mt)
    every = reports.state_type_totals_all(branches, df).collect()
    assert len(every) == 16


def test_branch_listing_keeps_idle_branch_once(spark):
    branches = spark.createDataFrame([(1, "B", "s", "c", "NY", 10001, "1", "t"), (2, "B", "s", "c", "NY", 10002, "1", "t")],
                                     BRANCH_SCHEMA)
    rows = reports.txns_by_branch_state(branches, credit(spark, [c(1), c(2)]), "NY").collect()
    assert sorted((r.BRANCH_CODE, r.TRANSACTION_ID) for r in rows) == [(1, 1), (1, 2), (2, None)]


def test_bill_lines_add_up_and_month_bounds(spark):
    rows = [c(1, value="0.10", day=dt.date(2021, 12, 1)), c(2, value="0.20", day=dt.date(2021, 12, 31)),
            c(3, value="5.00", day=dt.date(2022, 1, 1)), c(4, value=None, day=dt.date(2021, 12, 31))]
    df = credit(spark, rows)
    lines = reports.monthly_bill_lines(df, "4000000000000001", 2021, 12).collect()
    assert [r.TRANSACTION_ID for r in lines] == [2, 4, 1]
    total = reports.monthly_bill_total(df, "4000000000000001", 2021, 12).collect()
    assert total[0].total_value == Decimal("0.30")
    empty = reports.monthly_bill_total(df, "4000000000000001", 2020, 12).collect()
    assert len(empty) == 1 and empty[0].total_value is None


def test_rankings_break_ties_by_key(spark):
    df = credit(spark, [c(1, "Gas"), c(2, "Gas"), c(3, "Gas"), c(4, "Bills", "50.00"),
                        c(5, "Test", "1.00", ssn=100000002), c(6, "Test", "2.00", ssn=100000003)])
    rank = {r.TRANSACTION_TYPE: (r.is_top_by_count, r.is_top_by_value) for r in reports.type_ranking(df).collect()}
    assert rank["Gas"] == (True, False) and rank["Bills"] == (False, True)
    top = reports.top_customers(df, k=2).collect()
    assert [(r.rank, r.CUST_SSN) for r in top] == [(1, 100000001), (2, 100000003)]
    months = reports.top_months(credit(spark, [c(1, day=dt.date(2019, 3, 1)), c(2, day=dt.date(2020, 3, 9)),
                                                c(3, day=dt.date(2020, 1, 1))])).collect()
    assert [(r.rank, r.month, r.txn_count) for r in months] == [(1, 3, 2), (2, 1, 1)]


def test_skew_safe_top_k_matches_a_plain_ranking(spark):
    rows = [(f"S{i % 3}", i, (i * 7919) % 101) for i in range(600)] + [("HOT", i, i % 50) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, k long, v long")
    from pyspark.sql import functions as F
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("k").asc()], 3, ["k"], buckets=8).collect()
    expected = {}
    for g, k, v in sorted(rows, key=lambda r: (r[0], -r[2], r[1])):
        expected.setdefault(g, []).append(k)
    assert {(r.g, r["rank"], r.k) for r in got} == {(g, i + 1, k) for g, ks in expected.items() for i, k in enumerate(ks[:3])}


def test_running_balance_spreads_a_hot_bill_and_stays_exact(spark):
    from itertools import groupby
    rows = [c(i, value=None if i % 17 == 0 else f"{(i % 13) - 4}.25", day=dt.date(2021, 3, 1 + i % 28))
            for i in range(1, 3000)]
    rows += [c(5000 + i, card="4000000000000002", value="1.00", day=dt.date(2021, 4, 2)) for i in range(5)]
    rows += [c(6000, card="4000000000000002", value=None, day=dt.date(2021, 5, 2))]
    bill = lambda r: (r[2], r[6].year, r[6].month)
    expected = {}
    for _, lines in groupby(sorted(rows, key=lambda r: (bill(r), r[6], r[0])), key=bill):
        run, seen = Decimal("0"), False
        for n, r in enumerate(lines, 1):
            if r[5] is not None:
                run, seen = run + r[5], True
            expected[r[0]] = (n, run if seen else None)
    # Keep every range partition so the hot bill really spans several of them.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.TRANSACTION_ID: (r.line_no, r.running_total)
               for r in analytics.bill_running_balance(credit(spark, rows).repartition(7)).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got == expected


def test_loan_shares_and_segments(spark):
    apps = [("A1", "Male", "Yes", "0", "Graduate", "Yes", 1, "Urban", 1, 1, 360, "Y"),
            ("A2", "Male", "Yes", "0", "Graduate", "Yes", 1, "Urban", 1, 1, 360, "N"),
            ("A3", "Male", "Yes", "0", "Graduate", "Yes", None, "Urban", 1, 1, 360, None),
            ("A3", "Male", "Yes", "0", "Graduate", "Yes", None, "Urban", 1, 1, 360, None),
            ("A4", "Female", "No", "1", "Graduate", "yes", 0, "Rural", 1, 1, 360, "Y")]
    df = spark.createDataFrame(apps, LOAN_SCHEMA)
    se = {r.outcome: (r.applications, r.pct) for r in loans.self_employed_approval(df).collect()}
    assert se == {"approved": (1, Decimal("33.33")), "not_approved": (2, Decimal("66.67"))}
    mm = {r.outcome: (r.applications, r.pct) for r in loans.married_male_rejection(df.where("Gender = 'Nobody'")).collect()}
    assert mm == {"rejected": (0, None), "not_rejected": (0, None)}
    seg = {(r.dimension, r.value): (r.applications, r.approved, r.rejected)
           for r in loans.loan_approval_by_segment(df).collect()}
    assert seg[("ALL", None)] == (4, 2, 1)
    assert seg[("Credit_History", None)] == (1, 0, 0)
    assert seg[("Self_Employed", "yes")] == (1, 1, 0)


def test_households_follow_long_chains_in_few_rounds(spark):
    from cardwise.operators.households import connected_labels
    # Customer i shares card i with customer i + 1: one household of 300 linked in a chain,
    # plus two customers sharing nothing.
    chain = [(100000000 + i, f"card{i}") for i in range(300)] + [(100000000 + i + 1, f"card{i}") for i in range(299)]
    edges = spark.createDataFrame(chain + [(200000001, "solo1"), (200000002, "solo2")], "SSN long, card string")
    nodes = edges.select("SSN").distinct()
    labels = {r.SSN: r.label for r in connected_labels(nodes, edges, max_rounds=24).collect()}
    assert all(labels[100000000 + i] == 100000000 for i in range(300))
    assert labels[200000001] == 200000001 and labels[200000002] == 200000002


def test_next_in_group_spreads_a_hot_group_and_matches_lead(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from cardwise.operators.ranking import next_in_group
    rows = [(1, t) for t in range(0, 4000, 2)] + [(k, t) for k in range(2, 40) for t in (5, 1, 9)]
    df = spark.createDataFrame(rows, "g long, t long")
    expected = {(r.g, r.t): r.nxt for r in df.withColumn("nxt", F.lead("t").over(Window.partitionBy("g").orderBy("t"))).collect()}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {(r.g, r.t): r.nxt for r in next_in_group(df.repartition(5), ["g"], "t", "nxt").collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got == expected
