"""Invariants across reports on the whole sample: partitioning independence and consistent totals."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardwise.operators import analytics, cleanse, reports
from cardwise.sources.tables import read_table


def test_results_do_not_depend_on_partitioning(spark, sf001):
    raw = read_table(spark, sf001, "card_txns")
    branches = read_table(spark, sf001, "bank_branches")
    customers = read_table(spark, sf001, "card_customers")
    one = cleanse.clean_transactions(raw.coalesce(1))
    many = cleanse.clean_transactions(raw.repartition(11, "BRANCH_CODE"))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    a = reports.state_type_totals_all(branches, one).collect()
    b = reports.state_type_totals_all(branches.repartition(3), many).collect()
    assert sorted(a) == sorted(b)
    c1 = cleanse.clean_customers(customers.coalesce(1), branches)
    c2 = cleanse.clean_customers(customers.repartition(9), branches)
    assert sorted(c1.collect()) == sorted(c2.collect())


def test_bills_add_up_three_ways(spark, sf001):
    credit = cleanse.clean_transactions(read_table(spark, sf001, "card_txns"))
    statements = analytics.monthly_statements(credit)
    balance = analytics.bill_running_balance(credit)
    last_lines = (balance.groupBy("CREDIT_CARD_NO", F.year("TIMEID").cast("int").alias("year"),
                                  F.month("TIMEID").cast("int").alias("month"))
                         .agg(F.max("line_no").alias("lines"), F.max_by("running_total", "line_no").alias("total")))
    joined = statements.join(last_lines, ["CREDIT_CARD_NO", "year", "month"], "full")
    assert joined.where(F.col("txn_count").isNull() | F.col("lines").isNull()).count() == 0
    assert joined.where(F.col("txn_count") != F.col("lines")).count() == 0
    assert joined.where(~F.col("total_value").eqNullSafe(F.col("total"))).count() == 0
    sample = statements.orderBy(F.desc("txn_count"), "CREDIT_CARD_NO").first()
    bill = reports.monthly_bill_total(credit, sample.CREDIT_CARD_NO, sample.year, sample.month).first()
    assert bill.total_value == sample.total_value


def test_state_totals_cover_every_transaction_of_a_known_branch(spark, sf001):
    credit = cleanse.clean_transactions(read_table(spark, sf001, "card_txns"))
    branches = read_table(spark, sf001, "bank_branches")
    totals = reports.state_type_totals_all(branches, credit).where("TRANSACTION_TYPE = 'ALL'")
    counted = totals.agg(F.sum("txn_count")).first()[0]
    known = credit.join(branches.select("BRANCH_CODE"), "BRANCH_CODE", "left_semi").count()
    assert counted == known


def test_command_line_runs_a_job_with_parameters(spark, sf0001, tmp_path):
    from cardwise.__main__ import main
    out = str(tmp_path / "totals")
    main(["state_type_totals", sf0001, "state=wa", "--output", out])
    written = spark.read.parquet(out).collect()
    from cardwise.plans import jobs
    assert sorted(written) == sorted(jobs.state_type_totals(spark, sf0001, state="WA").collect())
