"""The inactivity model ranks held-out customers well and sees nothing of their future."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from cardwise.operators import cleanse, inactivity
from cardwise.sources.tables import read_table


def test_states_count_transactions_up_to_each_date(spark):
    rows = [(1, dt.date(2023, 12, 31)), (1, dt.date(2023, 9, 30)), (1, dt.date(2023, 9, 30)), (2, dt.date(2023, 9, 30)), (3, dt.date(2023, 10, 1)), (9, None)]
    credit = spark.createDataFrame(rows, "CUST_SSN long, TIMEID date")
    states = inactivity.customer_states(spark.createDataFrame([(1,), (2,), (3,), (4,)], "SSN long"), credit)
    got = {r.SSN: r for r in states.select("SSN", "inactive", F.expm1("then_total").alias("then"), F.expm1("now_total").alias("now")).collect()}
    assert {s: (r.inactive, round(r.then), round(r.now)) for s, r in got.items()} == {1: (False, 2, 3), 2: (True, 1, 1), 3: (False, 0, 1), 4: (True, 0, 0)}


def test_held_out_customers_are_ranked_from_their_past_alone(spark, sf001):
    customers = cleanse.latest_customers(read_table(spark, sf001, "card_customers"))
    credit = cleanse.clean_transactions(read_table(spark, sf001, "card_txns")).select("CUST_SSN", "TIMEID").cache()
    states = inactivity.customer_states(customers, credit).cache()
    scored = inactivity.score_inactivity(inactivity.fit_inactivity(states), states).join(states.select("SSN", F.col("inactive").cast("double").alias("label")), "SSN")
    quality = BinaryClassificationEvaluator(rawPredictionCol="backtest_prob", labelCol="label").evaluate(scored.where("held_out"))
    assert quality >= 0.75

    last = credit.agg(F.max("TIMEID")).first()[0]
    hidden = states.where("held_out").select(F.col("SSN").alias("CUST_SSN"))
    later = (F.col("TIMEID") > F.add_months(F.lit(last), -3)) & (F.col("TIMEID") < last)
    without = credit.where(~later | F.col("TIMEID").isNull()).unionByName(credit.where(later).join(hidden, "CUST_SSN", "left_anti"))
    changed = inactivity.customer_states(customers, without).cache()
    again = inactivity.score_inactivity(inactivity.fit_inactivity(changed), changed)
    before = {r.SSN: r.backtest_prob for r in scored.collect()}
    assert {r.SSN: r.backtest_prob for r in again.collect()} == pytest.approx(before, abs=1e-6)
