"""Results that must hold for awkward values, restored inputs and groups of any size."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from cardwise.functions.columns import date_from_parts, money, rounded_pct
from cardwise.operators import analytics, quality
from cardwise.operators.households import connected_labels
from cardwise.operators.ranking import next_in_group
from cardwise.plans.storage import TableStore, input_fingerprint
from cardwise.sources import feed
from cardwise.sources import json_records as J


def test_next_value_with_other_columns_and_a_hot_group(spark):
    rows = spark.range(60_000).select((F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 500)).alias("g"), F.col("id").alias("t"),
                                      F.repeat(F.lit("x"), (F.col("id") % 90).cast("int")).alias("text"), F.md5(F.col("id").cast("string")).alias("more"))
    got = next_in_group(rows, ["g"], "t", "following")
    assert got.where("g = 0 AND following IS DISTINCT FROM IF(t = 59998, NULL, t + 2)").count() == 0
    assert got.where("following IS NULL").count() == rows.select("g").distinct().count()


def test_households_of_a_chain_in_awkward_order(spark):
    order = [*range(2, 301), 1]
    cards = [(ssn, f"card{i + k}") for i, ssn in enumerate(order) for k in (0, 1)]
    edges = spark.createDataFrame(cards, "SSN long, card string")
    labels = connected_labels(edges.select("SSN").distinct(), edges, max_rounds=24)
    assert {r.label for r in labels.collect()} == {1}


def test_only_one_complete_json_value_is_read(spark):
    good = ['{"TRANSACTION_ID":1}', ' {"TRANSACTION_ID":1} \t', '{"TRANSACTION_ID":2,"TRANSACTION_ID":1}']  # of a repeated key the last value counts
    bad = ['{"TRANSACTION_ID":1} garbage', '{"TRANSACTION_ID":1}{"TRANSACTION_ID":2}', '{"TRANSACTION_ID":1},{"TRANSACTION_ID":2}', '{"TRANSACTION_ID":1}]',
           '{"TRANSACTION_ID":1}}', '{"TRANSACTION_ID":1', "", " ", "[]", "{}]}", '{"TRANSACTION_ID":1}],1']
    lines = spark.createDataFrame([("f", i, x) for i, x in enumerate(good + bad)], "file_name string, line_no long, line string")
    rows, rejected = feed.split_feed(lines)
    assert [r.TRANSACTION_ID for r in rows.collect()] == [1, 1, 1] and rejected.count() == len(bad)
    bodies = spark.createDataFrame([("[{},1]",), ("[1] x",), ("[1][2]",), ("[1]]",), ("[1],2",)], "body string")
    assert [r[0] for r in bodies.select(J.json_items("body").isNotNull()).collect()] == [True, False, False, False, False]


def test_outliers_lie_truly_above_the_limit(spark):
    equal = [(i, 1, "0.07") for i in range(5)]
    tie = [(10 + i, 2, "1.10") for i in range(9)] + [(19, 2, "77.77")]  # exactly three deviations above the mean
    above = [(30 + i, 3, "1.10") for i in range(11)] + [(49, 3, "77.77")]
    credit = spark.createDataFrame(equal + tie + above, "TRANSACTION_ID long, CUST_SSN long, v string").withColumn("TRANSACTION_VALUE", F.col("v").cast("decimal(18,2)"))
    assert [r.TRANSACTION_ID for r in analytics.txn_outliers(credit).collect()] == [49]


def test_shares_dates_and_amounts_at_their_limits(spark):
    row = spark.range(1).select(
        rounded_pct(F.lit(1), F.lit(20_001)), rounded_pct(F.lit(1), F.lit(20_000)), rounded_pct(F.lit(1), F.lit(0)),
        date_from_parts(F.lit(999), F.lit(2), F.lit(3)), date_from_parts(F.lit(2023), F.lit(2), F.lit(30)), money(F.lit(1e17))).first()
    assert [None if x is None else str(x) for x in row] == ["0.00", "0.01", None, "0999-02-03", None, None]


def test_instants_are_counted_apart_in_any_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    hour = [(dt.datetime.fromtimestamp(1699162200 + 3600 * i, dt.timezone.utc),) for i in range(2)]  # the hour that New York has twice
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert quality.column_profile([("t", spark.createDataFrame(hour, "at timestamp"))]).first()["distinct_count"] == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_restored_input_makes_its_table_current_again(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    for tag, n in (("first", 40), ("second", 5), ("first", 40), ("second", 5), ("first", 40)):
        store.write("t", spark.range(n), fingerprint=tag)
        assert store.read("t").count() == n
    assert len(store.committed_versions("t")) == 2


def test_fingerprint_follows_the_input_files(spark, tmp_path):
    path = str(tmp_path / "in")
    spark.range(10).repartition(3).write.parquet(path)
    before = input_fingerprint(spark, [spark.read.parquet(path)])
    spark.read.parquet(path).collect()
    assert input_fingerprint(spark, [spark.read.parquet(path)]) == before
    part = next(f for f in os.listdir(path) if f.endswith(".parquet"))
    os.utime(os.path.join(path, part), (1, 1))
    assert input_fingerprint(spark, [spark.read.parquet(path)]) != before
