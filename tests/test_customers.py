"""Masked exports, changed bills, close names and addresses on small made-up rows."""

from __future__ import annotations

import hashlib
import hmac
from itertools import groupby

import pytest

from cardwise.functions.masking import keyed_token
from cardwise.operators.customers import possible_duplicate_customers
from cardwise.plans import jobs, warehouse


@pytest.mark.parametrize("secret", ["short", "ü" * 50])  # made-up secrets, the second longer than a hash block
def test_tokens_are_keyed_hashes(spark, secret):
    rows = spark.createDataFrame([(100000001,), (None,)], "v bigint").select("v", keyed_token("v", secret).alias("t")).collect()
    assert {r.v: r.t for r in rows} == {100000001: hmac.new(secret.encode(), b"100000001", hashlib.sha256).hexdigest(), None: None}


def test_masked_tables_join_and_hold_no_numbers(spark, sf0001):
    masked = warehouse.export_masked_tables(spark, sf0001, "made up for this test")
    people = warehouse.warehouse_store(spark, sf0001).read("customers_masked")
    assert people.columns == ["customer_token", "card_token", "CUST_STATE"]
    credit, known = jobs.credit(spark, sf0001), jobs.customers(spark, sf0001)
    assert masked.count() == credit.count() and people.count() == known.count()
    assert (masked.join(people, "customer_token").count()
            == credit.join(known, credit["CUST_SSN"] == known["SSN"]).count() > 0)
    other = warehouse.export_masked_tables(spark, sf0001, "another made-up secret")
    assert masked.join(other, "customer_token").count() == 0
    with pytest.raises(ValueError):
        warehouse.export_masked_tables(spark, sf0001, "")


def test_masked_files_hold_the_rows_of_a_customer_together(spark, sf0001):
    masked = warehouse.export_masked_tables(spark, sf0001, "made up for the test of files")
    for file in masked.inputFiles():
        tokens = [r.customer_token for r in spark.read.parquet(file).coalesce(1).select("customer_token").collect()]
        assert len([*groupby(tokens)]) == len(set(tokens)) < len(tokens)


def test_changed_bills_tell_a_missing_total_from_zero(spark):
    schema = "CREDIT_CARD_NO string, year int, month int, txn_count bigint, total_value decimal(18,2)"
    from decimal import Decimal as D
    old = spark.createDataFrame([("a", 2020, 1, 1, None), ("b", 2020, 1, 2, D(5)), ("c", 2020, 1, 1, D(7)), ("d", 2020, 1, 1, None)], schema)
    new = spark.createDataFrame([("a", 2020, 1, 1, D(0)), ("c", 2020, 1, 1, D(7)), ("d", 2020, 1, 1, None), ("e", 2020, 1, 1, D(1))], schema)
    got = sorted(tuple(r) for r in warehouse.changed_bills(old, new).collect())
    assert got == [("a", 2020, 1, 1, 1, None, D(0), D(0)), ("b", 2020, 1, 2, 0, D(5), None, D(-5))]


def test_close_names_pair_across_accents_and_single_edits(spark):
    rows = [(1, "José", "Lee-Park", "WA"), (2, "jose", "lee  park", "wa"), (3, "Jose", "Lee Parks", "WA"),
            (4, "Josef", "Lee Parks", "WA"), (5, "Jose", "Lee Park", "OR"), (6, "Jose", "Lee Park", None),
            (7, "--", "", "WA"), (8, "-", "", "WA"), (9, "Rose", "Lee Park", "WA")]
    people = spark.createDataFrame(rows, "SSN bigint, FIRST_NAME string, LAST_NAME string, CUST_STATE string")
    got = sorted(tuple(r) for r in possible_duplicate_customers(people).collect())
    assert got == [(1, 2, 0), (1, 3, 1), (1, 9, 1), (2, 3, 1), (2, 9, 1), (3, 4, 1)]
