"""Cleaning rules on small hand-written rows, including awkward ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cardwise.functions import columns as C
from cardwise.operators import cleanse
from cardwise.sources.tables import BRANCH_SCHEMA, CUSTOMER_SCHEMA, TXN_SCHEMA


# Branch, customer and transaction rows below are made up for the tests.
def branch(code, state, phone="2025550100", zip_code=12345, updated="2020-01-01T00:00:00.000-04:00"):
    return (code, "Bank", "Main St", "Town", state, zip_code, phone, updated)


def customer(ssn, state="NY", phone=5550143, updated="2020-01-01T00:00:00.000-04:00", first="mary ann",
             last="lee-park", middle="JO", apt="12", street="Elm St", card="4000000000000001"):
    return (ssn, first, middle, last, card, apt, street, "City", state, "United States", "10001", phone,
            "x@example.com", updated)


def txn(tid, loaded, value=10.0, ssn=100000001, branch_code=1, ttype="Gas", y=2021, m=1, d=15, card="4000000000000001"):
    return (tid, ssn, card, branch_code, ttype, value, d, m, y, loaded)


T0 = dt.datetime(2021, 2, 1, 12, 0, 0)


def test_column_rules(spark):
    df = spark.createDataFrame(
        [("mcKAY", "2025550143", 2134, 2020, 2, 29, "12", "Elm St"),
         ("lee-park", "5550143", None, 2021, 2, 29, None, "Elm St"),
         ("mary ann", None, 123456, 2021, 13, 1, None, None),
         (" ßam", "", 99, None, 1, 1, "", "x")],
        "name string, phone string, zip long, y long, m long, d long, apt string, street string")
    rows = df.select(C.title_case("name"), C.mask_phone("phone"), C.five_char_zip("zip"),
                     C.date_from_parts("y", "m", "d"), C.full_street_address("apt", "street")).collect()
    assert [r[0] for r in rows][:3] == ["Mckay", "Lee-park", "Mary Ann"]
    assert [r[1] for r in rows] == ["(202)555-0143", "(555)014-3", None, "()-"]
    assert [r[2] for r in rows] == ["02134", "99999", "123456", "00099"]
    assert [r[3] for r in rows] == [dt.date(2020, 2, 29), None, None, None]
    assert [r[4] for r in rows] == ["12,Elm St", "Elm St", "", ",x"]


def test_clean_branches_keeps_text_verbatim(spark):
    raw = spark.createDataFrame([branch(1, "NY", zip_code=None), (2, "BANK ", None, None, "ny", 7001, None, "t")],
                                BRANCH_SCHEMA)
    rows = {r.BRANCH_CODE: r for r in cleanse.clean_branches(raw).collect()}
    assert rows[1].BRANCH_ZIP == "99999" and rows[1].BRANCH_PHONE == "(202)555-0100"
    assert rows[2].BRANCH_NAME == "BANK " and rows[2].BRANCH_STATE == "ny"
    assert rows[2].BRANCH_ZIP == "07001" and rows[2].BRANCH_PHONE is None


def test_latest_customer_version_wins_across_offsets_and_partitionings(spark):
    # 23:30 at -05:00 is later than 00:10 at +00:00 of the next day's text.
    rows = [customer(100000001, updated="2020-01-01T23:30:00.000-05:00", first="late"),
            customer(100000001, updated="2020-01-02T00:10:00.000+00:00", first="early"),
            customer(100000001, updated="2020-01-01T23:30:00.000-05:00", first="late"),
            customer(100000002, updated="2019-05-05T10:00:00.000-04:00")]
    raw = spark.createDataFrame(rows, CUSTOMER_SCHEMA)
    for parts in (1, 3, 7):
        got = {r.SSN: r.FIRST_NAME for r in cleanse.latest_customers(raw.repartition(parts)).collect()}
        assert got == {100000001: "late", 100000002: "mary ann"}


def test_home_branch_is_lowest_code_and_phone_is_synthetic(spark):
    branches = spark.createDataFrame([branch(9, "NY", "3037770100"), branch(4, "NY", "2025550100"),
                                      branch(5, "CA", None)], BRANCH_SCHEMA)
    customers = spark.createDataFrame([customer(100000001, "NY"), customer(100000002, "WA"),
                                       customer(100000003, "CA"), customer(100000004, "NY", phone=None),
                                       customer(100000005, None)], CUSTOMER_SCHEMA)
    got = {r.SSN: (r.HOME_BRANCH_CODE, r.CUST_PHONE)
           for r in cleanse.enrich_customer_phone(customers, branches).collect()}
    assert got[100000001] == (4, "(552)555-0143")
    assert got[100000002] == (None, None)
    assert got[100000003] == (5, None)
    assert got[100000004] == (4, None)
    assert got[100000005] == (None, None)


def test_clean_customers_keeps_customer_last_updated_and_names(spark):
    branches = spark.createDataFrame([branch(4, "NY", updated="2000-01-01T00:00:00.000-04:00")], BRANCH_SCHEMA)
    customers = spark.createDataFrame([customer(100000001, "NY", updated="2021-01-01T00:00:00.000-04:00")],
                                      CUSTOMER_SCHEMA)
    row = cleanse.clean_customers(customers, branches).collect()[0]
    assert row.LAST_UPDATED == "2021-01-01T00:00:00.000-04:00"
    assert (row.FIRST_NAME, row.MIDDLE_NAME, row.LAST_NAME) == ("Mary Ann", "jo", "Lee-park")
    assert row.FULL_STREET_ADDRESS == "12,Elm St"
    assert row.CUST_PHONE == "(552)555-0143"


def test_latest_delivery_wins_and_bad_dates_become_null(spark):
    rows = [txn(1, T0, value=1.005), txn(1, T0 + dt.timedelta(days=3), value=2.5),
            txn(1, T0, value=1.005), txn(2, T0, y=2021, m=2, d=30), txn(3, T0, value=None, d=None),
            txn(4, T0, value=-0.125, y=2020, m=2, d=29)]
    raw = spark.createDataFrame(rows, TXN_SCHEMA)
    got = {r.TRANSACTION_ID: (r.TRANSACTION_VALUE, r.TIMEID) for r in cleanse.clean_transactions(raw).collect()}
    assert got == {1: (Decimal("2.50"), dt.date(2021, 1, 15)), 2: (Decimal("10.00"), None),
                   3: (None, None), 4: (Decimal("-0.13"), dt.date(2020, 2, 29))}


def test_narrowed_cleaning_keeps_superseded_versions_out(spark):
    # Id 1 moved from customer A to customer B in a later delivery.
    rows = [txn(1, T0, ssn=100000001), txn(1, T0 + dt.timedelta(days=1), ssn=100000002), txn(2, T0, ssn=100000001)]
    raw = spark.createDataFrame(rows, TXN_SCHEMA)
    narrowed = cleanse.clean_transactions(raw, touching=F.col("CUST_SSN") == 100000001)
    got = {r.TRANSACTION_ID: r.CUST_SSN for r in narrowed.collect()}
    assert got == {1: 100000002, 2: 100000001}
    assert {r.TRANSACTION_ID for r in narrowed.where(F.col("CUST_SSN") == 100000001).collect()} == {2}


def test_json_extract_round_trip_with_a_broken_line(spark, tmp_path):
    from cardwise.sources.tables import read_json_extract
    branches = spark.createDataFrame([branch(1, "NY"), branch(2, "MT", phone=None, zip_code=None)], BRANCH_SCHEMA)
    folder = str(tmp_path / "branches")
    branches.coalesce(1).write.json(folder)
    # A truncated line, made up for the test.
    with open(f"{folder}/broken.json", "w", encoding="utf-8") as fh:
        fh.write('{"BRANCH_CODE": 3, "BRANCH_NAME": "Ba\n')
    rows, bad = read_json_extract(spark, folder, "bank_branches")
    assert sorted(rows.collect()) == sorted(branches.collect())
    assert [r.file_name.rsplit("/", 1)[1] for r in bad.collect()] == ["broken.json"]
