"""Customer change requests, JSON feed lines, loan payloads and URL fetching on hand-written rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from cardwise.operators import updates
from cardwise.sources import feed, http, payloads
from cardwise.sources.tables import EDIT_SCHEMA, FEED_LINE_SCHEMA, PAYLOAD_SCHEMA

CUSTOMERS = ("SSN long, FIRST_NAME string, MIDDLE_NAME string, LAST_NAME string, CREDIT_CARD_NO string, "
             "FULL_STREET_ADDRESS string, CUST_CITY string, CUST_STATE string, CUST_COUNTRY string, CUST_ZIP string, "
             "CUST_PHONE string, CUST_EMAIL string, LAST_UPDATED string")

T = dt.datetime(2024, 1, 2, 9, 0, 0)

# Customers and change requests below are made up for the tests.


def cust(ssn, city="Town"):
    return (ssn, "Ann", None, "Lee", "4000000000000001", "1,Elm St", city, "NY", "United States", "10001",
            "(555)123-4567", "a@example.com", "2020-01-01T00:00:00.000-04:00")


def edit(ssn, column, value, seq):
    return (ssn, column, value, seq, T + dt.timedelta(minutes=seq))


def test_change_requests(spark):
    customers = spark.createDataFrame([cust(100000001), cust(100000002), cust(100000003), cust(100000004)], CUSTOMERS)
    edits = spark.createDataFrame([
        edit(100000001, "SSN", "100000009", 1),          # SSN and address edited together
        edit(100000001, "FULL_STREET_ADDRESS", "2,Oak St", 2),
        edit(100000002, "CUST_CITY", "First", 3),        # two edits of one column: higher seq wins
        edit(100000002, "CUST_CITY", "Second", 5),
        edit(100000002, "CUST_CITY", "Second", 5),       # delivered twice
        edit(100000099, "CUST_CITY", "Nowhere", 6),      # unknown customer
        edit(100000003, "cust_city", "x", 7),            # unknown (lower-case) column
        edit(100000003, "SSN", "012345678", 8),          # leading zero
        edit(100000004, "SSN", "100000002", 9),          # taken by another customer
        edit(100000004, "CUST_ZIP", None, 10),           # NULL is a value
        edit(100000003, "SSN", "100000007", 11),         # superseded by seq 12
        edit(100000003, "SSN", "100000008", 12),
    ], EDIT_SCHEMA)
    after = {r.PREVIOUS_SSN: r for r in updates.changed_customers(customers, edits).collect()}
    assert set(after) == {100000001, 100000002, 100000003, 100000004}
    assert after[100000001].SSN == 100000009 and after[100000001].FULL_STREET_ADDRESS == "2,Oak St"
    assert after[100000002].CUST_CITY == "Second"
    assert after[100000003].SSN == 100000008
    assert after[100000004].SSN == 100000004 and after[100000004].CUST_ZIP is None
    rejects = {r.seq: r.reason for r in updates.edit_rejects(customers, edits).collect()}
    assert rejects == {6: "unknown_customer", 7: "unknown_column", 8: "bad_ssn", 9: "ssn_collision"}
    snapshot = updates.apply_customer_changes(customers, edits)
    assert snapshot.count() == 4
    nothing = updates.apply_customer_changes(customers, spark.createDataFrame([], EDIT_SCHEMA))
    assert sorted(nothing.collect()) == sorted(customers.collect())


def test_two_customers_claiming_one_new_ssn_are_both_refused(spark):
    customers = spark.createDataFrame([cust(100000001), cust(100000002)], CUSTOMERS)
    edits = spark.createDataFrame([edit(100000001, "SSN", "100000005", 1), edit(100000002, "SSN", "100000005", 2)],
                                  EDIT_SCHEMA)
    assert {r.seq: r.reason for r in updates.edit_rejects(customers, edits).collect()} == {1: "ssn_collision",
                                                                                          2: "ssn_collision"}


def test_feed_lines_typed_by_json_kind(spark):
    # Made up for the test: valid, mistyped, truncated, empty and non-JSON feed lines.
    lines = spark.createDataFrame([
        ("f1", 1, '{"TRANSACTION_ID":1,"CUST_SSN":100000001,"CREDIT_CARD_NO":"4000000000000001","BRANCH_CODE":2,'
                  '"TRANSACTION_TYPE":"Gas","TRANSACTION_VALUE":12.5,"DAY":3,"MONTH":"02","YEAR":2024,"EXTRA":true}'),
        ("f1", 1, '{"TRANSACTION_ID":1,"CUST_SSN":100000001,"CREDIT_CARD_NO":"4000000000000001","BRANCH_CODE":2,'
                  '"TRANSACTION_TYPE":"Gas","TRANSACTION_VALUE":12.5,"DAY":3,"MONTH":"02","YEAR":2024,"EXTRA":true}'),
        ("f1", 2, '{"TRANSACTION_ID":2,"TRANSACTION_VALUE":"38.63","CREDIT_CARD_NO":4000000000000002,"DAY":1.5}'),
        ("f1", 3, '{"TRANSACTION_ID":3,"CUST_SSN"'),
        ("f1", 4, ""),
        ("f2", 1, "<html>gateway timeout</html>"),
        ("f2", 2, "[1,2]"),
    ], FEED_LINE_SCHEMA)
    rows, bad = feed.split_feed(lines)
    got = {(r.file_name, r.line_no): r for r in rows.collect()}
    assert set(got) == {("f1", 1), ("f1", 2)}
    one = got[("f1", 1)]
    assert (one.TRANSACTION_VALUE, one.MONTH, one.YEAR, one.TRANSACTION_TYPE) == (12.5, None, 2024, "Gas")
    two = got[("f1", 2)]
    assert (two.TRANSACTION_VALUE, two.CREDIT_CARD_NO, two.DAY, two.TRANSACTION_TYPE) == (None, None, None, None)
    assert {(r.file_name, r.line_no) for r in bad.collect()} == {("f1", 3), ("f1", 4), ("f2", 1), ("f2", 2)}


def test_payload_bodies(spark):
    # Made up for the test: API responses with good, truncated and error bodies.
    at = dt.datetime(2024, 2, 1, 0, 0, 0)
    body = ('[{"Application_ID":"LQ1","Income":"5000","Loan_Amount":12.5,"Gender":"Male","Credit_History":1},'
            '{"Application_ID":"LQ2","Income":"5k","Gender":1,"Extra":"x"}, 7]')
    rows = [("u1", 200, body, None, at),
            ("u1", 200, '[{"Application_ID":"LQ1","Income":1}]', None, at + dt.timedelta(minutes=1)),
            ("u2", 200, '[{"Application_ID":"LQ9"', None, at),
            ("u3", 500, '{"error":"x"}', None, at),
            ("u4", None, None, "read timed out", at),
            ("u5", 404, '[{"Application_ID":"LQ8"}]', None, at),
            ("u6", 200, "[]", None, at)]
    df = spark.createDataFrame(rows, PAYLOAD_SCHEMA)
    parsed = {(r.url, r.fetched_at.minute, r.pos): r for r in payloads.parse_json_records(df).collect()}
    assert set(parsed) == {("u1", 0, 1), ("u1", 0, 2), ("u1", 1, 1), ("u5", 0, 1)}
    first = parsed[("u1", 0, 1)]
    assert (first.Income, first.Loan_Amount, first.Gender, first.Credit_History) == (5000, None, "Male", 1)
    assert (parsed[("u1", 0, 2)].Income, parsed[("u1", 0, 2)].Gender) == (None, None)
    loans = {r.Application_ID: r.Income for r in payloads.ingest_loans(df).collect()}
    assert loans == {"LQ1": 1}  # an array that also holds a number is no list of applications
    problems = {r.url: r.problem for r in payloads.payload_errors(df).collect()}
    assert problems == {"u2": "bad_body", "u3": "http_error", "u4": "no_response", "u5": "http_error"}
    assert sum(r.calls for r in payloads.ingest_status(df).collect()) == len(rows)


def test_fetch_records_status_body_and_error(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    page = os.path.join(folder, "page1.json")
    with open(page, "w", encoding="utf-8") as fh:
        fh.write('[{"Application_ID":"LQ1"}]')
    urls = spark.createDataFrame([(f"file://{page}",), (f"file://{folder}/missing.json",), (f"file://{page}",)], "url string")
    got = {r.url: (r.status_code, r.body, r.error is None) for r in http.fetch_urls(urls, timeout=2, files=True).collect()}
    assert got == {f"file://{page}": (200, '[{"Application_ID":"LQ1"}]', True),
                   f"file://{folder}/missing.json": (404, None, False)}
    refused = http.fetch_urls(urls, timeout=2).collect()
    assert {(r.status_code, r.body) for r in refused} == {(None, None)} and all("not allowed" in r.error for r in refused)


def test_table_replace_refuses_its_source_before_touching_the_database(spark):
    import pytest

    from cardwise.sources import jdbc
    df = spark.createDataFrame([(1,)], "BRANCH_CODE long")
    with pytest.raises(ValueError):
        jdbc.replace_table(df, "jdbc:unused://nowhere", "cdw_branch", source_table="CDW_BRANCH")
    with pytest.raises(ValueError):
        jdbc.replace_table(df, "jdbc:unused://nowhere", "branch; DROP TABLE x")


def test_tables_swap_names_without_a_moment_between():
    from cardwise.sources.jdbc import swap_statements
    assert swap_statements("jdbc:mysql://h/db", "branch", "new", "old") == ["RENAME TABLE branch TO old, new TO branch", "DROP TABLE old"]
    assert swap_statements("jdbc:mysql://h/db", "branch", "new", None) == ["RENAME TABLE new TO branch"]
    assert swap_statements("jdbc:postgresql://h/db", "s.branch", "s.new", "s.old") == [
        "ALTER TABLE s.branch RENAME TO old", "ALTER TABLE s.new RENAME TO branch", "DROP TABLE s.old"]


def test_an_odd_record_costs_no_other(spark):
    """Made-up bodies: a repeated key in an object and within one, and a string that looks like an object."""
    at = dt.datetime(2024, 2, 1)
    bodies = {"twice": '[{"Application_ID":"LQ1","Income":1,"Income":"2"},{"Application_ID":"LQ2"}]',
              "text": r'["{\"Application_ID\":\"LQ3\"}",{"Application_ID":"LQ4","Extra":{"a":1,"a":2}}]'}
    df = spark.createDataFrame([(u, 200, b, None, at) for u, b in bodies.items()], PAYLOAD_SCHEMA)
    got = {(r.url, r.pos): (r.Application_ID, r.Income) for r in payloads.parse_json_records(df).where("Application_ID IS NOT NULL").collect()}
    assert got == {("twice", 1): ("LQ1", 2), ("twice", 2): ("LQ2", None), ("text", 2): ("LQ4", None)}
    assert {r.Application_ID for r in payloads.ingest_loans(df).collect()} == {"LQ1", "LQ2"}
