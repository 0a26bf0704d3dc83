"""Stored responses of the loan application API.

Each row is one call: ``url``, ``status_code`` (NULL when no response came),
``body``, ``error`` and ``fetched_at``.  A successful body is a JSON array of
application objects.  Parsing happens on the executors with VARIANT
expressions; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.operators.cleanse import latest_by_key
from cardwise.operators.loans import LOAN_COLUMNS
from cardwise.sources import json_records as J
from cardwise.sources.tables import LOAN_SCHEMA

# Loan fields that may arrive as all-digit strings and are read as numbers.
NUMERIC_LOAN_FIELDS = ["Credit_History", "Income", "Loan_Amount", "Loan_Term"]


def is_success(status: str | Column = "status_code") -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return F.coalesce(s.between(200, 299), F.lit(False))


def _records(items: DataFrame) -> DataFrame:
    """One typed row per JSON object of ``_items``, with its 1-based position."""
    each = items.select("url", "fetched_at", F.posexplode("_items").alias("_pos", "_item")).where("_item.is_object")
    fields = each.select("url", "fetched_at", (F.col("_pos") + 1).cast("bigint").alias("pos"), J.item_fields("_item.text", LOAN_SCHEMA).alias("_v"))
    return fields.select("url", "fetched_at", "pos", *J.typed_fields(F.col("_v"), LOAN_SCHEMA, NUMERIC_LOAN_FIELDS))


def parse_json_records(payloads: DataFrame) -> DataFrame:
    """One row per JSON-object element of every body that is a complete JSON array.

    Keeps ``url``, ``fetched_at`` and the 1-based position ``pos``; retried
    pages give their applications again.
    """
    return _records(payloads.select("url", "fetched_at", J.json_items("body").alias("_items")))


def application_records(payloads: DataFrame) -> DataFrame:
    """The applications of the successful calls whose body is an array of nothing but objects, with their place."""
    items = payloads.where(is_success()).select("url", "fetched_at", J.json_items("body").alias("_items"))
    return _records(items.where(F.forall("_items", lambda i: i["is_object"]))).where(F.col("Application_ID").isNotNull())


def ingest_loans(payloads: DataFrame) -> DataFrame:
    """The loan application table from the successful calls, one row per ``Application_ID``.

    An id seen in several responses is taken from the latest response and,
    within it, from the last object.
    """
    order = F.struct("fetched_at", "url", "pos")
    return latest_by_key(application_records(payloads), "Application_ID", order, LOAN_COLUMNS).select(*LOAN_COLUMNS)


def payload_errors(payloads: DataFrame) -> DataFrame:
    """Calls that yielded no applications: no response, an HTTP error, or an unreadable body."""
    readable = J.json_items("body").isNotNull()
    problem = (F.when(F.col("status_code").isNull(), F.lit("no_response"))
                .when(~is_success(), F.lit("http_error"))
                .when(~readable, F.lit("bad_body")))
    return (payloads.select("url", "fetched_at", "status_code", problem.alias("problem"))
                    .where(F.col("problem").isNotNull()))


def ingest_status(payloads: DataFrame) -> DataFrame:
    """Calls per response status; calls without a response form the NULL row."""
    return payloads.groupBy("status_code").agg(F.count(F.lit(1)).alias("calls"))
