"""The bank's raw extracts and how they are read.

Each extract is a Parquet table named after its source: branches, customer
versions, card transactions, the daily JSON feed, loan applications, stored
loan API responses and customer change requests.  Readers use the declared
schemas below and never infer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


S, L, D = StringType(), LongType(), DoubleType()

BRANCH_SCHEMA = _schema(
    ("BRANCH_CODE", L), ("BRANCH_NAME", S), ("BRANCH_STREET", S), ("BRANCH_CITY", S),
    ("BRANCH_STATE", S), ("BRANCH_ZIP", L), ("BRANCH_PHONE", S), ("LAST_UPDATED", S))

CUSTOMER_SCHEMA = _schema(
    ("SSN", L), ("FIRST_NAME", S), ("MIDDLE_NAME", S), ("LAST_NAME", S), ("CREDIT_CARD_NO", S),
    ("APT_NO", S), ("STREET_NAME", S), ("CUST_CITY", S), ("CUST_STATE", S), ("CUST_COUNTRY", S),
    ("CUST_ZIP", S), ("CUST_PHONE", L), ("CUST_EMAIL", S), ("LAST_UPDATED", S))

# Transaction fields as a feed delivers them (no arrival time).
FEED_TXN_SCHEMA = _schema(
    ("TRANSACTION_ID", L), ("CUST_SSN", L), ("CREDIT_CARD_NO", S), ("BRANCH_CODE", L),
    ("TRANSACTION_TYPE", S), ("TRANSACTION_VALUE", D), ("DAY", L), ("MONTH", L), ("YEAR", L))

TXN_SCHEMA = StructType(FEED_TXN_SCHEMA.fields + [StructField("LOADED_AT", TimestampType(), True)])

FEED_LINE_SCHEMA = _schema(("file_name", S), ("line_no", L), ("line", S))

LOAN_SCHEMA = _schema(
    ("Application_ID", S), ("Gender", S), ("Married", S), ("Dependents", S), ("Education", S),
    ("Self_Employed", S), ("Credit_History", L), ("Property_Area", S), ("Income", L),
    ("Loan_Amount", L), ("Loan_Term", L), ("Application_Status", S))

PAYLOAD_SCHEMA = _schema(("url", S), ("status_code", IntegerType()), ("body", S), ("error", S),
                         ("fetched_at", TimestampType()))

EDIT_SCHEMA = _schema(("SSN", L), ("column_name", S), ("new_value", S), ("seq", L),
                      ("requested_at", TimestampType()))

SCHEMAS = {
    "bank_branches": BRANCH_SCHEMA,
    "card_customers": CUSTOMER_SCHEMA,
    "card_txns": TXN_SCHEMA,
    "txn_feed_lines": FEED_LINE_SCHEMA,
    "loan_apps": LOAN_SCHEMA,
    "loan_payloads": PAYLOAD_SCHEMA,
    "cust_edits": EDIT_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one extract from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_json_extract(spark: SparkSession, path: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Read an extract delivered as JSON-lines files with its declared schema.

    Returns (rows, quarantine).  Each line that is one JSON object becomes a
    typed row by the same kind rules as the feed (a value of the wrong JSON
    kind gives NULL in its column); other lines go to the quarantine with
    the file they came from.  The schema is never inferred, so a file with
    unexpected fields or types cannot change the table's columns.
    """
    from pyspark.sql import functions as F

    from cardwise.sources import json_records as J
    lines = spark.read.text(path).select(F.input_file_name().alias("file_name"), F.col("value").alias("line"))
    parsed = lines.withColumn("_v", J.json_object("line", SCHEMAS[name]))
    rows = parsed.where(F.col("_v").isNotNull()).select(*J.typed_fields(F.col("_v"), SCHEMAS[name]))
    quarantine = parsed.where(F.col("_v").isNull()).select("file_name", "line")
    return rows, quarantine
