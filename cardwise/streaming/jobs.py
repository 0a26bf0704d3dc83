"""Streaming jobs over the arriving extracts.

* ``stream_txn_feed``: parse feed lines as they arrive into a staging table
  and a quarantine;
* ``stream_txn_upsert``: keep the credit table current from arriving
  transaction records, re-sends replacing earlier versions;
* ``stream_branch_daily_totals`` and ``stream_card_daily_alerts``: daily
  totals per branch and per card from the record stream, each id counted
  once with its earliest delivery, late deliveries set aside;
* ``stream_customer_changes``: apply change requests as they arrive.

Results do not depend on how the input was split into batches or how often a
job was stopped and started.  Lines and change requests, which never change,
are appended through Spark's file sink; the latest or earliest delivery of a
transaction is kept in the stream's keyed state (see ``StreamJob``).

By default a job processes the files that have arrived and stops (for a
scheduler) and returns the result.  With ``trigger_every`` it keeps running
with a processing-time trigger; the result as of the last finished batch is
then read at any time with the job's reader (``current_credit``,
``feed_staging``, ``current_customers``...).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.functions.columns import MONEY, date_from_parts, exact_sum, money
from cardwise.operators import cleanse, updates
from cardwise.operators.analytics import utc_date
from cardwise.plans.storage import path_exists
from cardwise.sources import feed
from cardwise.sources.tables import EDIT_SCHEMA, FEED_LINE_SCHEMA, TXN_SCHEMA, read_table
from cardwise.streaming.runner import StreamJob, stream_table

# Deliveries more than this many days after the transaction date are late.
LATE_AFTER_DAYS = 3


# ------------------------------------------------------------------ feed

def stream_txn_feed(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                    trigger_every: str | None = None) -> DataFrame:
    """Load feed lines as they arrive: typed rows to a staging table, bad lines to quarantine."""
    lines = stream_table(spark, folder, "txn_feed_lines", max_files_per_trigger)
    StreamJob(spark, folder, "txn_feed").append(feed.read_feed_lines(lines), trigger_every, [feed.OUTCOME])
    return feed_staging(spark, folder)


def _streamed_lines(spark: SparkSession, folder: str) -> DataFrame:
    schema = feed.read_feed_lines(spark.createDataFrame([], FEED_LINE_SCHEMA)).schema
    return StreamJob(spark, folder, "txn_feed").appended(schema)


def feed_staging(spark: SparkSession, folder: str) -> DataFrame:
    """The staged feed rows so far, one per (file_name, line_no)."""
    return feed.feed_rows(_streamed_lines(spark, folder))


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantined feed lines so far, one per (file_name, line_no)."""
    return feed.unreadable_lines(_streamed_lines(spark, folder))


# --------------------------------------------------------------- upserts

def stream_txn_upsert(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                      trigger_every: str | None = None) -> DataFrame:
    """Keep the cleaned credit table current from the arriving transaction records."""
    records = stream_table(spark, folder, "card_txns", max_files_per_trigger).select(*TXN_SCHEMA.fieldNames())
    StreamJob(spark, folder, "txn_upsert").keep(records, "TRANSACTION_ID", F.max, ["LOADED_AT"], trigger_every)
    return current_credit(spark, folder)


def current_credit(spark: SparkSession, folder: str) -> DataFrame:
    """The credit table as of the records streamed so far (latest delivery per id)."""
    return cleanse.clean_transaction_columns(StreamJob(spark, folder, "txn_upsert").kept(TXN_SCHEMA))


# ---------------------------------------------------------- daily totals

FIRST_DELIVERY_SCHEMA = ("TRANSACTION_ID bigint, LOADED_AT timestamp, BRANCH_CODE bigint, CREDIT_CARD_NO string, "
                         "TRANSACTION_VALUE decimal(18,2), TIMEID date")


def _deliveries(spark: SparkSession, folder: str, max_files_per_trigger: int | None) -> DataFrame:
    """The arriving transaction records, cleaned."""
    return stream_table(spark, folder, "card_txns", max_files_per_trigger).select(
        "TRANSACTION_ID", "LOADED_AT", "BRANCH_CODE", "CREDIT_CARD_NO",
        money("TRANSACTION_VALUE").alias("TRANSACTION_VALUE"), date_from_parts("YEAR", "MONTH", "DAY").alias("TIMEID"))


def _counted_and_late(first: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the first deliveries with a date into counted and late ones."""
    dated = first.where(F.col("TIMEID").isNotNull())
    late = F.datediff(utc_date("LOADED_AT"), F.col("TIMEID")) > LATE_AFTER_DAYS
    return dated.where(~late), dated.where(late)


def stream_branch_daily_totals(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                               trigger_every: str | None = None) -> DataFrame:
    """Daily transaction count and value per branch; late deliveries are dropped."""
    job = StreamJob(spark, folder, "branch_daily_totals")
    job.keep(_deliveries(spark, folder, max_files_per_trigger), "TRANSACTION_ID", F.min, ["LOADED_AT"], trigger_every)
    counted, _ = _counted_and_late(job.kept(FIRST_DELIVERY_SCHEMA))
    return counted.groupBy("BRANCH_CODE", "TIMEID").agg(
        F.count(F.lit(1)).alias("txn_count"), exact_sum("TRANSACTION_VALUE").alias("total_value"))


def late_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The side output of the daily totals: first deliveries that arrived too late."""
    return _counted_and_late(StreamJob(spark, folder, "branch_daily_totals").kept(FIRST_DELIVERY_SCHEMA))[1]


CARD_DAY = ["CREDIT_CARD_NO", "TIMEID"]


def _card_days(first: DataFrame) -> DataFrame:
    """The counted deliveries with a card."""
    return _counted_and_late(first)[0].where(F.col("CREDIT_CARD_NO").isNotNull())


def _days_over(card_days: DataFrame, limit) -> DataFrame:
    """Cards and days whose spending exceeds ``limit``."""
    per_day = card_days.groupBy(*CARD_DAY).agg(exact_sum("TRANSACTION_VALUE").alias("day_total"),
                                               F.count(F.lit(1)).alias("txn_count"))
    return per_day.where(F.col("day_total") > F.lit(Decimal(str(limit))).cast(MONEY))


def _alert_job(spark: SparkSession, folder: str, limit) -> tuple[StreamJob, str]:
    """The job of one limit and the folder of the alerts it has sent."""
    job = StreamJob(spark, folder, f"card_daily_alerts_{Decimal(str(limit)).normalize():f}")
    return job, f"{job.base}/alerts"


def stream_card_daily_alerts(spark: SparkSession, folder: str, limit=Decimal("2000.00"),
                             max_files_per_trigger: int | None = None, trigger_every: str | None = None) -> DataFrame:
    """Alert on every card and day whose counted spending exceeds ``limit``.

    The stream itself writes an alert as soon as a batch takes a day over the limit, once per card and day
    (``sent_alerts``).  Returned are these cards and days with their totals so far.
    """
    job, alerts = _alert_job(spark, folder, limit)

    def send(changed: DataFrame) -> None:
        touched = _card_days(changed).select(*CARD_DAY).distinct()
        earlier = job.kept(FIRST_DELIVERY_SCHEMA).join(changed, "TRANSACTION_ID", "left_anti")
        over = _days_over(_card_days(earlier.unionByName(changed)).join(touched, CARD_DAY, "left_semi"), limit)
        over.join(sent_alerts(spark, folder, limit), CARD_DAY, "left_anti").write.mode("append").parquet(alerts)

    job.keep(_deliveries(spark, folder, max_files_per_trigger), "TRANSACTION_ID", F.min, ["LOADED_AT"], trigger_every, send)
    return _days_over(_card_days(job.kept(FIRST_DELIVERY_SCHEMA)), limit)


def sent_alerts(spark: SparkSession, folder: str, limit=Decimal("2000.00")) -> DataFrame:
    """The alerts sent so far, with the day's total and count at that moment."""
    _, alerts = _alert_job(spark, folder, limit)
    schema = "CREDIT_CARD_NO string, TIMEID date, day_total decimal(18,2), txn_count bigint"
    if not path_exists(spark, alerts):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(alerts)


# ------------------------------------------------------- customer changes

def stream_customer_changes(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                            trigger_every: str | None = None) -> DataFrame:
    """Apply change requests as they arrive; returns the current customer table."""
    requests = stream_table(spark, folder, "cust_edits", max_files_per_trigger).dropDuplicates(["seq"])
    StreamJob(spark, folder, "customer_changes").append(requests, trigger_every)
    return current_customers(spark, folder)


def _customers_and_requests(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    customers = cleanse.clean_customers(read_table(spark, folder, "card_customers"),
                                        read_table(spark, folder, "bank_branches"))
    return customers, StreamJob(spark, folder, "customer_changes").appended(EDIT_SCHEMA)


def current_customers(spark: SparkSession, folder: str) -> DataFrame:
    customers, requests = _customers_and_requests(spark, folder)
    return updates.apply_customer_changes(customers, requests)


def streamed_edit_rejects(spark: SparkSession, folder: str) -> DataFrame:
    customers, requests = _customers_and_requests(spark, folder)
    return updates.edit_rejects(customers, requests)
