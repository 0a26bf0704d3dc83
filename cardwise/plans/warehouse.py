"""Warehouse loads: full refresh, partitioned fact table, delta merge, history, snapshots.

Every job writes through ``TableStore``: a table is replaced only once its
new version is complete, and a rerun on unchanged inputs finds the committed
version and writes nothing.  The warehouse of an extract folder lives in a
stable place below the session's shared work folder, so a stopped run that
is started again continues where it stopped.
"""

from __future__ import annotations

import hmac

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.functions.columns import MONEY
from cardwise.functions.masking import keyed_token
from cardwise.operators import analytics, cleanse, loans, quality, updates
from cardwise.plans.storage import TableStore, input_fingerprint
from cardwise.session import stable_folder
from cardwise.sources import feed, payloads
from cardwise.sources.tables import read_table

# Warehouse table names written by the full refresh, with the extracts each is computed from.
WAREHOUSE_TABLES = {
    "customer": ["card_customers", "bank_branches"],
    "branch": ["bank_branches"],
    "credit": ["card_txns"],
    "loan": ["loan_payloads"],
}


def warehouse_store(spark: SparkSession, folder: str) -> TableStore:
    """The table store of the warehouse loaded from one extract folder."""
    return TableStore(spark, stable_folder(spark, "warehouse", folder))


def _fingerprint(spark: SparkSession, folder: str, names: list[str]) -> str:
    return input_fingerprint(spark, [read_table(spark, folder, n) for n in names])


def _count_rows(store: TableStore, names: list[str]) -> DataFrame:
    parts = [store.read(n).agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh: clean the extracts, write the four tables, report rows per table.

    Tables already written from the same inputs are kept as they are.
    """
    t = lambda n: read_table(spark, folder, n)
    builders = {
        "customer": lambda: cleanse.clean_customers(t("card_customers"), t("bank_branches")),
        "branch": lambda: cleanse.clean_branches(t("bank_branches")),
        "credit": lambda: cleanse.clean_transactions(t("card_txns")),
        "loan": lambda: payloads.ingest_loans(t("loan_payloads")),
    }
    store = warehouse_store(spark, folder)
    for name, inputs in WAREHOUSE_TABLES.items():
        store.write(name, builders[name](), fingerprint=_fingerprint(spark, folder, inputs))
    return _count_rows(store, list(WAREHOUSE_TABLES))


def open_warehouse(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The stored warehouse tables of an extract folder, for running reports on them."""
    store = warehouse_store(spark, folder)
    return {name: store.read(name) for name in WAREHOUSE_TABLES}


def write_fact_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Store the credit table partitioned by year and month of ``TIMEID``; rows per partition.

    Rows are range-partitioned by (year, month, id) before the write, so each
    task writes one or two month folders and a busy month is split over many
    tasks instead of landing in one.  Rows without a date go to the NULL
    partition.
    """
    credit = cleanse.clean_transactions(read_table(spark, folder, "card_txns"))
    dated = credit.withColumn("year", F.year("TIMEID")).withColumn("month", F.month("TIMEID"))
    laid_out = dated.repartitionByRange("year", "month", "TRANSACTION_ID")
    store = warehouse_store(spark, folder)
    path = store.write("credit_by_month", laid_out, fingerprint=_fingerprint(spark, folder, ["card_txns"]),
                       partition_by=["year", "month"])
    stored = spark.read.parquet(path)
    return (stored.groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"))
                  .agg(F.count(F.lit(1)).alias("row_count")))


def open_fact_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The stored credit table partitioned by ``year`` and ``month`` (written by ``write_fact_by_month``)."""
    return warehouse_store(spark, folder).read("credit_by_month")


def merge_txn_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the daily feed into the credit table by ``TRANSACTION_ID``; later lines win.

    Reads the feed as ``stage_feed`` stores it, and returns the merged table as stored.
    """
    credit = cleanse.clean_transactions(read_table(spark, folder, "card_txns"))
    merged = merge_feed_rows(credit, stage_feed(spark, folder))
    return warehouse_store(spark, folder).stored("credit_merged", merged, fingerprint=_fingerprint(spark, folder, ["card_txns", "txn_feed_lines"]))


def merge_feed_rows(credit: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Replace or insert cleaned rows from typed feed rows; the last line per id wins."""
    applied = feed_rows.where(F.col("TRANSACTION_ID").isNotNull())
    last = cleanse.latest_by_key(applied, "TRANSACTION_ID", F.struct("file_name", "line_no"), cleanse.TXN_RAW_COLUMNS)
    incoming = cleanse.clean_transaction_columns(last)
    kept = credit.join(incoming.select("TRANSACTION_ID"), "TRANSACTION_ID", "left_anti")
    return kept.unionByName(incoming.select(*credit.columns))


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the validity history of the customer versions."""
    history = analytics.customer_versions(read_table(spark, folder, "card_customers"))
    store = warehouse_store(spark, folder)
    path = store.write("customer_history", history, fingerprint=_fingerprint(spark, folder, ["card_customers"]))
    return spark.read.parquet(path)


def loan_table_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write the combined loan table (received plus ingested applications) and return it."""
    combined = loans.combine_loan_tables(read_table(spark, folder, "loan_apps"),
                                         payloads.ingest_loans(read_table(spark, folder, "loan_payloads")))
    store = warehouse_store(spark, folder)
    path = store.write("loan_combined", combined, fingerprint=_fingerprint(spark, folder, ["loan_apps", "loan_payloads"]))
    return spark.read.parquet(path)


def monthly_statements_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the statements table (every card's bill of every month) and return it."""
    statements = analytics.monthly_statements(cleanse.clean_transactions(read_table(spark, folder, "card_txns")))
    store = warehouse_store(spark, folder)
    path = store.write("statements", statements, fingerprint=_fingerprint(spark, folder, ["card_txns"]))
    return spark.read.parquet(path)


def bill_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the feed, refresh the stored statements and return the earlier bills that changed.

    The statements over the merged transactions become the current version of
    the ``statements`` table.  On a rerun the earlier version is only read, so
    readers of the table never see it come back.
    """
    store = warehouse_store(spark, folder)
    before = store.version_with("statements", _fingerprint(spark, folder, ["card_txns"]))
    old = spark.read.parquet(before) if before else monthly_statements_table(spark, folder)
    refreshed = analytics.monthly_statements(merge_txn_delta(spark, folder))
    path = store.write("statements", refreshed, fingerprint=_fingerprint(spark, folder, ["card_txns", "txn_feed_lines"]))
    return changed_bills(old, spark.read.parquet(path))


def changed_bills(old: DataFrame, new: DataFrame) -> DataFrame:
    """The old bills whose line count or total differs in the new ones; a bill left without lines counts 0."""
    bill = ["CREDIT_CARD_NO", "year", "month"]
    both = (old.withColumnsRenamed({"txn_count": "old_count", "total_value": "old_total"})
               .join(new.withColumnsRenamed({"txn_count": "new_count", "total_value": "new_total"}), bill, "left")
               .withColumn("new_count", F.coalesce("new_count", F.lit(0))))
    changed = (F.col("old_count") != F.col("new_count")) | ~F.col("old_total").eqNullSafe(F.col("new_total"))
    adjustment = F.coalesce("new_total", F.lit(0)) - F.coalesce("old_total", F.lit(0))
    return both.where(changed).select(*bill, "old_count", "new_count", "old_total", "new_total",
                                      adjustment.cast(MONEY).alias("adjustment"))


def export_masked_tables(spark: SparkSession, folder: str, secret: str) -> DataFrame:
    """Write transactions and customers for analysts, with tokens for SSNs and card numbers; return the transactions.

    The same secret gives the same tokens in every run, so exports of later
    data join with earlier ones.  The customer table (``customers_masked``)
    holds the two tokens and the home state only.
    """
    if not isinstance(secret, str) or not secret:
        raise ValueError("the secret must be a non-empty text")
    t = lambda n: read_table(spark, folder, n)
    card = keyed_token("CREDIT_CARD_NO", secret).alias("card_token")
    # A customer's rows stand together, so that files hold repeated tokens in little space.  They are dealt and
    # sorted by token, since the order of the SSNs would tell something about them.
    credit = (cleanse.clean_transactions(t("card_txns"))
              .withColumn("_customer", F.unhex(keyed_token("CUST_SSN", secret))).drop("CUST_SSN")
              .hint("rebalance", "_customer").sortWithinPartitions("_customer")
              .select("TRANSACTION_ID", F.lower(F.hex("_customer")).alias("customer_token"), card,
                      "BRANCH_CODE", "TRANSACTION_TYPE", "TRANSACTION_VALUE", "TIMEID"))
    customers = cleanse.clean_customers(t("card_customers"), t("bank_branches")).select(
        keyed_token("SSN", secret).alias("customer_token"), card, "CUST_STATE")
    store = warehouse_store(spark, folder)
    # Exports under another secret are other versions; the tag is keyed too, so it tells nothing about the secret.
    inputs = _fingerprint(spark, folder, ["card_txns", "card_customers", "bank_branches"])
    tag = hmac.digest(secret.encode(), f"export {inputs}".encode(), "sha256").hex()[:16]
    store.write("customers_masked", customers, fingerprint=tag)
    return spark.read.parquet(store.write("credit_masked", credit, fingerprint=tag))


def quarantine_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Store the transactions, those fit for reporting apart from the others, in one write; return the others with their reasons."""
    raw_c, raw_b = read_table(spark, folder, "card_customers"), read_table(spark, folder, "bank_branches")
    credit = cleanse.clean_transactions(read_table(spark, folder, "card_txns"))
    tagged = quality.tag_quarantine(credit, raw_c, raw_b).withColumn("outcome", quality.outcome("reasons"))
    stored = warehouse_store(spark, folder).stored(
        "credit_for_reports", tagged, _fingerprint(spark, folder, ["card_txns", "card_customers", "bank_branches"]), ["outcome"])
    return stored.where("outcome = 'rejected'").select("TRANSACTION_ID", "reasons")


def validate_and_split(spark: SparkSession, folder: str) -> DataFrame:
    """Store each cleaned table once, rows passing the format rules apart from the rejects; return the rejects."""
    t = lambda n: read_table(spark, folder, n)
    tables = {
        "customer": (cleanse.clean_customers(t("card_customers"), t("bank_branches")), quality.CUSTOMER_CHECKS, "SSN"),
        "branch": (cleanse.clean_branches(t("bank_branches")), quality.BRANCH_CHECKS, "BRANCH_CODE"),
        "credit": (cleanse.clean_transactions(t("card_txns")), quality.CREDIT_CHECKS, "TRANSACTION_ID"),
    }
    store = warehouse_store(spark, folder)
    fp = _fingerprint(spark, folder, ["card_customers", "bank_branches", "card_txns"])
    parts = []
    for name, (df, checks, key) in tables.items():
        checked = quality.tag_failures(df, checks).withColumn("outcome", quality.outcome("failed_rules"))
        rejected = store.stored(f"{name}_checked", checked, fp, ["outcome"]).where("outcome = 'rejected'")
        parts.append(rejected.select(F.lit(name).alias("table_name"), F.col(key).cast("bigint").alias("row_key"), "failed_rules"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def apply_customer_changes(spark: SparkSession, folder: str, source_table: str = "customer",
                           target_table: str = "customer_snapshot") -> DataFrame:
    """Apply the change requests to the stored customer table as a new snapshot.

    The snapshot is written as a new table version and read back; writing
    onto the table being read is refused.  Rejected requests are written
    to ``customer_edit_rejects``.
    """
    if target_table == source_table:
        raise ValueError("refusing to write the customer snapshot onto the table it is read from")
    store = warehouse_store(spark, folder)
    t = lambda n: read_table(spark, folder, n)
    fp = _fingerprint(spark, folder, ["card_customers", "bank_branches"])
    source_path = store.write(source_table, cleanse.clean_customers(t("card_customers"), t("bank_branches")),
                              fingerprint=fp)
    current = spark.read.parquet(source_path)
    edits = t("cust_edits")
    fp_edits = _fingerprint(spark, folder, ["card_customers", "bank_branches", "cust_edits"])
    store.write("customer_edit_rejects", updates.edit_rejects(current, edits), fingerprint=fp_edits)
    path = store.write(target_table, updates.apply_customer_changes(current, edits), fingerprint=fp_edits)
    return spark.read.parquet(path)


def stage_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the feed once and store it, typed rows apart from unreadable lines; return the typed rows."""
    read = feed.read_feed_lines(read_table(spark, folder, "txn_feed_lines"))
    return feed.feed_rows(warehouse_store(spark, folder).stored("feed_lines", read, _fingerprint(spark, folder, ["txn_feed_lines"]), [feed.OUTCOME]))


def ingest_loan_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the loan table ingested from the stored API responses and return it."""
    store = warehouse_store(spark, folder)
    path = store.write("loan", payloads.ingest_loans(read_table(spark, folder, "loan_payloads")),
                       fingerprint=_fingerprint(spark, folder, WAREHOUSE_TABLES["loan"]))
    return spark.read.parquet(path)
