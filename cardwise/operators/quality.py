"""Data-quality checks: format rules, stage reconciliation, quarantine and profiling.

Reference lookups (is this SSN a customer? is this code a branch?) join
against the distinct keys of the extract, reduced by a grouped aggregation
first, so a lookup never broadcasts or scans more than the key set.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampType

from cardwise.functions.columns import TRANSACTION_TYPES

# Whole-value format rules, ASCII only.  Java regex ``find`` is anchored with
# \A and \z because ``$`` would accept a trailing newline.
RULE_PATTERNS = {
    "zip": r"\A[0-9]{5}\z",
    "ssn": r"\A[0-9]{9}\z",
    "state": r"\A[A-Za-z]{2}\z",
    "card": r"\A[0-9]{16}\z",
}


def rule_ok(rule: str, c: str | Column) -> Column:
    """True when the value passes the rule; NULL values fail every rule."""
    value = F.col(c) if isinstance(c, str) else c
    if rule in RULE_PATTERNS:
        ok = value.cast("string").rlike(RULE_PATTERNS[rule])
    elif rule == "type":
        ok = F.lower(value).isin([t.lower() for t in TRANSACTION_TYPES])
    elif rule == "date":
        ok = F.year(value).between(1900, 2099)
    else:
        raise ValueError(f"unknown rule {rule!r}")
    return F.coalesce(ok, F.lit(False))


def failed_rules(checks: Sequence[tuple[str, str]]) -> Column:
    """Sorted distinct names of the rules a row fails; ``checks`` are (rule, column) pairs."""
    flags = [F.when(~rule_ok(rule, column), F.lit(rule)) for rule, column in checks]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*flags))))


CUSTOMER_CHECKS = [("ssn", "SSN"), ("zip", "CUST_ZIP"), ("state", "CUST_STATE"), ("card", "CREDIT_CARD_NO")]
BRANCH_CHECKS = [("zip", "BRANCH_ZIP"), ("state", "BRANCH_STATE")]
CREDIT_CHECKS = [("ssn", "CUST_SSN"), ("card", "CREDIT_CARD_NO"), ("type", "TRANSACTION_TYPE"), ("date", "TIMEID")]


def tag_failures(df: DataFrame, checks: Sequence[tuple[str, str]]) -> DataFrame:
    return df.withColumn("failed_rules", failed_rules(checks))


def outcome(reasons: str) -> Column:
    """``accepted`` or ``rejected``: a column by which both kinds are stored in one write."""
    return F.when(F.size(reasons) == 0, "accepted").otherwise("rejected")


def split_by_rules(df: DataFrame, checks: Sequence[tuple[str, str]]) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected rows with their ``failed_rules``)."""
    tagged = tag_failures(df, checks)
    accepted = tagged.where(F.size("failed_rules") == 0).drop("failed_rules")
    rejected = tagged.where(F.size("failed_rules") > 0)
    return accepted, rejected


def validate_formats(customers: DataFrame, branches: DataFrame, credit: DataFrame) -> DataFrame:
    """Every row of the cleaned tables that fails a format rule, with its failed rules."""
    parts = []
    for name, df, key, checks in [("customer", customers, "SSN", CUSTOMER_CHECKS),
                                  ("branch", branches, "BRANCH_CODE", BRANCH_CHECKS),
                                  ("credit", credit, "TRANSACTION_ID", CREDIT_CHECKS)]:
        _, rejected = split_by_rules(df, checks)
        parts.append(rejected.select(F.lit(name).alias("table_name"), F.col(key).cast("bigint").alias("row_key"),
                                     "failed_rules"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_and_distinct_counts(df: DataFrame, stage: str, copy_key: Sequence[str] | None = None) -> DataFrame:
    """One row: the stage name, its rows, and its distinct whole rows (NULLs equal).

    ``copy_key`` names columns on which equal rows are known to be copies
    (as the extracts guarantee); distinct rows are then counted on those
    columns alone, so the shuffle carries two keys instead of whole rows.
    """
    per_row = df.groupBy(*(copy_key or df.columns)).agg(F.count(F.lit(1)).alias("_c"))
    return per_row.agg(F.lit(stage).alias("stage"), F.sum("_c").cast("bigint").alias("row_count"),
                       F.count(F.lit(1)).alias("distinct_count"))


def stage_counts(stages: Sequence[tuple]) -> DataFrame:
    """Row and distinct-row counts of each stage, one row per stage.

    A stage is (name, DataFrame) or (name, DataFrame, copy_key); see
    ``row_and_distinct_counts``.
    """
    parts = [row_and_distinct_counts(stage[1], stage[0], *stage[2:]) for stage in stages]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("stage", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"), "distinct_count")


def _flag_missing(credit: DataFrame, raw_customers: DataFrame, raw_branches: DataFrame) -> DataFrame:
    """Add ``missing_customer`` and ``missing_branch`` to every cleaned transaction."""
    ssns = raw_customers.groupBy("SSN").agg(F.lit(True).alias("_known_customer"))
    codes = raw_branches.groupBy("BRANCH_CODE").agg(F.lit(True).alias("_known_branch"))
    flagged = (credit.join(ssns, credit["CUST_SSN"] == ssns["SSN"], "left").drop("SSN")
                     .join(codes, "BRANCH_CODE", "left"))
    return (flagged.withColumn("missing_customer", F.col("_known_customer").isNull())
                   .withColumn("missing_branch", F.col("_known_branch").isNull())
                   .drop("_known_customer", "_known_branch"))


def orphan_transactions(credit: DataFrame, raw_customers: DataFrame, raw_branches: DataFrame) -> DataFrame:
    """Cleaned transactions whose customer or branch is missing from the extracts."""
    flagged = _flag_missing(credit, raw_customers, raw_branches)
    return (flagged.where(F.col("missing_customer") | F.col("missing_branch"))
                   .select("TRANSACTION_ID", "CUST_SSN", "BRANCH_CODE", "missing_customer", "missing_branch"))


def quarantine_reasons() -> Column:
    """Sorted reasons a flagged transaction is unfit for reporting."""
    listed = F.col("TRANSACTION_TYPE").isin(TRANSACTION_TYPES)
    checks = [
        ("bad_date", F.col("TIMEID").isNull()),
        ("unknown_type", F.col("TRANSACTION_TYPE").isNull() | ~F.coalesce(listed, F.lit(False))),
        ("no_value", F.col("TRANSACTION_VALUE").isNull()),
        ("negative_value", F.coalesce(F.col("TRANSACTION_VALUE") < 0, F.lit(False))),
        ("no_card", F.col("CREDIT_CARD_NO").isNull()),
        ("unknown_customer", F.col("missing_customer")),
        ("unknown_branch", F.col("missing_branch")),
    ]
    return F.array_sort(F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])))


def tag_quarantine(credit: DataFrame, raw_customers: DataFrame, raw_branches: DataFrame) -> DataFrame:
    """Every cleaned transaction with its ``reasons`` against reporting, empty when it is fit."""
    return (_flag_missing(credit, raw_customers, raw_branches).withColumn("reasons", quarantine_reasons())
            .select(*credit.columns, "reasons"))


def split_quarantine(credit: DataFrame, raw_customers: DataFrame,
                     raw_branches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(reportable transactions, quarantined transactions with their ``reasons``)."""
    tagged = tag_quarantine(credit, raw_customers, raw_branches)
    return tagged.where(F.size("reasons") == 0).drop("reasons"), tagged.where(F.size("reasons") > 0)


def txn_quarantine(credit: DataFrame, raw_customers: DataFrame, raw_branches: DataFrame) -> DataFrame:
    """Cleaned transactions unfit for reporting, with every reason."""
    _, bad = split_quarantine(credit, raw_customers, raw_branches)
    return bad.select("TRANSACTION_ID", "reasons")


def column_profile(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Rows, NULLs and exact distinct non-NULL values of every column of every table.

    Each column is counted by itself, from a scan of that column alone, so a
    task holds the distinct values of one column of its rows and not those of
    all columns at once.  Whole numbers and instants are counted as they are,
    in less memory than their text takes; other values count by their text.
    """
    def value(df: DataFrame, c: str) -> Column:
        as_it_is = isinstance(df.schema[c].dataType, (IntegralType, TimestampType))
        return F.col(c) if as_it_is else F.col(c).cast("string")

    parts = []
    for table_name, df in tables:
        for c in df.columns:
            per_value = df.groupBy(value(df, c).alias("value")).agg(F.count(F.lit(1)).alias("c"))
            parts.append(per_value.agg(
                F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("row_count"),
                F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("c"))), F.lit(0)).cast("bigint").alias("null_count"),
                F.count("value").alias("distinct_count")))
    return reduce(DataFrame.unionByName, parts)


def card_owner_mismatch(customers: DataFrame, credit: DataFrame) -> DataFrame:
    """Transactions charged to a card other than the customer's card on file."""
    cust = customers.select(F.col("SSN"), F.col("CREDIT_CARD_NO").alias("customer_card"))
    txn = credit.where(F.col("CREDIT_CARD_NO").isNotNull())
    joined = txn.join(cust, txn["CUST_SSN"] == cust["SSN"], "inner")
    return (joined.where(~F.col("CREDIT_CARD_NO").eqNullSafe(F.col("customer_card")))
                  .select("TRANSACTION_ID", "CUST_SSN", F.col("CREDIT_CARD_NO").alias("txn_card"), "customer_card"))


def duplicate_txn_conflicts(txns: DataFrame) -> DataFrame:
    """Transaction ids delivered more than once: plain re-sends versus conflicting versions."""
    content = [c for c in txns.columns if c != "LOADED_AT"]
    per_version = txns.groupBy(*content).agg(
        F.count(F.lit(1)).alias("_n"), F.min("LOADED_AT").alias("_first"), F.max("LOADED_AT").alias("_last"))
    per_id = per_version.groupBy("TRANSACTION_ID").agg(
        F.sum("_n").cast("bigint").alias("deliveries"), F.count(F.lit(1)).alias("versions"),
        F.min("_first").alias("first_loaded"), F.max("_last").alias("last_loaded"))
    return (per_id.where(F.col("deliveries") > 1)
                  .select("TRANSACTION_ID", "deliveries", "versions", (F.col("versions") > 1).alias("has_conflict"),
                          "first_loaded", "last_loaded"))


def customers_without_branch(customers: DataFrame, raw_branches: DataFrame) -> DataFrame:
    """Customers whose home state has no branch, counted per state (NULL its own row)."""
    states = raw_branches.select("BRANCH_STATE").distinct()
    lonely = customers.join(states, customers["CUST_STATE"] == states["BRANCH_STATE"], "left_anti")
    return lonely.groupBy("CUST_STATE").agg(F.count(F.lit(1)).alias("customer_count"))


def idle_branches(raw_branches: DataFrame, txns: DataFrame) -> DataFrame:
    """Branches that booked no transaction at all (in any delivered row)."""
    booked = txns.groupBy("BRANCH_CODE").agg(F.count(F.lit(1)).alias("_n")).select("BRANCH_CODE")
    return raw_branches.join(booked, "BRANCH_CODE", "left_anti").select("BRANCH_CODE", "BRANCH_STATE", "BRANCH_CITY")
