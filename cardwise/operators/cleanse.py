"""Cleaning of the raw extracts into the warehouse tables.

* branches: ZIP as five-character text with a default, masked phone;
* transactions: one row per ``TRANSACTION_ID`` (the latest delivery wins), an
  exact amount and a calendar date built from day, month and year;
* customers: one row per ``SSN`` (the latest version wins), standard name
  case, a full street address and a synthetic masked phone built from the
  home branch of the customer's state.

Deduplication uses a grouped aggregation (``max_by`` over the ordering
column), never a window: a hot key (one id delivered millions of times) is
then collapsed by the map-side partial aggregation instead of being shipped
whole to one task, and unused columns are pruned before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.functions import columns as C

CUSTOMER_RAW_COLUMNS = [
    "SSN", "FIRST_NAME", "MIDDLE_NAME", "LAST_NAME", "CREDIT_CARD_NO", "APT_NO", "STREET_NAME",
    "CUST_CITY", "CUST_STATE", "CUST_COUNTRY", "CUST_ZIP", "CUST_PHONE", "CUST_EMAIL", "LAST_UPDATED"]

CUSTOMER_COLUMNS = [
    "SSN", "FIRST_NAME", "MIDDLE_NAME", "LAST_NAME", "CREDIT_CARD_NO", "FULL_STREET_ADDRESS",
    "CUST_CITY", "CUST_STATE", "CUST_COUNTRY", "CUST_ZIP", "CUST_PHONE", "CUST_EMAIL", "LAST_UPDATED"]

BRANCH_COLUMNS = [
    "BRANCH_CODE", "BRANCH_NAME", "BRANCH_STREET", "BRANCH_CITY", "BRANCH_STATE", "BRANCH_ZIP",
    "BRANCH_PHONE", "LAST_UPDATED"]

TXN_RAW_COLUMNS = [
    "TRANSACTION_ID", "CUST_SSN", "CREDIT_CARD_NO", "BRANCH_CODE", "TRANSACTION_TYPE",
    "TRANSACTION_VALUE", "DAY", "MONTH", "YEAR"]

CREDIT_COLUMNS = [
    "TRANSACTION_ID", "CUST_SSN", "CREDIT_CARD_NO", "BRANCH_CODE", "TRANSACTION_TYPE",
    "TRANSACTION_VALUE", "TIMEID"]


def latest_by_key(df: DataFrame, key: str | Sequence[str], order: Column,
                  columns: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row with the greatest ``order``.

    Each column is its own ``max_by`` so Catalyst can drop the ones a report
    does not use.  Rows that tie on ``order`` must be copies of each other.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return (df.withColumn("_order", order)
              .groupBy(*keys)
              .agg(*[F.max_by(c, "_order").alias(c) for c in columns if c not in keys]))


# ---------------------------------------------------------------- branches

def clean_branches(branches: DataFrame) -> DataFrame:
    """Branch extract to the branch table: ZIP text with default ``99999``, masked phone."""
    return branches.select(
        "BRANCH_CODE", "BRANCH_NAME", "BRANCH_STREET", "BRANCH_CITY", "BRANCH_STATE",
        C.five_char_zip("BRANCH_ZIP").alias("BRANCH_ZIP"),
        C.mask_phone("BRANCH_PHONE").alias("BRANCH_PHONE"),
        "LAST_UPDATED")


def home_branches(branches: DataFrame) -> DataFrame:
    """The lowest-coded branch of every state with its raw phone.

    One row per ``BRANCH_STATE`` (at most a few dozen), so joining it to the
    customers never fans out and adaptive execution broadcasts it.
    """
    return (branches.groupBy("BRANCH_STATE")
                    .agg(F.min(F.struct("BRANCH_CODE", "BRANCH_PHONE")).alias("_home"))
                    .select("BRANCH_STATE",
                            F.col("_home.BRANCH_CODE").alias("HOME_BRANCH_CODE"),
                            F.col("_home.BRANCH_PHONE").alias("HOME_BRANCH_PHONE")))


# ------------------------------------------------------------ transactions

def latest_transactions(txns: DataFrame) -> DataFrame:
    """One raw row per ``TRANSACTION_ID``: the delivery with the latest ``LOADED_AT``."""
    return latest_by_key(txns, "TRANSACTION_ID", F.col("LOADED_AT"), TXN_RAW_COLUMNS)


def clean_transaction_columns(df: DataFrame) -> DataFrame:
    """Raw transaction columns to the seven cleaned ones (no deduplication)."""
    return df.select(
        "TRANSACTION_ID", "CUST_SSN", "CREDIT_CARD_NO", "BRANCH_CODE", "TRANSACTION_TYPE",
        C.money("TRANSACTION_VALUE").alias("TRANSACTION_VALUE"),
        C.date_from_parts("YEAR", "MONTH", "DAY").alias("TIMEID"))


def clean_transactions(txns: DataFrame, touching: Column | DataFrame | None = None) -> DataFrame:
    """Transaction records to the credit table, one row per ``TRANSACTION_ID``.

    ``touching`` optionally narrows the work to the ids that have at least one
    raw row matching a predicate on raw columns (a customer, a card, a
    month), or a row of a table of keys (some branches).  Every delivery of those ids is still considered, so the result
    holds exactly the cleaned rows of those ids; callers then filter the
    cleaned rows.  The narrowing lets a lookup avoid shuffling the whole
    fact table.
    """
    if touching is not None:
        matching = txns.join(touching, touching.columns, "left_semi") if isinstance(touching, DataFrame) else txns.where(touching)
        ids = matching.select("TRANSACTION_ID").distinct()
        txns = txns.join(ids, "TRANSACTION_ID", "left_semi")
    return clean_transaction_columns(latest_transactions(txns))


# --------------------------------------------------------------- customers

def latest_customers(customers: DataFrame) -> DataFrame:
    """One raw row per ``SSN``: the version with the latest ``LAST_UPDATED`` instant.

    Equal instants keep the greatest ``LAST_UPDATED`` text; rows equal in both
    are copies.  The result does not depend on row order or partitioning.
    """
    order = F.struct(C.instant("LAST_UPDATED"), F.col("LAST_UPDATED"))
    return latest_by_key(customers, "SSN", order, CUSTOMER_RAW_COLUMNS).select(*CUSTOMER_RAW_COLUMNS)


def _with_home_branch(latest: DataFrame, branches: DataFrame) -> DataFrame:
    home = home_branches(branches)
    return latest.join(home, latest["CUST_STATE"] == home["BRANCH_STATE"], "left")


def clean_customers(customers: DataFrame, branches: DataFrame) -> DataFrame:
    """Customer extract to the customer table, one row per ``SSN``.

    The phone is synthetic: digits of the branch phone are spliced into the
    customer's seven-digit number (see ``synthetic_phone``).
    """
    joined = _with_home_branch(latest_customers(customers), branches)
    return joined.select(
        "SSN",
        C.title_case("FIRST_NAME").alias("FIRST_NAME"),
        C.lower_case("MIDDLE_NAME").alias("MIDDLE_NAME"),
        C.title_case("LAST_NAME").alias("LAST_NAME"),
        "CREDIT_CARD_NO",
        C.full_street_address("APT_NO", "STREET_NAME").alias("FULL_STREET_ADDRESS"),
        "CUST_CITY", "CUST_STATE", "CUST_COUNTRY", "CUST_ZIP",
        C.synthetic_phone("CUST_PHONE", "HOME_BRANCH_PHONE").alias("CUST_PHONE"),
        "CUST_EMAIL", "LAST_UPDATED")


def enrich_customer_phone(customers: DataFrame, branches: DataFrame) -> DataFrame:
    """Each customer's home branch (lowest code in its state) and synthetic phone."""
    joined = _with_home_branch(latest_customers(customers), branches)
    return joined.select(
        "SSN", "CUST_STATE", "HOME_BRANCH_CODE",
        C.synthetic_phone("CUST_PHONE", "HOME_BRANCH_PHONE").alias("CUST_PHONE"))
