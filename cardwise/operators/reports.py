"""Billing, spending and ranking reports over the cleaned tables.

Every report takes cleaned DataFrames (``credit`` is the cleaned transaction
table, ``customers`` the cleaned customer table, ``branches`` the branch
extract or its cleaned form) and returns one lazy DataFrame: one Catalyst
plan per report, one action chosen by the caller.  Parameters are checked
and normalised before the plan is built (see ``cardwise.functions.params``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwise.functions import params as P
from cardwise.functions.columns import MONEY, TRANSACTION_TYPES, exact_sum, sum_or_zero
from cardwise.operators.cleanse import CREDIT_COLUMNS, CUSTOMER_COLUMNS


def newest_first() -> list[Column]:
    """Newest date first, ties by ascending transaction id."""
    return [F.col("TIMEID").desc(), F.col("TRANSACTION_ID").asc()]


def in_month(date_col: str | Column, year, month) -> Column:
    """A calendar month as a date range, so the filter can reach the scan."""
    first, following = P.year_month(year, month)
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return (d >= F.lit(first)) & (d < F.lit(following))


def month_of(df: DataFrame, year, month) -> Column:
    """``in_month`` on ``TIMEID``, plus equality on ``year`` and ``month`` when the table has them.

    On the credit table stored partitioned by year and month, the extra
    equalities let Spark read only that month's folder.
    """
    cond = in_month("TIMEID", year, month)
    if "year" in df.columns and "month" in df.columns:
        cond = cond & (F.col("year") == F.lit(int(year))) & (F.col("month") == F.lit(int(month)))
    return cond


# ---------------------------------------------------- per-type breakdowns

def type_breakdown_aggs(value: str = "TRANSACTION_VALUE") -> list[Column]:
    """Conditional count and sum for each of the seven types, then over all rows.

    One pass over the rows, no spine join: ``n0..n7`` and ``v0..v7``.
    """
    aggs = []
    for i, name in enumerate(TRANSACTION_TYPES):
        match = F.col("TRANSACTION_TYPE") == F.lit(name)
        aggs += [F.count_if(match).alias(f"n{i}"), F.sum(F.when(match, F.col(value))).alias(f"v{i}")]
    last = len(TRANSACTION_TYPES)
    aggs += [F.count(F.lit(1)).alias(f"n{last}"), F.sum(value).alias(f"v{last}")]
    return aggs


def merge_breakdowns() -> list[Column]:
    """Re-aggregate partial breakdowns (``n*``, ``v*``) produced by ``type_breakdown_aggs``."""
    out = []
    for i in range(len(TRANSACTION_TYPES) + 1):
        out += [F.sum(f"n{i}").alias(f"n{i}"), F.sum(f"v{i}").alias(f"v{i}")]
    return out


def explode_breakdown(df: DataFrame, keys: list[str]) -> DataFrame:
    """Turn one row of ``n*``/``v*`` columns into eight rows: the seven types, then ``ALL``.

    Missing counts (a group with no row) become 0; sums stay NULL.
    """
    rows = []
    for i, name in enumerate(TRANSACTION_TYPES + ["ALL"]):
        rows.append(F.struct(
            F.lit(i).alias("_ord"), F.lit(name).alias("TRANSACTION_TYPE"),
            F.coalesce(F.col(f"n{i}"), F.lit(0)).cast("bigint").alias("txn_count"),
            F.col(f"v{i}").cast(MONEY).alias("total_value")))
    return df.select(*keys, F.inline(F.array(*rows)))


# ------------------------------------------------------------------ menu

def txns_by_zip_month(customers: DataFrame, credit: DataFrame, zip_code, year, month) -> DataFrame:
    """One month's transactions of the customers living in a ZIP, newest first."""
    z = P.zip_code(zip_code)
    cust = customers.where(F.col("CUST_ZIP") == F.lit(z))
    txn = credit.where(month_of(credit, year, month))
    joined = cust.join(txn, cust["SSN"] == txn["CUST_SSN"], "inner")
    return (joined.select(*[cust[c] for c in CUSTOMER_COLUMNS if c != "SSN"],
                          *[txn[c] for c in ["TRANSACTION_ID", "CUST_SSN", "BRANCH_CODE", "TRANSACTION_TYPE",
                                             "TRANSACTION_VALUE", "TIMEID"]])
                  .orderBy(*newest_first()))


def type_totals(credit: DataFrame, txn_type: str) -> DataFrame:
    """Number and exact total of the transactions of one type (one row)."""
    name = P.transaction_type(txn_type)
    return (credit.where(F.col("TRANSACTION_TYPE") == F.lit(name))
                  .agg(F.count(F.lit(1)).alias("txn_count"), exact_sum("TRANSACTION_VALUE").alias("total_value")))


def txns_by_type(credit: DataFrame, txn_type: str, n: int = 20) -> DataFrame:
    """The ``n`` transactions of one type with the smallest ids (a top-k, not a full sort)."""
    name = P.transaction_type(txn_type)
    k = P.positive_count(n)
    return (credit.where(F.col("TRANSACTION_TYPE") == F.lit(name))
                  .orderBy("TRANSACTION_ID").limit(k).select(*CREDIT_COLUMNS))


def branches_in_state(branches: DataFrame, state: str) -> DataFrame:
    return branches.where(F.col("BRANCH_STATE") == F.lit(P.state(state)))


def state_type_totals(branches: DataFrame, credit: DataFrame, state: str) -> DataFrame:
    """Count and total per type at one state's branches, then ``ALL`` (eight rows)."""
    codes = branches_in_state(branches, state).select("BRANCH_CODE")
    txn = credit.join(codes, "BRANCH_CODE", "left_semi")
    return (explode_breakdown(txn.agg(*type_breakdown_aggs()), [])
            .orderBy("_ord").drop("_ord"))


def state_type_totals_all(branches: DataFrame, credit: DataFrame) -> DataFrame:
    """``state_type_totals`` for every branch state at once.

    Transactions are first reduced to one partial breakdown per branch code
    (map-side combine), so the join to the branches and the regrouping by
    state handle a few hundred rows whatever the size of the fact table.
    """
    per_branch = credit.groupBy("BRANCH_CODE").agg(*type_breakdown_aggs())
    with_state = per_branch.join(branches.select("BRANCH_CODE", "BRANCH_STATE"), "BRANCH_CODE")
    per_state = with_state.groupBy("BRANCH_STATE").agg(*merge_breakdowns())
    states = branches.select("BRANCH_STATE").distinct()
    full = states.join(per_state, "BRANCH_STATE", "left")
    return (explode_breakdown(full, ["BRANCH_STATE"])
            .orderBy("BRANCH_STATE", "_ord").drop("_ord"))


def txns_by_branch_state(branches: DataFrame, credit: DataFrame, state: str) -> DataFrame:
    """A state's branches with their transactions; an idle branch keeps one NULL-padded row.

    Written as an inner join plus the idle branches, so the small branch side
    can be broadcast instead of shuffling the transactions of a hot branch.
    """
    local = branches_in_state(branches, state)
    txn_cols = ["TRANSACTION_ID", "CUST_SSN", "CREDIT_CARD_NO", "TRANSACTION_TYPE", "TRANSACTION_VALUE", "TIMEID"]
    pairs = local.join(credit.select("BRANCH_CODE", *txn_cols), "BRANCH_CODE", "inner")
    idle = local.join(pairs.select("BRANCH_CODE").distinct(), "BRANCH_CODE", "left_anti")
    padded = idle.select(*local.columns, *[F.lit(None).cast(credit.schema[c].dataType).alias(c) for c in txn_cols])
    return pairs.select(*local.columns, *txn_cols).unionByName(padded)


def customer_lookup(customers: DataFrame, ssn) -> DataFrame:
    """The cleaned row of one customer, or no row."""
    return customers.where(F.col("SSN") == F.lit(P.ssn(ssn))).select(*CUSTOMER_COLUMNS)


def monthly_bill_lines(credit: DataFrame, card, year, month) -> DataFrame:
    """The lines of one card's bill for one calendar month, newest first."""
    c = P.card_number(card)
    return (credit.where((F.col("CREDIT_CARD_NO") == F.lit(c)) & month_of(credit, year, month))
                  .select(*CREDIT_COLUMNS).orderBy(*newest_first()))


def monthly_bill_total(credit: DataFrame, card, year, month) -> DataFrame:
    """The exact total of that bill; one row, NULL when it has no amount."""
    c = P.card_number(card)
    lines = credit.where((F.col("CREDIT_CARD_NO") == F.lit(c)) & month_of(credit, year, month))
    return lines.agg(exact_sum("TRANSACTION_VALUE").alias("total_value"))


def customer_txns_between(credit: DataFrame, ssn, start, end) -> DataFrame:
    """One customer's transactions between two dates, both included, newest first."""
    s, lo, hi = P.ssn(ssn), P.date_value(start), P.date_value(end)
    return (credit.where((F.col("CUST_SSN") == F.lit(s)) & F.col("TIMEID").between(F.lit(lo), F.lit(hi)))
                  .select(*CREDIT_COLUMNS).orderBy(*newest_first()))


def type_ranking(credit: DataFrame) -> DataFrame:
    """Volume and value per type text, flagging the leader by count and by value.

    Ties go to the type that sorts first.  The leaders are minima over the
    aggregated rows, found with partial aggregation however many type texts
    there are; both uses of those rows share one shuffle.
    """
    per_type = (credit.where(F.col("TRANSACTION_TYPE").isNotNull())
                      .groupBy("TRANSACTION_TYPE")
                      .agg(F.count(F.lit(1)).alias("txn_count"), sum_or_zero("TRANSACTION_VALUE").alias("total_value")))
    first = [F.min(F.struct((-F.col(c)).alias("size"), "TRANSACTION_TYPE"))["TRANSACTION_TYPE"] for c in ("txn_count", "total_value")]
    leaders = per_type.agg(F.array(*first).alias("leaders"))
    flags = leaders.select(F.explode(F.array_distinct("leaders")).alias("TRANSACTION_TYPE"), "leaders")  # two rows at most
    flagged = per_type.join(F.broadcast(flags), "TRANSACTION_TYPE", "left")
    is_top = [F.coalesce(F.col("leaders")[i] == F.col("TRANSACTION_TYPE"), F.lit(False)) for i in (0, 1)]
    return flagged.select("TRANSACTION_TYPE", "txn_count", "total_value", is_top[0].alias("is_top_by_count"), is_top[1].alias("is_top_by_value"))


def customers_by_state(customers: DataFrame) -> DataFrame:
    """Customers per home state text, largest first."""
    return (customers.where(F.col("CUST_STATE").isNotNull())
                     .groupBy("CUST_STATE").agg(F.count(F.lit(1)).alias("customer_count"))
                     .orderBy(F.col("customer_count").desc(), F.col("CUST_STATE").asc()))


def _ranked_top(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` with ``rank`` 1..k; ``limit`` makes it a top-k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_customers(credit: DataFrame, k: int = 10) -> DataFrame:
    """The customers (by ``CUST_SSN``) with the largest total value."""
    totals = credit.groupBy("CUST_SSN").agg(sum_or_zero("TRANSACTION_VALUE").alias("total_value"))
    top = _ranked_top(totals, [F.col("total_value").desc(), F.col("CUST_SSN").asc()], k)
    return top.select("rank", "CUST_SSN", "total_value").orderBy("rank")


def top_months(credit: DataFrame, k: int = 3) -> DataFrame:
    """The calendar months (pooled over years) with the most transactions."""
    per_month = (credit.where(F.col("TIMEID").isNotNull())
                       .groupBy(F.month("TIMEID").cast("bigint").alias("month"))
                       .agg(F.count(F.lit(1)).alias("txn_count")))
    top = _ranked_top(per_month, [F.col("txn_count").desc(), F.col("month").asc()], k)
    return top.select("rank", "month", "txn_count").orderBy("rank")


def healthcare_by_branch(credit: DataFrame) -> DataFrame:
    """Healthcare total of every branch code that has any Healthcare transaction."""
    return (credit.where(F.col("TRANSACTION_TYPE") == F.lit("Healthcare"))
                  .groupBy("BRANCH_CODE").agg(sum_or_zero("TRANSACTION_VALUE").alias("total_value"))
                  .orderBy("BRANCH_CODE"))


def top_healthcare_branches(credit: DataFrame, k: int = 10) -> DataFrame:
    """The branch codes with the largest Healthcare totals, listed by code."""
    totals = (credit.where(F.col("TRANSACTION_TYPE") == F.lit("Healthcare"))
                    .groupBy("BRANCH_CODE").agg(sum_or_zero("TRANSACTION_VALUE").alias("total_value")))
    top = _ranked_top(totals, [F.col("total_value").desc(), F.col("BRANCH_CODE").asc()], k)
    return top.select("rank", "BRANCH_CODE", "total_value").orderBy("BRANCH_CODE")
