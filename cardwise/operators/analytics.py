"""Spending, billing and branch analytics over the cleaned tables.

All aggregations are grouped aggregations (partial aggregation on the map
side, then one shuffle of the partial rows).  Where a report needs the
customers or the branches, the transactions are first reduced per customer
or per branch so that the join handles aggregated rows, not the fact table.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwise.functions.columns import MONEY, TRANSACTION_TYPES, exact_sum, ratio_pct, sum_or_zero
from cardwise.session import work_root
from cardwise.operators.ranking import top_k_per_group
from cardwise.operators.reports import explode_breakdown, merge_breakdowns, type_breakdown_aggs


def _year(c: str = "TIMEID") -> Column:
    return F.year(c).cast("int").alias("year")


def _month(c: str = "TIMEID") -> Column:
    return F.month(c).cast("int").alias("month")


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.to_utc_timestamp(t, F.current_timezone()))


# ----------------------------------------------------------- state / type

def customer_state_type_totals(customers: DataFrame, credit: DataFrame) -> DataFrame:
    """Count and total per customer home state and type, with an ``ALL`` row per state."""
    per_customer = credit.groupBy("CUST_SSN").agg(*type_breakdown_aggs())
    cust = customers.where(F.col("CUST_STATE").isNotNull()).select("SSN", "CUST_STATE")
    joined = per_customer.join(cust, per_customer["CUST_SSN"] == cust["SSN"], "inner")
    per_state = joined.groupBy("CUST_STATE").agg(*merge_breakdowns())
    states = cust.select("CUST_STATE").distinct()
    full = states.join(per_state, "CUST_STATE", "left")
    return explode_breakdown(full, ["CUST_STATE"]).orderBy("CUST_STATE", "_ord").drop("_ord")


def type_month_growth(credit: DataFrame) -> DataFrame:
    """Month-over-month change of value per listed type, over every month of the data's span.

    The monthly sums, a few per type, are gathered in one row, which is then
    spread over all months between the first and the last; so the transactions
    are read once and nothing is joined.
    """
    listed = credit.where(F.col("TIMEID").isNotNull() & F.col("TRANSACTION_TYPE").isin(TRANSACTION_TYPES))
    monthly = (listed.groupBy("TRANSACTION_TYPE", F.trunc("TIMEID", "month").alias("m"))
                     .agg(F.sum("TRANSACTION_VALUE").alias("total")))
    cell = F.struct(F.struct("TRANSACTION_TYPE", "m"), "total")
    whole = monthly.agg(F.min("m").alias("lo"), F.max("m").alias("hi"), F.map_from_entries(F.collect_list(cell)).alias("totals"))
    months = whole.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("m"), "totals")
    spine = months.select("m", F.explode(F.array(*[F.lit(t) for t in TRANSACTION_TYPES])).alias("TRANSACTION_TYPE"), "totals")
    total_of = F.try_element_at("totals", F.struct("TRANSACTION_TYPE", "m"))
    filled = spine.select("TRANSACTION_TYPE", "m", F.coalesce(total_of, F.lit(0)).cast(MONEY).alias("total_value"))
    w = Window.partitionBy("TRANSACTION_TYPE").orderBy("m")
    with_prev = filled.withColumn("prev_value", F.lag("total_value").over(w).cast(MONEY))
    total, prev = F.col("total_value").cast("double"), F.col("prev_value").cast("double")
    change = F.when(F.col("prev_value") != 0, (total - prev) * 100 / prev)
    return with_prev.select("TRANSACTION_TYPE", _year("m"), _month("m"), "total_value", "prev_value",
                            change.alias("change_pct"))


def branch_share_of_state(branches: DataFrame, credit: DataFrame) -> DataFrame:
    """Each branch's share of the value booked by all branches of its state."""
    per_branch = credit.groupBy("BRANCH_CODE").agg(F.sum("TRANSACTION_VALUE").alias("v"))
    b = branches.select("BRANCH_CODE", "BRANCH_STATE").join(per_branch, "BRANCH_CODE", "left")
    b = b.withColumn("branch_value", F.coalesce("v", F.lit(0)).cast(MONEY))
    state_value = F.sum("branch_value").over(Window.partitionBy("BRANCH_STATE")).cast(MONEY)
    return (b.withColumn("state_value", state_value)
             .select("BRANCH_CODE", "BRANCH_STATE", "branch_value", "state_value",
                     ratio_pct("branch_value", "state_value").alias("share_pct")))


# --------------------------------------------------------------- customers

def dormant_customers(customers: DataFrame, credit: DataFrame) -> DataFrame:
    """Customers with no transaction in the twelve months before the data's last date."""
    last = credit.groupBy("CUST_SSN").agg(F.max("TIMEID").alias("last_date"))
    # The latest date overall is the latest of the per-customer dates (every CUST_SSN is a group).
    reference = last.agg(F.max("last_date")).scalar()
    cutoff = F.add_months(reference, -12)
    joined = customers.select("SSN").join(last, F.col("SSN") == F.col("CUST_SSN"), "left")
    return (joined.where(F.col("last_date").isNull() | (F.col("last_date") <= cutoff))
                  .select("SSN", "last_date"))


def top_customers_by_state(customers: DataFrame, credit: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` biggest-spending customers of every home state (skew-safe top-k)."""
    totals = credit.groupBy("CUST_SSN").agg(sum_or_zero("TRANSACTION_VALUE").alias("total_value"))
    cust = customers.where(F.col("CUST_STATE").isNotNull()).select("SSN", "CUST_STATE")
    joined = cust.join(totals, cust["SSN"] == totals["CUST_SSN"], "inner")
    ranked = top_k_per_group(joined, ["CUST_STATE"], [F.col("total_value").desc(), F.col("SSN").asc()], k, ["SSN"])
    return ranked.select("CUST_STATE", "rank", "SSN", "total_value")


def customer_spend_profile(customers: DataFrame, credit: DataFrame) -> DataFrame:
    """Per customer: count, total, first and last date, and most frequent type.

    One aggregation by (customer, type) feeds everything, so the fact table
    is read and shuffled once; the per-customer roll-up works on those rows.
    """
    per_type = credit.groupBy("CUST_SSN", "TRANSACTION_TYPE").agg(
        F.count(F.lit(1)).alias("c"), F.sum("TRANSACTION_VALUE").alias("v"),
        F.min("TIMEID").alias("lo"), F.max("TIMEID").alias("hi"))
    frequent = F.when(F.col("TRANSACTION_TYPE").isNotNull(), F.struct(-F.col("c"), F.col("TRANSACTION_TYPE")))
    stats = per_type.groupBy("CUST_SSN").agg(
        F.sum("c").alias("n"), F.sum("v").alias("v"), F.min("lo").alias("first_date"), F.max("hi").alias("last_date"),
        F.min_by("TRANSACTION_TYPE", frequent).alias("top_type"))
    joined = customers.select("SSN").join(stats, F.col("SSN") == stats["CUST_SSN"], "left")
    return joined.select(
        "SSN", F.coalesce("n", F.lit(0)).cast("bigint").alias("txn_count"),
        F.coalesce("v", F.lit(0)).cast(MONEY).alias("total_value"), "first_date", "last_date", "top_type")


def txn_outliers(credit: DataFrame, sigmas: float = 3.0, min_count: int = 5) -> DataFrame:
    """Transactions more than ``sigmas`` population standard deviations above the customer's mean.

    Mean and deviation come from exact decimal sums (n, sum of values, sum of
    squares) rounded to double once, so they do not depend on the order in
    which partitions are combined.  The limit itself is compared in whole
    cents, without roots or quotients, so a value that lies exactly on it is
    not reported; only amounts too large for that are compared as doubles.  Per-customer statistics are a grouped
    aggregation; joining them back is an equi-join on ``CUST_SSN`` that
    adaptive execution splits when one customer is hot.
    """
    whole = "decimal(38,0)"
    valued = credit.where(F.col("TRANSACTION_VALUE").isNotNull())
    v = F.col("TRANSACTION_VALUE")
    sums = (valued.groupBy("CUST_SSN")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum(v).alias("sx"), F.sum(v * v).alias("sxx"))
                  .where(F.col("n") >= min_count))
    n = F.col("n").cast("double")
    spread = (F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")).cast("double") / (n * n)
    stats = sums.select("CUST_SSN", "n", "sx", "sxx", (F.col("sx").cast("double") / n).alias("customer_mean"),
                        F.sqrt(spread).alias("customer_sd"))
    joined = valued.join(stats, "CUST_SSN", "inner")
    count, total, squares = F.col("n").cast(whole), (F.col("sx") * 100).cast(whole), (F.col("sxx") * 10_000).cast(whole)
    above = count * (v * 100).cast(whole) - total
    spread = F.try_subtract(F.try_multiply(count, squares), F.try_multiply(total, total))
    factor = F.lit(Decimal(str(sigmas)) ** 2)
    exact = (above > 0) & (F.try_multiply(above, above) > F.try_multiply(spread, factor))
    rough = v.cast("double") > F.col("customer_mean") + F.lit(sigmas) * F.col("customer_sd")
    return (joined.where(F.coalesce(exact, rough))
                  .select("TRANSACTION_ID", "CUST_SSN", "TRANSACTION_VALUE", "customer_mean", "customer_sd"))


def zip_month_activity(customers: DataFrame, credit: DataFrame) -> DataFrame:
    """Transactions, active customers and value per customer ZIP and calendar month.

    Transactions are first reduced to one row per (customer, month), so the
    join to the customers sees aggregated rows and the number of such rows
    per ZIP and month is the number of active customers.
    """
    per_cust_month = (credit.where(F.col("TIMEID").isNotNull())
                            .groupBy("CUST_SSN", _year(), _month())
                            .agg(F.count(F.lit(1)).alias("n"), F.sum("TRANSACTION_VALUE").alias("v")))
    cust = customers.where(F.col("CUST_ZIP").isNotNull()).select("SSN", "CUST_ZIP")
    joined = per_cust_month.join(cust, per_cust_month["CUST_SSN"] == cust["SSN"], "inner")
    return joined.groupBy("CUST_ZIP", "year", "month").agg(
        F.sum("n").cast("bigint").alias("txn_count"), F.count(F.lit(1)).alias("customer_count"),
        exact_sum("v").alias("total_value"))


# ------------------------------------------------------- bills and months

def monthly_statements(credit: DataFrame) -> DataFrame:
    """Every card's bill for every month: line count and exact total."""
    billed = credit.where(F.col("CREDIT_CARD_NO").isNotNull() & F.col("TIMEID").isNotNull())
    return billed.groupBy("CREDIT_CARD_NO", _year(), _month()).agg(
        F.count(F.lit(1)).alias("txn_count"), exact_sum("TRANSACTION_VALUE").alias("total_value"))


def branch_month_type_totals(credit: DataFrame) -> DataFrame:
    """Count and value per branch, calendar month and type text (NULL type its own group)."""
    dated = credit.where(F.col("TIMEID").isNotNull())
    return dated.groupBy("BRANCH_CODE", _year(), _month(), "TRANSACTION_TYPE").agg(
        F.count(F.lit(1)).alias("txn_count"), exact_sum("TRANSACTION_VALUE").alias("total_value"))


def type_month_pivot(credit: DataFrame) -> DataFrame:
    """Monthly value with one column per listed type and an all-type total."""
    dated = credit.where(F.col("TIMEID").isNotNull())
    per_type = [exact_sum(F.when(F.col("TRANSACTION_TYPE") == F.lit(t), F.col("TRANSACTION_VALUE"))).alias(t)
                for t in TRANSACTION_TYPES]
    return (dated.groupBy(_year(), _month())
                 .agg(*per_type, exact_sum("TRANSACTION_VALUE").alias("all_types"))
                 .orderBy("year", "month"))


def bill_running_balance(credit: DataFrame) -> DataFrame:
    """Every bill line with its position and the running balance of its bill.

    A bill is one card in one calendar month, its lines ordered by date then
    id.  The running sum is a prefix sum computed in three balanced steps so
    that a single huge bill is spread over many tasks:

    1. range-partition all lines by (card, month, date, id) and number them
       within each (partition, bill) piece;
    2. total every piece (a table with about one row per bill piece) and
       derive, per piece, the count and sum of the earlier pieces of the
       same bill; only pieces of bills that span partitions get an offset,
       at most two per partition;
    3. add those offsets to the local positions and sums.

    The pieces are written to the checkpoint folder before they are used
    twice, since their sampled borders could differ if derived again.
    """
    work_root(credit.sparkSession)
    lines = (credit.where(F.col("CREDIT_CARD_NO").isNotNull() & F.col("TIMEID").isNotNull())
                   .select("TRANSACTION_ID", "CREDIT_CARD_NO", "TIMEID", "TRANSACTION_VALUE",
                           F.trunc("TIMEID", "month").alias("_bill_month")))
    bill = ["CREDIT_CARD_NO", "_bill_month"]
    sort_key = bill + ["TIMEID", "TRANSACTION_ID"]
    spread = lines.repartitionByRange(*sort_key).withColumn("_piece", F.spark_partition_id()).checkpoint()
    # Keep each piece whole and alone: ranges of the piece number place about one piece per
    # partition (hashing would stack several pieces of a hot bill in one task), and this
    # partitioning already clusters the rows as the window below needs.
    spread = spread.repartitionByRange("_piece")
    piece = bill + ["_piece"]
    local_w = Window.partitionBy(*piece).orderBy("TIMEID", "TRANSACTION_ID")
    running_w = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = (spread.withColumn("_local_no", F.row_number().over(local_w))
                   .withColumn("_local_sum", F.sum("TRANSACTION_VALUE").over(running_w))
                   .withColumn("_local_any", F.count("TRANSACTION_VALUE").over(running_w)))
    pieces = local.groupBy(*piece).agg(F.count(F.lit(1)).alias("_n"), F.sum("TRANSACTION_VALUE").alias("_s"),
                                       F.count("TRANSACTION_VALUE").alias("_k"))
    earlier_w = Window.partitionBy(*bill).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (pieces.withColumn("_spans", F.count(F.lit(1)).over(Window.partitionBy(*bill)))
                     .where(F.col("_spans") > 1)
                     .select(*piece, F.sum("_n").over(earlier_w).alias("_off_n"),
                             F.sum("_s").over(earlier_w).alias("_off_s"),
                             F.sum("_k").over(earlier_w).alias("_off_k")))
    joined = local.join(offsets, piece, "left")
    off_n = F.coalesce("_off_n", F.lit(0))
    off_k = F.coalesce("_off_k", F.lit(0))
    any_value = (F.col("_local_any") + off_k) > 0
    running = F.when(any_value, F.coalesce("_local_sum", F.lit(0)) + F.coalesce("_off_s", F.lit(0)))
    return joined.select("TRANSACTION_ID", "CREDIT_CARD_NO", "TIMEID", "TRANSACTION_VALUE",
                         (F.col("_local_no") + off_n).cast("bigint").alias("line_no"),
                         running.cast(MONEY).alias("running_total"))


# --------------------------------------------------------------- arrivals

def late_arrivals(txns: DataFrame, days: int = 3) -> DataFrame:
    """Per branch: delivered rows with a valid date, those later than ``days``, and the longest delay.

    Deliveries equal on (``TRANSACTION_ID``, ``LOADED_AT``) are copies, so
    distinct rows are found by grouping on those two keys; the other columns
    are fixed-width and ride along in a hash aggregation.
    """
    from cardwise.functions.columns import date_from_parts
    rows = (txns.groupBy("TRANSACTION_ID", "LOADED_AT")
                .agg(*[F.first(c).alias(c) for c in ["BRANCH_CODE", "YEAR", "MONTH", "DAY"]])
                .withColumn("_date", date_from_parts("YEAR", "MONTH", "DAY")))
    dated = rows.where(F.col("_date").isNotNull()).withColumn(
        "_delay", F.datediff(utc_date("LOADED_AT"), F.col("_date")))
    return dated.groupBy("BRANCH_CODE").agg(
        F.count(F.lit(1)).alias("delivered_rows"),
        F.count_if(F.col("_delay") > F.lit(int(days))).alias("late_rows"),
        F.max("_delay").cast("int").alias("max_delay_days"))


# ----------------------------------------------------------------- history

def customer_versions(customers: DataFrame) -> DataFrame:
    """Validity history of the customer versions in the extract.

    One row per (SSN, instant of ``LAST_UPDATED``): exact repeats collapse in
    the grouped aggregation (map-side), and for one instant the greatest
    ``LAST_UPDATED`` text is kept.  ``valid_to`` is the next version's
    ``valid_from``; the latest version is current.
    """
    from cardwise.functions.columns import instant
    from cardwise.operators.cleanse import CUSTOMER_RAW_COLUMNS, latest_by_key
    from cardwise.operators.ranking import next_in_group
    stamped = customers.withColumn("valid_from", instant("LAST_UPDATED"))
    versions = latest_by_key(stamped, ["SSN", "valid_from"], F.col("LAST_UPDATED"), CUSTOMER_RAW_COLUMNS)
    # The next version's start, computed so that one SSN with very many versions is spread over tasks.
    return (next_in_group(versions, ["SSN"], "valid_from", "valid_to")
            .select(*CUSTOMER_RAW_COLUMNS, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")))
