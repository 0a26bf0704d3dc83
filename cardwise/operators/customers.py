"""Questions about customers over time: retention, addresses as of a date, double registrations."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cardwise.functions.columns import date_from_parts, instant, rounded_pct
from cardwise.operators import cleanse
from cardwise.operators.analytics import utc_date
from cardwise.session import work_root

ADDRESS_COLUMNS = ["APT_NO", "STREET_NAME", "CUST_CITY", "CUST_STATE", "CUST_ZIP"]


def cohort_retention(credit: DataFrame) -> DataFrame:
    """Per starting month, how many of its customers are active in each later month.

    A customer's months are gathered as a set (one entry per calendar month at
    most, combined on the map side), so one shuffle of the transactions gives
    both the first month and the active ones.
    """
    per_customer = (credit.where(F.col("TIMEID").isNotNull())
                          .groupBy("CUST_SSN").agg(F.collect_set(F.trunc("TIMEID", "month")).alias("months")))
    active = per_customer.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")).cast("int")
    counts = (active.groupBy("cohort_month", since.alias("months_since"))
                    .agg(F.count(F.lit(1)).alias("active_customers")))
    # Everyone is active in the first month, so its count is the size of the cohort.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return (counts.withColumn("cohort_size", size)
                  .select("cohort_month", "months_since", "cohort_size", "active_customers",
                          rounded_pct("active_customers", "cohort_size").alias("retention_pct")))


def txn_address_as_of(txns: DataFrame, customers: DataFrame) -> DataFrame:
    """Every cleaned transaction with the customer's address as it stood on its date.

    Takes the raw extracts.  The version in force is looked up once per
    customer and day, not per transaction: a customer has at most one row per
    calendar day on either side, however many transactions or versions it
    has, and the transactions are then joined by customer and day.
    """
    stamped = (customers.withColumn("valid_from", instant("LAST_UPDATED"))
                        .withColumn("day", utc_date("valid_from")).where(F.col("day").isNotNull()))
    last_of_day = cleanse.latest_by_key(stamped, ["SSN", "day"], F.struct("valid_from", "LAST_UPDATED"),
                                        [*ADDRESS_COLUMNS, "valid_from"])
    changes = last_of_day.select("SSN", "day", F.struct(*ADDRESS_COLUMNS, "valid_from").alias("version"))
    days = (txns.select(F.col("CUST_SSN").alias("SSN"), "YEAR", "MONTH", "DAY").distinct()
                .select("SSN", date_from_parts("YEAR", "MONTH", "DAY").alias("day"))
                .where(F.col("day").isNotNull()))
    # Rows of one day are peers in the window's default frame, so a change made on the day counts.
    so_far = Window.partitionBy("SSN").orderBy("day")
    in_force = (changes.withColumn("wanted", F.lit(False))
                       .unionByName(days.withColumn("wanted", F.lit(True)), allowMissingColumns=True)
                       .withColumn("version", F.last("version", ignorenulls=True).over(so_far))
                       .where("wanted AND version IS NOT NULL")
                       .select(F.col("SSN").alias("CUST_SSN"), F.col("day").alias("TIMEID"), "version"))
    credit = cleanse.clean_transactions(txns).select("TRANSACTION_ID", "CUST_SSN", "TIMEID")
    return (credit.join(in_force, ["CUST_SSN", "TIMEID"], "left")
                  .select("TRANSACTION_ID", "CUST_SSN", "TIMEID", "version.*"))


@F.pandas_udf(StringType())
def _without_accents(texts: pd.Series) -> pd.Series:
    def plain(text):
        return "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M"))
    return texts.map(plain, na_action="ignore")


def match_name(first: str, last: str) -> Column:
    """First and last name in lower case, without accents, with one space between words."""
    plain = _without_accents(F.lower(F.concat_ws(" ", first, last)))
    return F.trim(F.regexp_replace(plain, r"[^\p{L}\p{Nd}]+", " "))


def _one_less(name: Column) -> Column:
    """The text and every text that lacks one of its characters."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(name)),
                          lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))
    return F.array_distinct(F.concat(F.array(name), shorter))


def possible_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Pairs of customers of one state whose names differ in at most one character.

    Two texts that are one edit apart share a form that lacks one character,
    so close names are found by an equality join on such forms and then
    checked.  That join sees each distinct name of a state once; customers
    are attached only to the names that matched.  Every join is a merge join:
    the forms are many times larger than the extract that Spark judges their
    size by, so it would send them whole to every executor.
    """
    work_root(customers.sparkSession)
    named = (customers.select("SSN", F.lower("CUST_STATE").alias("state"), match_name("FIRST_NAME", "LAST_NAME").alias("name"))
                      .where("state IS NOT NULL AND name <> ''").checkpoint())
    forms = named.select("state", "name").distinct().withColumn("form", F.explode(_one_less(F.col("name"))))
    close = (forms.withColumnRenamed("name", "name_a").join(forms.withColumnRenamed("name", "name_b").hint("merge"), ["state", "form"])
                  .where((F.col("name_a") < F.col("name_b")) & (F.levenshtein("name_a", "name_b") <= 1))
                  .select("state", "name_a", "name_b").distinct())
    a = named.select("state", F.col("name").alias("name_a"), F.col("SSN").alias("a"))
    b = named.select("state", F.col("name").alias("name_b"), F.col("SSN").alias("b"))
    one_apart = (close.join(a.hint("merge"), ["state", "name_a"]).join(b.hint("merge"), ["state", "name_b"])
                      .select("a", "b", F.lit(1).alias("differences")))
    equal = (a.join(b.withColumnRenamed("name_b", "name_a").hint("merge"), ["state", "name_a"]).where("a < b")
              .select("a", "b", F.lit(0).alias("differences")))
    return equal.unionByName(one_apart).select(F.least("a", "b").alias("ssn_a"), F.greatest("a", "b").alias("ssn_b"),
                                               "differences")
