"""Loan application reports.

Applications may be delivered more than once as exact copies, so every
report first keeps one row per ``Application_ID``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.functions.columns import rounded_pct

LOAN_COLUMNS = [
    "Application_ID", "Gender", "Married", "Dependents", "Education", "Self_Employed",
    "Credit_History", "Property_Area", "Income", "Loan_Amount", "Loan_Term", "Application_Status"]

# Applicant attributes reported by segment, in report order.
SEGMENT_DIMENSIONS = ["Gender", "Married", "Dependents", "Education", "Self_Employed",
                      "Credit_History", "Property_Area"]


def distinct_applications(loans: DataFrame) -> DataFrame:
    """One row per ``Application_ID`` (repeats are exact copies)."""
    return loans.dropDuplicates(["Application_ID"]).select(*LOAN_COLUMNS)


def _cohort_share(loans: DataFrame, cohort: Column, hit: Column, hit_label: str, miss_label: str) -> DataFrame:
    """Two rows: cohort members that are hits, and the rest of the cohort, with their shares."""
    apps = distinct_applications(loans)
    counts = apps.agg(F.count_if(cohort).alias("n"), F.count_if(cohort & hit).alias("hits"))
    rows = F.array(
        F.struct(F.lit(0).alias("_ord"), F.lit(hit_label).alias("outcome"), F.col("hits").alias("applications")),
        F.struct(F.lit(1).alias("_ord"), F.lit(miss_label).alias("outcome"), (F.col("n") - F.col("hits")).alias("applications")))
    return (counts.select("n", F.inline(rows))
                  .select("_ord", "outcome", F.col("applications").cast("bigint").alias("applications"),
                          rounded_pct("applications", "n").alias("pct"))
                  .orderBy("_ord").drop("_ord"))


def self_employed_approval(loans: DataFrame) -> DataFrame:
    """Share of self-employed applicants approved (status ``Y``) and not."""
    return _cohort_share(loans, F.col("Self_Employed") == "Yes", F.col("Application_Status") == "Y",
                         "approved", "not_approved")


def married_male_rejection(loans: DataFrame) -> DataFrame:
    """Share of married male applicants rejected (status ``N``) and not."""
    return _cohort_share(loans, (F.col("Married") == "Yes") & (F.col("Gender") == "Male"),
                         F.col("Application_Status") == "N", "rejected", "not_rejected")


def approved_self_employed(loans: DataFrame) -> DataFrame:
    """The approved applications of self-employed applicants."""
    return distinct_applications(
        loans.where((F.col("Self_Employed") == "Yes") & (F.col("Application_Status") == "Y")))


def loan_approval_by_segment(loans: DataFrame) -> DataFrame:
    """Approval and rejection counts and rate per value of each applicant attribute, plus overall.

    One ``groupingSets``-free pass: each application is expanded into one row
    per attribute (plus ``ALL``) and counted by (dimension, value).
    """
    apps = distinct_applications(loans)
    pairs = [F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
             for d in SEGMENT_DIMENSIONS]
    pairs.append(F.struct(F.lit("ALL").alias("dimension"), F.lit(None).cast("string").alias("value")))
    expanded = apps.select("Application_Status", F.inline(F.array(*pairs)))
    return (expanded.groupBy("dimension", "value")
                    .agg(F.count(F.lit(1)).alias("applications"),
                         F.count_if(F.col("Application_Status") == "Y").alias("approved"),
                         F.count_if(F.col("Application_Status") == "N").alias("rejected"))
                    .select("dimension", "value", "applications", "approved", "rejected",
                            rounded_pct("approved", "applications").alias("approval_pct")))


def combine_loan_tables(received: DataFrame, ingested: DataFrame) -> DataFrame:
    """Received applications plus those ingested from the API; the ingested row wins an id.

    ``ingested`` must already hold one row per id (as ``ingest_loans`` gives).
    """
    left = distinct_applications(received).join(ingested.select("Application_ID"), "Application_ID", "left_anti")
    return left.unionByName(ingested.select(*LOAN_COLUMNS))
