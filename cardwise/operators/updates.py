"""Bulk application of customer change requests.

A change request names a customer by its SSN before any edit, a cleaned
column and a new value (verbatim, NULL allowed), with a sequence number.
All requests are applied at once to the cleaned customer table:

* a request for an unknown column or an unknown customer is rejected;
* an SSN request must hold nine ASCII digits without a leading zero;
* per customer only the highest-seq remaining SSN request counts (lower
  ones are superseded), and it is rejected when its value is another
  customer's SSN before edits or another customer's counted new SSN;
* for every other column the accepted request with the highest seq wins.

The requests are folded into one row per customer (a grouped aggregation
with one ``max_by`` per column) and joined once to the customer table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.operators.cleanse import CUSTOMER_COLUMNS
from cardwise.session import work_root

_SSN_TEXT = r"\A[1-9][0-9]{8}\z"


def _classified(customers: DataFrame, edits: DataFrame) -> DataFrame:
    """Every distinct request with ``reason`` (NULL when accepted), ``counted`` and ``superseded``."""
    work_root(customers.sparkSession)
    requests = edits.dropDuplicates(["seq"]).select("seq", "SSN", "column_name", "new_value")
    # Only the customers named by a request are looked up: a semi-join with the
    # (small) set of requested SSNs, so the customer table is filtered, not shuffled.
    asked = requests.select("SSN").distinct()
    known = customers.select("SSN").join(asked, "SSN", "left_semi").select(F.col("SSN").alias("_known_ssn"))
    tagged = requests.join(known, requests["SSN"] == known["_known_ssn"], "left")
    first_reason = (F.when(~F.col("column_name").isin(CUSTOMER_COLUMNS), F.lit("unknown_column"))
                     .when(F.col("_known_ssn").isNull(), F.lit("unknown_customer"))
                     .when((F.col("column_name") == "SSN") & ~F.coalesce(F.col("new_value").rlike(_SSN_TEXT), F.lit(False)),
                           F.lit("bad_ssn")))
    # The classification is read several times below; it has one row per
    # request, so it is stored once in the checkpoint folder instead of
    # being recomputed by every branch of the plan.
    tagged = tagged.withColumn("reason", first_reason).drop("_known_ssn").checkpoint(eager=True)

    ssn_requests = tagged.where((F.col("column_name") == "SSN") & F.col("reason").isNull())
    counted = (ssn_requests.groupBy("SSN")
                           .agg(F.max("seq").alias("seq"), F.max_by("new_value", "seq").alias("new_value"))
                           .withColumn("_new_ssn", F.col("new_value").cast("bigint"))
                           .checkpoint(eager=True))
    wanted = counted.select(F.col("_new_ssn").alias("SSN")).distinct()
    taken_before = customers.select("SSN").join(wanted, "SSN", "left_semi").select(F.col("SSN").alias("_holder"))
    claims = counted.groupBy("_new_ssn").agg(F.count(F.lit(1)).alias("_claims"))
    collided = (counted.join(claims, "_new_ssn")
                       .join(taken_before, F.col("_new_ssn") == F.col("_holder"), "left")
                       .where((F.col("_claims") > 1) | (F.col("_holder").isNotNull() & (F.col("_holder") != F.col("SSN"))))
                       .select("seq", F.lit(True).alias("_collision")))
    counted_seqs = counted.select("seq", F.lit(True).alias("_counted"))
    out = (tagged.join(counted_seqs, "seq", "left").join(collided, "seq", "left")
                 .withColumn("counted", F.coalesce("_counted", F.lit(False)))
                 .withColumn("reason", F.coalesce(F.col("reason"),
                                                  F.when(F.col("_collision"), F.lit("ssn_collision"))))
                 .withColumn("superseded", (F.col("column_name") == "SSN") & F.col("reason").isNull() & ~F.col("counted"))
                 .drop("_counted", "_collision"))
    return out


def accepted_edits(customers: DataFrame, edits: DataFrame) -> DataFrame:
    """The requests that take effect: accepted, not superseded."""
    c = _classified(customers, edits)
    return c.where(F.col("reason").isNull() & ~F.col("superseded")).select("seq", "SSN", "column_name", "new_value")


def edit_rejects(customers: DataFrame, edits: DataFrame) -> DataFrame:
    """The refused requests, each with the first reason that applies."""
    return (_classified(customers, edits).where(F.col("reason").isNotNull())
            .select("seq", "SSN", "column_name", "reason"))


def _changes_per_customer(accepted: DataFrame) -> DataFrame:
    """One row per edited customer: for each column, whether it is set and its winning value."""
    aggs = []
    for c in CUSTOMER_COLUMNS:
        match = F.col("column_name") == F.lit(c)
        aggs += [F.max(match).alias(f"_has_{c}"),
                 F.max_by("new_value", F.when(match, F.col("seq"))).alias(f"_new_{c}")]
    return accepted.groupBy(F.col("SSN").alias("_edited_ssn")).agg(*aggs)


def _apply(customers: DataFrame, changes: DataFrame, how: str) -> DataFrame:
    joined = customers.join(changes, customers["SSN"] == changes["_edited_ssn"], how)
    types = dict((f.name, f.dataType) for f in customers.schema.fields)
    cols: list[Column] = []
    for c in CUSTOMER_COLUMNS:
        new = F.col(f"_new_{c}").cast(types[c])
        cols.append(F.when(F.coalesce(F.col(f"_has_{c}"), F.lit(False)), new).otherwise(customers[c]).alias(c))
    return joined.select(*cols, customers["SSN"].alias("PREVIOUS_SSN"))


def apply_customer_changes(customers: DataFrame, edits: DataFrame) -> DataFrame:
    """The new customer snapshot: every customer once, with the accepted edits applied."""
    changes = _changes_per_customer(accepted_edits(customers, edits))
    return _apply(customers, changes, "left").select(*CUSTOMER_COLUMNS)


def changed_customers(customers: DataFrame, edits: DataFrame) -> DataFrame:
    """The rows the requests changed (at least one accepted edit), with ``PREVIOUS_SSN``."""
    changes = _changes_per_customer(accepted_edits(customers, edits))
    applied = _apply(customers, changes, "inner")
    return applied.select("SSN", "PREVIOUS_SSN", *[c for c in CUSTOMER_COLUMNS if c != "SSN"])
