"""Households: customers connected, directly or through others, by shared cards.

The customers and their cards form a bipartite graph.  Connected groups are
found by label propagation on DataFrames: every customer starts with its own
SSN as label; each round, every card takes the smallest label among its
customers and every customer the smallest label among its cards.  After as
many rounds as the longest chain, every customer carries the smallest SSN of
its household.

Each round is two grouped aggregations and two equi-joins on the edge list,
so a card shared by very many customers is collapsed by map-side partial
aggregation and split by adaptive skew handling rather than handled by one
task.  Each round also lets every customer take the label of its label
(pointer jumping), so a long chain of shared cards needs a number of rounds
that grows with the logarithm of its length, not with the length.  The labels of every round are checkpointed to the session's
checkpoint folder to cut the lineage; the loop stops when a round changes no
label (one small count per round).
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.session import work_root


def card_edges(customers: DataFrame, credit: DataFrame) -> DataFrame:
    """Distinct (SSN, card) pairs: each customer's card on file and the cards of its transactions."""
    on_file = customers.where(F.col("CREDIT_CARD_NO").isNotNull()).select("SSN", F.col("CREDIT_CARD_NO").alias("card"))
    used = (credit.where(F.col("CREDIT_CARD_NO").isNotNull())
                  .join(customers.select("SSN"), F.col("CUST_SSN") == F.col("SSN"), "left_semi")
                  .select(F.col("CUST_SSN").alias("SSN"), F.col("CREDIT_CARD_NO").alias("card")))
    return on_file.unionByName(used).distinct()


def connected_labels(nodes: DataFrame, edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """(SSN, label): the smallest SSN connected to each node through shared cards.

    Runs until no label changes; ``max_rounds`` raises an error instead of
    going on for longer.
    """
    labels = nodes.select("SSN", F.col("SSN").alias("label"))
    for done in count():
        if done == max_rounds:
            raise RuntimeError(f"households did not converge in {max_rounds} rounds")
        card_label = edges.join(labels, "SSN").groupBy("card").agg(F.min("label").alias("card_label"))
        via_cards = edges.join(card_label, "card").groupBy("SSN").agg(F.min("card_label").alias("via"))
        stepped = (labels.join(via_cards, "SSN", "left")
                         .select("SSN", F.least("label", F.coalesce("via", "label")).alias("label"),
                                 F.col("label").alias("_before")))
        # Whoever leaves a label for a smaller one takes along the customer the label names,
        # and with it all who point there.
        left = stepped.where("label < _before").groupBy(F.col("_before").alias("SSN")).agg(F.min("label").alias("_new"))
        stepped = stepped.join(left, "SSN", "left").withColumn("label", F.least("label", F.coalesce("_new", "label"))).drop("_new")
        # Pointer jumping: also take the label of one's label, which halves long chains each round.
        target = stepped.select(F.col("SSN").alias("_target"), F.col("label").alias("_target_label"))
        jumped = (stepped.join(target, F.col("label") == F.col("_target"), "left")
                         .select("SSN", F.least("label", F.coalesce("_target_label", "label")).alias("label"),
                                 "_before"))
        # Written to the shared checkpoint folder: the next round starts from
        # stored labels, so lineage stays short and lost executors cost one round.
        updated = jumped.withColumn("_changed", F.col("label") < F.col("_before")).drop("_before").checkpoint(eager=True)
        changed = updated.where("_changed").limit(1).count()
        labels = updated.select("SSN", "label")
        if changed == 0:
            return labels


def shared_card_households(customers: DataFrame, credit: DataFrame) -> DataFrame:
    """Customers in households of at least two: the household's smallest SSN and its size."""
    work_root(customers.sparkSession)
    nodes = customers.select("SSN").distinct().checkpoint(eager=True)
    edges = card_edges(customers, credit).checkpoint(eager=True)
    labels = connected_labels(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("household_size"))
    return (labels.join(sizes, "label").where(F.col("household_size") >= 2)
                  .select("SSN", F.col("label").alias("household_id"), "household_size"))
