"""Exact top-k per group that stays balanced when one group is huge.

A window ``partitionBy(group)`` sends every row of a group to one task, so a
group holding a third of the data would stall that task.  Here each group
is first split into ``buckets`` sub-groups by a hash of the row key; the
top ``k`` of each sub-group are kept (at most ``k * buckets`` candidates per
group), and only those candidates are ranked per group.  The result is
exactly the top ``k`` of every group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwise.session import work_root


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    row_key: Sequence[str], buckets: int = 256, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order``; ``order`` must be a total order."""
    salted = df.withColumn("_bucket", F.pmod(F.xxhash64(*row_key), F.lit(buckets)))
    local = Window.partitionBy(*group, "_bucket").orderBy(*order)
    candidates = (salted.withColumn("_local_rank", F.row_number().over(local))
                        .where(F.col("_local_rank") <= k)
                        .drop("_local_rank", "_bucket"))
    final = Window.partitionBy(*group).orderBy(*order)
    return (candidates.withColumn(rank_col, F.row_number().over(final).cast("bigint"))
                      .where(F.col(rank_col) <= k))


def next_in_group(df: DataFrame, group: Sequence[str], order: str, out: str) -> DataFrame:
    """Add ``out``: the next value of ``order`` within the row's group (NULL for the last row).

    Same result as ``lead(order)`` over ``partitionBy(group).orderBy(order)``
    for distinct ``order`` values per group, but a group holding a third of
    the rows is spread over many tasks: rows are range-partitioned by
    (group, order), the next value is found within each partition, and the
    last row of a group's piece takes the first value of the group's next
    piece from a table with at most a few rows per partition.

    The numbered pieces are written once to the checkpoint folder: range
    borders are sampled, so a plan that derived them twice could number the
    same row differently.
    """
    work_root(df.sparkSession)
    spread = df.repartitionByRange(*group, order).withColumn("_piece", F.spark_partition_id()).checkpoint()
    # About one piece per partition, already clustered as the window needs (see bill_running_balance).
    spread = spread.repartitionByRange("_piece")
    piece_w = Window.partitionBy(*group, "_piece").orderBy(order)
    local = spread.withColumn(out, F.lead(order).over(piece_w))
    firsts = local.groupBy(*group, "_piece").agg(F.min(order).alias("_first"))
    spans = Window.partitionBy(*group)
    following = (firsts.withColumn("_pieces", F.count(F.lit(1)).over(spans))
                       .where(F.col("_pieces") > 1)
                       .select(*group, "_piece", F.lead("_first").over(spans.orderBy("_piece")).alias("_next_first")))
    joined = local.join(following, [*group, "_piece"], "left")
    return joined.withColumn(out, F.coalesce(F.col(out), F.col("_next_first"))).drop("_piece", "_next_first")
