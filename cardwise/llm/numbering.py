"""Number rows within groups without gathering a group in one task."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwise.session import work_root

#: Rows of a few integers that every executor can hold, about 100 MB.
BROADCAST_ROWS = 2_000_000


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new table in the shared work folder and read it from there.

    Cuts the lineage, so that a lost executor costs a reread, and runs what
    ``df`` computes once.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_few(ids: DataFrame) -> DataFrame:
    """Mark a table of a few numbers a row for broadcast if it has at most ``BROADCAST_ROWS`` rows.

    Joined with whole texts, such a table then spares their shuffle; with more
    rows Spark shuffles both sides.
    """
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


def group_ranks(groups: np.ndarray) -> np.ndarray:
    """For each row, the number of earlier rows of the same group."""
    order = np.argsort(groups, kind="stable")
    ordered = groups[order]
    new = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(groups) else np.zeros(0, np.int64)
    ranks = np.empty(len(groups), np.int64)
    ranks[order] = np.arange(len(groups)) - np.repeat(new, np.diff(np.r_[new, len(groups)]))
    return ranks


def numbered(df: DataFrame, group: str, position: str, make: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] | None = None,
             schema: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Add ``position``, from 0 without gaps within each value of the integer column ``group``.

    Every task counts its own rows; only the counts of each task and group are
    summed across tasks, so a group may hold any share of the rows.  Returns
    the rows and the group sizes (``group``, ``n_rows``).

    With ``make``, the rows to number are those, of ``schema``, that it makes from
    batches of ``df``; this takes one Python worker a task, where ``mapInArrow`` before this call takes two.
    """
    fields = T.StructType.fromDDL(schema).fields if make else df.schema.fields
    counted = T.StructType([*fields, T.StructField("__task", T.IntegerType()), T.StructField("__rank", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), {}
        for batch in make(batches) if make else batches:
            groups = batch.column(names.index(group)).to_numpy(zero_copy_only=False)
            ranks = group_ranks(groups)
            for g, n in zip(*np.unique(groups, return_counts=True)):
                if g in seen:
                    ranks[groups == g] += seen[g]
                seen[g] = seen.get(g, 0) + int(n)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(ranks), task, np.int32)), pa.array(ranks)], [*names, "__task", "__rank"])

    names = [f.name for f in fields]
    rows = stored(df.mapInArrow(count, counted), "numbered")
    counts = rows.groupBy("__task", group).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(group).orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("__task", group, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    placed = (rows.join(starts, ["__task", group])
              .select(*names, (F.col("__before") + F.col("__rank")).alias(position)))
    return placed, counts.groupBy(group).agg(F.sum("__n").alias("n_rows"))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
