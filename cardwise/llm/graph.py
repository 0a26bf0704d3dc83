"""Connected components of links between integer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.llm.numbering import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest id that every linked id reaches: ``id``, ``component``.

    ``links`` has two id columns; direction, repeats and loops do not matter.
    Large-star and small-star steps (Kiveris et al., 2014) hang every id under
    the smallest one near it until nothing moves, which takes a number of
    rounds that grows with the logarithm of the longest chain.
    """
    low, high = F.least(*links.columns), F.greatest(*links.columns)
    tree = stored(links.select(high.alias("id"), low.alias("parent")).where("id != parent").distinct(), "links")
    state = None
    while True:
        both = tree.unionByName(tree.select(F.col("parent").alias("id"), F.col("id").alias("parent")))
        near = both.groupBy("id").agg(F.min("parent").alias("m")).select("id", F.least("id", "m").alias("m"))
        tree = both.where("parent > id").join(near, "id").select(F.col("parent").alias("id"), F.col("m").alias("parent")).distinct()
        near = tree.groupBy("id").agg(F.min("parent").alias("m"))
        moved = tree.join(near, "id").where("parent != m").select(F.col("parent").alias("id"), F.col("m").alias("parent"))
        tree = stored(moved.union(near).distinct(), "links")
        now = tuple(tree.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("id", "parent"))).first())
        if now == state:
            break
        state = now
    roots = tree.select("parent").distinct().select(F.col("parent").alias("id"), F.col("parent").alias("component"))
    return tree.withColumnRenamed("parent", "component").unionByName(roots)
