"""Link documents whose sets of word n-grams are nearly equal, exactly and at any group size.

Two sets with a Jaccard similarity of t or more share an element among the
first few of each in any common order.  So every document is posted under its
first shingles, those that many documents share coming last, the most shared ones behind all others.  What meets under
one shingle forms tiles of neighbouring set sizes.  In a tile, bitmaps of the
hashed sets are compared: bits that only one of them has count elements the
other lacks, which bounds the overlap from above.  Groups joined by this bound
hold every true link; inside them the sorted shingle arrays are intersected.
Both steps walk a group from one document to its neighbours and compare only
what is not yet reached, so that thousands of copies cost one sweep, not all
pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.llm.graph import components
from cardwise.llm.numbering import broadcast_if_few, stored
from cardwise.llm.text_batches import Words, mixed, text_slices
from cardwise.llm.tokenizing import forget_encoders

#: Rows that are compared with each other at once; a larger tile is dealt into parts, and every two parts meet.
TILE_ROWS = 20_000
#: Shingles of one exact comparison; a larger group is compared part by part.
TILE_SHINGLES = 4_000_000
#: Shingles that are intersected with a set at once, to bound memory.
COMPARED_SHINGLES = 500_000
#: Shingles that come last in the order, at most: those shared most often.
COMMON_SHINGLES = 100_000
#: Bytes of text among which shingles must recur to be counted as shared often.
STRETCH_BYTES = 3_000_000
_COMMON = np.uint64(1 << 63)
NONE_COMMON = np.zeros((2, 0), np.uint64)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, n: int, common: np.ndarray) -> list[np.ndarray]:
    """Sorted distinct shingles of each text; those in ``common`` (sorted shingles, their order) come last and in that order."""
    doc, value = Words(data, bounds, lower=True).shingles(n)
    value = value & ~_COMMON
    if common.size:
        at = np.minimum(np.searchsorted(common[0], value), common.shape[1] - 1)
        value = np.where(common[0, at] == value, common[1, at] | _COMMON, value)
    order = np.argsort(doc, kind="stable")
    cuts = np.searchsorted(doc[order], np.arange(len(bounds)))
    value = value[order]
    return [np.unique(value[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """One bit for each hashed shingle, in a power of two of at least as many bits as there are shingles."""
    size = max(64, 1 << (max(len(shingles), 1) - 1).bit_length())
    bits = np.zeros(size, np.uint8)
    bits[(shingles & np.uint64(size - 1)).astype(np.int64)] = 1
    return np.packbits(bits, bitorder="little").view(np.uint64)


def folded(bits: np.ndarray, words: int) -> np.ndarray:
    """The bitmap of the same set in fewer bits."""
    return np.bitwise_or.reduce(bits.reshape(-1, words), axis=0)


def enough(overlap: np.ndarray, a: int, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether the overlap of sets of sizes ``a`` and ``b`` is at least ``percent`` % of their union."""
    return 100 * overlap >= percent * (a + b - overlap)


def groups(size: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[np.ndarray]:
    """Connected groups of the rows 0 to ``size``; ``near`` picks the neighbours of a row among others."""
    left = np.arange(size)
    while len(left):
        group, front, left = [left[:1]], [int(left[0])], left[1:]
        while front and len(left):
            reached = near(front.pop(), left)
            if reached.any():
                group.append(left[reached])
                front.extend(left[reached].tolist())
                left = left[~reached]
        yield np.concatenate(group)


def near_by_bits(sizes: np.ndarray, bits: np.ndarray, percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """Neighbours that the bit counts do not rule out."""
    def near(row: int, others: np.ndarray) -> np.ndarray:
        mine, theirs = bits[row], bits[others]
        most = np.minimum(sizes[row] - np.bitwise_count(mine & ~theirs).sum(axis=1, dtype=np.int64),
                          sizes[others] - np.bitwise_count(theirs & ~mine).sum(axis=1, dtype=np.int64))
        return enough(most, sizes[row], sizes[others], percent)
    return near


def near_by_sets(sets: list[np.ndarray], percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """Neighbours by the exact intersection of the sorted arrays, tried where the bit counts allow it."""
    sizes = np.array([len(s) for s in sets], np.int64)
    maps = [bitmap(s) for s in sets]
    words = min(map(len, maps))
    by_bits = near_by_bits(sizes, np.stack([folded(m, words) for m in maps]), percent)
    flat, starts = np.concatenate(sets), np.r_[0, np.cumsum(sizes)]

    def near(row: int, others: np.ndarray) -> np.ndarray:
        found = by_bits(row, others)
        picked = others[found]
        if len(picked):
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes[picked]) // COMPARED_SHINGLES)) + 1
            overlap = np.concatenate([overlaps(sets[row], part) for part in np.split(picked, cuts)])
            found[found] = enough(overlap, sizes[row], sizes[picked], percent)
        return found

    def overlaps(mine: np.ndarray, picked: np.ndarray) -> np.ndarray:
        spans = sizes[picked]
        begins = np.r_[0, np.cumsum(spans)[:-1]]
        theirs = flat[np.repeat(starts[picked] - begins, spans) + np.arange(spans.sum())]
        shared = mine[np.minimum(np.searchsorted(mine, theirs), len(mine) - 1)] == theirs
        return np.add.reduceat(shared, begins, dtype=np.int64)

    return near


def key_runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Rows with the same first ``keys`` integer columns, from sorted batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = np.stack([batch.column(i).to_numpy() for i in range(keys)])
        cuts = np.r_[0, np.flatnonzero((columns[:, 1:] != columns[:, :-1]).any(axis=0)) + 1, batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:]):
            key = tuple(columns[:, a])
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            last = key
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def edge_batches(edges: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Gather many short lists of links in batches, without repeats among neighbours."""
    held, size = [], 0
    for pair in edges:
        held.append(np.stack(pair))
        size += held[-1].shape[1]
        if size > 50_000:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.unique(np.hstack(held), axis=1)], ["a", "b"])
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.unique(np.hstack(held), axis=1)], ["a", "b"])


def common_shingles(texts: DataFrame, n: int) -> np.ndarray:
    """Shingles that recur within stretches of the corpus, the most frequent up to a fixed number, and their order by frequency.

    They only decide the order in which shingles are posted, never a result.
    """
    def recurring(sets: list[np.ndarray]) -> pa.RecordBatch:
        value, times = np.unique(np.concatenate(sets), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(value[times > 2].view(np.int64)), pa.array(times[times > 2])], ["shingle", "times"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()
        held, size = [], 0
        for batch in batches:
            for _, data, bounds in text_slices(batch.column(0)):
                held += shingle_sets(data, bounds, n, NONE_COMMON)
                size += len(data)
                if size >= STRETCH_BYTES:
                    yield recurring(held)
                    held, size = [], 0
        if held:
            yield recurring(held)

    rows = (texts.select("text").mapInArrow(count, "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("times"))
            .orderBy(F.desc("times"), "shingle").limit(COMMON_SHINGLES).select("shingle").toArrow())
    found = rows.column(0).to_numpy().view(np.uint64)
    order = np.argsort(found)
    return np.stack([found[order], (len(found) - order).astype(np.uint64)])


def set_signatures(texts: DataFrame, n: int, percent: int, common: np.ndarray) -> DataFrame:
    """Size, checksums, first shingles and bitmap of every document's set."""
    shared = texts.sparkSession.sparkContext.broadcast(common)  # COMMON_SHINGLES numbers at most

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()
        for batch in batches:
            for row, data, bounds in text_slices(batch.column(1)):
                sets = shingle_sets(data, bounds, n, shared.value)
                sizes = np.array([len(s) for s in sets], np.int64)
                first = [s[: len(s) + percent * len(s) // -100 + 1] if len(s) else s for s in sets]
                lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum([len(f) for f in first])], pa.int32()),
                                                 pa.array(np.concatenate(first).view(np.int64)))
                sums = np.array([[s.sum(), mixed(s).sum()] for s in sets], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(sets)), pa.array(sizes), pa.array(sums[:, 0]), pa.array(sums[:, 1]), lists,
                     pa.array([bitmap(s).tobytes() for s in sets], pa.binary())], ["id", "size", "sum1", "sum2", "first", "bits"])

    return texts.mapInArrow(sign, "id long, size long, sum1 long, sum2 long, first array<long>, bits binary")


def _meetings(own: Column, parts: Column) -> Column:
    """Numbers of the tiles to which a row of part ``own`` goes, so that every two of the ``parts`` meet in one."""
    return F.transform(F.sequence(F.lit(0), parts - 1), lambda k: (F.least(k, own) * parts + F.greatest(k, own)).cast("long"))


def bounded_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links that join all documents whose overlap the bitmaps do not rule out.

    ``sets`` are different from each other, so that small ones have no links: a
    set and another with one shingle more are not similar enough.
    """
    sets = sets.where(F.col("size") * (100 - percent) >= percent)
    posted = sets.select("id", F.explode("first").alias("shingle")).repartition("shingle")
    met = (posted.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("id")).alias("ids")).where("n > 1")
           .groupBy("n", "ids").agg(F.min("shingle").alias("shingle"))  # one shingle for each set of documents
           .select("shingle", F.when(F.col("n") > TILE_ROWS, F.ceil(2 * F.col("n") / TILE_ROWS)).otherwise(1).cast("int").alias("parts")))
    band = F.floor(F.log(F.col("size").cast("double")) / math.log(100 / percent)).cast("long")
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    tiles = (posted.join(met, "shingle").join(sets.select("id", "size", "bits"), "id")
             .select("shingle", F.explode(F.array(band, band + 1)).alias("band"), _meetings(own, F.col("parts")).alias("tiles"), "id", "size", "bits")
             .select("shingle", "band", F.explode("tiles").alias("tile"), "id", "size", "bits")
             .repartition("shingle", "band", "tile").sortWithinPartitions("shingle", "band", "tile"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for tile in key_runs(batches, 3):
                ids, sizes = tile["id"].to_numpy(), tile["size"].to_numpy()
                if len(ids) > 1:
                    maps = [np.frombuffer(b, np.uint64) for b in tile["bits"].to_pylist()]
                    words = min(map(len, maps))
                    near = near_by_bits(sizes, np.stack([folded(m, words) for m in maps]), percent)
                    for group in groups(len(ids), near):
                        if len(group) > 1:
                            members = np.sort(ids[group])
                            yield np.full(len(members) - 1, members[0]), members[1:]
        forget_encoders()
        return edge_batches(links())

    return tiles.mapInArrow(compare, "a long, b long")


def exact_links(texts: DataFrame, sizes: DataFrame, blocks: DataFrame, n: int, percent: int) -> DataFrame:
    """Links that join what truly is similar inside each block (``id``, ``component``).

    A block with more shingles than one comparison takes is dealt into parts,
    and every two parts meet in one task.
    """
    blocks = blocks.join(sizes.select("id", "size"), "id")
    parts = blocks.groupBy("component").agg(F.ceil(F.sum("size") / TILE_SHINGLES).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    tiles = (texts.join(broadcast_if_few(blocks.join(parts, "component")), "id").select("component", F.explode(_meetings(own, F.col("parts"))).alias("tile"), "id", "text")
             .repartition("component", "tile").sortWithinPartitions("component", "tile"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for block in key_runs(batches, 2):
                ids = block["id"].to_numpy()
                column = block["text"].combine_chunks()
                column = column if isinstance(column, pa.Array) else column.chunk(0)
                sets = [s for _, data, bounds in text_slices(column) for s in shingle_sets(data, bounds, n, NONE_COMMON)]
                for group in groups(len(ids), near_by_sets(sets, percent)):
                    if len(group) > 1:
                        members = np.sort(ids[group])
                        yield np.full(len(members) - 1, members[0]), members[1:]
        forget_encoders()
        return edge_batches(links())

    return tiles.mapInArrow(compare, "a long, b long")


def ngram_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """Set size and component of every document: ``id_column``, ``n_shingles``, ``component_id``.

    Words are lower-cased (A-Z) runs between white space; a document's set
    holds its ``n``-word shingles, or all its words as one if it has fewer.  Documents
    link when the overlap is ``percent`` % of the union or more; the component is the
    smallest id reachable by links.  Texts without words, NULL included, have
    size 0 and are linked with nothing.  Ids are integers without NULLs; rows that repeat an id
    and its text stay rows of their own.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sets = stored(set_signatures(texts, n, percent, common_shingles(texts, n)), "shingle-sets")
    same = ["size", "sum1", "sum2"]
    classes = stored(sets.where("size > 0").groupBy(*same).agg(F.min("id").alias("first_id")), "equal-sets")
    single = sets.join(classes.select(F.col("first_id").alias("id")), "id", "left_semi").where("size > 0").dropDuplicates(["id", *same])
    blocks = components(bounded_links(single, percent))
    labels = components(exact_links(texts, single, blocks, n, percent))
    return (sets.select("id", *same).join(classes, same, "left").join(labels.withColumnRenamed("id", "first_id"), "first_id", "left")
            .select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"), F.coalesce("component", "first_id", "id").alias("component_id")))


def keep_one_each(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """One row of each group of nearly equal documents: the one with the smallest id, NULL coming last.

    Rows are told apart by id and text together, so an id may be missing or
    stand for several texts.  Of rows that repeat both, one stays.
    """
    keyed = docs.withColumn("__key", F.xxhash64(id_column, text_column))
    found = ngram_components(keyed, "__key", text_column, **options).groupBy("__key").agg(F.min("component_id").alias("component"), F.count(F.lit(1)).alias("times"))
    ids = keyed.groupBy("__key").agg(F.min(id_column).alias("id"))
    rows = stored(found.join(ids, "__key"), "near-groups")
    first = rows.groupBy("component").agg(F.min(F.struct(F.col("id").isNull(), "id", "__key")).alias("first")).select("first.__key")
    copies = stored(rows.join(first, "__key", "left_anti").select("__key"), "copies")
    left = keyed.join(broadcast_if_few(copies), "__key", "left_anti")
    repeated = rows.where("times > 1").join(first, "__key", "left_semi").select("__key")
    if not repeated.isEmpty():
        repeated = broadcast_if_few(stored(repeated, "repeated"))  # so that only repeated texts are sorted
        left = left.join(repeated, "__key", "left_anti").unionByName(left.join(repeated, "__key", "left_semi").dropDuplicates(["__key"]))
    return left.select(*docs.columns)
