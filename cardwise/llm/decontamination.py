"""Find passages of a benchmark inside documents, word edits included.

Windows as long as the benchmark's short items, or as a stretch of its long ones,
slide over every document, and each gets a 64-bit SimHash of its word pairs.  Fingerprints are compared in four
blocks of 16 bits: two that differ in at most 11 bits agree in some block up to
two bits, so tables of all values within two bits of an item's block find every
fingerprint in that radius.  What they find is compared with the item by the
weighted similarity of its five-word shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwise.llm.text_batches import Words, text_slices

SHINGLE_WORDS = 5
RADIUS = 11
#: Windows of items that one pass over the documents looks for; more take more passes.
WINDOWS_PER_PASS = 40_000
#: Window lengths grow by this factor; a short item is found by its first and its last window.
GROWTH = 1.25
#: Items of this many words or more are found by short windows along the whole item.  Single edits that leave it
#: similar enough leave a stretch of 32 words or more untouched, and any such stretch holds one of these windows.
LONG_ITEM, LONG_ITEM_WINDOW, STEP = 64, 22, 11

_LANES = np.array([sum(((byte >> i) & 1) << (8 * i) for i in range(8)) for byte in range(256)], np.uint64)
_HIGH = np.uint64(0x8080808080808080)
_ONES = np.uint64(0x0101010101010101)
_GATHER = np.uint64(0x0002040810204081)
_NEAR = np.array([sum(1 << i for i in flips) for k in range(3) for flips in combinations(range(16), k)], np.int64)


def pair_sums(words: Words) -> list[np.ndarray]:
    """Running counts of set bits over the hashes of neighbouring words, eight bits to a number."""
    value = np.zeros(len(words.hash), np.uint64)
    at, grams = words.grams(2)
    value[at] = grams
    sums = []
    for lane in range(8):
        total = np.zeros(len(value) + 1, np.uint64)
        np.cumsum(_LANES[((value >> np.uint64(8 * lane)) & np.uint64(255)).astype(np.int64)], out=total[1:])
        sums.append(total)
    return sums


def fingerprints(sums: list[np.ndarray], start: np.ndarray, length: int) -> np.ndarray:
    """SimHash of the windows of ``length`` words: each bit as most word pairs have it."""
    pairs = length - 1
    threshold = np.uint64(128 - (pairs // 2 + 1)) * _ONES
    out = np.zeros(len(start), np.uint64)
    for lane, total in enumerate(sums):
        counts = total[start + pairs] - total[start] + threshold
        out |= (((counts & _HIGH) >> np.uint64(7)) * _GATHER >> np.uint64(49) & np.uint64(255)) << np.uint64(8 * lane)
    return out


def item_windows(n_words: int) -> tuple[int, list[int]]:
    """Length and first words of the windows by which an item is found."""
    length = SHINGLE_WORDS
    if n_words >= LONG_ITEM:
        length = LONG_ITEM_WINDOW
        return length, [*range(0, n_words - length, STEP), n_words - length]
    while (longer := max(length + 1, int(length * GROWTH))) <= n_words:
        length = longer
    return length, sorted({0, n_words - length})


@dataclass(frozen=True)
class Windows:
    """Fingerprints of one window length, found by any block within two bits."""

    length: int
    item: np.ndarray
    shift: np.ndarray
    print: np.ndarray
    begins: np.ndarray
    entries: np.ndarray

    @classmethod
    def of(cls, length: int, item: np.ndarray, shift: np.ndarray, value: np.ndarray) -> Windows:
        begins, entries = [], []
        for block in range(4):
            near = ((value >> np.uint64(16 * block)) & np.uint64(0xFFFF)).astype(np.int64)[:, None] ^ _NEAR
            order = np.argsort(near.ravel(), kind="stable")
            begins.append(np.searchsorted(near.ravel()[order], np.arange(65537)))
            entries.append(order // len(_NEAR))
        return cls(length, item, shift, value, np.array(begins), np.array(entries))

    def search(self, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``value`` and in the items' fingerprints of all pairs within the radius."""
        found = []
        for block in range(4):
            key = ((value >> np.uint64(16 * block)) & np.uint64(0xFFFF)).astype(np.int64)
            begin, many = self.begins[block][key], self.begins[block][key + 1] - self.begins[block][key]
            row = np.repeat(np.arange(len(value)), many)
            entry = self.entries[block][np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many) + np.repeat(begin, many)]
            close = np.bitwise_count(value[row] ^ self.print[entry]) <= RADIUS
            found.append(row[close] * len(self.item) + entry[close])
        both = np.unique(np.concatenate(found))
        return both // len(self.item), both % len(self.item)


@dataclass(frozen=True)
class Benchmark:
    """Items ready to be searched; ``shingles`` are sorted, ``weights`` tell common ones from rare."""

    ids: list
    n_words: np.ndarray
    shingles: list[np.ndarray]
    windows: list[Windows]
    known: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, ids: list, texts: list[str]) -> Benchmark:
        column = pa.array(texts, pa.string())
        words = [Words(data, bounds, lower=True) for _, data, bounds in text_slices(column, 1)]  # each item alone
        kept = [i for i, w in enumerate(words) if len(w.hash) >= SHINGLE_WORDS]
        ids, words = [ids[i] for i in kept], [words[i] for i in kept]
        sets = [np.unique(w.grams(SHINGLE_WORDS)[1]) for w in words]
        known, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]), return_counts=True)
        by_length: dict[int, list] = {}
        for i, w in enumerate(words):
            length, shifts = item_windows(len(w.hash))
            prints = fingerprints(pair_sums(w), np.array(shifts), length)
            by_length.setdefault(length, []).extend((i, shift, p) for shift, p in zip(shifts, prints))
        windows = [Windows.of(n, *(np.array(c) for c in zip(*rows))) for n, rows in sorted(by_length.items())]
        return cls(ids, np.array([len(w.hash) for w in words], np.int64), sets, windows, known, 1.0 / times)

    def weight(self, shingles: np.ndarray) -> np.ndarray:
        """One over the number of items that have the shingle; 1 if none has."""
        at = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        return np.where(self.known[at] == shingles, self.weights[at], 1.0)

    def similarity(self, item: int, shingles: np.ndarray) -> float:
        """Weight of the shared shingles over the weight of all."""
        own, other = self.shingles[item], np.unique(shingles)
        shared = self.weight(np.intersect1d(own, other, assume_unique=True)).sum()
        total = self.weight(own).sum() + self.weight(other).sum() - shared
        return float(shared / total) if total else 0.0

    def search(self, data: np.ndarray, bounds: np.ndarray, least: float) -> dict[tuple[int, int], tuple[float, int]]:
        """Best similarity and first word of every item found in every text."""
        words = Words(data, bounds, lower=True)
        sums = pair_sums(words)
        at, grams = words.grams(SHINGLE_WORDS)
        best: dict[tuple[int, int], tuple[float, int]] = {}
        compared: set[tuple[int, int, int]] = set()  # windows of one item often lead to the same place
        for w in self.windows:
            start = np.arange(len(words.hash) - w.length + 1)
            start = start[words.doc[start] == words.doc[start + w.length - 1]] if len(start) else start
            row, entry = w.search(fingerprints(sums, start, w.length))
            for position, e in zip(start[row].tolist(), entry.tolist()):
                item, doc = int(w.item[e]), int(words.doc[position])
                first = max(position - int(w.shift[e]), int(words.first[doc]))
                if (doc, item, first) in compared:
                    continue
                compared.add((doc, item, first))
                last = min(first + int(self.n_words[item]), int(words.first[doc + 1])) - SHINGLE_WORDS + 1
                a, b = np.searchsorted(at, [first, last])
                value = self.similarity(item, grams[a:b])
                if value >= least and value > best.get((doc, item), (0.0, 0))[0]:
                    best[doc, item] = value, first - int(words.first[doc])
        return best


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text_column: str = "text", least: float = 0.8) -> DataFrame:
    """Every document that holds a passage like a benchmark item: id, item, ``similarity`` and ``first_word``.

    One row for each document row and item, with the best place.  Items of
    fewer than five words, and NULL texts on either side, match nothing;
    repeated documents are reported each.  Benchmarks of any size are searched
    in passes of a bounded number of windows.
    """
    schema = T.StructType([docs.schema[id_column], T.StructField(item_column, benchmark.schema[item_column].dataType),
                           T.StructField("similarity", T.DoubleType()), T.StructField("first_word", T.LongType())])
    context, texts = docs.sparkSession.sparkContext, docs.where(F.col(text_column).isNotNull()).select(id_column, text_column)

    def one_pass(items: list) -> DataFrame:
        shared = context.broadcast(Benchmark.of([i for i, _ in items], [t for _, t in items]))  # WINDOWS_PER_PASS windows

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            b, kind = shared.value, None
            for batch in batches:
                for row, data, bounds in text_slices(batch.column(1)) if b.windows else ():
                    hits = sorted(b.search(data, bounds, least).items())
                    if hits:
                        ids = batch.column(0).take(pa.array([row + d for (d, _), _ in hits]))
                        yield pa.RecordBatch.from_arrays(
                            [ids, pa.array([b.ids[i] for (_, i), _ in hits], kind), pa.array([v for _, (v, _) in hits]), pa.array([p for _, (_, p) in hits], pa.int64())], schema.names)

        return texts.mapInArrow(search, schema)

    found = None
    for items in item_passes(benchmark, item_column, item_text_column):
        found = one_pass(items) if found is None else found.unionByName(one_pass(items))
    return found


def item_passes(benchmark: DataFrame, item_column: str, item_text_column: str) -> Iterator[list[tuple]]:
    """Ids and texts of all items, as many at once as one pass looks for; at least one list."""
    held: list[tuple] = []
    windows = 0
    for r in benchmark.where(F.col(item_text_column).isNotNull()).select(item_column, item_text_column).toLocalIterator():
        more = len(item_windows(len(r[1].split()))[1])
        if held and windows + more > WINDOWS_PER_PASS:
            yield held
            held, windows = [], 0
        held.append(tuple(r))
        windows += more
    yield held


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_column: str = "text",
                  item_column: str = "item_id", item_text_column: str = "text", least: float = 0.8) -> DataFrame:
    """The rows of ``docs`` whose text holds no passage like a benchmark item; each row is judged by its own text."""
    at = docs.columns.index(text_column)

    def one_pass(rows: DataFrame, items: list) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(Benchmark.of([i for i, _ in items], [t for _, t in items]))  # WINDOWS_PER_PASS windows

        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, data, bounds in text_slices(batch.column(at)):
                    stays = np.ones(len(bounds) - 1, bool)
                    stays[[d for d, _ in shared.value.search(data, bounds, least)]] = False
                    yield batch.slice(row, len(stays)).filter(pa.array(stays))

        return rows.mapInArrow(clean, docs.schema)

    for items in item_passes(benchmark, item_column, item_text_column):
        docs = one_pass(docs, items)
    return docs
