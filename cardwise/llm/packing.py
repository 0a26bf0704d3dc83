"""Pack documents into training sequences of a fixed number of tokens.

Documents are cut into pieces only where they exceed a sequence.  Pieces of
equal length are interchangeable, so best fit runs on the number of pieces of
each length - at most as many numbers as a sequence has tokens - and every
piece then looks up its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.llm.numbering import numbered
from cardwise.llm.token_files import encoded_texts

PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long"


@dataclass(frozen=True)
class Capacity:
    """What one sequence may hold; ``attention`` is the sum of squared document lengths."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048**2

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.documents, self.attention], np.int64)


@dataclass(frozen=True)
class Places:
    """Where the pieces of each length go.

    Row ``i`` serves the pieces of ``length[i]`` from rank ``rank[i]`` on: they
    fill sequences from ``sequence[i]`` on, ``each[i]`` in each, from
    ``offset[i]`` on.
    """

    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    each: np.ndarray
    offset: np.ndarray
    n_sequences: int

    def of(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces given by length and rank."""
        row = np.searchsorted(self._key(self.length, self.rank), self._key(length, rank), "right") - 1
        ahead = rank - self.rank[row]
        return self.sequence[row] + ahead // self.each[row], self.offset[row] + ahead % self.each[row] * length

    @staticmethod
    def _key(length: np.ndarray, rank: np.ndarray) -> np.ndarray:
        return length.astype(np.int64) << 44 | rank.astype(np.int64)


def best_fit(counts: dict[int, int], capacity: Capacity = Capacity(), weights: tuple[float, float, float] = (1.0, 0.01, 0.01),
             score: str = "norm") -> Places:
    """Vector best fit, longest pieces first.

    Sequences with the same room left are handled together.  Among those with
    room for a piece in tokens, documents and attention, ``norm`` takes the one
    that would keep the smallest weighted norm of room, ``dot`` the one with
    the largest weighted dot product of room and piece.  A piece that exceeds
    the capacity even alone is refused.
    """
    full = capacity.vector()
    scale = np.asarray(weights) / full.astype(float) ** 2
    room = np.zeros((0, 3), np.int64)
    first, many = np.zeros(0, np.int64), np.zeros(0, np.int64)
    n_sequences, rows = 0, []
    for length in sorted(counts, reverse=True):
        item, left, rank = np.array([length, 1, length * length], np.int64), int(counts[length]), 0
        if (item > full).any():
            raise ValueError(f"a piece of {length} tokens exceeds the capacity of a sequence")
        room_shortest = room[:, 0] >= min(counts)  # what has no room for the shortest piece is closed
        room, first, many = room[room_shortest], first[room_shortest], many[room_shortest]
        while left:
            fits = np.flatnonzero((room >= item).all(axis=1))
            if len(fits):
                after = room[fits] - item
                value = (after.astype(float) ** 2) @ scale if score == "norm" else -(room[fits].astype(float) * item) @ scale
                best = fits[np.argmin(value)]
                space, start, number = room[best], first[best], many[best]
                each = int((space // item).min())
            else:
                each = int((full // item).min())
                space, start, number = full, n_sequences, -(-left // each)
                n_sequences += number
                room, first, many = np.vstack([room, full]), np.append(first, start), np.append(many, number)
                best = len(room) - 1
            rows.append((length, rank, start, each, full[0] - space[0]))
            filled, rest = divmod(min(left, each * int(number)), each)
            parts = [(space - each * item, start, filled)]
            if rest:
                parts.append((space - rest * item, start + filled, 1))
            parts.append((space, start + filled + bool(rest), number - filled - bool(rest)))
            parts = [p for p in parts if p[2] > 0]
            room = np.vstack([np.delete(room, best, 0), *[p[0] for p in parts]])
            first = np.append(np.delete(first, best), [p[1] for p in parts])
            many = np.append(np.delete(many, best), [p[2] for p in parts])
            rank += filled * each + rest
            left -= filled * each + rest
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return Places(*table.T, n_sequences=int(n_sequences))


def piece_cutter(tokenizer: str, capacity: int, end_id: int, spaced: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What cuts every encoded text, end id included, into pieces of at most ``capacity`` tokens.

    It takes batches of ids and texts and makes ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the document
    before it), ``length`` and ``ids_crc32``, by which a writer that encodes
    the text again can tell that it has the planned ids.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, found = batch.column(0).to_pylist(), []
            for row, ids in encoded_texts(batch.column(1), tokenizer, spaced, end_id):
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at: at + 4 * capacity]
                    found.append((keys[row], piece, at // 4, len(part) // 4, zlib.crc32(part)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64()))],
                                                 ["doc_id", "piece", "start", "length", "ids_crc32"])

    return cut


def pack_documents(docs: DataFrame, tokenizer: str, capacity: Capacity = Capacity(), id_column: str = "doc_id",
                   text_column: str = "text", end_id: int = 0, spaced: bool = False) -> DataFrame:
    """Plan the sequences: every piece of every document with its ``sequence_id`` and ``offset``.

    NULL and empty texts are the end id alone; repeated rows are packed each;
    an empty table needs no sequence.  Offsets leave no gap from 0 on.
    """
    longest = int(min(capacity.tokens, capacity.attention**0.5))
    texts = docs.select(F.col(id_column).cast("long"), F.col(text_column))
    ranked, sizes = numbered(texts, "length", "rank", piece_cutter(tokenizer, longest, end_id, spaced), PIECES)
    places = best_fit({r["length"]: r["n_rows"] for r in sizes.collect()}, capacity)  # one row a length

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = places.of(length.to_numpy(np.int64), rank.to_numpy(np.int64))
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    return (ranked.withColumn("place", place("length", "rank"))
            .select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "place.*"))
