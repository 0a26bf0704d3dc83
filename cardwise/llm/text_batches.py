"""Words and word n-grams of many texts at once, as numpy arrays.

A batch of texts is one UTF-8 buffer with document offsets.  Words are maximal
runs without the six ASCII white-space characters; each gets a 64-bit hash that
depends only on its bytes, and so does each n-gram of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text whose arrays are held at once; one longer text is held alone.
SLICE_BYTES = 1_000_000

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_GRAM_FACTORS = np.random.default_rng(20240301).integers(1, 2**62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = _inverses = np.ones(1, np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), _BASE, np.uint64)
        back = np.full(len(steps), pow(_BASE, -1, 2**64), np.uint64)
        steps[0] = back[0] = 1
        _powers, _inverses = np.cumprod(steps), np.cumprod(back)
    return _powers, _inverses


class Words:
    """The words of some texts.

    ``data`` are the bytes, ``bounds`` the offsets of the texts in it; word
    ``i`` is ``data[start[i]:end[i]]`` in text ``doc[i]`` with hash ``hash[i]``;
    the words of text ``d`` are ``first[d]`` to ``first[d + 1]``.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, lower: bool = False):
        self.data = LOWER[data] if lower else data
        self.bounds = bounds
        self.n_docs = len(bounds) - 1
        inside = ~_WHITE[data]
        edge = np.diff(np.r_[False, inside, False].astype(np.int8)) != 0
        joined = bounds[1:-1]
        joined = joined[(joined > 0) & (joined < len(data))]
        joined = np.unique(joined[inside[joined] & inside[joined - 1]]) if len(joined) else joined
        cuts = np.flatnonzero(edge)
        if len(joined):  # a word that ends where the next text begins
            cuts = np.sort(np.concatenate([cuts, joined, joined]))
        self.start, self.end = cuts[::2], cuts[1::2]
        self.doc = np.searchsorted(bounds, self.start, "right") - 1
        self.first = np.searchsorted(self.start, bounds)
        powers, self._inverses = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * powers[: len(data)], out=self._sums[1:])
        self.hash = self.span_hash(self.start, self.end)

    def span_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes from ``start`` to ``end``, wherever they stand."""
        return mixed((self._sums[end] - self._sums[start]) * self._inverses[start])

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every window of ``n`` words inside one text."""
        if len(self.hash) < n:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        last = len(self.hash) - n + 1
        at = np.flatnonzero(self.doc[:last] == self.doc[n - 1:])
        value = np.zeros(last, np.uint64)
        for j in range(n):
            value += self.hash[j: last + j] * _GRAM_FACTORS[j]
        return at, mixed(value[at] + np.uint64(n))

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Text and hash of its ``n``-word shingles; a shorter text is one shingle of all its words."""
        at, value = self.grams(n)
        docs, values, counts = [self.doc[at]], [value], self.counts()
        for k in range(1, n):
            short = np.flatnonzero(counts == k)
            if len(short):
                h = np.zeros(len(short), np.uint64)
                for j in range(k):
                    h += self.hash[self.first[short] + j] * _GRAM_FACTORS[j]
                docs.append(short)
                values.append(mixed(h + np.uint64(k)))
        return np.concatenate(docs), np.concatenate(values)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of at most ``limit`` bytes (one longer text stays whole).

    Yields the first row, the bytes and the offsets of each run; NULL is an empty text.
    Memory of earlier batches, which Arrow would keep for later ones, is given back.
    """
    pa.default_memory_pool().release_unused()
    column = column.fill_null("") if column.null_count else column
    if not len(column):
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, kind, len(column) + 1, column.offset * kind().itemsize).astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        yield row, data[bounds[row]: bounds[stop]], bounds[row: stop + 1] - bounds[row]
        row = stop
