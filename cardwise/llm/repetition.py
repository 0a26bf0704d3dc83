"""Drop documents that repeat themselves, are too short or are mostly symbols.

The measure is coverage: the share of a document's characters that lie inside
word n-grams, or lines, which occur more than once in it.  Rolling hashes of
several n-gram lengths are computed for a whole batch of texts with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cardwise.llm.text_batches import Words, mixed, text_slices

#: Largest share of word characters inside repeated n-grams, by words per n-gram.
MAX_REPEATED = {5: 0.30, 7: 0.25, 10: 0.20}
#: Largest share of word characters in lines that repeat an earlier line.
MAX_REPEATED_LINES = 0.30
#: Largest number of symbol characters per word.
MAX_SYMBOLS_PER_WORD = 0.5
MIN_WORDS = 50
#: Largest share, in percent, of words inside repeated windows of three words.
MAX_REPEATED_WORDS = 50

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring ``bounds``."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key occurs more than once, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later = np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    several = later.copy()
    several[order[:-1][same]] = True
    return several, later


def covered_words(words: Words, n: int) -> np.ndarray:
    """Which words lie in a window of ``n`` words that its text has twice or more."""
    at, value = words.grams(n)
    edge = np.zeros(len(words.hash) + 1, np.int64)
    if len(at):
        several, _ = _repeated(mixed(value + words.doc[at].astype(np.uint64)))
        np.add.at(edge, at[several], 1)
        np.add.at(edge, at[several] + n, -1)
    return np.cumsum(edge[:-1]) > 0


def line_starts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First words of the lines that have a word, and a hash of each such line's text.

    Lines are equal if their characters are, white space included.
    """
    feeds = np.flatnonzero(words.data == 10)
    line = np.searchsorted(feeds, words.start) + words.doc  # grows with each line feed and each text
    first = np.flatnonzero(np.r_[True, line[1:] != line[:-1]]) if len(line) else np.zeros(0, np.int64)
    begin = np.r_[0, feeds + 1][np.searchsorted(feeds, words.start[first])]
    begin = np.maximum(begin, words.bounds[words.doc[first]])
    stop = np.r_[feeds, len(words.data)][np.searchsorted(feeds, words.start[first])]
    stop = np.minimum(stop, words.bounds[words.doc[first] + 1])
    return first, words.span_hash(begin, stop)


def measure(data: np.ndarray, bounds: np.ndarray, lengths: tuple[int, ...]) -> dict[str, np.ndarray]:
    """Counts and coverage of each text of a slice."""
    words = Words(data, bounds)
    begins = np.zeros(len(data) + 1, np.int64)  # UTF-8 bytes that begin a code point
    np.cumsum((data & 0xC0) != 0x80, out=begins[1:])
    chars = begins[words.end] - begins[words.start]
    total = _sums(chars, words.first)
    out = {"n_words": words.counts(), "word_chars": total, "n_symbols": _sums(_SYMBOL[data], bounds)}

    first, line = line_starts(words)
    _, later = _repeated(mixed(line + words.doc[first].astype(np.uint64)))
    out["n_dup_lines"] = np.bincount(words.doc[first[later]], minlength=words.n_docs)
    in_later = np.repeat(later, np.diff(np.r_[first, len(words.hash)]))
    out["n_repeat_words"] = _sums(covered_words(words, 3), words.first)

    share = np.maximum(total, 1)
    out["line_coverage"] = _sums(chars * in_later, words.first) / share
    for n in lengths:
        out[f"coverage_{n}"] = _sums(chars * covered_words(words, n), words.first) / share
    return out


def repetition_report(docs: DataFrame, text_column: str = "text", keep: tuple[str, ...] = ("doc_id",),
                      max_repeated: Mapping[int, float] = MAX_REPEATED) -> DataFrame:
    """Counts, coverage and verdict for every whole text, beside the columns ``keep``.

    ``base_failed``: fewer than 50 words, or over half of the words in repeated
    three-word windows.  ``kept`` is false for those, and for texts beyond one
    of the coverage limits or with many symbols.  NULL and empty texts have no
    words and fail.  The rows of ``docs`` are judged one by one; repeated rows
    and other columns do not matter.
    """
    lengths = tuple(sorted(max_repeated))
    shares = ["line_coverage", *[f"coverage_{n}" for n in lengths]]
    schema = T.StructType([*[docs.schema[c] for c in keep], *[T.StructField(c, T.LongType()) for c in _COUNTS],
                           *[T.StructField(c, T.DoubleType()) for c in shares],
                           T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_slices(batch.column(len(keep))):
                found = measure(data, bounds, lengths)
                failed = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED_WORDS * found["n_words"])
                bad = failed | (found["line_coverage"] > MAX_REPEATED_LINES) | (found["n_symbols"] > MAX_SYMBOLS_PER_WORD * found["n_words"])
                for n in lengths:
                    bad = bad | (found[f"coverage_{n}"] > max_repeated[n])
                columns = [*[batch.column(i).slice(row, len(failed)) for i in range(len(keep))],
                           *[pa.array(found[c].astype(np.int64)) for c in _COUNTS], *[pa.array(found[c]) for c in shares],
                           pa.array(failed), pa.array(~bad)]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.select(*keep, text_column).mapInArrow(judge, schema)
