"""Align the tokens of two tokenizers over the same texts, and weigh their links over the corpus.

A byte-level tokenizer (A) and a SentencePiece model (B) cut a text into
different tokens.  Where a token of each ends at the same byte, the text can be
divided: an interval looks for such a shared end near its middle, by bisection
in the ends of the other side, and both halves go on alike.  What has no shared
end inside is a group.  All intervals of a batch of texts take each step
together.

Tokens whose bytes overlap are linked.  How many documents hold a link tells
which token of B usually stands for one of A.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.llm.numbering import stored
from cardwise.llm.text_batches import text_slices
from cardwise.llm.tokenizing import encoder

#: Links that are joined by broadcast, at most: those that most documents hold.
FREQUENT_LINKS = 1_000_000
#: Bytes of text that are aligned at once; one longer text is aligned alone.
ALIGNED_BYTES = 500_000
#: Words whose ids on the second side a worker remembers; beyond that it starts anew.
REMEMBERED = 250_000

LINK = "struct<a:int,b:int,times:int>"


def shared_cut_groups(ends_a: np.ndarray, ends_b: np.ndarray, docs_a: np.ndarray, docs_b: np.ndarray) -> np.ndarray:
    """Groups of aligned tokens, in order: first and last-but-one index in A, and the same in B (4 columns).

    ``ends_a`` and ``ends_b`` are the rising bytes at which tokens end; text
    ``d`` has the tokens ``docs_a[d]`` to ``docs_a[d + 1]`` of A.
    """
    todo = np.stack([docs_a[:-1], docs_a[1:], docs_b[:-1], docs_b[1:]], axis=1)
    todo = todo[todo[:, 1] > todo[:, 0]]
    radius = np.zeros(len(todo), np.int64)
    done = []
    while len(todo):
        a, stop = todo[:, 0], todo[:, 1] - 1  # the last token's end is the interval's own
        middle = (a + stop) // 2
        low, high = np.maximum(a, middle - radius), np.minimum(stop, middle + radius + 1)
        high = np.where(todo[:, 3] - todo[:, 2] > 1, high, low)  # a single token of B has no end inside
        n = np.maximum(high - low, 0)
        owner = np.repeat(np.arange(len(todo)), n)
        tried = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + low[owner]
        at = np.searchsorted(ends_b, ends_a[tried])
        shared = np.flatnonzero(ends_b[at] == ends_a[tried])
        owner, tried, at = owner[shared], tried[shared], at[shared]
        if radius.any():
            nearest = np.lexsort((np.abs(tried - middle[owner]), owner))
            owner, tried, at = owner[nearest], tried[nearest], at[nearest]
        first = np.r_[True, owner[1:] != owner[:-1]] if len(owner) else np.zeros(0, bool)
        owner, tried, at = owner[first], tried[first] + 1, at[first] + 1
        cut = todo[owner]
        left = np.stack([cut[:, 0], tried, cut[:, 2], at], axis=1)
        right = np.stack([tried, cut[:, 1], at, cut[:, 3]], axis=1)
        open_ = np.ones(len(todo), bool)
        open_[owner] = False
        whole = open_ & ((n == 0) | ((low == a) & (high == stop)))
        done.append(todo[whole])
        wider = open_ & ~whole
        radius = np.r_[np.zeros(2 * len(owner), np.int64), radius[wider] * 4 + 1]
        todo = np.concatenate([left, right, todo[wider]])
    groups = np.concatenate(done) if done else np.zeros((0, 4), np.int64)
    return groups[np.argsort(groups[:, 0])]


class TokenBytes:
    """The bytes of a vocabulary's tokens."""

    def __init__(self, tokens: list[bytes]):
        self.flat = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def __len__(self) -> int:
        return len(self.sizes)

    def spell(self, ids: np.ndarray, text: np.ndarray) -> bool:
        """Whether the tokens' bytes make up ``text``."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        if not len(ids) or ends[-1] != len(text):
            return False
        return np.array_equal(self.flat[np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(len(text))], text)


class TokenPair:
    """Both tokenizers of an alignment and the bytes of their tokens."""

    def __init__(self, tokenizer: str, model: str):
        import sentencepiece

        self.encode_a = encoder(tokenizer, True, specials=False)
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=model)
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]  # bytes that byte-level entries write as themselves
        rest = [b for b in range(256) if b not in set(printable)]
        byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(rest)}
        vocabulary = self.encode_a.tokenizer.get_vocab(with_added_tokens=False)
        tokens = [b""] * (max(vocabulary.values()) + 1)
        for entry, i in vocabulary.items():
            tokens[i] = bytes(map(byte_of.__getitem__, entry)) if all(c in byte_of for c in entry) else entry.encode()
        pieces = [self._piece_bytes(i) for i in range(self.pieces.get_piece_size())]
        self.side_a, self.side_b = TokenBytes(tokens), TokenBytes(pieces)
        self.known: dict[str, bytes] | None = None if any(b" " in p.lstrip(b" ") for p in pieces) else {}
        self.labels = [f"{i}{mark}" for mark, side in ((",", tokens), ("|", tokens), (",", pieces), (";", pieces)) for i in range(len(side))]

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def _pieces_of(self, texts: list[str]) -> list[bytes]:
        """Ids of B as unsigned 32-bit integers.  No piece crosses the gap between words, so words between single spaces are looked up."""
        def encode(parts: list[str]) -> Iterator[bytes]:
            return (pack(f"<{len(ids)}I", *ids) for ids in self.pieces.encode(parts, num_threads=1))

        found: list[bytes | None] = [None] * len(texts)
        if self.known is not None:
            if len(self.known) > REMEMBERED:
                self.known.clear()
            words = {i: t.split(" ") for i, t in enumerate(texts) if t and "  " not in t and t[0] != " " != t[-1]}
            new = list(set(chain.from_iterable(words.values())).difference(self.known))
            self.known.update(zip(new, encode(new)))
            for i, parts in words.items():
                found[i] = b"".join(map(self.known.__getitem__, parts))
        rest = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(rest, encode([texts[i] for i in rest])):
            found[i] = ids
        return found

    def tokens(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of each text on both sides; none where a side does not give the text back byte by byte."""
        found_a = [np.frombuffer(x, "<u4").astype(np.int64) for x in self.encode_a([" " + t for t in texts])]
        found_b = [np.frombuffer(x, "<u4").astype(np.int64) for x in self._pieces_of(texts)]
        none = np.zeros(0, np.int64)
        for i, text in enumerate(texts):
            whole = np.frombuffer((" " + text).encode(), np.uint8)
            if not text or not (self.side_a.spell(found_a[i], whole) and self.side_b.spell(found_b[i], whole)):
                found_a[i] = found_b[i] = none
        return found_a, found_b


_pairs: dict[tuple[str, str], TokenPair] = {}


def _token_pair(tokenizer: str, model: str) -> TokenPair:
    if (tokenizer, model) not in _pairs:
        _pairs[tokenizer, model] = TokenPair(tokenizer, model)
    return _pairs[tokenizer, model]


def aligned_slice(pair: TokenPair, texts: list[str]) -> list[pa.Array]:
    """Token, group and link counts, groups as text, and distinct links of each text."""
    found_a, found_b = pair.tokens(texts)
    n_a, n_b = (np.array([len(x) for x in side], np.int64) for side in (found_a, found_b))
    docs_a, docs_b = (np.r_[0, np.cumsum(n)] for n in (n_a, n_b))
    a, b = np.concatenate(found_a), np.concatenate(found_b)
    ends_a, ends_b = np.cumsum(pair.side_a.sizes[a]), np.cumsum(pair.side_b.sizes[b])
    groups = shared_cut_groups(ends_a, ends_b, docs_a, docs_b)

    # Tokens in the order of the text form: each group's A tokens, then its B tokens.
    codes = np.empty(len(a) + len(b), np.int64)
    codes[np.arange(len(a)) + np.repeat(groups[:, 2], groups[:, 1] - groups[:, 0])] = a
    codes[groups[:, 1] - 1 + groups[:, 2]] += len(pair.side_a)
    codes[np.arange(len(b)) + np.repeat(groups[:, 1], groups[:, 3] - groups[:, 2])] = b + 2 * len(pair.side_a)
    codes[groups[:, 1] + groups[:, 3] - 1] += len(pair.side_b)
    at = (docs_a + docs_b).tolist()
    written = ["".join(map(pair.labels.__getitem__, codes[x:y].tolist()))[:-1] for x, y in zip(at[:-1], at[1:])]

    # Between two neighbouring ends of either side lies the overlap of one token of each.
    ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
    ends = ends[np.r_[True, ends[1:] != ends[:-1]]] if len(ends) else ends
    link_a, link_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
    doc = np.searchsorted(docs_a, link_a, "right") - 1
    ids = np.int64(len(pair.side_b))
    keys, times = np.unique((doc * len(pair.side_a) + a[link_a]) * ids + b[link_b], return_counts=True)
    rows, names = keys // ids, ["a", "b", "times"]
    columns = [pa.array(x.astype(np.int32)) for x in (rows % len(pair.side_a), keys % ids, times)]
    offsets = np.searchsorted(rows // len(pair.side_a), np.arange(len(texts) + 1))
    links = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.StructArray.from_arrays(columns, names))
    n_groups = np.diff(np.searchsorted(groups[:, 0], docs_a))
    return [pa.array(x) for x in (n_a, n_b, n_groups, np.bincount(doc, minlength=len(texts)))] + [pa.array(written), links]


def align_texts(docs: DataFrame, tokenizer: str, model: str, text_column: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Align both tokenizers over every whole text, beside the columns ``keep``.

    The texts are read with a space before them.  ``groups`` lists the groups as
    ``a1,a2|b1;a3|b2,b3`` in token ids; ``links`` holds the distinct pairs of
    overlapping tokens and how often each occurs; ``n_a``, ``n_b``, ``n_groups``
    and ``n_links`` count them.  NULL and empty texts, and those that one of the
    tokenizers does not reproduce byte by byte, have no tokens: zeros, an empty
    text and an empty list.  Rows are aligned one by one, repeated ones too.
    """
    texts = docs.select(*keep, F.col(text_column).alias("__text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        pair = _token_pair(tokenizer, model)
        for batch in batches:
            for row, data, bounds in text_slices(batch.column(batch.num_columns - 1), ALIGNED_BYTES):
                raw = data.tobytes()
                found = aligned_slice(pair, [raw[x:y].decode("utf-8", "replace") for x, y in zip(bounds[:-1], bounds[1:])])
                yield pa.RecordBatch.from_arrays([*[c.slice(row, len(bounds) - 1) for c in batch.columns[:-1]], *found], names)

    out = docs.select(*keep, *[F.lit(0).cast("long").alias(c) for c in ("n_a", "n_b", "n_groups", "n_links")], F.lit("").alias("groups"),
                      F.expr(f"cast(array() as array<{LINK}>)").alias("links"))
    names = out.columns
    return texts.mapInArrow(align, out.schema)


def count_links(aligned: DataFrame) -> DataFrame:
    """Every linked pair ``a``, ``b`` with the number of rows that hold it (``rows``) and whether no pair of the same ``a`` has more (``best``)."""
    counts = stored(aligned.select(F.inline("links")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("rows")), "link-counts")
    highest = counts.groupBy("a").agg(F.max("rows").alias("highest"))  # as many rows as A has tokens
    return counts.join(F.broadcast(highest), "a").select("a", "b", "rows", (F.col("rows") == F.col("highest")).alias("best"))


def _frequent_from(counts: DataFrame) -> int:
    """The smallest power of two for which at most ``FREQUENT_LINKS`` pairs have so many rows or more."""
    sizes = {r["power"]: r["n"] for r in counts.groupBy(F.floor(F.log2("rows")).alias("power")).agg(F.count(F.lit(1)).alias("n")).collect()}
    power, taken = max(sizes, default=0) + 1, 0
    while power > 0 and taken + sizes.get(power - 1, 0) <= FREQUENT_LINKS:
        power -= 1
        taken += sizes.get(power, 0)
    return 2**power


def weigh_links(aligned: DataFrame, key: str) -> DataFrame:
    """For each ``key`` of a stored alignment: ``n_best``, its links whose pair is the best of its ``a``, and ``count_sum``, the rows of all its links' pairs.

    Pairs that most rows hold are few, so they are joined by broadcast; the
    others are joined by a shuffle, in which no pair is frequent.
    """
    counts = stored(count_links(aligned), "link-weights")
    frequent = F.col("rows") >= _frequent_from(counts)
    common, rare = F.broadcast(counts.where(frequent)), counts.where(~frequent)
    links = aligned.select(key, F.inline("links"))
    sums = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("rows")).alias("count_sum")]
    parts = [links.join(common, ["a", "b"]).groupBy(key).agg(*sums)]
    if not rare.isEmpty():
        parts.append(links.join(common, ["a", "b"], "left_anti").join(rare, ["a", "b"]).groupBy(key).agg(*sums))
    whole = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]).groupBy(key).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return whole
