"""Byte-level BPE over whole texts: encode to token ids with byte offsets, and decode them.

Texts are first cut into words, numbers, marks and white space.  The cutting
rule is a small automaton over classes of code points.  Each class stands for
a function from state to state, and such functions can be composed in any
grouping; so a batch of texts is laid out in rows that are followed side by
side, all rows advancing one column per numpy step.  The pieces between the
cuts are merged by rank, each distinct one once, and the ids are laid end to
end together with the byte offsets at which tokens end.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.llm.text_batches import text_slices

#: Pieces whose ids a worker remembers; beyond that it starts anew.
REMEMBERED = 200_000

# Classes of code points.  Letters that a contraction may hold ('s 't 'm 'd 're 've 'll) are told apart.
END, SPACE, WHITE, LETTER, NUMBER, MARK, APOSTROPHE, ONE, R_OR_V, E, L = range(11)

# States: a cut lies ahead whatever follows; within letters, numbers or marks; behind one or more
# white characters, the last one a space or not; behind an apostrophe that may begin a contraction,
# and behind its first letter of two.
FRESH, LETTERS, NUMBERS, MARKS, SPACE_1, WHITE_1, SPACE_N, WHITE_N, QUOTE, WANTS_E, WANTS_L = range(11)

# Where a step cuts: before the character that it reads, or before the one ahead of that.
HERE, BEFORE = 1, 2


def _step(state: int, c: int) -> tuple[int, int]:
    """Next state and cuts when a character of class ``c`` is read."""
    letter = c in (LETTER, ONE, R_OR_V, E, L)
    if (state, c) in ((QUOTE, ONE), (WANTS_E, E), (WANTS_L, L)):
        return FRESH, 0
    if state == QUOTE and c in (R_OR_V, L):
        return (WANTS_L if c == L else WANTS_E), 0
    late = 0
    if state in (WANTS_E, WANTS_L):  # no contraction: the letter behind the apostrophe begins a word
        state, late = LETTERS, BEFORE
    if c == END:
        return FRESH, late
    if c in (SPACE, WHITE):
        more = state in (SPACE_1, WHITE_1, SPACE_N, WHITE_N)
        return (SPACE_N if c == SPACE else WHITE_N) if more else (SPACE_1 if c == SPACE else WHITE_1), late | (0 if more else HERE)
    after = LETTERS if letter else NUMBERS if c == NUMBER else MARKS
    if state in (SPACE_1, SPACE_N):  # the last space joins what follows
        return after, BEFORE if state == SPACE_N else 0
    if state == WHITE_N:
        late = BEFORE
    if after == MARKS and state in (MARKS, QUOTE):
        return MARKS, late
    if after == state:
        return after, late
    return (QUOTE if c == APOSTROPHE else after), late | HERE


NEXT, CUTS = (np.array([[_step(s, c)[i] for c in range(11)] for s in range(11)], np.uint8) for i in (0, 1))


def _function_table() -> tuple[np.ndarray, np.ndarray]:
    """All functions that class sequences stand for, as rows of states, and their composition with one more class.

    The functions 0 to 10 are those of the single classes.
    """
    functions = [tuple(NEXT[:, c]) for c in range(11)]
    known = {}
    for f in functions:
        known.setdefault(f, len(known))
    rows, table = list(known), []
    for f in rows:  # grows while it is walked
        line = []
        for c in range(11):
            g = tuple(NEXT[s, c] for s in f)
            if g not in known:
                known[g] = len(rows)
                rows.append(g)
            line.append(known[g])
        table.append(line)
    first = np.array([known[f] for f in functions], np.uint16)
    return np.array(rows, np.uint8), np.array([*table, first], np.uint16)


FUNCTIONS, COMPOSED = _function_table()


def states_before(classes: np.ndarray) -> np.ndarray:
    """The state in which each character is read; the first one is read in ``FRESH``.

    The sequence is folded into rows.  One sweep over the columns composes each
    row's function, a walk over the rows gives the state at which each begins,
    and a second sweep fills in the states within the rows.
    """
    width = max(1, int(len(classes) ** 0.5))
    height = -(-len(classes) // width)
    grid = np.full(height * width, END, np.uint8)
    grid[: len(classes)] = classes
    columns = np.ascontiguousarray(grid.reshape(height, width).T)
    whole = np.full(height, len(COMPOSED) - 1, np.uint16)  # the last line of the table starts a row
    for c in columns:
        whole = COMPOSED[whole, c]
    state, starts = FRESH, np.zeros(height, np.uint8)
    for row, f in enumerate(whole.tolist()):
        starts[row] = state
        state = int(FUNCTIONS[f, state])
    states = np.empty_like(columns)
    now = starts
    for i, c in enumerate(columns):
        states[i] = now
        now = NEXT[now, c]
    return states.T.reshape(-1)[: len(classes)]


_classes: np.ndarray | None = None


def code_point_classes() -> np.ndarray:
    """The class of every code point, by the Unicode version that the installed ``tiktoken`` knows."""
    global _classes
    if _classes is None:
        import tiktoken

        every = np.arange(0x110000, dtype="<u4")
        every = every[(every < 0xD800) | (every > 0xDFFF)].tobytes().decode("utf-32-le")
        table = np.full(0x110000, MARK, np.uint8)
        for kind, members in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (WHITE, r"\s")):
            bytewise = tiktoken.Encoding("bytes", pat_str=members, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
            found = bytes(bytewise.encode_ordinary(every)).decode("utf-8")
            table[np.frombuffer(found.encode("utf-32-le"), "<u4")] = kind
        for characters, kind in ((" ", SPACE), ("'", APOSTROPHE), ("stmd", ONE), ("rv", R_OR_V), ("e", E), ("l", L)):
            table[[ord(c) for c in characters]] = kind
        _classes = table
    return _classes


def piece_starts(text: str, breaks: np.ndarray) -> np.ndarray:
    """Characters of ``text`` at which pieces begin; ``breaks`` are where its parts, cut apart in any case, end."""
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    classes = np.insert(code_point_classes()[points], breaks, END)
    cuts = CUTS[states_before(classes), classes]
    marked = (cuts & HERE).astype(bool)
    marked[:-1] |= (cuts[1:] & BEFORE).astype(bool)
    return np.flatnonzero(marked[classes != END])


class BytePairs:
    """Ranks of a byte-level vocabulary: merging pieces and giving back their bytes."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            pairs = (line.split() for line in lines if line.strip())
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.sizes = np.zeros(max(self.tokens) + 1, np.int64)
        self.sizes[list(self.tokens)] = [len(t) for t in self.tokens.values()]
        self.known: dict[bytes, bytes] = {}

    def merged(self, piece: bytes) -> list[int]:
        """Ids of one piece: neighbours join in the order of their rank, the leftmost first."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        rank, end = self.ranks.get, len(piece)
        after, before = list(range(1, end + 1)), list(range(-1, end))
        heap = [(r, i, i + 2) for i in range(end - 1) if (r := rank(piece[i: i + 2])) is not None]
        heapq.heapify(heap)
        gone = bytearray(end + 1)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = after[i]
            if gone[i] or middle >= end or after[middle] != stop:
                continue  # one of the two has joined another since
            gone[middle], after[i], before[stop] = 1, stop, i
            if stop < end and (r := rank(piece[i: after[stop]])) is not None:
                heapq.heappush(heap, (r, i, after[stop]))
            if i > 0 and (r := rank(piece[before[i]: stop])) is not None:
                heapq.heappush(heap, (r, before[i], stop))
        ids, i = [], 0
        while i < end:
            ids.append(self.ranks[piece[i: after[i]]])
            i = after[i]
        return ids

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece as little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        for piece in set(pieces).difference(known):
            ids = self.merged(piece)
            known[piece] = pack(f"<{len(ids)}I", *ids)
        return list(map(known.__getitem__, pieces))

    def decode(self, ids: np.ndarray, ends: np.ndarray, first_byte: int = 0, last_byte: int | None = None) -> bytes:
        """The bytes of the tokens that reach into a range of bytes; ``ends`` are where they end."""
        low = int(np.searchsorted(ends, first_byte, "right"))
        high = len(ids) if last_byte is None else int(np.searchsorted(ends, last_byte, "left")) + 1
        return b"".join(map(self.tokens.__getitem__, ids[low:high].tolist()))


_vocabularies: dict[str, BytePairs] = {}


def vocabulary(path: str) -> BytePairs:
    """The worker's copy of a rank file, kept for its next tasks."""
    if path not in _vocabularies:
        _vocabularies[path] = BytePairs(path)
    return _vocabularies[path]


def encoded_slice(pairs: BytePairs, data: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """Ids of each text of one buffer."""
    raw = data.tobytes()
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:  # bytes that are no text are read as U+FFFD, text by text
        parts = [raw[a:b].decode("utf-8", "replace").encode() for a, b in zip(bounds[:-1], bounds[1:])]
        raw, bounds = b"".join(parts), np.r_[0, np.cumsum([len(p) for p in parts])]
        data, text = np.frombuffer(raw, np.uint8), raw.decode("utf-8")
    if not raw:
        return [b""] * (len(bounds) - 1)
    leads = np.flatnonzero((data & 0xC0) != 0x80)
    starts = leads[piece_starts(text, np.searchsorted(leads, bounds[1:]))]
    cuts = [*starts.tolist(), len(raw)]
    ids = pairs.encode([raw[a:b] for a, b in zip(cuts[:-1], cuts[1:])])
    first = np.searchsorted(starts, bounds).tolist()
    return [b"".join(ids[a:b]) for a, b in zip(first[:-1], first[1:])]


def encode_texts(docs: DataFrame, ranks: str, text_column: str = "text", keep: tuple[str, ...] = ("doc_id",), decode: bool = False) -> DataFrame:
    """Token ids of every whole text, beside the columns ``keep``.

    ``ids`` are little-endian unsigned 32-bit integers; ``ends`` holds, in the
    same form, the byte of the text's UTF-8 form at which each token ends.
    NULL and empty texts have no tokens; strings of special tokens are
    ordinary text.  Rows are encoded one by one, repeated ones too.  ``ranks``
    is a file of base-64 tokens with their ranks, readable on every executor.

    With ``decode`` the tokens are decoded again at once: ``decoded`` takes the
    place of ``ends``, which spares a second pass over the corpus.
    """
    texts = docs.select(*keep, F.col(text_column).alias("__text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = vocabulary(ranks)
        for batch in batches:
            for row, data, bounds in text_slices(batch.column(batch.num_columns - 1)):
                found = encoded_slice(pairs, data, bounds)
                tokens = [np.frombuffer(x, "<u4") for x in found]
                ends = [np.cumsum(pairs.sizes[x]).astype("<u4") for x in tokens]
                more = [pairs.decode(x, e) for x, e in zip(tokens, ends)] if decode else [e.tobytes() for e in ends]
                yield pa.RecordBatch.from_arrays([*[c.slice(row, len(found)) for c in batch.columns[:-1]], pa.array(found, pa.binary()), pa.array(more, pa.binary())], names)

    out = docs.select(*keep, F.lit(b"").alias("ids"), F.lit(b"").alias("decoded" if decode else "ends"))
    names = out.columns
    return texts.mapInArrow(encode, out.schema)


def decode_tokens(encoded: DataFrame, ranks: str, first_byte: int = 0, last_byte: int | None = None) -> DataFrame:
    """Replace ``ids`` and ``ends`` of ``encode_texts`` by the ``decoded`` bytes.

    With a range of bytes only the tokens that reach into it are decoded; the
    offsets lead to them without decoding what precedes.
    """
    others = [c for c in encoded.columns if c not in ("ids", "ends")]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = vocabulary(ranks)
        for batch in batches:
            tokens = ([np.frombuffer(x.as_buffer(), "<u4") for x in row] for row in zip(batch.column("ids"), batch.column("ends")))
            texts = pa.array([pairs.decode(ids, ends, first_byte, last_byte) for ids, ends in tokens], pa.binary())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in others], texts], [*others, "decoded"])

    return encoded.mapInArrow(decode, encoded.select(*others, F.lit(b"").alias("decoded")).schema)
