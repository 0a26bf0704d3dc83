"""Encode texts with a tokenizer file, remembering the ids of pieces that recur.

The tokenizers here split a text before they merge: no token crosses the gap
between two words.  So the ids of a text are those of its words one after
another.  A batch of texts is cut into words with numpy; Arrow finds the distinct
ones, looks up their pieces among those seen before, and lays the ids end to end.
"""

from __future__ import annotations

import unicodedata
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of pieces and their ids that a worker remembers, some 40 for a piece; beyond that it starts anew.
REMEMBERED_BYTES = 20_000_000

# Classes of code points.  ODD: the tokenizer itself cuts a word that holds one.
ODD, WIDE, SPACE, WHITE, LETTER, NUMBER, MARK = range(7)

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
#: How byte-level vocabularies write the byte 255, which no text has.
_END = "\xff"
#: Words that go to the tokenizer in one string.
_TOGETHER = 256


def _code_points() -> tuple[np.ndarray, np.ndarray]:
    """Class and lower case of the first 65536 code points; those beyond count as the last one.

    Only characters that every library sees alike have a class: their kind is
    the same since Unicode 3.2, and they neither change nor join others when a
    text is normalized.
    """
    every = [chr(c) for c in range(0x10000)]
    joining = set(chain.from_iterable(unicodedata.normalize("NFD", c)[1:] for c in every if not "\ud800" <= c <= "\udfff"))
    kinds, lower = np.full(0x10000, ODD, np.uint8), np.arange(0x10000, dtype="<u4")
    early = unicodedata.ucd_3_2_0.category
    for i, c in enumerate(every[:-1]):
        kind = unicodedata.category(c).replace("Cn", "?")[0]  # what is not assigned yet may become anything
        if c.isspace():
            kinds[i] = SPACE if c == " " else WHITE if i < 256 and _WHITE[i] else WIDE
        elif kind == early(c)[0] and c not in joining and c != "'" and not "\ud800" <= c <= "\udfff" and unicodedata.normalize("NFC", c) == c:
            kinds[i] = {"L": LETTER, "N": NUMBER}.get(kind, MARK)
    for i in np.flatnonzero(kinds >= LETTER).tolist():
        small = every[i].lower()
        if small != every[i]:
            if len(small) == 1 and kinds[ord(small)] == kinds[i]:
                lower[i] = ord(small)
            else:
                kinds[i] = ODD
    return kinds, lower


def _byte_characters() -> np.ndarray:
    """The character by which byte-level vocabularies write each byte."""
    own = np.isin(np.arange(256), [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)])
    return np.where(own, np.arange(256), 0xFF + np.cumsum(~own)).astype("<u4")


_tables: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None


def _known_characters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    global _tables
    if _tables is None:
        _tables = *_code_points(), _byte_characters()
    return _tables


def _binary(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Runs of so many ids each, as binary values."""
    ends = np.r_[0, np.cumsum(counts, dtype=np.int64)] * 4
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(ids)])


def _strings(cuts: np.ndarray, data: pa.Buffer) -> pa.Array:
    """What lies between neighbouring cuts of UTF-8 bytes."""
    return pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), data)


def _buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where the strings or binary values of a whole array end, from 0 on, and their bytes."""
    _, offsets, data = values.buffers()
    ends = np.frombuffer(offsets, np.int64, len(values) + 1) if len(values) else np.zeros(1, np.int64)
    return ends, np.frombuffer(data, np.uint8)[: ends[-1]] if ends[-1] else np.zeros(0, np.uint8)


class Encoder:
    """Ids of texts as little-endian unsigned 32-bit bytes.

    ``spaced``: the tokenizer keeps white space, a space joining the next word
    (byte-level tokenizers); else it drops it.  ``specials``: the strings of
    special tokens in a text stand for those tokens, as with a tokenizer that is
    just loaded; else they are ordinary text.
    """

    #: Words that show whether a tokenizer cuts them as ``_word_ids`` does.
    _PROBE = ["The", " Größe,", "\nis", " 1234", " (x=7)", " ...", " слово!?", " naïve#"]

    def __init__(self, path: str, spaced: bool, specials: bool):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import Split

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.spaced = spaced
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values() if t.special] if specials else []
        self.merger = Tokenizer(self.tokenizer.model)  # for pieces that are cut already, each with _END behind it
        self.merger.pre_tokenizer = Split(_END, "isolated")
        self.end_id = max(self.merger.encode(_END).ids, default=-1)
        self.known, self.known_ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())
        probe = pa.array(self._PROBE, pa.large_string())
        self.cuts_alike = True
        found, place, _ = self._word_ids(probe)
        self.cuts_alike = found.take(pa.array(place)).to_pylist() == self._encode(self._PROBE).to_pylist()

    def _encode(self, texts: list[str]) -> pa.Array:
        """Ids by the tokenizer's own rules."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return _binary(np.fromiter(chain.from_iterable(found), "<u4"), np.array([len(x) for x in found], np.int64))

    def _merge(self, pieces: pa.Array) -> pa.Array:
        """Ids of pieces that need no more cutting."""
        begins, raw = _buffers(pieces)
        text = np.insert(_known_characters()[2][raw], begins[1:], ord(_END)).tobytes().decode("utf-32-le")
        cuts = [*(begins[:-1] + np.arange(len(pieces)))[::_TOGETHER].tolist(), len(text)]
        found = self.merger.encode_batch_fast([text[a:b] for a, b in zip(cuts[:-1], cuts[1:])], add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in found), "<u4")
        ends = ids == self.end_id
        return _binary(ids[~ends], np.diff(np.flatnonzero(ends), prepend=-1) - 1)

    def _piece_ids(self, pieces: pa.Array) -> pa.Array:
        """Ids of pieces, of which only the new ones are merged."""
        found = pieces.dictionary_encode()
        if self.known.nbytes + self.known_ids.nbytes > REMEMBERED_BYTES:
            self.known, self.known_ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())
        at = pc.index_in(found.dictionary, self.known)
        new = found.dictionary.filter(at.is_null())
        place = at.fill_null(0).to_numpy().astype(np.int64)
        if len(new):
            place[at.is_null().to_numpy(zero_copy_only=False)] = len(self.known) + np.arange(len(new))
            self.known, self.known_ids = pa.concat_arrays([self.known, new]), pa.concat_arrays([self.known_ids, self._merge(new)])
        return self.known_ids.take(pa.array(place[found.indices.to_numpy()]))

    def _word_ids(self, words: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Ids of distinct words in another order, the place of each word there, and which words touch white space beyond ASCII."""
        kinds, lower, _ = _known_characters()
        bounds, raw = _buffers(words)
        points = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), "<u4")
        starts = np.searchsorted(np.flatnonzero((raw & 0xC0) != 0x80), bounds)
        sizes, starts = np.diff(starts), starts[:-1]
        kind = kinds[np.minimum(points, 0xFFFF)]
        first = np.zeros(len(points), bool)
        first[starts] = True
        white = (kind == SPACE) | (kind == WHITE)
        before = np.r_[np.uint8(ODD), kind[:-1]]

        wide = kind == WIDE
        touching = np.zeros(len(words), bool)
        if wide.any():
            beside = first | np.r_[first[1:], True] | np.r_[False, white[:-1]]
            touching = np.logical_or.reduceat(wide & beside, starts)
        odd = np.logical_or.reduceat((kind <= WIDE) | white & ~first, starts) | (not self.cuts_alike)

        begins = first | (kind != before)
        if self.spaced:
            begins &= first | (before != SPACE)
            keep = np.repeat(~odd, sizes)
        else:
            begins |= kind == NUMBER
            keep = np.repeat(~odd, sizes) & ~white
            points = lower[np.minimum(points, 0xFFFF)]
        begins &= keep
        text = points[keep].tobytes().decode("utf-32-le").encode()
        leads = np.flatnonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
        pieces = _strings(np.r_[leads[(np.cumsum(keep) - 1)[begins]], len(text)], pa.py_buffer(text))
        owner = np.repeat(np.arange(len(words)), sizes)[begins]
        ends, ids = _buffers(self._piece_ids(pieces))
        plain = _binary(ids, np.diff(ends[np.searchsorted(owner, np.arange(len(words) + 1))]) // 4)
        strange = np.flatnonzero(odd)
        place = np.arange(len(words))
        place[strange] = len(words) + np.arange(len(strange))
        return pa.concat_arrays([plain, self._encode(words.take(pa.array(strange)).to_pylist())]), place, touching

    def __call__(self, texts: list[str]) -> list[bytes]:
        column = pa.array(texts, pa.large_string())
        bounds, data = _buffers(column)
        if not len(data):
            return [b""] * len(texts)
        # Words begin at texts, at gaps and, as the last white character of a gap joins what follows, there.
        white = _WHITE[data]
        edge = np.zeros(len(white) + 1, bool)
        edge[bounds] = True
        cut = white & ~np.r_[False, white[:-1]]
        cut[:-1] |= white[:-1] & ~white[1:] & ~edge[1:-1]
        cuts = np.flatnonzero(np.r_[cut, True] | edge)
        words = _strings(cuts, column.buffers()[2]).dictionary_encode()
        found, place, touching = self._word_ids(words.dictionary)
        index = words.indices.to_numpy()
        laid = found.take(pa.array(place[index]))
        first = np.searchsorted(cuts, bounds)
        ends, ids = _buffers(laid)
        ends, ids = ends[first].tolist(), memoryview(ids)
        out = [bytes(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])]

        if self.spaced and touching.any():  # the tokenizer merges such gaps across our cuts
            rows = np.unique(np.searchsorted(first, np.flatnonzero(touching[index]), "right") - 1).tolist()
            for i, whole in zip(rows, self._encode([texts[i] for i in rows]).to_pylist()):
                out[i] = whole
        for i, text in enumerate(texts):
            if any(mark in text for mark in self.specials):
                out[i] = self._with_specials(text)
        return out

    def _with_specials(self, text: str) -> bytes:
        self.tokenizer.encode_special_tokens = False
        try:
            return self._encode([text])[0].as_py()
        finally:
            self.tokenizer.encode_special_tokens = True


_encoders: dict[tuple[str, bool, bool], Encoder] = {}


def forget_encoders() -> None:
    """Free what this Python worker keeps from earlier tasks that tokenized, for tasks that need much memory."""
    _encoders.clear()
    pa.default_memory_pool().release_unused()


def encoder(path: str, spaced: bool, specials: bool = True) -> Encoder:
    """The worker's encoder for this file; it is kept for the worker's next tasks."""
    key = (path, spaced, specials)
    if key not in _encoders:
        import os
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        _encoders[key] = Encoder(*key)
    return _encoders[key]
