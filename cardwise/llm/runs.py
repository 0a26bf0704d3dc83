"""Find stretches of text that repeat with a period: the same words again and again.

A suffix automaton holds every substring of a word sequence; its suffix links
form a tree in which the suffixes of a prefix are the path from that prefix's
state to the root.  Reading the words in order, each prefix marks its path with
the position it ends at.  The path then consists of segments, each with the
position at which its substrings ended last: the distance from there is a
period, the longest substring of the segment tells how far it reaches back.
The segments are the preferred paths of a link-cut tree, so a word meets few of
them even in long sequences.

Natural text hardly repeats itself at short distance.  Only stretches in which
every three-word window has occurred shortly before can belong to a run, and
the automaton reads just those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.llm.text_batches import Words, text_slices

RUN = "struct<start:long,length:long,period:long>"

_WINDOW = 3


class SuffixAutomaton:
    """States of all substrings of ``words``; state 1 is the empty string and 0 stands for none."""

    def __init__(self, words: list[int]):
        self.length, self.link, follow = [0, 0], [0, 0], [{}, {}]
        length, link = self.length, self.link
        self.prefix = []
        last = 1
        for w in words:
            new = len(length)
            length.append(length[last] + 1)
            link.append(1)
            follow.append({})
            p = last
            while p and w not in follow[p]:
                follow[p][w] = new
                p = link[p]
            if p:
                q = follow[p][w]
                if length[q] == length[p] + 1:
                    link[new] = q
                else:  # the shorter substrings of q now also end here, so they get a state of their own
                    split = len(length)
                    length.append(length[p] + 1)
                    link.append(link[q])
                    follow.append(follow[q].copy())
                    link[q] = link[new] = split
                    while p and follow[p].get(w) == q:
                        follow[p][w] = split
                        p = link[p]
            last = new
            self.prefix.append(new)


class LastEnds:
    """Where the substrings of every state ended last: a tree whose root paths are marked one after another.

    Every preferred path is a splay tree ordered by depth; its root knows the
    mark, which all states on the path share.
    """

    def __init__(self, link: list[int]):
        self.parent = link.copy()
        self.left, self.right = [0] * len(link), [0] * len(link)
        self.mark = [-1] * len(link)

    def _to_root(self, x: int) -> None:
        parent, left, right = self.parent, self.left, self.right
        while (p := parent[x]) and (left[p] == x or right[p] == x):
            g = parent[p]
            inner = g and (left[g] == p or right[g] == p)
            turns = (p, x) if inner and (left[g] == p) == (left[p] == x) else (x, x)
            for child in turns if inner else (x,):
                above = parent[child]
                top = parent[above]
                if left[above] == child:
                    moved = left[above] = right[child]
                    right[child] = above
                else:
                    moved = right[above] = left[child]
                    left[child] = above
                if moved:
                    parent[moved] = above
                if left[top] == above:
                    left[top] = child
                elif right[top] == above:
                    right[top] = child
                else:
                    self.mark[child] = self.mark[above]  # the path has a new root
                parent[child], parent[above] = top, child

    def access(self, state: int, end: int) -> Iterator[tuple[int, int]]:
        """Mark the path from ``state`` to the root with ``end``; gives the deepest state and the old mark of each segment."""
        x, below = state, 0
        while x:
            self._to_root(x)
            yield x, self.mark[x]
            rest = self.right[x]
            if rest:
                self.mark[rest] = self.mark[x]  # the deeper states keep theirs, as a path of their own
            self.right[x] = below
            below, x = x, self.parent[x]
        self._to_root(state)
        self.mark[state] = end


def sequence_runs(words: list[int], fewest: int, times: int) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of all runs of a sequence, by start and period."""
    automaton = SuffixAutomaton(words)
    ends, length = LastEnds(automaton.link), automaton.length
    found: dict[tuple[int, int], int] = {}
    for end, state in enumerate(automaton.prefix):
        for deepest, earlier in ends.access(state, end):
            if earlier >= 0:
                period = end - earlier
                reach = length[deepest] + period
                if reach >= fewest and reach >= times * period:
                    found[end + 1 - reach, period] = reach  # all squares of a run begin with it, the last one ends it
    return sorted((start, reach, period) for (start, period), reach in found.items())


def repeating_stretches(words: Words, fewest: int, times: int) -> np.ndarray:
    """First and last-but-one words of disjoint stretches that hold all runs (2 columns).

    In a run of period q every window from the second period on has occurred at
    most q words before.  Periods are taken together up to powers of two.
    """
    n = len(words.hash)
    at, value = words.grams(_WINDOW)
    before = np.full(n + 1, n, np.int64)  # distance to the window's last occurrence in the text; n if there is none
    order = np.argsort(value, kind="stable")
    same = (value[order][1:] == value[order][:-1]) & (words.doc[at[order][1:]] == words.doc[at[order][:-1]])
    before[at[order][1:][same]] = (at[order][1:] - at[order][:-1])[same]
    cover = np.zeros(n + 1, np.int64)
    longest, most = int(words.counts().max(initial=0)) // times, 1
    while most < 2 * longest:
        kink = fewest // times
        periods = np.clip([most // 2 + 1, kink, kink + 1, most], most // 2 + 1, most)
        needed = max(1, int((np.maximum(fewest, times * periods) - periods - _WINDOW + 1).min()))
        edges = np.flatnonzero(np.diff(np.r_[False, before <= most, False]))
        first, stop = edges[::2], edges[1::2]
        long = stop - first >= needed
        first, stop = first[long], stop[long]
        np.add.at(cover, np.maximum(first - most, words.first[words.doc[first]]), 1)
        np.add.at(cover, stop + _WINDOW - 1, -1)
        most *= 2
    edges = np.flatnonzero(np.diff(np.r_[False, np.cumsum(cover) > 0, False]))
    stretches = np.stack([edges[::2], edges[1::2]], axis=1)
    borders = words.first[1:-1]  # stretches of neighbouring texts may touch
    inside = borders[np.searchsorted(stretches[:, 0], borders, "left") - np.searchsorted(stretches[:, 1], borders, "right") > 0] if len(stretches) else borders[:0]
    cuts = np.sort(np.concatenate([stretches.ravel(), inside, inside]))
    return cuts.reshape(-1, 2)[np.diff(cuts.reshape(-1, 2), axis=1)[:, 0] > 0]


def text_runs(words: Words, fewest: int, times: int) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, with word numbers from its start."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in range(words.n_docs)]
    for a, b in repeating_stretches(words, fewest, times).tolist():
        doc = int(words.doc[a])
        _, ids = np.unique(words.hash[a:b], return_inverse=True)
        shift = a - int(words.first[doc])
        found[doc] += [(start + shift, length, period) for start, length, period in sequence_runs(ids.tolist(), fewest, times)]
    return found


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single spaces, without those behind the first period of a run."""
    if runs:
        dropped = np.zeros(len(words), bool)
        for start, length, period in runs:
            dropped[start + period: start + length] = True
        words = [words[i] for i in np.flatnonzero(~dropped).tolist()]
    return b" ".join(words)


def find_runs(docs: DataFrame, text_column: str = "text", keep: tuple[str, ...] = ("doc_id",), fewest: int = 6, times: int = 4) -> DataFrame:
    """Runs of every whole text (``runs``) and the text without their repeats (``collapsed``), beside the columns ``keep``.

    Words are runs between ASCII white space, numbered from 0.  A run is a
    stretch with a smallest period, of at least ``fewest`` words and ``times``
    (3 or more) periods, that no neighbouring word continues; runs may overlap.
    ``collapsed`` keeps the first period of each, joined by single spaces.  NULL
    and empty texts have no runs and collapse to an empty text.  Rows are read
    one by one, repeated ones too.
    """
    if times < 3 or fewest < _WINDOW + 2:
        raise ValueError(f"runs need 3 periods and {_WINDOW + 2} words or more")
    texts = docs.select(*keep, F.col(text_column).alias("__text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
        for batch in batches:
            for row, data, bounds in text_slices(batch.column(batch.num_columns - 1)):
                raw, found = data.tobytes(), text_runs(Words(data, bounds), fewest, times)
                left = [collapsed(raw[a:b].split(), runs) for a, b, runs in zip(bounds[:-1], bounds[1:], found)]
                runs = [[dict(zip(("start", "length", "period"), r)) for r in text] for text in found]
                yield pa.RecordBatch.from_arrays([*[c.slice(row, len(found)) for c in batch.columns[:-1]], pa.array(runs, kind),
                                                  pa.array(left, pa.binary()).cast(pa.string())], names)

    out = docs.select(*keep, F.expr(f"cast(array() as array<{RUN}>)").alias("runs"), F.lit("").alias("collapsed"))
    names = out.columns
    return texts.mapInArrow(search, out.schema)
