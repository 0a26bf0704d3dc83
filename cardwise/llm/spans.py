"""Find all matches of patterns in text columns, with their positions, in Spark SQL functions.

A span is a struct ``kind``, ``start``, ``end`` (code points, end exclusive)
and ``text``.  Patterns are Java regular expressions without groups.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:int,end:int,text:string>"
NO_SPANS = f"cast(array() as array<{SPAN}>)"

#: Numbers whose running sums are made in one list.
BLOCK = 256


def running_sums(numbers: Column) -> Column:
    """The sum of every number and those before it.

    Appending to a list copies it, so sums are made in blocks, whose short lists are then shifted and joined.
    """
    def append(done: Column, x: Column) -> Column:
        return F.struct((done["sum"] + x).alias("sum"), F.concat(done["sums"], F.array(done["sum"] + x)).alias("sums"))

    def shift(done: Column, block: Column) -> Column:
        return F.struct((done["at"] + block["sum"]).alias("at"),
                        F.concat(done["blocks"], F.array(F.struct(done["at"].alias("at"), block["sums"].alias("sums")))).alias("blocks"))

    last = F.call_function("div", F.greatest(F.size(numbers) - 1, F.lit(0)), F.lit(BLOCK)).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), last), lambda k: F.aggregate(
        F.slice(numbers, k * BLOCK + 1, F.lit(BLOCK)), F.expr("struct(0 as sum, cast(array() as array<int>) as sums)"), append))
    placed = F.aggregate(blocks, F.expr("struct(0 as at, cast(array() as array<struct<at:int,sums:array<int>>>) as blocks)"), shift)["blocks"]
    return F.flatten(F.transform(placed, lambda block: F.transform(block["sums"], lambda x: x + block["at"])))


def find_spans(text: Column, kind: str, pattern: str, valid: Callable[[Column], Column] | None = None) -> Column:
    r"""Leftmost non-overlapping matches of ``pattern``, kept if ``valid`` holds for their text.

    ``\G`` ties every step to the end of the last match, so that the stretch
    behind the last match is read once.  Each step gives the gap and the match;
    the running length of the steps is the position.
    """
    step = rf"\G[\s\S]*?(?:{pattern})"

    def span(part: Column, end: Column) -> Column:
        found = F.regexp_extract(part, rf"\G[\s\S]*?({pattern})", 1)
        return F.struct(F.lit(kind).alias("kind"), (end - F.char_length(found)).alias("start"), end.alias("end"), found.alias("text"))

    # The list of one element names the steps, so that they are searched once.
    steps = F.array(F.regexp_extract_all(text, F.lit(step), F.lit(0)))
    spans = F.transform(steps, lambda parts: F.zip_with(parts, running_sums(F.transform(parts, F.char_length)), span))[0]
    return spans if valid is None else F.filter(spans, lambda s: valid(s["text"]))


def in_order(spans: Column, kinds: list[str]) -> Column:
    """Sort spans by start, then by the order of their kinds."""
    rank = F.create_map(*[x for i, k in enumerate(kinds) for x in (F.lit(k), F.lit(i))])
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), rank[s["kind"]].alias("rank"), s["end"].alias("end"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda s: s["span"])


def listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
