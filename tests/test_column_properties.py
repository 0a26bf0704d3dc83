"""The column rules agree with plain-Python statements of the same rules on generated values."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from cardwise.functions import columns as C

ASCII_TEXT = st.text(alphabet=st.sampled_from("abcXYZ -'0"), max_size=12)
DIGITS = st.text(alphabet=st.sampled_from("0123456789"), max_size=12)


def title(s: str) -> str:
    out, start = [], True
    for ch in s.lower():
        out.append(ch.upper() if start else ch)
        start = ch == " "
    return "".join(out)


def mask(s: str) -> str:
    return f"({s[0:3]}){s[3:6]}-{s[6:10]}"


def zip5(z: int | None) -> str:
    if z is None:
        return "99999"
    text = str(z)
    return text.rjust(5, "0") if len(text) < 5 else text


def day_of(y, m, d):
    try:
        return dt.date(y, m, d) if None not in (y, m, d) else None
    except ValueError:
        return None


@settings(max_examples=5, deadline=None)
@given(st.lists(ASCII_TEXT, min_size=1, max_size=40))
def test_title_case(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(C.title_case("s")).collect()]
    assert got == [title(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), DIGITS), min_size=1, max_size=40))
def test_mask_phone(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(C.mask_phone("s")).collect()]
    assert got == [None if v is None else mask(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=10**7)), min_size=1, max_size=40))
def test_five_char_zip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "z long")
    got = [r[0] for r in df.select(C.five_char_zip("z")).collect()]
    assert got == [zip5(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(1900, 2100)), st.one_of(st.none(), st.integers(0, 14)),
                          st.one_of(st.none(), st.integers(0, 33))), min_size=1, max_size=40))
def test_date_from_parts(spark, parts):
    df = spark.createDataFrame(parts, "y long, m long, d long")
    got = [r[0] for r in df.select(C.date_from_parts("y", "m", "d")).collect()]
    assert got == [day_of(*p) for p in parts]
