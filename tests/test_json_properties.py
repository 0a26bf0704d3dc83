"""The JSON kind rules agree with Python's json module on generated feed lines."""

from __future__ import annotations

import json
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from cardwise.sources import feed
from cardwise.sources.tables import FEED_LINE_SCHEMA, FEED_TXN_SCHEMA

VALUES = st.one_of(
    st.none(), st.booleans(), st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1),
    st.floats(allow_nan=False, allow_infinity=False, width=64), st.text(max_size=8))
FIELDS = [f.name for f in FEED_TXN_SCHEMA.fields]
OBJECTS = st.dictionaries(st.sampled_from(FIELDS + ["EXTRA", "transaction_id"]), VALUES, max_size=len(FIELDS) + 2)


def expected(obj: dict) -> dict:
    out = {}
    for f in FEED_TXN_SCHEMA.fields:
        v = obj.get(f.name)
        kind = f.dataType.simpleString()
        if kind == "bigint":
            out[f.name] = v if isinstance(v, int) and not isinstance(v, bool) else None
        elif kind == "double":
            out[f.name] = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
        else:
            out[f.name] = v if isinstance(v, str) else None
    return out


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-15, abs_tol=0.0) or a == b
    return a == b


@settings(max_examples=4, deadline=None)
@given(st.lists(OBJECTS, min_size=1, max_size=30))
def test_feed_fields_follow_json_kinds(spark, objects):
    # Feed lines made up for the test from generated objects.
    lines = [("f", i, json.dumps(o)) for i, o in enumerate(objects)]
    rows = {r.line_no: r.asDict() for r in feed.scan_feed(spark.createDataFrame(lines, FEED_LINE_SCHEMA)).collect()}
    assert set(rows) == set(range(len(objects)))
    for i, obj in enumerate(objects):
        want = expected(obj)
        for name, value in want.items():
            assert same(rows[i][name], value), (obj, name, rows[i][name], value)
