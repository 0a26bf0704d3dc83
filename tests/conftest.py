"""Shared fixtures: one local Spark session, the sample folders, DuckDB views."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
import tempfile

import duckdb
import pytest

from cardwise.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[4]", app_name="cardwise-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": checkpoints})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def odd_folder() -> str | None:
    """The small copy with NULLs and repeated rows and keys, when it sits beside the scale folders."""
    path = os.path.join(data_root(), "odd")
    return path if os.path.isdir(path) else None


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-len('.parquet')]} AS SELECT * FROM '{f}'")
    return con


def norm(v):
    """Comparable form of a value from Spark or DuckDB."""
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, float):
        return ("n", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        if len(a) == 2 and a[0] == "n" and b[0] == "n":
            return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
        return all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) for x in row)


def assert_same_rows(got_rows, expected_rows):
    """Same multiset of rows; numbers compared with a tiny relative tolerance."""
    got = sorted((tuple(norm(x) for x in r) for r in got_rows), key=_key)
    exp = sorted((tuple(norm(x) for x in r) for r in expected_rows), key=_key)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    rounded = lambda r: tuple(("n", round(x[1], 6)) if isinstance(x, tuple) and len(x) == 2 and x[0] == "n" else x for x in r)
    got = sorted(got, key=lambda r: _key(rounded(r)))
    exp = sorted(exp, key=lambda r: _key(rounded(r)))
    for g, e in zip(got, exp):
        assert _close(g, e), f"row {g} != expected {e}"
