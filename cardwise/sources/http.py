"""Fetching JSON from HTTP endpoints on the executors.

A table of URLs goes in; one row per URL comes out with ``status_code``,
``body`` and ``error`` and the fetch time.  Calls run inside
``mapInPandas`` on the executors, spread over the partitions of the URL
table, each with a timeout; a failure becomes a row (status NULL, error
text) instead of an exception.  The result is checkpointed once so later
actions do not call the endpoints again.

Responses are handed on as they arrive, a few megabytes at a time, so a task
holds little more than its longest body.  ``file:`` URLs are read as files
(readable: 200, missing: 404) only where ``files`` allows it, which lets a job
run on stored responses; else a table of URLs could name any file of the
executors.
"""

from __future__ import annotations

import datetime as dt
import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCHED_SCHEMA = "url string, status_code int, body string, error string, fetched_at timestamp"


#: Characters of bodies that are handed on together.
CHUNK = 4_000_000


def fetch_one(url: str, timeout: float, files: bool = False) -> tuple[int | None, str | None, str | None]:
    """(status, body, error) of one GET; never raises."""
    import urllib.error
    import urllib.request
    try:
        scheme = url.strip().partition(":")[0].lower()
        if scheme not in ("http", "https") and not (files and scheme == "file"):
            return None, None, f"ValueError: scheme {scheme!r} is not allowed"
        if scheme == "file":
            path = url[len("file://"):] if url.startswith("file://") else url[len("file:"):]
            try:
                with open(path, encoding="utf-8") as fh:
                    return 200, fh.read(), None
            except FileNotFoundError:
                return 404, None, "not found"
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return int(resp.status), resp.read().decode("utf-8", errors="replace"), None
    except urllib.error.HTTPError as exc:
        body = exc.read().decode("utf-8", errors="replace") if exc.fp is not None else None
        return int(exc.code), body, str(exc.reason)
    except Exception as exc:  # any failure of the call becomes a row
        return None, None, f"{type(exc).__name__}: {exc}"


def _fetch_partitions(timeout: float, files: bool):
    def table(rows):
        import pandas as pd
        out = pd.DataFrame(rows, columns=["url", "status_code", "body", "error", "fetched_at"])
        out["status_code"] = out["status_code"].astype("Int32")
        return out

    def fetch(batches):
        for pdf in batches:
            rows, size = [], 0
            for url in pdf["url"]:
                status, body, error = fetch_one(url, timeout, files)
                rows.append((url, status, body, error, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)))
                size += len(body or "")
                if size >= CHUNK:
                    yield table(rows)
                    rows, size = [], 0
            if rows:
                yield table(rows)
    return fetch


def fetch_urls(urls: DataFrame, timeout: float = 10.0, partitions: int | None = None,
               materialise: bool = True, files: bool = False) -> DataFrame:
    """GET every distinct URL of ``urls`` (column ``url``) on the executors."""
    from pyspark import cloudpickle
    # The fetch code travels with the task, so executors need not have this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    distinct = urls.select("url").where(F.col("url").isNotNull()).distinct()
    # An explicit number: adaptive execution would merge the few bytes of URLs into one partition.
    distinct = distinct.repartition(int(partitions or 4 * urls.sparkSession.sparkContext.defaultParallelism))
    fetched = distinct.mapInPandas(_fetch_partitions(float(timeout), files), FETCHED_SCHEMA)
    if materialise:
        from cardwise.session import work_root
        work_root(urls.sparkSession)
        fetched = fetched.checkpoint(eager=True)
    return fetched
