"""Warehouse tables that are replaced only when the new contents are complete.

Each table is a folder of versions: ``<root>/<table>/v=<stamp>-<tag>/``.  A
write always goes to a new version folder; Spark's file committer writes
``_SUCCESS`` only after every task has committed, and readers open the newest
version that has it.  A reader therefore sees the old contents or the new
ones, never a partial or empty table, and a write that fails or is stopped
leaves the old version readable.  When an earlier input comes back, its version
is made current again by an empty file ``use=<stamp>~<version>``.

A version may carry the fingerprint of the inputs it was computed from
(paths, sizes and modification times of the input files).  Writing the same
table from an unchanged input finds the committed version with that
fingerprint and does nothing, so a rerun changes nothing and a stopped run
that is started again only redoes the tables it had not finished.

File-system access goes through Hadoop's ``FileSystem`` of the session, so
the same code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import hashlib
import re
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, p = _fs(spark, path)
    fs.create(p, False).close()


def _listing(spark: SparkSession, path: str) -> str:
    """Path, length and modification time of a file, or of everything directly in a folder, in one call."""
    fs, p = _fs(spark, path)
    entries = spark.sparkContext._jvm.scala.runtime.ScalaRunTime.stringOf(fs.listStatus(p))
    return "\n".join("|".join(x) for x in sorted(re.findall(r"path=([^;]*);.*?length=(\d+);.*?modification_time=(\d+)", entries)))


def input_fingerprint(spark: SparkSession, frames: Sequence[DataFrame]) -> str:
    """A digest of the files behind the given DataFrames (path, length, modification time).

    The package version is part of the digest, so outputs written by an
    earlier version of the code are not taken for current ones.
    """
    from cardwise import __version__
    entries = [f"cardwise {__version__}"]
    for df in frames:
        files = df.inputFiles()
        folders = {f.rpartition("/")[0] for f in files}
        entries += [_listing(spark, p) for p in (files if len(files) == 1 else folders)]
    return hashlib.sha256("\n".join(sorted(entries)).encode()).hexdigest()[:16]


class TableStore:
    """Versioned Parquet tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def committed_versions(self, name: str) -> list[str]:
        """Committed version folders of a table, oldest first."""
        base = self._table(name)
        return [v for v in list_children(self.spark, base)
                if v.startswith("v=") and path_exists(self.spark, f"{base}/{v}/_SUCCESS")]

    def current_path(self, name: str) -> str | None:
        since = {v: v[len("v="):] for v in self.committed_versions(name)}
        for mark in list_children(self.spark, self._table(name)):
            stamp, _, version = mark.removeprefix("use=").partition("~")
            if mark.startswith("use=") and version in since:
                since[version] = max(since[version], stamp)
        return f"{self._table(name)}/{max(since, key=since.get)}" if since else None

    def version_with(self, name: str, fingerprint: str) -> str | None:
        for v in reversed(self.committed_versions(name)):
            if v.endswith(f"-{fingerprint}"):
                return f"{self._table(name)}/{v}"
        return None

    def write(self, name: str, df: DataFrame, fingerprint: str | None = None,
              partition_by: Sequence[str] = ()) -> str:
        """Write ``df`` as a new version of ``name`` and return its folder.

        With a fingerprint, an existing committed version computed from the
        same inputs is returned instead of writing again.
        """
        if fingerprint is not None:
            existing = self.version_with(name, fingerprint)
            if existing is not None:
                if existing != self.current_path(name):
                    create_marker(self.spark, f"{self._table(name)}/use={int(time.time() * 1000):013d}~{existing.rpartition('/')[2]}")
                return existing
        tag = fingerprint or uuid.uuid4().hex[:16]
        version = f"v={int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}-{tag}"
        path = f"{self._table(name)}/{version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def stored(self, name: str, df: DataFrame, fingerprint: str | None = None, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as ``write`` does and read it back, so that what follows does not compute it again."""
        return self.spark.read.schema(df.schema).parquet(self.write(name, df, fingerprint, partition_by))

    def read(self, name: str) -> DataFrame:
        """The newest complete version of a table."""
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        return self.spark.read.parquet(path)
