"""Database tables through Spark's JDBC data source.

* ``read_in_ranges`` reads a table in parallel ranges of a numeric key: the
  key's bounds come from one ``MIN``/``MAX`` query, and Spark's JDBC reader
  issues one range query per partition.  Its first and last ranges are
  open-ended and NULL keys go to the first, so no row is lost or read twice
  at a range edge whatever the number of ranges.
* ``replace_table`` writes the new contents to a staging table first and
  only then swaps names, so a failed or stopped write leaves the old table
  whole.  MySQL and MariaDB commit after each such statement, so both names
  change in a single one there; other databases swap them in one transaction,
  which must cover table definitions (PostgreSQL, SQL Server, Derby and SQLite
  do that).  Writing a table onto itself is refused.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_NAME = re.compile(r"[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?")


def _check_name(name: str) -> str:
    if not _NAME.fullmatch(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def same_table(a: str, b: str) -> bool:
    """Unquoted SQL names compare without regard to case."""
    return a.strip().lower() == b.strip().lower()


def range_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple[int, int] | None:
    """(lowest, highest) key of the table, or None when it is empty."""
    query = f"(SELECT MIN({_check_name(column)}) AS LO, MAX({column}) AS HI FROM {_check_name(table)}) BOUNDS"
    row = spark.read.jdbc(url, query, properties=properties).first()
    if row is None or row[0] is None:
        return None
    return int(row[0]), int(row[1])


def read_in_ranges(spark: SparkSession, url: str, table: str, column: str, num_partitions: int,
                   properties: dict | None = None) -> DataFrame:
    """Read ``table`` split into ``num_partitions`` ranges of ``column``, read in parallel."""
    props = dict(properties or {})
    bounds = range_bounds(spark, url, table, column, props)
    if bounds is None:
        return spark.read.jdbc(url, _check_name(table), properties=props)
    lo, hi = bounds
    return spark.read.jdbc(url, _check_name(table), column=column, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=max(1, int(num_partitions)), properties=props)


def swap_statements(url: str, table: str, staging: str, earlier: str | None) -> list[str]:
    """Statements that give ``staging`` the name ``table``; an existing table is first called ``earlier``, and dropped last."""
    moves = ([(table, earlier)] if earlier else []) + [(staging, table)]
    if url.startswith(("jdbc:mysql:", "jdbc:mariadb:")):
        renames = ["RENAME TABLE " + ", ".join(f"{old} TO {new}" for old, new in moves)]
    elif url.startswith("jdbc:sqlserver:"):
        renames = [f"EXEC sp_rename '{old}', '{new.rpartition('.')[2]}'" for old, new in moves]
    elif url.startswith("jdbc:derby:"):
        renames = [f"RENAME TABLE {old} TO {new.rpartition('.')[2]}" for old, new in moves]
    else:
        renames = [f"ALTER TABLE {old} RENAME TO {new.rpartition('.')[2]}" for old, new in moves]
    return renames + ([f"DROP TABLE {earlier}"] if earlier else [])


def replace_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                  source_table: str | None = None, batchsize: int = 10000) -> str:
    """Replace ``table`` with the rows of ``df``: stage them, then swap the names.

    ``source_table`` names the table ``df`` was read from; a target equal to
    it is refused before anything is written.
    """
    _check_name(table)
    if source_table is not None and same_table(table, source_table):
        raise ValueError(f"refusing to write {table!r} onto the table it is read from")
    props = dict(properties or {})
    staging = f"{table}_STAGE_{uuid.uuid4().hex[:8]}".upper()
    df.write.jdbc(url, staging, mode="errorifexists", properties={**props, "batchsize": str(int(batchsize))})
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        if k not in ("driver", "batchsize"):
            jprops.setProperty(k, str(v))
    if "driver" in props:
        jvm.java.lang.Class.forName(props["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.setAutoCommit(False)
        meta = conn.getMetaData()
        found = meta.getTables(None, None, table.upper(), None).next() or meta.getTables(None, None, table, None).next()
        stmt = conn.createStatement()
        for sql in swap_statements(url, table, staging, staging.replace("_STAGE_", "_EARLIER_") if found else None):
            stmt.executeUpdate(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
    return table
