"""The daily transaction feed: JSON lines with file name and line number.

Lines are read with the declared transaction schema (never inferred).  A line
that is not one complete JSON object goes to the quarantine output with its
file name and line number; a line delivered twice counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.sources import json_records as J
from cardwise.sources.tables import FEED_TXN_SCHEMA


OUTCOME, PARSED, UNREADABLE = "outcome", "parsed", "unreadable"


def read_feed_lines(lines: DataFrame) -> DataFrame:
    """Every distinct (file_name, line_no) once: the typed fields, the ``line`` and whether it could be ``parsed``.

    One pass gives both the rows and the quarantine.
    """
    distinct = lines.dropDuplicates(["file_name", "line_no"]).withColumn("_v", J.json_object("line", FEED_TXN_SCHEMA))
    return distinct.select("file_name", "line_no", *J.typed_fields(F.col("_v"), FEED_TXN_SCHEMA), "line",
                           F.when(F.col("_v").isNotNull(), PARSED).otherwise(UNREADABLE).alias(OUTCOME))


def feed_rows(read: DataFrame) -> DataFrame:
    return read.where(F.col(OUTCOME) == PARSED).drop("line", OUTCOME)


def unreadable_lines(read: DataFrame) -> DataFrame:
    return read.where(F.col(OUTCOME) == UNREADABLE).select("file_name", "line_no", "line")


def split_feed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantined lines), one per distinct (file_name, line_no)."""
    read = read_feed_lines(lines)
    return feed_rows(read), unreadable_lines(read)


def scan_feed(lines: DataFrame) -> DataFrame:
    """The typed feed rows (see ``split_feed``)."""
    return split_feed(lines)[0]


def quarantined_lines(lines: DataFrame) -> DataFrame:
    return split_feed(lines)[1]


def feed_file_audit(lines: DataFrame) -> DataFrame:
    """Per feed file: lines received, parsed, quarantined, without id, applied and superseded.

    A parsed line with an id is applied when it is the last line of its id in
    (file_name, line_no) order over all files, and superseded otherwise; a
    line delivered twice counts once.
    """
    read = read_feed_lines(lines).select("file_name", "line_no", "TRANSACTION_ID", (F.col(OUTCOME) == PARSED).alias("_ok"))
    typed = read.where("_ok")
    with_id = typed.where(F.col("TRANSACTION_ID").isNotNull())
    last = (with_id.groupBy("TRANSACTION_ID")
                   .agg(F.max(F.struct("file_name", "line_no")).alias("_last"))
                   .select(F.col("_last.file_name").alias("file_name"), F.col("_last.line_no").alias("line_no"),
                           F.lit(True).alias("_applied")))
    tagged = read.join(last, ["file_name", "line_no"], "left")
    return tagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("_ok").alias("parsed"),
        F.count_if(~F.col("_ok")).alias("quarantined"),
        F.count_if(F.col("_ok") & F.col("TRANSACTION_ID").isNull()).alias("without_id"),
        F.count_if(F.coalesce("_applied", F.lit(False))).alias("applied"),
        F.count_if(F.col("TRANSACTION_ID").isNotNull() & F.col("_applied").isNull()).alias("superseded"))
