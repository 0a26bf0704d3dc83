"""Running a stream of extract files into an appended table or into keyed state.

Sources are the extract tables read as file streams (a new Parquet file in
the table's folder is new input).  A job has one of two kinds of result:

* ``append``: rows that never change go through Spark's file sink, which
  lists every batch's files once, however often the batch was tried;
* ``keep``: rows that later deliveries may replace live in the state of a
  streaming aggregation, one row per key.  ``kept`` reads that state as of the
  last finished batch.  A batch costs what it changes, not what is stored.

The stream's checkpoint records which files each batch read, so a job that
was stopped goes on where it ended.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cardwise.plans.storage import list_children
from cardwise.session import stable_folder
from cardwise.sources.tables import SCHEMAS

# State on the executors' disks instead of their heap; a batch uploads only its changes.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """An extract as a file stream: the table's Parquet file, or every file of its folder."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("basePath", folder.rstrip("/"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    # The bracket makes the path a glob, which the file stream source needs to
    # accept a single file as well as a folder of files.
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


@contextmanager
def _state_settings(spark: SparkSession):
    """The state settings for streams started inside; the session's own ones afterwards."""
    before = {key: spark.conf.get(key, None) for key in STATE_CONF}
    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


class StreamJob:
    """One streaming job: its checkpoint and its result, stable for one source folder."""

    def __init__(self, spark: SparkSession, folder: str, job: str):
        self.spark = spark
        from cardwise import __version__
        # Results of another code version are kept apart, since their row layout may differ.
        self.base = stable_folder(spark, "streams", folder, job, __version__)
        # Unique among active queries: one per job and source folder.
        self.name = f"cardwise_{job}_{self.base.rsplit('/', 1)[1][:8]}"
        self.checkpoint = f"{self.base}/checkpoint"

    def _run(self, writer: DataStreamWriter, trigger_every: str | None) -> StreamingQuery:
        """Process what has arrived and stop or, with ``trigger_every`` (``"1 minute"``), keep running."""
        writer = writer.queryName(self.name).option("checkpointLocation", self.checkpoint)
        with _state_settings(self.spark):
            if trigger_every is not None:
                return writer.trigger(processingTime=trigger_every).start()
            query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query

    def append(self, rows: DataFrame, trigger_every: str | None = None, partition_by: Sequence[str] = ()) -> StreamingQuery:
        """Append the stream's rows to the job's table, each exactly once."""
        writer = rows.writeStream.format("parquet").option("path", f"{self.base}/rows").partitionBy(*partition_by)
        return self._run(writer, trigger_every)

    def appended(self, schema) -> DataFrame:
        """The rows appended so far."""
        if not self._batches():
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.base}/rows")

    def keep(self, rows: DataFrame, key: str, choose: Callable[[Column], Column], order: Sequence[str],
             trigger_every: str | None = None, on_change: Callable[[DataFrame], None] | None = None) -> StreamingQuery:
        """Keep one row per ``key``: the last (``choose=F.max``) or first (``F.min``) in the ``order`` columns.

        Rows equal in ``order`` are told apart by their other columns, so the result does not depend on how
        the input was split.  ``on_change`` gets the kept rows of every key that a batch touched, before the
        batch counts as finished; after a stop it may get the same rows again.
        """
        rest = [c for c in rows.columns if c != key and c not in order]
        kept = rows.groupBy(key).agg(choose(F.struct(*order, *rest)).alias("_kept"))
        if on_change is None:
            return self._run(kept.writeStream.outputMode("update").format("noop"), trigger_every)

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            changed = batch.select(key, "_kept.*").persist()
            on_change(changed)
            changed.unpersist()

        return self._run(kept.writeStream.outputMode("update").foreachBatch(write_batch), trigger_every)

    def kept(self, schema) -> DataFrame:
        """The kept rows as of the last finished batch, with the columns of ``schema``."""
        empty = self.spark.createDataFrame([], schema)
        if not self._batches():
            return empty
        state = self.spark.read.format("statestore").load(self.checkpoint)
        (value,) = state.schema["value"].dataType.names  # the aggregation's only buffer: the struct of the kept row
        return state.select("key.*", F.col("value")[value].alias("_kept")).select("*", "_kept.*").select(*empty.columns)

    def _batches(self) -> list[str]:
        """The finished batches."""
        return [b for b in list_children(self.spark, f"{self.checkpoint}/commits") if b.isdigit()]
