"""Session settings and the shared work folder.

Jobs that write tables (warehouse loads, stream sinks, checkpoints, saved
models) put them under one shared folder.  On a cluster that folder is the one
the cluster names in ``spark.checkpoint.dir``; it must be visible to every
executor.  Only a local session without that setting gets a fresh temporary
folder, which is then also registered as the session's checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job of this package relies on: adaptive execution re-plans joins
# and coalesces shuffle partitions from runtime sizes; UTC keeps dates and
# instants independent of the machine's zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "cardwise",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


_LOCAL_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables, checkpoints and models.

    Taken from the ``spark.checkpoint.dir`` setting of the session (the
    folder itself, not the per-application subfolder Spark creates below
    it, so that a later session finds earlier tables).  When it is unset
    and the session is local, a fresh temporary folder is used for this
    application; on a cluster an unset folder is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        app = sc.applicationId
        if app not in _LOCAL_ROOTS:
            if not _is_local(spark):
                raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
            _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="cardwise-")
        root = _LOCAL_ROOTS[app]
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def stable_folder(spark: SparkSession, purpose: str, *keys: str) -> str:
    """A folder below the work root that is the same for the same keys.

    Used by jobs that must resume after a stop or recognise an unchanged
    rerun: the same inputs map to the same place.
    """
    tag = uuid.uuid5(uuid.NAMESPACE_URL, "|".join(os.path.normpath(k) for k in keys)).hex
    return f"{work_root(spark)}/{purpose}/{tag}"
