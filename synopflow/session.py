"""Session helpers: a configured SparkSession and the shared work folder.

Jobs that cut lineage (dense numbering), keep streaming state or write
intermediate tables need a folder every executor can reach. On a cluster that
folder is the one named by ``spark.checkpoint.dir``; the library reads it from
the session and only creates a private folder when the setting is absent, as in
local runs and tests.
"""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings that suit every job in the library: adaptive execution for runtime
# re-planning and skew splitting, UTC as the session zone so that rendered
# timestamps are instants, and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# State kept by long-running stream aggregates lives in RocksDB off the JVM heap,
# with changelog checkpointing so each micro-batch uploads only what changed.
STREAMING_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "synopflow",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
    streaming_state_in_rocksdb: bool = False,
) -> SparkSession:
    """Create or reuse a SparkSession with the library's defaults.

    ``master`` is left to the launcher when None (spark-submit on a cluster);
    ``shuffle_partitions`` should be sized so that a shuffle partition holds
    roughly 100-200 MB at the target data volume (it also sets the number of
    runs of dense numbering). ``streaming_state_in_rocksdb`` keeps stream state
    in RocksDB; choose it before a query's first start, as a checkpoint keeps
    the provider it was created with.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if streaming_state_in_rocksdb:
        settings.update(STREAMING_STATE_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def is_local(master: str) -> bool:
    """Whether the driver and all tasks run in one process."""
    return master == "local" or master.startswith("local[")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the session's checkpoint folder (``spark.checkpoint.dir`` or one set
    on the SparkContext). When none is set, a local master gets a private folder,
    registered as the checkpoint folder; on a cluster, whose machines would not
    see it, that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.removeprefix("file:")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().removeprefix("file:")
    if not is_local(sc.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    private = tempfile.mkdtemp(prefix="synopflow-")
    log.warning("spark.checkpoint.dir is not set; using the local folder %s", private)
    sc.setCheckpointDir(private)
    return sc.getCheckpointDir().removeprefix("file:")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the work folder for one run of one job."""
    path = os.path.join(work_dir(spark), "runs", purpose, uuid.uuid4().hex)
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
