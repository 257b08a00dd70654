"""Stream sinks that keep a stored result exactly once.

``SnapshotTable`` is a ``foreachBatch`` sink for running aggregates. Each
micro-batch produces one committed version of the whole table under
``version=<batch id>``: in complete mode the batch is the table; with ``keys``
(update mode) the batch's rows replace the previous version's rows with the
same key (NULL keys match each other); with ``merge`` the caller says how the
previous version and the batch make the next. A replayed batch finds its version
already committed and does nothing, so replays never change the table, and
no key ever has two rows. Readers take the newest committed version.

Append-mode results use Spark's own file sink (``append_table``), whose
metadata log makes each micro-batch's files visible exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synopflow.streaming.storage import delete_path, list_names, path_exists

VERSION = "version"
COMMIT_MARKER = "_SUCCESS"


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Versions of a snapshot table whose write committed, oldest first."""
    versions = []
    for name in list_names(spark, path):
        if name.startswith(f"{VERSION}=") and path_exists(spark, f"{path}/{name}/{COMMIT_MARKER}"):
            versions.append(int(name.split("=", 1)[1]))
    return sorted(versions)


def read_snapshot(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The newest committed version of a snapshot table (older than ``before`` if given), or None."""
    versions = [v for v in committed_versions(spark, path) if before is None or v < before]
    if not versions:
        return None
    return spark.read.parquet(f"{path}/{VERSION}={versions[-1]}")


class SnapshotTable:
    """``foreachBatch`` sink storing the current result of a running aggregate.

    ``keys`` turns on merging (for update mode): rows of a batch replace the
    stored rows with equal keys, other stored rows are kept. ``merge`` takes the
    previous version (None at first) and a batch and returns the next version.
    ``retain`` bounds how many versions written by this sink are kept on storage.
    """

    def __init__(
        self,
        path: str,
        keys: list[str] | None = None,
        retain: int = 3,
        merge: Callable[[DataFrame | None, DataFrame], DataFrame] | None = None,
    ):
        self.path = path
        self.keys = list(keys) if keys else None
        self.merge = merge
        self.retain = max(1, retain)
        self._written: list[int] = []

    def version_path(self, batch_id: int) -> str:
        return f"{self.path}/{VERSION}={batch_id}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = self.version_path(batch_id)
        if path_exists(spark, f"{target}/{COMMIT_MARKER}"):
            return
        previous = read_snapshot(spark, self.path, before=batch_id) if self.keys or self.merge else None
        if self.merge:
            self.merge(previous, batch).write.mode("overwrite").parquet(target)
        elif previous is None:
            batch.write.mode("overwrite").parquet(target)
        else:
            # The batch is read up to three times (emptiness, changed keys, rows); keep it once.
            changes = batch.persist()
            try:
                if changes.isEmpty():
                    return
                changed = changes.select(*[F.col(k).alias(f"_changed_{k}") for k in self.keys])
                match = [previous[k].eqNullSafe(changed[f"_changed_{k}"]) for k in self.keys]
                kept = previous.join(changed, on=match, how="left_anti")
                kept.unionByName(changes).write.mode("overwrite").parquet(target)
            finally:
                changes.unpersist()
        self._written.append(batch_id)
        while len(self._written) > self.retain:
            delete_path(spark, self.version_path(self._written.pop(0)))

    def read(self, spark: SparkSession) -> DataFrame | None:
        return read_snapshot(spark, self.path)


def append_table(writer, path: str):
    """Configure a stream writer for Spark's exactly-once Parquet file sink (append mode)."""
    return writer.format("parquet").option("path", path)


def console(writer, num_rows: int = 20, truncate: bool = True):
    """Configure a stream writer to print each micro-batch's result."""
    return writer.format("console").option("numRows", num_rows).option("truncate", truncate)
