"""Starting stream queries with a checkpoint, a trigger and a sink.

Every query gets a checkpoint location, so a restart resumes from the last
committed micro-batch and no file is counted twice. A start is refused
when a result is already stored but the checkpoint holds no committed batch,
instead of silently starting over from the first file beside the old result;
Spark itself refuses a corrupt or incompatible checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from synopflow.streaming import sinks
from synopflow.streaming.storage import list_names

# The trigger interval of the running aggregates.
DEFAULT_TRIGGER = {"processingTime": "10 seconds"}
# A finite run: process what has landed, in as many micro-batches as the source allows, then stop.
AVAILABLE_NOW = {"availableNow": True}


class CheckpointMissingError(RuntimeError):
    """A restart was requested but the checkpoint holds no committed progress."""


def has_progress(df: DataFrame, checkpoint: str) -> bool:
    """Whether the checkpoint holds a committed micro-batch."""
    return any(name.isdigit() for name in list_names(df.sparkSession, f"{checkpoint}/commits"))


def has_result(df: DataFrame, path: str | None) -> bool:
    """Whether anything but an empty folder is stored at ``path``."""
    return bool(path and list_names(df.sparkSession, path))


# With this set, Spark filters late rows by the watermark of the previous batch. Off, a
# batch is filtered by all batches before it, also when they follow each other directly;
# a query with one stateful operator needs nothing else.
CHAINED_OPERATORS = "spark.sql.streaming.statefulOperator.allowMultiple"
# Tasks that look up the files of a micro-batch; Spark's default is one for each file. Streams read the
# session's value with each micro-batch, not the copy they start with, so it stays set.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Also the number of state stores of a query, each of which commits with every micro-batch.
PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def _query_settings(df: DataFrame, few_groups: bool) -> Iterator[None]:
    """Settings with which a query starts; it keeps a copy of them."""
    conf, cores = df.sparkSession.conf, df.sparkSession.sparkContext.defaultParallelism
    conf.set(LISTING_TASKS, str(min(cores, int(conf.get(LISTING_TASKS)))))
    settings = {CHAINED_OPERATORS: "false"}
    if few_groups:
        settings[PARTITIONS] = str(min(cores, int(conf.get(PARTITIONS))))
    before = {key: conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            conf.set(key, value)


def start(
    df: DataFrame,
    *,
    output_mode: str,
    checkpoint: str,
    sink: str | Callable = "console",
    path: str | None = None,
    query_name: str | None = None,
    trigger: dict | None = None,
    require_checkpoint: bool = False,
    few_groups: bool = False,
) -> StreamingQuery:
    """Start ``df`` as a stream and return its handle; the caller decides how long to wait.

    ``few_groups`` is for aggregates whose groups are few beside the rows, such as days or
    stations: their state is kept in one store for each core at most, as a store costs more
    than its groups. A checkpoint keeps the number that it was created with.

    ``sink`` is ``"console"``, ``"memory"`` (named ``query_name``),
    ``"parquet"`` (append mode, at ``path``) or a ``foreachBatch`` function
    such as ``sinks.SnapshotTable``.
    """
    stored = path if isinstance(sink, str) else getattr(sink, "path", None)
    if (require_checkpoint or has_result(df, stored)) and not has_progress(df, checkpoint):
        raise CheckpointMissingError(f"no committed progress under {checkpoint}")
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or DEFAULT_TRIGGER))
    if query_name:
        writer = writer.queryName(query_name)
    if callable(sink):
        writer = writer.foreachBatch(sink)
    elif sink == "console":
        writer = sinks.console(writer)
    elif sink == "memory":
        if not query_name:
            raise ValueError("a memory sink needs a query_name")
        writer = writer.format("memory")
    elif sink == "parquet":
        if not path:
            raise ValueError("a parquet sink needs a path")
        writer = sinks.append_table(writer, path)
    else:
        raise ValueError(f"unknown sink {sink!r}")
    with _query_settings(df, few_groups):
        return writer.start()


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait until the query has processed everything landed so far, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return query


def run_available_now(query: StreamingQuery, timeout_seconds: float | None = None) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish on its own."""
    query.awaitTermination(timeout_seconds)
    if query.isActive:
        query.stop()
    exc = query.exception()
    if exc is not None:
        raise exc
    return query


def rows_dropped_by_watermark(query: StreamingQuery) -> int:
    """Partly aggregated rows dropped as late in the updates that the query still remembers.

    For the number of late observations see ``jobs.start_late_days``.
    """
    total = 0
    for progress in query.recentProgress:
        for op in progress.get("stateOperators", []) if isinstance(progress, dict) else progress.stateOperators:
            value = op.get("numRowsDroppedByWatermark", 0) if isinstance(op, dict) else op.numRowsDroppedByWatermark
            total += int(value or 0)
    return total
