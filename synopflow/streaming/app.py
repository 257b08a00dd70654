"""The observation stream application: one landing folder, three running aggregates.

The landing folder is opened as one file stream. By default it is parsed
once: an ingest query types every landed CSV line into a Parquet table
(``typed/``, written through Spark's exactly-once file sink), and the three
aggregates stream from that table, reading only the two or three columns
each needs. The aggregates are the monthly mean (complete mode, ordered by
month), the per-department range (complete mode) and the daily mean emitted
once per closed UTC day (append mode with a watermark). Each query has its
own checkpoint under ``output_root`` and the handles are returned, so the
caller decides whether to wait, stop or monitor. When parsing once, the daily
stream's micro-batches follow the ingest query's commits, so its watermark
advances per ingest batch rather than per landed file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from synopflow.operators import temperature
from synopflow.schema import observation_schema
from synopflow.sources import read_observation_files
from synopflow.streaming import aggregates, runner, sinks
from synopflow.streaming.storage import make_dirs

INGEST = "typed_records"
AGGREGATES = ("monthly_mean", "department_range", "daily_mean")


def start_ingest(
    spark: SparkSession,
    landing_dir: str,
    output_root: str,
    *,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> tuple[StreamingQuery, str]:
    """Type every landed line once into a Parquet table; return the query and the table's folder."""
    typed = os.path.join(output_root, "typed")
    make_dirs(spark, typed)
    stream = read_observation_files(spark, landing_dir, streaming=True, max_files_per_trigger=max_files_per_trigger)
    query = runner.start(
        stream,
        output_mode="append",
        checkpoint=os.path.join(output_root, INGEST, "checkpoint"),
        sink="parquet",
        path=typed,
        query_name=f"observations_{INGEST}",
        trigger=trigger,
    )
    return query, typed


def typed_stream(spark: SparkSession, typed_dir: str) -> DataFrame:
    """The typed records table as a stream (only committed files of the ingest query are read)."""
    return spark.readStream.schema(observation_schema()).parquet(typed_dir)


def start_aggregates(
    stream: DataFrame,
    output_root: str,
    *,
    to_console: bool = False,
    trigger: dict | None = None,
    daily_delay: str = aggregates.DEFAULT_DELAY,
) -> dict[str, StreamingQuery]:
    """Start the monthly, department and daily aggregates on one observation stream."""
    plans = {
        "monthly_mean": (temperature.monthly_mean(stream), "complete"),
        "department_range": (temperature.department_range(stream), "complete"),
        "daily_mean": (aggregates.daily_mean_windows(stream, daily_delay), "append"),
    }
    handles = {}
    for name, (df, mode) in plans.items():
        base = os.path.join(output_root, name)
        result = os.path.join(base, "result")
        if to_console:
            sink, path = "console", None
        elif mode == "append":
            sink, path = "parquet", result
        else:
            sink, path = sinks.SnapshotTable(result), None
        handles[name] = runner.start(
            df,
            output_mode=mode,
            checkpoint=os.path.join(base, "checkpoint"),
            sink=sink,
            path=path,
            query_name=f"observations_{name}",
            trigger=trigger,
            few_groups=True,
        )
    return handles


def start_observation_app(
    spark: SparkSession,
    landing_dir: str,
    output_root: str,
    *,
    to_console: bool = False,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    daily_delay: str = aggregates.DEFAULT_DELAY,
    parse_once: bool = True,
) -> dict[str, StreamingQuery]:
    """Start the application and return its query handles by name.

    With ``parse_once`` the handles include the ingest query
    (``typed_records``); without it the three aggregates each read the landed
    CSV files themselves. With ``to_console`` every trigger prints the
    results; otherwise complete-mode results are stored as snapshots under
    ``output_root/<name>/result`` and the daily means are appended there.
    """
    handles: dict[str, StreamingQuery] = {}
    if parse_once:
        ingest, typed = start_ingest(
            spark, landing_dir, output_root, trigger=trigger, max_files_per_trigger=max_files_per_trigger
        )
        handles[INGEST] = ingest
        stream = typed_stream(spark, typed)
    else:
        stream = read_observation_files(spark, landing_dir, streaming=True, max_files_per_trigger=max_files_per_trigger)
    handles.update(
        start_aggregates(stream, output_root, to_console=to_console, trigger=trigger, daily_delay=daily_delay)
    )
    return handles


def run_observation_app_to_end(
    spark: SparkSession, landing_dir: str, output_root: str, *, daily_delay: str = aggregates.DEFAULT_DELAY
) -> dict[str, StreamingQuery]:
    """Process everything landed so far and stop: ingest first, then the three aggregates.

    Each stage uses the ``availableNow`` trigger, so a later run over the same
    ``output_root`` continues from the checkpoints with the files landed since.
    """
    ingest, typed = start_ingest(spark, landing_dir, output_root, trigger=runner.AVAILABLE_NOW)
    runner.run_available_now(ingest)
    handles = {INGEST: ingest}
    handles.update(
        start_aggregates(typed_stream(spark, typed), output_root, trigger=runner.AVAILABLE_NOW, daily_delay=daily_delay)
    )
    for name in AGGREGATES:
        runner.run_available_now(handles[name])
    return handles
