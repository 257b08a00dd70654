"""Stream jobs over a folder of landed observation files.

Each job reads the landing folder as a file stream with the fixed 82-field
schema and keeps one aggregate current, with a checkpoint and a stored result
under ``output_root`` (``checkpoint/`` and ``result/``). ``start_*`` functions
return a ``RunningAggregate`` handle and leave the query running (on the
10-second trigger unless told otherwise); the ``*_stream`` functions run the
query until it has caught up with the files landed so far and return the
stored result.

Watermarked daily aggregates drop rows whose day closed before they landed: a row
is late when its day ended before the newest observation of earlier micro-batches
minus the delay. A ``*_stream`` function judges each row by the files that landed before its
own instead, so a backlog of any size needs few micro-batches and gives what files landing one at a
time would. ``start_late_days`` does that and adds up each day's late observations.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from synopflow.operators import lateness, temperature
from synopflow.sources import read_observation_files
from synopflow.sources.csv_files import ANY_AGE
from synopflow.streaming import aggregates, deliveries, runner, sinks, stations
from synopflow.streaming.storage import make_dirs
from synopflow.streaming.watermarks import FILE_COLUMNS, ArrivedRows, PastWatermark, arrived_stream

# Folder of a daily stream's late observations, beside its result.
LATE_DAYS = "late_days"


@dataclass
class RunningAggregate:
    """A started stream aggregate: its handle, checkpoint and stored result."""

    spark: SparkSession
    query: StreamingQuery
    landing_dir: str
    checkpoint: str
    result_path: str
    output_mode: str
    table: sinks.SnapshotTable | None = None
    finite: bool = False

    def result(self) -> DataFrame:
        """The stored result as of the last committed micro-batch."""
        if self.output_mode == "append":
            return self.spark.read.parquet(self.result_path)
        stored = self.table.read(self.spark) if self.table else None
        if stored is None:
            raise RuntimeError(f"no committed result under {self.result_path}")
        return stored

    def wait_for_rows(self, expected_rows: int, timeout_s: float = 600) -> RunningAggregate:
        """Wait until committed micro-batches have read ``expected_rows`` input rows, without idling a trigger.

        Call it right after the start: a query only remembers its latest updates, which
        are added up here as they appear.
        """
        deadline = time.monotonic() + timeout_s
        read: dict[int, int] = {}
        while sum(read.values()) < expected_rows:
            for update in self.query.recentProgress:
                read[update["batchId"]] = max(read.get(update["batchId"], 0), int(update["numInputRows"]))
            error = self.query.exception()
            if error is not None:
                raise error
            if time.monotonic() > deadline:
                raise TimeoutError(f"stream did not read {expected_rows} rows")
            time.sleep(0.05)
        return self

    def finish(self) -> DataFrame:
        """Process what has landed, stop the query and return the stored result."""
        if self.finite:
            runner.run_available_now(self.query)
        else:
            runner.run_until_caught_up(self.query)
        return self.result()


def start_aggregate(
    spark: SparkSession,
    landing_dir: str,
    output_root: str,
    aggregate: Callable[[DataFrame], DataFrame],
    *,
    output_mode: str,
    keys: list[str] | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    with_row_index: bool = False,
    require_checkpoint: bool = False,
    merge: Callable[[DataFrame | None, DataFrame], DataFrame] | None = None,
    stream: DataFrame | None = None,
    few_groups: bool = True,
) -> RunningAggregate:
    """Start ``aggregate`` over the landing folder's file stream, or over ``stream``, and return its handle.

    Complete mode stores each micro-batch's whole result as a snapshot;
    update mode merges the changed rows into the stored table by ``keys``;
    append mode writes emitted rows through Spark's exactly-once file sink. With
    ``merge``, update mode keeps what it makes of the stored table and each micro-batch.
    ``few_groups`` is that of ``runner.start``.
    """
    checkpoint = os.path.join(output_root, "checkpoint")
    result_path = os.path.join(output_root, "result")
    if stream is None:
        stream = read_observation_files(
            spark, landing_dir, streaming=True, max_files_per_trigger=max_files_per_trigger, with_row_index=with_row_index
        )
    table = None
    if output_mode == "append":
        sink, path = "parquet", result_path
    else:
        table = sinks.SnapshotTable(result_path, keys=keys if output_mode == "update" else None, merge=merge)
        sink, path = table, None
    query = runner.start(
        aggregate(stream),
        output_mode=output_mode,
        checkpoint=checkpoint,
        sink=sink,
        path=path,
        trigger=trigger,
        require_checkpoint=require_checkpoint,
        few_groups=few_groups,
    )
    finite = bool(trigger and trigger.get("availableNow"))
    return RunningAggregate(spark, query, landing_dir, checkpoint, result_path, output_mode, table, finite)


# --- The aggregates, started and left running --------------------------------


def department_daily_mean_windows(stream: DataFrame) -> DataFrame:
    return aggregates.daily_mean_windows(stream, by=("department_name",))


def start_monthly_mean(spark, landing_dir, output_root, **kw) -> RunningAggregate:
    """Mean °C per UTC month of year, complete mode, re-emitted ordered by month every trigger."""
    return start_aggregate(spark, landing_dir, output_root, temperature.monthly_mean, output_mode="complete", **kw)


def start_department_range(spark, landing_dir, output_root, **kw) -> RunningAggregate:
    """Minimum and maximum °C per department, complete mode."""
    return start_aggregate(spark, landing_dir, output_root, temperature.department_range, output_mode="complete", **kw)


def start_station_range(spark, landing_dir, output_root, **kw) -> RunningAggregate:
    """Minimum and maximum °C per station, complete mode."""
    return start_aggregate(spark, landing_dir, output_root, temperature.station_range, output_mode="complete", **kw)


def start_year_month_mean(spark, landing_dir, output_root, **kw) -> RunningAggregate:
    """Mean °C per UTC year and month, complete mode."""
    return start_aggregate(spark, landing_dir, output_root, temperature.year_month_mean, output_mode="complete", **kw)


def start_daily_mean_complete(spark, landing_dir, output_root, **kw) -> RunningAggregate:
    """Mean kelvin per UTC day, complete mode: nothing is late, every day is re-emitted."""
    return start_aggregate(spark, landing_dir, output_root, temperature.daily_mean, output_mode="complete", **kw)


def start_department_range_table(spark, landing_dir, output_root, **kw) -> RunningAggregate:
    """Stored per-department range, each micro-batch's changed departments merged in (update mode)."""
    return start_aggregate(
        spark, landing_dir, output_root, temperature.department_range,
        output_mode="update", keys=["department_name"], **kw,
    )


def start_daily_mean_upsert(spark, landing_dir, output_root, **kw) -> RunningAggregate:
    """Stored mean kelvin per UTC day: open days updated in place, rows past a 3-hour watermark ignored."""
    return start_aggregate(
        spark, landing_dir, output_root, aggregates.daily_mean_windows, output_mode="update", keys=["day"], **kw
    )


def start_daily_mean_append(spark, landing_dir, output_root, **kw) -> RunningAggregate:
    """Mean kelvin per UTC day, emitted once when the 3-hour watermark closes the day."""
    return start_aggregate(spark, landing_dir, output_root, aggregates.daily_mean_windows, output_mode="append", **kw)


def start_department_daily_mean_append(spark, landing_dir, output_root, **kw) -> RunningAggregate:
    """Mean kelvin per department and UTC day, emitted once when the day closes."""
    return start_aggregate(spark, landing_dir, output_root, department_daily_mean_windows, output_mode="append", **kw)


def start_latest_observations(spark, landing_dir, output_root, **kw) -> RunningAggregate:
    """Stored board of every station's latest observation, merged after each micro-batch.

    The stored rows hold sums; ``aggregates.board_with_stations`` turns them into the board.
    """
    return start_aggregate(
        spark, landing_dir, output_root, aggregates.board_rows, output_mode="update", merge=aggregates.merge_board, **kw
    )


def start_late_days(spark, landing_dir, output_root, delay_hours: int = 3, **kw) -> RunningAggregate:
    """Totals per UTC day of the observations that a daily stream counts and of those it drops as late.

    Each row is judged by the watermark at its file's arrival, and the totals are added to one
    stored table, which ``late_days`` reads. The rows are stored beside it for ``arrived_stream``.
    """
    path = os.path.join(output_root, "result")
    days = sinks.SnapshotTable(f"{path}/days", merge=lateness.merge_day_totals)
    sink = ArrivedRows(path, delay_hours, lambda timed, watermark, batch: days(lateness.day_totals(timed, watermark), batch))
    return start_files_sink(spark, landing_dir, output_root, sink, days, few_groups=True, **kw)


def start_files_sink(
    spark: SparkSession, landing_dir: str, output_root: str, sink: PastWatermark, table: sinks.SnapshotTable | None = None, *,
    trigger: dict | None = None, max_files_per_trigger: int | None = None, require_checkpoint: bool = False, few_groups: bool = False,
) -> RunningAggregate:
    """Give ``sink`` every micro-batch of landed records, with the file that brought each (``FILE_COLUMNS``)."""
    stream = read_observation_files(spark, landing_dir, streaming=True, max_files_per_trigger=max_files_per_trigger)
    checkpoint = os.path.join(output_root, "checkpoint")
    query = runner.start(
        stream.select(*sink.columns, *(F.col(c).alias(name) for name, c in FILE_COLUMNS.items())), output_mode="append", checkpoint=checkpoint,
        sink=sink, trigger=trigger, require_checkpoint=require_checkpoint, few_groups=few_groups)
    finite = bool(trigger and trigger.get("availableNow"))
    return RunningAggregate(spark, query, landing_dir, checkpoint, sink.path, "update", table, finite)


def start_silent_stations(spark, landing_dir, output_root, registry: DataFrame, **kw) -> RunningAggregate:
    """Alerts of stations that fell silent, and their returns; ``stations.silences`` makes one row of both."""
    return start_aggregate(
        spark, landing_dir, output_root, lambda stream: stations.silence_events(stream, registry), output_mode="append",
        few_groups=False, **kw)


def start_first_deliveries(spark, landing_dir, output_root, **kw) -> RunningAggregate:
    """Every observation once, stored under ``result/first``, and the rows set aside under ``set_aside/result/rows``."""
    sink = deliveries.FirstDeliveries(os.path.join(output_root, "result"), os.path.join(output_root, "set_aside", "result", "rows"))
    return start_files_sink(spark, landing_dir, output_root, sink, **kw)


def start_station_readings(spark, landing_dir, output_root, **kw) -> RunningAggregate:
    """Mean °C per station and instant, emitted once when the 3-hour watermark reaches the instant."""
    return start_aggregate(spark, landing_dir, output_root, stations.station_readings, output_mode="append", few_groups=False, **kw)


def start_day_changes(spark, readings_dir, output_root, *, trigger: dict | None = None, require_checkpoint: bool = False) -> RunningAggregate:
    """Each reading that ``start_station_readings`` stores in ``readings_dir`` beside the one 24 hours earlier."""
    make_dirs(spark, readings_dir)
    readings = spark.readStream.schema(stations.READINGS_SCHEMA).option("maxFileAge", ANY_AGE).parquet(readings_dir)
    checkpoint, result_path = os.path.join(output_root, "checkpoint"), os.path.join(output_root, "result")
    query = runner.start(
        stations.day_changes(readings), output_mode="append", checkpoint=checkpoint, sink="parquet", path=result_path,
        trigger=trigger, require_checkpoint=require_checkpoint)
    finite = bool(trigger and trigger.get("availableNow"))
    return RunningAggregate(spark, query, readings_dir, checkpoint, result_path, "append", None, finite)


# --- Run until caught up with what has landed ---------------------------------


def monthly_mean_stream(spark: SparkSession, landing_dir: str, output_root: str, **kw) -> DataFrame:
    """Monthly mean °C over everything landed so far, ordered by month (NULL first)."""
    result = start_monthly_mean(spark, landing_dir, output_root, **kw).finish()
    return result.orderBy(F.col("month").asc_nulls_first())


def watermarked_stream(
    start: Callable[..., RunningAggregate], spark: SparkSession, landing_dir: str, output_root: str, *, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """``start``'s daily aggregate over everything landed so far, as if its files had come one at a time.

    Counts each day's late observations first; ``late_days`` returns them.
    """
    late = start_late_days(
        spark, landing_dir, os.path.join(output_root, LATE_DAYS), trigger=runner.AVAILABLE_NOW, max_files_per_trigger=max_files_per_trigger)
    late.finish()
    on_time = arrived_stream(spark, late.result_path, whole_days=True)
    return start(spark, landing_dir, output_root, stream=on_time, trigger=runner.AVAILABLE_NOW).finish()


def _arrived(spark: SparkSession, landing_dir: str, output_root: str, max_files_per_trigger: int | None) -> DataFrame:
    """Everything landed so far that wasn't behind a 3-hour watermark when its file arrived, as a stream."""
    root = os.path.join(output_root, "arrived")
    sink = ArrivedRows(os.path.join(root, "result"), 3)
    running = start_files_sink(
        spark, landing_dir, root, sink, trigger=runner.AVAILABLE_NOW, max_files_per_trigger=max_files_per_trigger, few_groups=True)
    runner.run_available_now(running.query)
    return arrived_stream(spark, sink.path)


def late_days(spark: SparkSession, output_root: str) -> DataFrame:
    """Per day with late observations, how many the daily stream of ``output_root`` dropped and what they would change."""
    return lateness.corrections(sinks.read_snapshot(spark, os.path.join(output_root, LATE_DAYS, "result", "days")))


def silent_stations_stream(
    spark: SparkSession, landing_dir: str, output_root: str, registry: DataFrame, *, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Every silence of a registered station over everything landed so far, as if its files had come one at a time."""
    counted = _arrived(spark, landing_dir, output_root, max_files_per_trigger)
    return stations.silences(
        start_silent_stations(spark, landing_dir, output_root, registry, stream=counted, trigger=runner.AVAILABLE_NOW).finish())


def first_deliveries_stream(spark: SparkSession, landing_dir: str, output_root: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every observation once over everything landed so far, with the name of the file that brought it first."""
    running = start_first_deliveries(
        spark, landing_dir, output_root, trigger=runner.AVAILABLE_NOW, max_files_per_trigger=max_files_per_trigger)
    runner.run_available_now(running.query)
    return spark.read.option("recursiveFileLookup", "true").parquet(f"{running.result_path}/first").drop("digest")


def day_changes_stream(spark: SparkSession, landing_dir: str, output_root: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each reading beside the one 24 hours earlier over everything landed so far, as if its files had come one at a time."""
    counted = _arrived(spark, landing_dir, output_root, max_files_per_trigger)
    readings = start_station_readings(
        spark, landing_dir, os.path.join(output_root, "readings"), stream=counted, trigger=runner.AVAILABLE_NOW)
    readings.finish()
    return start_day_changes(spark, readings.result_path, output_root, trigger=runner.AVAILABLE_NOW).finish()


def latest_observations_stream(spark: SparkSession, landing_dir: str, output_root: str, registry: DataFrame, **kw) -> DataFrame:
    """The board of latest observations over everything landed so far, with the registry's station details."""
    kw.setdefault("trigger", runner.AVAILABLE_NOW)
    return aggregates.board_with_stations(start_latest_observations(spark, landing_dir, output_root, **kw).finish(), registry)


def daily_mean_backfill_stream(spark: SparkSession, landing_dir: str, output_root: str, **kw) -> DataFrame:
    """The daily append stream started on a landed backlog, read as one micro-batch.

    Nothing in the backlog is late; the days that the watermark closes after
    that batch are emitted, later days stay open until more files land.
    """
    kw.setdefault("trigger", runner.AVAILABLE_NOW)
    return start_daily_mean_append(spark, landing_dir, output_root, **kw).finish()
