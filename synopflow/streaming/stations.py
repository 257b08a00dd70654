"""Streams that follow each station: silences with their end, and readings beside those of the day before."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synopflow.functions.timestamps import MICROS_PER_DAY
from synopflow.operators.enrich import with_observed_at
from synopflow.streaming.aggregates import DEFAULT_DELAY
from synopflow.streaming.watermarks import only_where

SILENT_HOURS = 6


def after_times(
    times: list[int], silence: tuple[int, int | None] | None, new_times: set[int], watermark: int, allowed: int,
) -> tuple[list[int], tuple[int, int | None] | None, list[tuple[int, int | None]]]:
    """One station's open times and latest silence after new observations and a new watermark.

    ``times`` are the observations whose following ``allowed`` time isn't over yet. No more
    than the latest ``silence``, its last observation and the first one after it, can still
    change. Returns both as they are now, and the silences that began or whose end became known.
    """
    times = sorted(new_times.union(times))
    events = []
    if silence and times and (silence[1] is None or times[0] < silence[1]):
        silence = (silence[0], times[0])
        events.append(silence)
    while times and times[0] + allowed <= watermark:
        last = times.pop(0)
        following = times[0] if times else None
        if following is None or following > last + allowed:
            silence = (last, following)
            events.append(silence)
    return times, silence, events


def silence_events(stream: DataFrame, registry: DataFrame, delay: str = DEFAULT_DELAY, silent_hours: int = SILENT_HOURS) -> DataFrame:
    """Alerts of registered stations that sent nothing for ``silent_hours``, and their returns.

    An alert has a NULL ``returned_at`` and comes as soon as the watermark shows the silence. Its
    return follows as another row; a still earlier observation that arrives later gives one
    more (``silences`` takes the first). Each station keeps the times of its last hours as state, and an
    event-time timer wakes it when no observation does.
    """
    allowed = silent_hours * 3_600_000

    def follow(key: tuple, parts: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        times, last, returned = state.get if state.exists else ([], None, None)
        new_times = set() if state.hasTimedOut else {int(t) for part in parts for t in part["at"].unique()}
        silence = None if last is None else (last, returned)
        times, silence, events = after_times(list(times), silence, new_times, state.getCurrentWatermarkMs(), allowed)
        state.update((times, *(silence or (None, None))))
        if times:  # a timer fires once the watermark is past it
            state.setTimeoutTimestamp(times[0] + allowed - 1)
        if events:
            yield pd.DataFrame({"station_id": key[0], "last": [e[0] for e in events], "returned": pd.array([e[1] for e in events], "Int64")})

    timed = with_observed_at(stream).select("station_id", "observed_at").withWatermark("observed_at", delay)
    registered = registry.select("station_id", F.lit(True).alias("registered")).distinct()
    counted = only_where(timed.join(registered, "station_id", "left"), F.col("registered"))
    events = counted.select("station_id", "observed_at", F.unix_millis("observed_at").alias("at")).groupBy("station_id").applyInPandasWithState(
        follow, "station_id string, last long, returned long", "times array<long>, last long, returned long", "append", "EventTimeTimeout")
    return events.select(
        "station_id", F.timestamp_millis("last").alias("last_observed_at"), F.timestamp_millis("returned").alias("returned_at"))


def silences(events: DataFrame) -> DataFrame:
    """One row per silence with the station's first observation after it, NULL if it hasn't returned."""
    return events.groupBy("station_id", "last_observed_at").agg(F.min("returned_at").alias("returned_at"))


def station_readings(stream: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Mean °C per station and instant, emitted once when the watermark reaches the instant."""
    timed = with_observed_at(stream).select("station_id", "observed_at", "temperature_c").withWatermark("observed_at", delay)
    valid = F.col("station_id").isNotNull() & F.col("temperature_c").isNotNull() & ~F.isnan("temperature_c")
    return only_where(timed, valid).groupBy("station_id", "observed_at").agg(F.avg(F.col("temperature_c").cast("double")).alias("temperature_c"))


READINGS_SCHEMA = "station_id string, observed_at timestamp, temperature_c double"


def day_changes(readings: DataFrame) -> DataFrame:
    """Each reading of the stream ``station_readings`` emits beside the same station's 24 hours earlier.

    Both sides carry a watermark on the instant at which they meet, so Spark forgets a
    reading a day after its time. Readings come in order of time, so none is late here.
    """
    earlier = readings.select(
        F.col("station_id").alias("earlier_station_id"), F.col("temperature_c").alias("day_before_temperature_c"),
        F.timestamp_micros(F.unix_micros("observed_at") + F.lit(MICROS_PER_DAY)).alias("due_at")).withWatermark("due_at", "1 day")
    met = (F.col("station_id") == F.col("earlier_station_id")) & (F.col("observed_at") == F.col("due_at"))
    return readings.withWatermark("observed_at", "0 seconds").join(earlier, met).select(
        "station_id", "observed_at", "temperature_c", "day_before_temperature_c")
