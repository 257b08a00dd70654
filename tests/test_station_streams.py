"""Streams per station and first deliveries: late rows, restarts and silences, on small made-up files."""

from __future__ import annotations

import datetime as dt
import os
import random

from landed import obs, write_landed_file
from synopflow.streaming import jobs, runner, stations
from synopflow.streaming.deliveries import FirstDeliveries

MTIME = 1_700_000_000
AT_ONCE = {"trigger": runner.AVAILABLE_NOW, "max_files_per_trigger": 1}


def _time(hours: float) -> dt.datetime:
    return dt.datetime(2023, 3, 1) + dt.timedelta(hours=hours)


def _row(hours: float, station: str = "A", celsius: str = "", **fields: str) -> dict[str, str]:
    return obs(_time(hours).strftime("%Y-%m-%dT%H:%M:%SZ"), "", station) | {"temperature_c": celsius} | fields


def _land(folder: str, files: list[list[dict[str, str]]], start: int = 0) -> None:
    for k, rows in enumerate(files, start):
        write_landed_file(folder, f"f{k:03d}.csv", rows, MTIME + k)


def _registry(spark):
    return spark.createDataFrame([("A",), ("B",)], "station_id string")


def test_silences_in_any_arrival_order():
    rng = random.Random(3)
    for _ in range(300):
        times, silence, found, watermark, counted = [], None, {}, -100, set()
        for _ in range(12):
            new = {t for t in (watermark + rng.randint(-2, 40) for _ in range(rng.randint(0, 4))) if t > watermark}
            counted |= new
            times, silence, events = stations.after_times(times, silence, new, watermark, 6)
            watermark = max(watermark, max(counted, default=watermark) - 3)
            times, silence, more = stations.after_times(times, silence, set(), watermark, 6)
            for last, returned in events + more:
                found[last] = min(found.get(last) or 10**9, returned) if returned is not None else found.get(last)
        ordered = sorted(counted)
        expected = {t: following for t, following in zip(ordered, [*ordered[1:], None])
                    if t + 6 <= watermark and (following is None or following > t + 6)}
        assert found == expected


def test_silent_stations_over_a_restart(spark, scratch_dir):
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "stream")
    first = [
        [_row(0), _row(0), _row(6), _row(0, "B"), _row(1, "unknown")],  # exactly six hours apart: no silence
        [_row(13, "unknown")],  # moves the watermark to 10:00
        [_row(9, "B"), _row(14, "A")],  # B's row is late, so only its silence from 0:00 counts
    ]
    _land(landing, first)
    found = jobs.silent_stations_stream(spark, landing, out, _registry(spark)).collect()
    assert {tuple(r) for r in found} == {("B", _time(0), None)}
    _land(landing, [[_row(13, "A"), _row(20, "B")], [_row(15, "B"), _row(30, "unknown")]], start=3)
    found = jobs.silent_stations_stream(spark, landing, out, _registry(spark)).collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        ("A", _time(6), _time(13)), ("A", _time(14), None), ("B", _time(0), _time(20)), ("B", _time(20), None)], key=str)


def test_rows_that_do_not_count_still_move_the_watermark(spark, scratch_dir):
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "stream")
    _land(landing, [[_row(0, celsius="1")], [_row(40, station="", celsius="5")], [_row(24, celsius="9"), _row(38, celsius="2")],
                    [_row(62, celsius="3"), _row(62, celsius="5"), _row(62, celsius="NaN")], [_row(90, celsius="")]])
    # The reading 24 hours after the first is late.
    found = jobs.day_changes_stream(spark, landing, out).collect()
    assert [tuple(r) for r in found] == [("A", _time(62), 4.0, 2.0)]


def test_day_changes_once_over_a_restart(spark, scratch_dir):
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "stream")
    files = [[_row(3 * k, s, str(k)) for s in "AB"] for k in range(20)]
    for start in (0, 10):
        _land(landing, files[start:start + 10], start)
        found = jobs.day_changes_stream(spark, landing, out).collect()
    # The last file's time minus 3 hours is as far as the watermark gets.
    assert sorted(map(tuple, found)) == sorted((s, _time(3 * k), float(k), float(k - 8)) for s in "AB" for k in range(8, 19))


def test_first_deliveries_and_rows_set_aside(spark, scratch_dir):
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "stream")
    a, b = _row(0, celsius="NaN"), _row(0, celsius="NaN", humidity="-0.0")
    _land(landing, [[a, a, b], [a, _row(24 * 31)]])
    jobs.first_deliveries_stream(spark, landing, out)
    # The watermark is a day past the first records' time now.
    _land(landing, [[a | {"humidity": "0.0"}, obs("no time", "280"), _row(24 * 31), _row(24 * 31 + 1)]], start=2)
    found = jobs.first_deliveries_stream(spark, landing, out)
    assert len(found.columns) == 84
    assert sorted((r.observed_at, r.humidity, r.delivered_by) for r in found.collect() if r.humidity is None) == [
        (_time(0), None, "f000.csv"), (_time(24 * 31), None, "f001.csv"), (_time(24 * 31 + 1), None, "f002.csv")]
    assert found.count() == 4
    aside = spark.read.parquet(os.path.join(out, "set_aside", "result", "rows"))
    assert sorted((r.observed_at_raw, r.delivered_by) for r in aside.collect()) == [
        ("2023-03-01T00:00:00Z", "f002.csv"), ("no time", "f002.csv")]


def test_late_days_stay_one_row_each_after_a_restart(spark, scratch_dir):
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "stream")
    day = lambda k, kelvin: obs(f"2023-03-{k:02d}T06:00:00Z", kelvin)
    _land(landing, [[day(1, "280")], [day(5, "290")], [day(1, "300")]])
    jobs.watermarked_stream(jobs.start_daily_mean_append, spark, landing, out)
    assert [tuple(r) for r in jobs.late_days(spark, out).collect()] == [(dt.date(2023, 3, 1), 1, 1, 280.0, 290.0)]
    _land(landing, [[day(1, "320"), day(9, "270")]], start=3)
    jobs.watermarked_stream(jobs.start_daily_mean_append, spark, landing, out)
    assert [tuple(r) for r in jobs.late_days(spark, out).collect()] == [(dt.date(2023, 3, 1), 2, 1, 280.0, 300.0)]


def test_late_days_are_counted_on_the_interval_trigger(spark, scratch_dir):
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "late")
    _land(landing, [[obs("2023-03-05T06:00:00Z", "290")], [obs("2023-03-01T06:00:00Z", "280")]])
    running = jobs.start_late_days(spark, landing, out, max_files_per_trigger=1)
    running.finish()
    assert {(r.day.day, r.late, r.n_rows) for r in running.result().collect()} == {(5, False, 1), (1, True, 1)}


def test_first_delivery_among_the_files_of_one_micro_batch(spark, scratch_dir):
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "stream")
    _land(landing, [[_row(k), _row(0)] for k in range(6)])
    found = jobs.first_deliveries_stream(spark, landing, out)
    assert sorted((r.observed_at, r.delivered_by) for r in found.collect()) == [(_time(k), f"f{k:03d}.csv") for k in range(6)]
    assert [name for name in os.listdir(os.path.join(out, "checkpoint", "commits")) if name.isdigit()] == ["0"]
