"""Streams over landed files: late data, complete mode, merging sinks and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from landed import obs, write_landed_file, write_late_data
from synopflow.operators import temperature
from synopflow.sources import read_observation_files
from synopflow.streaming import jobs, runner, sinks


def _days(rows) -> dict[dt.date, float]:
    return {r.day: r.avg_temperature_k for r in rows}


def test_complete_mode_counts_late_rows(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    write_late_data(landing)
    stream = read_observation_files(spark, landing, streaming=True, max_files_per_trigger=1)
    table = sinks.SnapshotTable(os.path.join(scratch_dir, "table"))
    query = runner.start(
        temperature.daily_mean(stream),
        output_mode="complete",
        checkpoint=os.path.join(scratch_dir, "checkpoint"),
        sink=table,
        trigger=runner.AVAILABLE_NOW,
    )
    runner.run_available_now(query, 300)
    got = _days(table.read(spark).collect())
    assert got == {None: 1.0, dt.date(2023, 3, 1): 312.25, dt.date(2023, 3, 2): 285.0, dt.date(2023, 3, 3): 291.0}


def test_snapshot_replay_leaves_table_unchanged(spark, scratch_dir):
    table = sinks.SnapshotTable(os.path.join(scratch_dir, "table"), keys=["department_name"])
    first = spark.createDataFrame([("A", 1.0), (None, 2.0)], "department_name string, v double")
    second = spark.createDataFrame([(None, 3.0)], "department_name string, v double")
    table(first, 0)
    table(second, 1)
    table(spark.createDataFrame([(None, 99.0)], "department_name string, v double"), 1)
    rows = sorted((r.department_name or "", r.v) for r in table.read(spark).collect())
    assert rows == [("", 3.0), ("A", 1.0)]


def test_restart_requires_checkpoint(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    write_landed_file(landing, "a.csv", [obs("2023-03-01T06:00:00Z", "280")], 1_700_000_000)
    stream = read_observation_files(spark, landing, streaming=True)
    with pytest.raises(runner.CheckpointMissingError):
        runner.start(
            temperature.department_range(stream),
            output_mode="complete",
            checkpoint=os.path.join(scratch_dir, "missing"),
            sink=sinks.SnapshotTable(os.path.join(scratch_dir, "table")),
            require_checkpoint=True,
        )


def test_restart_counts_no_file_twice(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    table = sinks.SnapshotTable(os.path.join(scratch_dir, "table"))
    batches = [
        [obs("2023-03-01T06:00:00Z", "280", department="A")],
        [obs("2023-03-01T07:00:00Z", "290", department="A"), obs("2023-03-01T07:00:00Z", "270", department="B")],
        [obs("2023-03-02T07:00:00Z", "260", department="A")],
    ]
    for i, rows in enumerate(batches):
        write_landed_file(landing, f"f{i}.csv", rows, 1_700_000_000 + i)
        stream = read_observation_files(spark, landing, streaming=True)
        query = runner.start(
            temperature.department_range(stream),
            output_mode="complete",
            checkpoint=checkpoint,
            sink=table,
            trigger=runner.AVAILABLE_NOW,
            require_checkpoint=i > 0,
        )
        runner.run_available_now(query, 300)
    got = {r.department_name: (round(r.min_temperature_c, 2), round(r.max_temperature_c, 2))
           for r in table.read(spark).collect()}
    assert got == {"A": (-13.15, 16.85), "B": (-3.15, -3.15)}


def test_a_backlog_of_files_drops_rows_of_days_already_closed(spark, scratch_dir):
    # File 2's rows of 03-01 come after file 1 moved the watermark to 03-05 03:00, so they are late.
    from synopflow.streaming import jobs

    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    files = [
        [obs("2023-03-01T06:00:00Z", "280")],
        [obs("2023-03-05T06:00:00Z", "290")],
        [obs("2023-03-01T12:00:00Z", "300"), obs("2023-03-01T13:00:00Z", "301"), obs("2023-03-05T08:00:00Z", "292")],
        [obs("2023-03-07T06:00:00Z", "270")],
    ]
    for i, rows in enumerate(files):
        write_landed_file(landing, f"f{i}.csv", rows, 1_700_000_000 + i)
    out = os.path.join(scratch_dir, "stream")
    got = _days(jobs.watermarked_stream(jobs.start_daily_mean_append, spark, landing, out).collect())
    assert got == {dt.date(2023, 3, 1): 280.0, dt.date(2023, 3, 5): 291.0}
    late = jobs.late_days(spark, out).collect()
    assert [tuple(r)[:4] for r in late] == [(dt.date(2023, 3, 1), 2, 1, 280.0)]


def test_old_files_are_read_after_newer_ones(spark, scratch_dir):
    from synopflow.streaming import jobs

    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "stream")
    run = {"trigger": runner.AVAILABLE_NOW}
    write_landed_file(landing, "new.csv", [obs("2023-03-09T06:00:00Z", "280", department="A")], 1_700_000_000)
    jobs.start_department_range(spark, landing, out, **run).finish()
    write_landed_file(landing, "old.csv", [obs("2023-03-01T06:00:00Z", "270", department="B")], 1_700_000_000 - 8 * 86_400)
    rows = jobs.start_department_range(spark, landing, out, **run).finish().collect()
    assert {r.department_name for r in rows} == {"A", "B"}


@pytest.mark.parametrize("name", ["start_department_range", "start_daily_mean_append"])
def test_a_stored_result_without_committed_progress_is_not_restarted(spark, scratch_dir, name):
    from synopflow.streaming import jobs

    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "stream")
    write_late_data(landing)
    start = getattr(jobs, name)
    start(spark, landing, out, trigger=runner.AVAILABLE_NOW).finish()
    os.rename(os.path.join(out, "checkpoint"), os.path.join(out, "lost"))
    with pytest.raises(runner.CheckpointMissingError):
        start(spark, landing, out)
    os.makedirs(os.path.join(out, "checkpoint", "commits"))
    os.makedirs(os.path.join(out, "checkpoint", "offsets"))
    with pytest.raises(runner.CheckpointMissingError):
        start(spark, landing, out)


@pytest.mark.parametrize("parse_once", [True, False])
def test_console_application_starts_its_queries(spark, scratch_dir, parse_once):
    from synopflow.streaming import app

    landing = os.path.join(scratch_dir, "landing")
    write_late_data(landing)
    handles = app.start_observation_app(
        spark, landing, os.path.join(scratch_dir, "app"), to_console=True, trigger={"processingTime": "10 seconds"},
        parse_once=parse_once,
    )
    try:
        expected = {"monthly_mean", "department_range", "daily_mean"} | ({"typed_records"} if parse_once else set())
        assert set(handles) == expected
        for query in handles.values():
            query.processAllAvailable()
            kind = "FileSink" if query is handles.get("typed_records") else "Console"
            assert kind in query.lastProgress["sink"]["description"]
    finally:
        for query in handles.values():
            query.stop()


def test_application_parses_once_and_matches_direct_aggregates(spark, scratch_dir):
    from synopflow.streaming import app

    landing = os.path.join(scratch_dir, "landing")
    write_late_data(landing)
    out = os.path.join(scratch_dir, "app")
    handles = app.run_observation_app_to_end(spark, landing, out)
    assert sum(int(p["numInputRows"]) for p in handles["typed_records"].recentProgress) == 9
    monthly = sinks.read_snapshot(spark, os.path.join(out, "monthly_mean", "result")).collect()
    batch = temperature.monthly_mean(read_observation_files(spark, landing)).collect()
    assert sorted(map(tuple, monthly), key=str) == sorted(map(tuple, batch), key=str)
    daily = _days(spark.read.parquet(os.path.join(out, "daily_mean", "result")).collect())
    assert daily == {dt.date(2023, 3, 1): 312.25, dt.date(2023, 3, 2): 285.0}


def test_append_stream_restart_neither_repeats_nor_loses_a_day(spark, scratch_dir):
    from landed import LATE_DATA_FILES
    from synopflow.streaming import jobs

    landing = os.path.join(scratch_dir, "landing")
    out = os.path.join(scratch_dir, "stream")
    for first, last in ((0, 3), (3, 5)):
        for i in range(first, last):
            write_landed_file(landing, f"part_{i:02d}.csv", LATE_DATA_FILES[i], 1_700_000_000 + 10 * i)
        jobs.start_daily_mean_append(
            spark, landing, out, trigger=runner.AVAILABLE_NOW, max_files_per_trigger=1, require_checkpoint=first > 0
        ).finish()
    rows = spark.read.parquet(os.path.join(out, "result")).collect()
    assert sorted((r.day, r.avg_temperature_k) for r in rows) == [(dt.date(2023, 3, 1), 283.0),
                                                                 (dt.date(2023, 3, 2), 285.0)]


@pytest.mark.parametrize(("start", "expected"), [
    ("start_daily_mean_append", {(1, 280.0), (5, 291.0)}),
    ("start_daily_mean_upsert", {(1, 280.0), (5, 291.0), (7, 270.0)}),
    ("start_department_daily_mean_append", {(1, 280.0), (5, 291.0)}),
])
def test_files_of_one_micro_batch_are_judged_by_those_before_them(spark, scratch_dir, start, expected):
    from synopflow.streaming import jobs

    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "stream")
    day = lambda k, kelvin: obs(f"2023-03-{k:02d}T06:00:00Z", kelvin)
    files = [[day(1, "280")], [day(5, "290")], [day(1, "300"), day(5, "292")], [day(7, "270")], [day(5, "999")]]
    for i, rows in enumerate(files):
        write_landed_file(landing, f"f{i}.csv", rows, 1_700_000_000 + i)
    found = jobs.watermarked_stream(getattr(jobs, start), spark, landing, out)
    assert {(r.day.day, r.avg_temperature_k) for r in found.collect()} == expected
    assert {(r.day.day, r.n_late_rows) for r in jobs.late_days(spark, out).collect()} == {(1, 1), (5, 1)}
    # Far fewer micro-batches than files: the backlog, and one more that closes days.
    for query in (out, os.path.join(out, jobs.LATE_DAYS)):
        assert len([name for name in os.listdir(os.path.join(query, "checkpoint", "commits")) if name.isdigit()]) <= 2


@pytest.fixture()
def many_partitions(spark):
    """More shuffle partitions than cores; the number of cores."""
    before, cores = spark.conf.get("spark.sql.shuffle.partitions"), spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.shuffle.partitions", str(3 * cores))
    yield cores
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("start", [
    jobs.start_daily_mean_complete,
    jobs.start_daily_mean_upsert,
    jobs.start_department_daily_mean_append,
    jobs.start_department_range_table,
    jobs.start_department_range,
    jobs.start_station_range,
    jobs.start_year_month_mean,
])
def test_few_groups_take_a_state_store_for_each_core_at_most(spark, scratch_dir, many_partitions, start):
    landing = os.path.join(scratch_dir, "landing")
    write_late_data(landing)
    running = start(spark, landing, os.path.join(scratch_dir, "stream"), trigger=runner.AVAILABLE_NOW)
    running.finish()
    states = [state for update in running.query.recentProgress for state in update["stateOperators"]]
    assert states and all(state["numShufflePartitions"] <= many_partitions for state in states)
    assert spark.conf.get("spark.sql.shuffle.partitions") == str(3 * many_partitions)


def test_files_of_a_micro_batch_are_looked_up_in_few_tasks(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    for i in range(40):
        write_landed_file(landing, f"f{i:02d}.csv", [obs("2023-03-01T06:00:00Z", str(280 + i))], 1_700_000_000 + i)
    tracker, before = spark.sparkContext.statusTracker(), spark.conf.get(runner.LISTING_TASKS)
    spark.conf.set(runner.LISTING_TASKS, "10000")
    try:
        running = jobs.start_latest_observations(spark, landing, os.path.join(scratch_dir, "stream"), trigger=runner.AVAILABLE_NOW)
        running.finish()
        stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(str(running.query.runId)) for s in tracker.getJobInfo(job).stageIds]
        assert stages and all(stage.numTasks < 40 for stage in stages if stage)
    finally:
        spark.conf.set(runner.LISTING_TASKS, before)


def test_late_days_parse_each_landed_file_once(spark, scratch_dir):
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "late")
    write_late_data(landing)
    running = jobs.start_late_days(spark, landing, out, trigger=runner.AVAILABLE_NOW)
    running.finish()
    assert sum(update["numInputRows"] for update in running.query.recentProgress) == 9
