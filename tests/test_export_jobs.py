"""Jobs over the raw exports agree with their SQL statements; the export writes whole chunks."""

from __future__ import annotations

import os
from glob import glob

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import assert_same_rows, duckdb_result
from synopflow.operators import chunks
from synopflow.plans import exports
from synopflow.sources import data_lines, observation_lines, scan_text

SQL_JOBS = ["export_chunk_count", "chunk_manifest", "chunk_manifest_by_time", "malformed_line_quarantine"]


@pytest.mark.parametrize("name", SQL_JOBS)
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_job_matches_sql(spark, request, which, name):
    base_dir = request.getfixturevalue(which)
    job = getattr(exports, name)
    sql = getattr(exports, f"{name.upper()}_SQL")
    assert_same_rows(job(spark, base_dir), duckdb_result(base_dir, sql))


def test_index_slice_matches_brute_force(spark, odd_dir):
    got = exports.index_slice(spark, odd_dir, 10, 700)
    rows = scan_text(observation_lines(spark, odd_dir))
    brute = rows.withColumn(
        "row_index", (F.row_number().over(Window.orderBy("source_file", "line_number")) - 1).cast("bigint")
    ).where(F.col("row_index").between(10, 700))
    want = brute.select(got.columns)
    assert got.count() == 691
    assert want.count() == 691
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_csv_scan_has_every_data_line(spark, sf_mid):
    scanned = exports.csv_scan(spark, sf_mid)
    assert scanned.count() == data_lines(observation_lines(spark, sf_mid)).count()
    assert len(scanned.columns) == 85
    assert scanned.where(F.col("station_id") == "ID OMM station").count() == 0


def test_chunked_export_writes_each_chunk_once(spark, odd_dir, scratch_dir):
    target = os.path.join(scratch_dir, "export")
    written = exports.chunked_export(spark, odd_dir, target).orderBy("chunk_id").collect()
    n = data_lines(observation_lines(spark, odd_dir)).count()
    assert [r.chunk_id for r in written] == list(range((n + 999) // 1000))
    assert all(r.n_files == 1 for r in written)
    assert sum(r.n_rows for r in written) == n
    assert all(r.n_rows == 1000 for r in written[:-1])
    assert all(r.first_index == 1000 * r.chunk_id and r.last_index == r.first_index + r.n_rows - 1 for r in written)
    with pytest.raises(Exception):
        exports.chunked_export(spark, odd_dir, target)
    from synopflow.session import work_dir

    runs_root = os.path.join(work_dir(spark), "runs", "chunked_export_runs")
    assert not os.path.isdir(runs_root) or os.listdir(runs_root) == []


def test_resume_rewrites_only_missing_chunks(spark, odd_dir, scratch_dir):
    target = os.path.join(scratch_dir, "export")
    rows = exports.numbered_export_rows(spark, odd_dir)
    chunks.write_chunks(rows.where(F.col("row_index") < 1000), target, rows_per_chunk=100)
    first = {r.chunk_id: r for r in chunks.written_chunks(spark, target).collect()}
    files = {f: os.stat(f).st_mtime_ns for f in glob(os.path.join(target, "chunk_id=*", "*.csv"))}
    chunks.resume_chunks(rows, target, rows_per_chunk=100)
    chunks.resume_chunks(rows, target, rows_per_chunk=100)
    after = chunks.written_chunks(spark, target).orderBy("chunk_id").collect()
    n = rows.count()
    assert [r.chunk_id for r in after] == list(range((n + 99) // 100))
    assert all(r.n_files == 1 for r in after) and sum(r.n_rows for r in after) == n
    assert set(first) == set(range(10)) and len(files) == 10
    assert {f: os.stat(f).st_mtime_ns for f in files if os.path.exists(f)} == files


def test_csv_append_adds_a_file_for_each_range(spark, odd_dir, scratch_dir):
    target = os.path.join(scratch_dir, "feed")
    n = data_lines(observation_lines(spark, odd_dir)).count()
    rows = exports.csv_append(spark, odd_dir, target).collect()
    assert sorted(r.row_index for r in rows) == list(range(min(n, 2000)))
    assert len(glob(os.path.join(target, "*.csv"))) == 2


@pytest.mark.parametrize("bad", [0, -1])
def test_rows_per_chunk_must_be_positive(bad):
    with pytest.raises(ValueError):
        chunks.check_rows_per_chunk(bad)


def test_observation_scan_equals_reading_the_lines_as_files(spark, odd_dir, scratch_dir):
    typed = exports.observation_scan(spark, odd_dir)
    text = data_lines(observation_lines(spark, odd_dir)).select("text")
    folder = os.path.join(scratch_dir, "lines")
    text.write.text(folder)
    from synopflow.schema import observation_schema
    from_files = spark.read.schema(observation_schema()).option("sep", ";").option("mode", "PERMISSIVE").csv(folder)
    got = typed.drop("source_file", "line_number")
    assert got.count() == from_files.count()
    assert got.exceptAll(from_files).count() == 0 and from_files.exceptAll(got).count() == 0


def test_append_slice_adds_one_file_per_call(spark, odd_dir, scratch_dir):
    rows = exports.numbered_export_rows(spark, odd_dir)
    target = os.path.join(scratch_dir, "feed")
    chunks.append_slice(rows, target, 0, 99)
    chunks.append_slice(rows, target, 100, 149)
    files = [f for f in os.listdir(target) if f.endswith(".csv")]
    assert len(files) == 2
    back = spark.read.option("header", "true").option("sep", ";").csv(target)
    assert sorted(int(r.row_index) for r in back.select("row_index").collect()) == list(range(150))


def test_chunked_export_round_trip(spark, odd_dir, scratch_dir):
    from synopflow.schema import ROW_INDEX, SOURCE_NAMES, observation_schema

    target = os.path.join(scratch_dir, "export")
    exports.chunked_export(spark, odd_dir, target).collect()
    written = (
        spark.read.schema(observation_schema(as_text=True, with_row_index=True))
        .option("header", "true").option("sep", ";").option("recursiveFileLookup", "true").csv(target)
    )
    rows = scan_text(observation_lines(spark, odd_dir))
    brute = rows.withColumn(
        ROW_INDEX, (F.row_number().over(Window.orderBy("source_file", "line_number")) - 1).cast("bigint")
    ).select(*written.columns)
    assert written.count() == brute.count()
    assert written.exceptAll(brute).count() == 0 and brute.exceptAll(written).count() == 0
    assert len(SOURCE_NAMES) + 2 == len(written.columns) and written.where("surplus_fields IS NOT NULL").count() > 0


def test_csv_scan_matches_python_csv(spark, odd_dir):
    import csv

    from synopflow.schema import COLUMN_NAMES

    got = {(r.source_file, r.line_number): (*(r[c] for c in COLUMN_NAMES), r.surplus_fields)
           for r in exports.csv_scan(spark, odd_dir).collect()}
    want = {}
    for r in data_lines(observation_lines(spark, odd_dir)).collect():
        fields = next(csv.reader([r.text], delimiter=";"))
        surplus = ";".join(fields[len(COLUMN_NAMES):])
        fields = [*(fields + [None] * len(COLUMN_NAMES))[: len(COLUMN_NAMES)], surplus]
        want[(r.source_file, r.line_number)] = tuple(None if f in ("", None) else f for f in fields)
    assert got.keys() == want.keys()
    different = [k for k in want if got[k] != want[k]]
    assert not different, [(k, got[k], want[k]) for k in different[:2]]


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_archive_holds_each_record_once(spark, request, scratch_dir, which):
    base_dir = request.getfixturevalue(which)
    target = os.path.join(scratch_dir, "archive")
    found = exports.observation_archive(spark, base_dir, target)
    assert_same_rows(found, duckdb_result(base_dir, exports.OBSERVATION_ARCHIVE_SQL))
    malformed = spark.read.parquet(os.path.join(target, "malformed"))
    lines = found.agg(F.sum("n_lines")).first()[0] + malformed.count()
    assert lines == data_lines(observation_lines(spark, base_dir)).count()
    assert malformed.where("reason IS NULL").count() == 0


def test_short_station_ids_take_zeros_only_where_needed(spark):
    from synopflow.operators.archive import with_registered_station

    registry = spark.createDataFrame(
        [("07005", "A", "R"), ("07", "B", "R"), ("00007", "C", "R")], "station_id string, department_name string, region_name string")
    ids = spark.createDataFrame([("7005",), ("07",), ("7",), ("123456",), (None,)], "station_id string")
    found = {(r.station_id, r.registered_department) for r in with_registered_station(ids, registry).collect()}
    assert found == {("07005", "A"), ("07", "B"), ("00007", "C"), ("123456", None), (None, None)}
