"""Jobs over the raw CSV exports: scanning, quarantine, dense numbering and chunked export.

The raw exports are stored as physical lines. Data lines (not headers, not
blank) are numbered 0 to n-1 in file order: ``source_file`` in binary text
order, then ``line_number``. The chunked export writes them as CSV files of
1,000 consecutive rows with the 82 source field names as header, the
index as an 83rd field and any surplus fields of the line after it, one file per ``chunk_id=<k>`` folder.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synopflow.operators import archive, chunks, ordering, quarantine
from synopflow.operators.enrich import with_observed_at
from synopflow.plans.observations import OBSERVED_AT_SQL, TIMED_RECORDS_SQL
from synopflow.schema import COLUMN_NAMES, FLOAT_COLUMNS, ROW_INDEX, SEPARATOR, SOURCE_NAMES, SURPLUS
from synopflow.session import new_run_dir
from synopflow.sources import (
    data_lines, observation_lines, observation_records, read_csv, scan_text, scan_typed, station_registry,
)
from synopflow.sources.lines import split_text
from synopflow.streaming import jobs
from synopflow.streaming.storage import delete_path

FILE_ORDER = ["source_file", "line_number"]

# --- SQL statements of the same results --------------------------------------

# Data lines of the raw exports: the line without byte-order mark and final
# carriage return, headers and blank lines removed.
DATA_LINES_SQL = r"""
WITH cleaned AS (
  SELECT source_file, line_number, line,
         regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS text
  FROM observation_lines
), data_lines AS (
  SELECT * FROM cleaned
  WHERE split_part(text, ';', 1) <> 'ID OMM station' AND trim(text) <> ''
)
"""

EXPORT_CHUNK_COUNT_SQL = DATA_LINES_SQL + """
SELECT count(*) AS n_rows, CAST(1000 AS INTEGER) AS rows_per_chunk,
       CAST(ceil(count(*) / 1000) AS BIGINT) AS n_chunks
FROM data_lines
"""

CHUNK_MANIFEST_SQL = DATA_LINES_SQL + """
, numbered AS (
  SELECT source_file, line_number,
         row_number() OVER (ORDER BY source_file, line_number) - 1 AS row_index
  FROM data_lines
)
SELECT CAST(row_index // 1000 AS BIGINT) AS chunk_id,
       min(row_index) AS first_index, max(row_index) AS last_index, count(*) AS n_rows,
       arg_min(source_file, row_index) AS first_source_file,
       arg_min(line_number, row_index) AS first_line_number,
       arg_max(source_file, row_index) AS last_source_file,
       arg_max(line_number, row_index) AS last_line_number
FROM numbered GROUP BY 1
"""

# 1-based positions of the float fields in a line.
FLOAT_POSITIONS = [COLUMN_NAMES.index(c) + 1 for c in FLOAT_COLUMNS]

MALFORMED_LINE_QUARANTINE_SQL = DATA_LINES_SQL + r"""
, split AS (
  SELECT source_file, line_number, line,
         string_split(regexp_replace(text, '"([^"]|"")*"', 'Q', 'g'), ';') AS parts
  FROM data_lines
), judged AS (
  SELECT source_file, line_number, regexp_replace(line, '\r$', '') AS line,
         CASE WHEN len(parts) <> 82 THEN 'field_count'
              WHEN len(list_filter([""" + ", ".join(f"parts[{p}]" for p in FLOAT_POSITIONS) + r"""],
                     lambda x: x <> '' AND x <> 'NaN'
                          AND NOT regexp_full_match(x, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?'))) > 0
              THEN 'bad_number' END AS reason
  FROM split
)
SELECT * FROM judged WHERE reason IS NOT NULL
"""

OBSERVATION_ARCHIVE_SQL = MALFORMED_LINE_QUARANTINE_SQL.replace("SELECT * FROM judged WHERE reason IS NOT NULL", """
, copies AS (
  SELECT d.text, arg_min(d.source_file, (d.source_file, d.line_number)) AS source_file,
         arg_min(d.line_number, (d.source_file, d.line_number)) AS line_number, count(*) AS n_lines
  FROM data_lines AS d JOIN judged AS j USING (source_file, line_number) WHERE j.reason IS NULL GROUP BY 1
), fields AS (
  SELECT source_file, line_number, n_lines, nullif(split_part(text, ';', 1), '') AS written_id,
         split_part(text, ';', 2) AS observed_at_raw, TRY_CAST(split_part(text, ';', 8) AS FLOAT) AS temperature_k
  FROM copies
), matched AS (
  SELECT *, CASE WHEN written_id NOT IN (SELECT station_id FROM station_registry) AND length(written_id) < 5
                  AND lpad(written_id, 5, '0') IN (SELECT station_id FROM station_registry)
                 THEN lpad(written_id, 5, '0') ELSE written_id END AS station_id,
         """ + OBSERVED_AT_SQL + """ AS observed_at FROM fields
)
SELECT source_file, line_number, n_lines, station_id, observed_at, CAST(year(observed_at) AS INTEGER) AS year,
       CAST(month(observed_at) AS INTEGER) AS month, temperature_k, r.department_name, r.region_name
FROM matched LEFT JOIN station_registry AS r USING (station_id)""")

CHUNK_MANIFEST_BY_TIME_SQL = TIMED_RECORDS_SQL + """
, numbered AS (
  SELECT observed_at, row_number() OVER (ORDER BY observed_at NULLS LAST) - 1 AS row_index FROM timed
)
SELECT CAST(row_index // 1000 AS BIGINT) AS chunk_id,
       min(row_index) AS first_index, max(row_index) AS last_index, count(*) AS n_rows,
       min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at
FROM numbered GROUP BY 1
"""

# Monthly mean over the data lines as the typed reader sees them: field 2 is the
# time text, field 8 the kelvin temperature (texts that are not numbers are NULL).
EXPORT_AND_STREAM_MONTHLY_MEAN_SQL = DATA_LINES_SQL + f"""
, fields AS (
  SELECT string_split(regexp_replace(text, '"([^"]|"")*"', 'Q', 'g'), ';') AS parts FROM data_lines
), typed AS (
  SELECT parts[2] AS observed_at_raw, TRY_CAST(parts[8] AS FLOAT) AS temperature_k FROM fields
), timed AS (
  SELECT *, {OBSERVED_AT_SQL} AS observed_at FROM typed
)
SELECT CAST(month(observed_at) AS INTEGER) AS month, avg(temperature_k) - 273.15 AS avg_temperature_c
FROM timed GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


# --- Building blocks ----------------------------------------------------------


def numbered_line_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """``source_file``, ``line_number`` and ``row_index`` of every data line, in file order."""
    keys = data_lines(observation_lines(spark, base_dir)).select(*FILE_ORDER)
    return ordering.dense_index(keys, FILE_ORDER, unique=True, name=ROW_INDEX)


# Keys of a slice up to this many rows are sent to every task, some 100 MB at most; longer slices are joined by a shuffle.
BROADCAST_KEYS = 1_000_000


def sliced_line_keys(spark: SparkSession, base_dir: str, ranges: Iterable[tuple[int, int]]) -> DataFrame:
    """``numbered_line_keys`` whose index lies in one of the inclusive ``ranges``."""
    if any(last < first for first, last in ranges):
        raise ValueError("the last index of a range must not be below its first")
    inside = reduce(or_, (F.col(ROW_INDEX).between(first, last) for first, last in ranges))
    keys = numbered_line_keys(spark, base_dir).where(inside)
    return F.broadcast(keys) if sum(last - first + 1 for first, last in ranges) <= BROADCAST_KEYS else keys


def numbered_lines(spark: SparkSession, base_dir: str, runs_dir: str | None = None) -> DataFrame:
    """``text`` and ``row_index`` of every data line, in file order.

    ``runs_dir`` is where the sorted runs behind the numbering are stored (see
    ``ordering.sorted_runs``); the rows read from there until it is removed.
    """
    rows = data_lines(observation_lines(spark, base_dir)).select(*FILE_ORDER, "text")
    indexed = ordering.dense_index(rows, FILE_ORDER, unique=True, name=ROW_INDEX, runs_dir=runs_dir)
    return indexed.select("text", ROW_INDEX)


def export_fields(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Numbered lines as they are exported: ``keep`` columns, the 82 source fields, the index, surplus fields."""
    keep = keep or []
    fields = split_text(lines, [*keep, ROW_INDEX])
    ordered = fields.select(*keep, *COLUMN_NAMES, ROW_INDEX, SURPLUS)
    return ordered.toDF(*keep, *SOURCE_NAMES, ROW_INDEX, SURPLUS)


def numbered_export_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every data line with its fields named by the source header, ``row_index`` and ``surplus_fields``."""
    return export_fields(numbered_lines(spark, base_dir))


# --- Jobs ---------------------------------------------------------------------


def csv_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw ``;``-separated exports read with their headers: one row per data line, every field as text."""
    return scan_text(observation_lines(spark, base_dir))


def export_chunk_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data rows of the raw exports and the number of 1,000-row chunk files the export writes."""
    return chunks.chunk_count(data_lines(observation_lines(spark, base_dir)), chunks.ROWS_PER_CHUNK)


def chunk_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each export chunk's inclusive index range, size and first and last source line."""
    manifest = chunks.chunk_manifest(numbered_line_keys(spark, base_dir), first_last=FILE_ORDER)
    return manifest.select(
        "chunk_id", "first_index", "last_index", "n_rows",
        "first_source_file", "first_line_number", "last_source_file", "last_line_number",
    )


def chunk_manifest_by_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observation records numbered in time order (unparsed times last) and cut into 1,000-row chunks."""
    timed = with_observed_at(observation_records(spark, base_dir).select("observed_at_raw")).select("observed_at")
    return chunks.chunk_manifest_by_value(timed, "observed_at")


def observation_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every data line of the raw exports typed as the 82-field observation record.

    Values that do not parse (decimal commas, "mq") become NULL field by
    field, NaN stays NaN; ``source_file`` and ``line_number`` identify the line.
    """
    return scan_typed(observation_lines(spark, base_dir))


def index_slice(spark: SparkSession, base_dir: str, first_index: int = 500, last_index: int = 1499) -> DataFrame:
    """Raw export rows whose dense file-order index lies in ``[first_index, last_index]``.

    Only the line keys are numbered; the slice (at most ``last_index -
    first_index + 1`` rows) is then joined back to the lines.
    """
    keys = sliced_line_keys(spark, base_dir, [(first_index, last_index)])
    rows = scan_text(observation_lines(spark, base_dir))
    return rows.join(keys, on=FILE_ORDER).select(ROW_INDEX, *FILE_ORDER, *COLUMN_NAMES, SURPLUS)


def csv_append(
    spark: SparkSession,
    base_dir: str,
    output_dir: str | None = None,
    ranges: tuple[tuple[int, int], ...] = ((0, 999), (1000, 1999)),
) -> DataFrame:
    """Append raw export rows to a folder of CSV files, one headed file for each inclusive index range.

    ``output_dir`` is a fresh folder by default; files already there stay as they are.
    Only the line keys are numbered, and only the ranges' lines move.
    Returns the folder's rows as read back: index, station and observation time text.
    """
    run_dir = new_run_dir(spark, "csv_append")
    target = output_dir or os.path.join(run_dir, "feed")
    wanted = data_lines(observation_lines(spark, base_dir)).select(*FILE_ORDER, "text").join(
        sliced_line_keys(spark, base_dir, ranges), FILE_ORDER)
    wanted.select("text", ROW_INDEX).write.parquet(os.path.join(run_dir, "lines"))
    lines = spark.read.parquet(os.path.join(run_dir, "lines"))
    for first, last in ranges:
        chunks.append_slice(lines, target, first, last, fields=export_fields)
    rows = read_csv(spark, target, sep=SEPARATOR)
    return rows.select(
        F.col(ROW_INDEX).cast("bigint").alias(ROW_INDEX),
        F.col(f"`{SOURCE_NAMES[0]}`").alias("station_id"), F.col(f"`{SOURCE_NAMES[1]}`").alias("observed_at_raw"))


def malformed_line_quarantine(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Data lines that do not fit the typed record, with the reason, written apart from the typed table.

    Writes one table partitioned by ``quarantined`` at ``output_dir`` (a fresh
    folder in the work folder by default): typed records under
    ``quarantined=false``, malformed lines under ``quarantined=true``. Returns
    the quarantine as read back from storage.
    """
    target = output_dir or os.path.join(new_run_dir(spark, "malformed_line_quarantine"), "lines")
    paths = quarantine.write_typed_and_quarantine(observation_lines(spark, base_dir), target)
    return quarantine.read_quarantine(spark, paths["table"])


def observation_archive(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """One clean, typed archive of the raw exports by month, each record once and matched to its station.

    Writes ``records/`` and ``malformed/`` under ``output_dir`` (a fresh folder by default)
    and returns the main columns of the records as read back.
    """
    target = output_dir or new_run_dir(spark, "observation_archive")
    stored = archive.write_archive(observation_lines(spark, base_dir), station_registry(spark, base_dir), target)
    return stored.select(
        "source_file", "line_number", "n_lines", "station_id", "observed_at", "year", "month", "temperature_k",
        F.col("registered_department").alias("department_name"), F.col("registered_region").alias("region_name"))


def chunked_export(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Number the raw export rows in file order and write them as 1,000-row CSV files.

    Returns one row per chunk as found on storage after the write: ``chunk_id``,
    ``n_files`` (always 1), ``n_rows``, ``first_index``, ``last_index`` and the
    folder; the number of rows is the number of files written.
    """
    target = output_dir or os.path.join(new_run_dir(spark, "chunked_export"), "export")
    _export(spark, base_dir, target)
    return chunks.written_chunks(spark, target).withColumn("export_dir", F.lit(target))


def _export(spark: SparkSession, base_dir: str, target: str) -> None:
    """Write the chunked export, then remove the sorted runs this export made for its numbering."""
    runs_dir = new_run_dir(spark, "chunked_export_runs")
    try:
        chunks.write_chunks(numbered_lines(spark, base_dir, runs_dir), target, fields=export_fields)
    finally:
        delete_path(spark, runs_dir)


def export_and_stream_monthly_mean(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """Whole path: chunked export of the raw rows, then a stream over the export folder keeping the monthly mean.

    The stream reads every chunk file (nested ``chunk_id=`` folders included)
    with the typed 82-field schema plus the index, with the same separator the
    export wrote, and keeps the complete-mode monthly mean under a checkpoint.
    """
    root = output_root or new_run_dir(spark, "export_and_stream_monthly_mean")
    export_dir = os.path.join(root, "export")
    _export(spark, base_dir, export_dir)
    return jobs.monthly_mean_stream(spark, export_dir, os.path.join(root, "stream"), with_row_index=True)
