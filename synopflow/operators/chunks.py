"""Chunked export: numbered rows written as files of N consecutive rows.

The export numbers rows densely (see ``ordering.dense_index``), assigns
``chunk_id = row_index div N`` and writes each chunk as one CSV file with a
header, in a ``chunk_id=<k>`` folder. Rows are shuffled by chunk so that each
chunk is whole in one task; a task never holds more than a few chunks of N
rows, whatever the total size. Everything is written in one distributed job,
not one job per chunk.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from synopflow.functions.timestamps import MICROS_PER_DAY
from synopflow.schema import ROW_INDEX, SEPARATOR
from synopflow.streaming.storage import path_exists

CHUNK_ID = "chunk_id"
ROWS_PER_CHUNK = 1000

# Writer options that keep texts exactly as they were read.
WRITE_OPTIONS = {
    "header": "true",
    "sep": SEPARATOR,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def check_rows_per_chunk(rows_per_chunk: int) -> int:
    if not isinstance(rows_per_chunk, int) or rows_per_chunk < 1:
        raise ValueError(f"rows_per_chunk must be a positive integer, got {rows_per_chunk!r}")
    return rows_per_chunk


def with_chunk_id(indexed: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK, index: str = ROW_INDEX) -> DataFrame:
    """Add ``chunk_id`` BIGINT = index div rows_per_chunk."""
    n = check_rows_per_chunk(rows_per_chunk)
    return indexed.withColumn(CHUNK_ID, (F.col(index) / F.lit(n)).cast("bigint"))


def chunk_count(rows: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """One row: ``n_rows``, ``rows_per_chunk`` and ``n_chunks`` (rows divided by N, rounded up)."""
    n = check_rows_per_chunk(rows_per_chunk)
    counted = rows.agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select(
        "n_rows",
        F.lit(n).cast("int").alias("rows_per_chunk"),
        F.ceil(F.col("n_rows") / F.lit(n)).cast("bigint").alias("n_chunks"),
    )


def chunk_manifest(
    indexed: DataFrame,
    rows_per_chunk: int = ROWS_PER_CHUNK,
    index: str = ROW_INDEX,
    first_last: list[str] | None = None,
) -> DataFrame:
    """One row per chunk: ``chunk_id``, ``first_index``, ``last_index``, ``n_rows``.

    ``first_last`` columns are reported for the chunk's first and last row as
    ``first_<col>`` and ``last_<col>``. The index is dense, so a chunk's first and last
    rows tell its size, and only they are grouped.
    """
    n = check_rows_per_chunk(rows_per_chunk)
    place = F.col(index) % F.lit(n)
    last = indexed.agg(F.max(index)).scalar()
    edges = with_chunk_id(indexed, n, index).where((place == 0) | (place == n - 1) | (F.col(index) == last))
    columns = [index, *(first_last or [])]
    manifest = edges.groupBy(CHUNK_ID).agg(
        F.min(F.struct(*columns)).alias("first"), F.max(F.struct(*columns)).alias("last"))
    size = F.col(f"last.{index}") - F.col(f"first.{index}") + 1
    ends = [F.col(f"{end}.{c}").alias(f"{end}_{c}") for c in first_last or [] for end in ("first", "last")]
    return manifest.select(
        CHUNK_ID, F.col(f"first.{index}").alias("first_index"), F.col(f"last.{index}").alias("last_index"), size.alias("n_rows"), *ends)


# Chunks listed by one task at most when a single value fills many of them.
CHUNKS_PER_BLOCK = 10_000


def chunk_manifest_by_value(rows: DataFrame, value: str, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """The manifest of ``rows`` numbered by the TIMESTAMP column ``value`` (NULL last), without numbering them.

    Rows are counted per distinct value before anything is ordered. Running totals are
    taken within each day and over the days, and each value is spread over the chunks
    it covers, so no task orders all values.
    """
    n = check_rows_per_chunk(rows_per_chunk)
    counts = rows.groupBy(value).agg(F.count("*").alias("n")).withColumn(
        "day", F.floor(F.unix_micros(value) / F.lit(MICROS_PER_DAY)))
    within = counts.withColumn("end", F.sum("n").over(Window.partitionBy("day").orderBy(value)))
    days = counts.groupBy("day").agg(F.sum("n").alias("total"))
    before = days.select(F.col("day").alias("of_day"), (
        F.sum("total").over(Window.orderBy(F.col("day").asc_nulls_last())) - F.col("total")).alias("before"))
    placed = within.join(before, F.col("day").eqNullSafe(F.col("of_day"))).select(
        value, (F.col("before") + F.col("end") - F.col("n")).alias("first"), (F.col("before") + F.col("end") - 1).alias("last"))
    first_chunk, last_chunk = (F.floor(F.col(c) / F.lit(n)) for c in ("first", "last"))
    blocks = placed.select(value, "first", "last", F.explode(F.sequence(first_chunk, last_chunk, F.lit(CHUNKS_PER_BLOCK))).alias("block"))
    covered = blocks.select(value, "first", "last", F.explode(F.sequence(
        F.col("block"), F.least(F.col("block") + F.lit(CHUNKS_PER_BLOCK - 1), last_chunk))).alias(CHUNK_ID))
    parts = covered.select(
        CHUNK_ID, value, F.greatest("first", F.col(CHUNK_ID) * n).alias("first"), F.least("last", F.col(CHUNK_ID) * n + (n - 1)).alias("last"))
    return parts.groupBy(CHUNK_ID).agg(
        F.min("first").alias("first_index"), F.max("last").alias("last_index"),
        F.sum(F.col("last") - F.col("first") + 1).alias("n_rows"),
        F.min(value).alias(f"first_{value}"), F.max(value).alias(f"last_{value}"))


def write_chunks(
    indexed: DataFrame,
    output_dir: str,
    rows_per_chunk: int = ROWS_PER_CHUNK,
    index: str = ROW_INDEX,
    mode: str = "errorifexists",
    num_partitions: int | None = None,
    fields: Callable[[DataFrame, list[str]], DataFrame] | None = None,
    overwrite_partitions: str = "static",
) -> None:
    """Write every chunk as one headed CSV file under ``output_dir/chunk_id=<k>/``.

    Columns are written in order. ``fields`` turns the shuffled rows into the columns
    to write, keeping the columns it is given, so rows can move in a compact form. ``mode`` defaults to
    failing on existing output, so a rerun never appends a second copy.
    Without ``num_partitions`` the shuffle uses ``spark.sql.shuffle.partitions``
    and adaptive execution merges small partitions; a chunk is never split.
    """
    chunked = with_chunk_id(indexed, rows_per_chunk, index)
    shuffled = chunked.repartition(num_partitions, CHUNK_ID) if num_partitions else chunked.repartition(CHUNK_ID)
    laid_out = shuffled.sortWithinPartitions(CHUNK_ID, index)
    if fields:
        laid_out = fields(laid_out, [CHUNK_ID])
    writer = laid_out.write.mode(mode).option("partitionOverwriteMode", overwrite_partitions)
    writer.options(**WRITE_OPTIONS).partitionBy(CHUNK_ID).csv(output_dir)


def append_slice(
    indexed: DataFrame,
    output_dir: str,
    first_index: int,
    last_index: int,
    index: str = ROW_INDEX,
    fields: Callable[[DataFrame, list[str]], DataFrame] | None = None,
) -> None:
    """Append the rows with index in ``[first_index, last_index]`` to ``output_dir`` as one headed CSV file.

    For feeding a landing folder one bounded slice at a time. The slice has at
    most ``last_index - first_index + 1`` rows, so gathering it into a single
    task is bounded by the caller's range, not by the data; only the slice moves there.
    """
    if last_index < first_index:
        raise ValueError("last_index must not be below first_index")
    piece = indexed.where(F.col(index).between(first_index, last_index))
    ordered = piece.repartition(1).sortWithinPartitions(index)
    (fields(ordered, []) if fields else ordered).write.mode("append").options(**WRITE_OPTIONS).csv(output_dir)


def written_chunks(spark: SparkSession, output_dir: str) -> DataFrame:
    """What an export folder holds: one row per chunk with ``n_files``, ``n_rows`` and index bounds.

    Reads the files back with Spark, so it reports what is on storage, not
    what was intended.
    """
    files = (
        spark.read.option("header", "true")
        .option("sep", SEPARATOR)
        .option("basePath", output_dir)
        .csv(output_dir)
        .select(F.col(CHUNK_ID).cast("bigint").alias(CHUNK_ID), F.col("_metadata.file_path").alias("file_path"),
                F.col(ROW_INDEX).cast("bigint").alias(ROW_INDEX))
    )
    return files.groupBy(CHUNK_ID).agg(
        F.count_distinct("file_path").alias("n_files"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min(ROW_INDEX).alias("first_index"),
        F.max(ROW_INDEX).alias("last_index"),
    )


def complete_chunks(spark: SparkSession, output_dir: str, expected: DataFrame) -> DataFrame:
    """Chunk ids already written exactly once: one file holding exactly the expected index range."""
    have = written_chunks(spark, output_dir)
    want = expected.select(CHUNK_ID, "first_index", "last_index", "n_rows")
    return have.join(want, on=[CHUNK_ID, "first_index", "last_index", "n_rows"]).where(
        F.col("n_files") == 1
    ).select(CHUNK_ID)


def resume_chunks(
    indexed: DataFrame,
    output_dir: str,
    rows_per_chunk: int = ROWS_PER_CHUNK,
    index: str = ROW_INDEX,
    num_partitions: int | None = None,
    fields: Callable[[DataFrame, list[str]], DataFrame] | None = None,
) -> None:
    """Finish an interrupted export in place: rewrite only chunks that are missing or not whole.

    Chunks that already hold exactly their rows in one file are left alone;
    every other chunk folder present in the new data is replaced (dynamic
    partition overwrite), so each chunk ends up written exactly once.
    """
    spark = indexed.sparkSession
    chunked = with_chunk_id(indexed, rows_per_chunk, index)
    pending = chunked
    if path_exists(spark, output_dir):
        expected = chunk_manifest(indexed, rows_per_chunk, index)
        pending = chunked.join(complete_chunks(spark, output_dir, expected), on=CHUNK_ID, how="left_anti")
    write_chunks(pending.drop(CHUNK_ID), output_dir, rows_per_chunk, index, mode="overwrite",
                 num_partitions=num_partitions, fields=fields, overwrite_partitions="dynamic")
