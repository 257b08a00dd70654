"""Ordered numbering and running aggregates without a single-task window.

A global ``row_number()`` or a running aggregate over an unpartitioned window
moves every row into one task. Instead, rows are range-partitioned on the
ordering into *runs* (Spark samples the keys to pick the boundaries), sorted
within each run, and written once as a Parquet table in the shared work folder
with each row's run and position stored as columns, so every later pass sees
exactly the same runs, even after an executor is lost, and the pass that
counts rows per run reads a single column. Per-run totals form a table with
one row per run; a prefix over that small table gives each run's offset,
which is broadcast back (its size is bounded by the number of runs).

When the ordering can tie, a unique tie-breaker taken at the scan is appended,
so even a key shared by a third of all rows is spread over many runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from synopflow.session import new_run_dir

RUN = "_run"
POSITION = "_position"
TIE = "_tie"
# monotonically_increasing_id() puts the partition index in the upper 31 bits.
PARTITION_SHIFT = 1 << 33


def _order_columns(order: list[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def sorted_runs(
    df: DataFrame,
    order: list[Column | str],
    *,
    unique: bool,
    num_runs: int | None = None,
    runs_dir: str | None = None,
) -> DataFrame:
    """Rows range-partitioned and sorted by ``order``, stored, with run id and position.

    Adds ``_run`` (the run's partition index; runs follow the ordering) and
    ``_position`` (0-based position within the run). ``unique`` says whether
    ``order`` already identifies a row; if not, a tie-breaker is appended.
    ``num_runs`` defaults to ``spark.sql.shuffle.partitions``. The runs are
    written under ``runs_dir`` (by default a fresh folder of the work folder)
    and read back; a caller that passes its own folder can remove it once the
    result has been written.
    """
    spark = df.sparkSession
    columns = _order_columns(order)
    if not unique:
        df = df.withColumn(TIE, F.monotonically_increasing_id())
        columns = [*columns, F.col(TIE).asc()]
    runs = num_runs or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(runs, *columns).sortWithinPartitions(*columns)
    run = F.spark_partition_id()
    position = F.monotonically_increasing_id() - run.cast("long") * F.lit(PARTITION_SHIFT)
    path = os.path.join(runs_dir or new_run_dir(spark, "ordered_runs"), "runs")
    ranged.withColumns({RUN: run, POSITION: position}).write.parquet(path)
    return spark.read.parquet(path)


def dense_index(
    df: DataFrame,
    order: list[Column | str],
    *,
    unique: bool,
    name: str = "row_index",
    num_runs: int | None = None,
    runs_dir: str | None = None,
) -> DataFrame:
    """``df`` with ``name`` BIGINT numbering its rows 0 to n-1 in ``order``.

    Ties (when ``unique`` is False) take an arbitrary but fixed order. Every
    index appears exactly once, whatever the input partitioning.
    """
    runs = sorted_runs(df, order, unique=unique, num_runs=num_runs, runs_dir=runs_dir)
    sizes = runs.groupBy(RUN).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(RUN, (F.sum("_size").over(Window.orderBy(RUN)) - F.col("_size")).alias("_offset"))
    indexed = runs.join(F.broadcast(offsets), on=RUN).withColumn(name, F.col("_offset") + F.col(POSITION))
    return indexed.drop(RUN, POSITION, "_offset", TIE)


def running_max_before(
    df: DataFrame,
    order: list[Column | str],
    value: str,
    *,
    unique: bool,
    name: str,
    num_runs: int | None = None,
) -> DataFrame:
    """``df`` with ``name``: the maximum of ``value`` over all rows strictly before each row in ``order``.

    NULL for the first row and while every earlier value is NULL.
    """
    runs = sorted_runs(df, order, unique=unique, num_runs=num_runs)
    earlier_in_run = Window.partitionBy(RUN).orderBy(POSITION).rowsBetween(Window.unboundedPreceding, -1)
    within = runs.withColumn("_within", F.max(value).over(earlier_in_run))
    run_max = runs.groupBy(RUN).agg(F.max(value).alias("_run_max"))
    earlier_runs = Window.orderBy(RUN).rowsBetween(Window.unboundedPreceding, -1)
    before = run_max.select(RUN, F.max("_run_max").over(earlier_runs).alias("_before"))
    joined = within.join(F.broadcast(before), on=RUN)
    return joined.withColumn(name, F.greatest("_before", "_within")).drop(RUN, POSITION, "_within", "_before", TIE)
