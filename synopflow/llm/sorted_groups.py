"""Groups of equal rows found by a distributed sort and a scan over neighbours.

Rows are range-partitioned and sorted on a key and then on a rank, so equal keys
lie side by side and a key shared by a third of all rows still spreads over many
partitions. One pass over each partition compares neighbours. A group that
touches a partition's edge may go on in the next one; there are at most two such
pieces in each partition, and their totals are joined back by broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from synopflow.stored import stored


def _starts(batch: pa.RecordBatch, compared: list[str], last: dict[str, pa.Scalar]) -> np.ndarray:
    """For each row, whether it differs from the row before it."""
    starts = np.zeros(batch.num_rows, bool)
    for name in compared:
        column = batch.column(name)
        starts[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        starts[0] |= not last or last[name].as_py() != column[0].as_py()
    return starts


def _scan(batches: Iterator[pa.RecordBatch], compared: list[str], carried: list[str], first: str) -> Iterator[pa.RecordBatch]:
    pieces: list[pa.RecordBatch] = []
    last: dict[str, pa.Scalar] = {}
    at_edge = True
    # Partitions follow the sort, so their number and a row's place in them tell its place in all rows.
    next_place = TaskContext.get().partitionId() << 33

    def groups(parts: list[pa.RecordBatch], starts: np.ndarray, edge: bool) -> Iterator[pa.RecordBatch]:
        nonlocal next_place
        rows = pa.Table.from_batches(parts)
        place, next_place = next_place + np.asarray(starts, np.int64), next_place + rows.num_rows
        sizes = np.diff(np.append(starts, rows.num_rows))
        leads = np.zeros(rows.num_rows, bool)
        leads[starts] = True
        firsts = rows.column(first).take(pa.array(np.repeat(starts, sizes)))
        for name, values in (("group_first", firsts), ("group_size", pa.array(np.repeat(sizes, sizes))), ("place", pa.array(np.repeat(place, sizes))),
                             ("leads", pa.array(leads)), ("at_edge", pa.array(np.full(rows.num_rows, edge)))):
            rows = rows.append_column(name, values)
        yield from rows.combine_chunks().to_batches(max_chunksize=50_000)

    for batch in batches:
        if not batch.num_rows:
            continue
        starts = np.flatnonzero(_starts(batch, compared, last))
        last = {name: batch.column(name)[-1] for name in compared}
        slim = batch.select(carried)
        if not len(starts):
            pieces.append(slim)
            continue
        if starts[0]:
            pieces.append(slim.slice(0, starts[0]))
        if pieces:
            yield from groups(pieces, np.array([0]), at_edge)
            at_edge = False
        if len(starts) > 1:
            inner = slim.slice(starts[0], starts[-1] - starts[0])
            if at_edge:  # the partition's first group ends within its first batch
                yield from groups([inner.slice(0, starts[1] - starts[0])], np.array([0]), True)
                inner, starts, at_edge = inner.slice(starts[1] - starts[0]), starts[1:], False
            if inner.num_rows:
                yield from groups([inner], starts[:-1] - starts[0], False)
        pieces = [slim.slice(starts[-1])]
    if pieces:
        yield from groups(pieces, np.array([0]), True)


def sorted_groups(
    rows: DataFrame,
    key: list[str],
    rank: str,
    *,
    descending: bool = False,
    compared: list[str] | None = None,
    ranked: bool = False,
) -> DataFrame:
    """``rows`` without the columns that only ``compared`` names, plus each row's group.

    ``key`` are columns that are equal for equal rows and never null; ``rank``
    orders the rows of a group and comes first in its own order. ``compared``
    (default: the key) are the columns whose equality makes a group; they must
    follow from no more than the sort on ``key``. Adds ``group_first`` (the rank
    of the group's first row; nulls come last) and ``group_size``, and if ``ranked`` also
    ``group_rank``, a number that is equal within a group and grows with the key.
    """
    compared = compared or key
    carried = [c for c in rows.columns if c in key or c == rank or c not in compared]
    order = F.col(rank).desc_nulls_last() if descending else F.col(rank).asc_nulls_last()
    sorted_rows = rows.repartitionByRange(*key, order).sortWithinPartitions(*key, order)
    schema = StructType([rows.schema[c] for c in carried] + [
        StructField("group_first", rows.schema[rank].dataType), StructField("group_size", LongType()),
        StructField("place", LongType()), StructField("leads", BooleanType()), StructField("at_edge", BooleanType()),
    ])
    pieces = stored(sorted_rows.mapInArrow(lambda batches: _scan(batches, compared, carried, rank), schema), "sorted_groups")
    best = F.max if descending else F.min
    totals = (
        pieces.where("at_edge AND leads").groupBy(*key)
        .agg(best("group_first").alias("whole_first"), F.sum("group_size").alias("whole_size"), F.min("place").alias("whole_place"))
    )
    joined = pieces.join(F.broadcast(totals), on=key, how="left")
    whole = F.col("at_edge")
    return joined.select(
        *carried,
        F.when(whole, F.col("whole_first")).otherwise(F.col("group_first")).alias("group_first"),
        F.when(whole, F.col("whole_size")).otherwise(F.col("group_size")).alias("group_size"),
        *([F.when(whole, F.col("whole_place")).otherwise(F.col("place")).alias("group_rank")] if ranked else []),
    )
