"""A bitmap of hashes for all tasks, of one size however many hashes there are."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 16 MB. What shares a bit with a hash in the filter passes too, so a full filter only saves less.
FILTER_BITS = 1 << 27
_BITMAP_BITS = 1 << 15


def hash_filter(hashes: DataFrame) -> Broadcast:
    """The filter of the 64-bit hashes in the only column of ``hashes``."""
    bit = F.col(hashes.columns[0]).bitwiseAND(F.lit(FILTER_BITS - 1))
    bitmaps = hashes.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / _BITMAP_BITS).alias("place")).agg(
        F.bitmap_construct_agg(F.col("bit") % _BITMAP_BITS).alias("bits"))
    bits = np.zeros((FILTER_BITS // _BITMAP_BITS, _BITMAP_BITS // 8), np.uint8)
    for row in bitmaps.toLocalIterator():
        bits[row.place] = np.frombuffer(row.bits, np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(bits.ravel())


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each unsigned hash whether the filter may hold it."""
    places = hashes % np.uint64(FILTER_BITS)
    return bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1 > 0


def may_hold_column(shared: Broadcast, hashes: Column) -> Column:
    """``may_hold`` for a column of signed hashes."""
    @F.pandas_udf("boolean")
    def held(values: pd.Series) -> pd.Series:
        return pd.Series(may_hold(shared.value, values.to_numpy(np.int64).view(np.uint64)))

    return held(hashes)
