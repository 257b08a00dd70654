"""Measurements of one observation that can't both be right."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In each pair the first measurement can't exceed the second.
ORDERED_PAIRS = [
    ("dew_point", "temperature_k"),
    ("min_temperature_12h_k", "temperature_k"),
    ("temperature_k", "max_temperature_12h_k"),
    ("min_temperature_24h_k", "min_temperature_12h_k"),
    ("max_temperature_12h_k", "max_temperature_24h_k"),
    ("wind_speed_10min", "gust_10min"),
    ("precipitation_1h", "precipitation_3h"),
    ("precipitation_3h", "precipitation_6h"),
    ("precipitation_6h", "precipitation_12h"),
    ("precipitation_12h", "precipitation_24h"),
]


def _value(field: str) -> Column:
    """A measurement, NULL for NaN; a trace of rain, written as a negative amount, is 0."""
    value = F.when(~F.isnan(field), F.col(field))
    return F.when(value < 0, F.lit(0).cast("float")).otherwise(value) if field.startswith("precipitation") else value


def contradictions(records: DataFrame) -> DataFrame:
    """Per station and pair of measurements that contradict each other: rows compared and rows contradicting.

    All pairs are counted in one pass, so a station sends one row a task.
    """
    counts = []
    for k, (lower, upper) in enumerate(ORDERED_PAIRS):
        low, high = _value(lower), _value(upper)
        both = low.isNotNull() & high.isNotNull()
        counts += [F.count_if(both).alias(f"compared_{k}"), F.count_if(both & (low > high)).alias(f"contradicting_{k}")]
    stations = records.groupBy("station_id").agg(*counts)
    pairs = F.array(*(F.struct(
        F.lit(lower).alias("lower_field"), F.lit(upper).alias("upper_field"), F.col(f"compared_{k}").alias("n_compared"),
        F.col(f"contradicting_{k}").alias("n_contradictions")) for k, (lower, upper) in enumerate(ORDERED_PAIRS)))
    return stations.select("station_id", F.inline(pairs)).where("n_contradictions > 0")
