"""Temperature aggregates over observation records.

Each function takes a DataFrame of records (batch or streaming) holding at
least ``observed_at_raw`` and ``temperature_k`` plus the grouping columns, and
returns the aggregate as a lazy DataFrame. All aggregates are built-in
(mean, min, max, count), so Spark combines them map-side before the shuffle:
a station or department that holds a large share of the rows still sends one
partial row per task, never its raw rows.

Semantics shared by all functions: every row counts, repeated rows included;
NULL temperatures are skipped and an all-NULL group gives NULL; a NaN makes a
mean NaN; for minimum and maximum NaN ranks above every number; a NULL key is
a group of its own; keys are compared as exact text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synopflow.functions import KELVIN_OFFSET
from synopflow.operators.enrich import with_observed_at


def _mean_c() -> Column:
    return F.avg("temperature_k") - F.lit(KELVIN_OFFSET)


def _min_c() -> Column:
    return F.min("temperature_k").cast("double") - F.lit(KELVIN_OFFSET)


def _max_c() -> Column:
    return F.max("temperature_k").cast("double") - F.lit(KELVIN_OFFSET)


def _timed(df: DataFrame, time_zone: str) -> DataFrame:
    return with_observed_at(df, time_zone)


def monthly_mean(df: DataFrame, time_zone: str = "UTC", ordered: bool = True) -> DataFrame:
    """Mean °C per month of year, pooling years: ``month``, ``avg_temperature_c``.

    Months are taken in ``time_zone`` civil time; unparsed times form the NULL
    month. Ordered by month, NULL first, when ``ordered`` (on a stream this
    needs complete output mode).
    """
    result = _timed(df, time_zone).groupBy("month").agg(_mean_c().alias("avg_temperature_c"))
    return result.orderBy(F.col("month").asc_nulls_first()) if ordered else result


def daily_mean(df: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Mean kelvin per calendar day over all stations: ``day``, ``avg_temperature_k``."""
    return _timed(df, time_zone).groupBy("day").agg(F.avg("temperature_k").alias("avg_temperature_k"))


def year_month_mean(df: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Mean °C per calendar year and month: ``year``, ``month``, ``avg_temperature_c``."""
    return _timed(df, time_zone).groupBy("year", "month").agg(_mean_c().alias("avg_temperature_c"))


def temperature_range(df: DataFrame, *keys: str) -> DataFrame:
    """Minimum and maximum °C per key: ``*keys``, ``min_temperature_c``, ``max_temperature_c``."""
    return df.groupBy(*keys).agg(_min_c().alias("min_temperature_c"), _max_c().alias("max_temperature_c"))


def department_range(df: DataFrame) -> DataFrame:
    """Minimum and maximum °C per department name."""
    return temperature_range(df, "department_name")


def station_range(df: DataFrame) -> DataFrame:
    """Minimum and maximum °C per station id, registered or not."""
    return temperature_range(df, "station_id")


def department_monthly_mean(df: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Mean °C per department and month of year, pooling years."""
    timed = _timed(df, time_zone)
    return timed.groupBy("department_name", "month").agg(_mean_c().alias("avg_temperature_c"))


def department_daily_range(df: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Minimum and maximum °C per department and calendar day."""
    return temperature_range(_timed(df, time_zone), "department_name", "day")


def station_daily_summary(df: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Per station and day: row count, temperature count, mean, minimum and maximum °C."""
    return (
        _timed(df, time_zone)
        .groupBy("station_id", "day")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count("temperature_k").alias("n_temperatures"),
            _mean_c().alias("mean_temperature_c"),
            _min_c().alias("min_temperature_c"),
            _max_c().alias("max_temperature_c"),
        )
    )


def region_monthly_mean(df: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Row count and mean °C per region (code and name), calendar year and month."""
    return (
        _timed(df, time_zone)
        .groupBy("region_code", "region_name", "year", "month")
        .agg(F.count(F.lit(1)).alias("n_rows"), _mean_c().alias("avg_temperature_c"))
    )
