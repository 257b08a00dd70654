"""Per-row enrichment of observation records: parsed time, calendar fields, Celsius."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synopflow.functions import calendar_columns, kelvin_to_celsius, parse_observed_at, split_month_and_index


def with_observed_at(df: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Add ``observed_at`` (instant) and ``year``, ``month``, ``day`` in the given civil zone.

    Works on batch and streaming DataFrames; it is a pure projection, so it
    runs in the scan stage and unused columns are pruned by the optimizer.
    """
    ts = parse_observed_at(F.col("observed_at_raw"))
    timed = df.withColumn("observed_at", ts)
    return timed.withColumns(calendar_columns(F.col("observed_at"), time_zone))


def enrich_observations(df: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Every record with ``observed_at``, ``year``, ``month``, ``day`` and ``temperature_c`` added.

    Nothing is filtered or corrected: an unparseable time gives NULL calendar
    fields, a NULL temperature stays NULL and NaN stays NaN.
    """
    timed = with_observed_at(df, time_zone)
    return timed.withColumn("temperature_c", kelvin_to_celsius("temperature_k"))


def with_month_and_index(df: DataFrame) -> DataFrame:
    """Add ``month_of_year`` and ``row_index`` split from the fused ``month_and_index`` field."""
    return df.withColumns(split_month_and_index(F.col("month_and_index")))
