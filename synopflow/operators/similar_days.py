"""Earlier days whose weather was most like a region's day."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from synopflow.operators.enrich import with_observed_at

MEASURES = ["temperature_c", "sea_level_pressure", "humidity", "wind_speed_10min"]
SIMILAR_DAYS = 5


def region_days(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Means of ``MEASURES`` per region and UTC day, days that lack one left out, each in standard deviations of the region's days."""
    timed = with_observed_at(records.select("station_id", "observed_at_raw", *MEASURES)).where("observed_at IS NOT NULL")
    regions = registry.where("region_name IS NOT NULL").select("station_id", "region_name")
    means = (F.avg(F.when(~F.isnan(m), F.col(m).cast("double"))).alias(m) for m in MEASURES)
    days = timed.join(regions, "station_id").groupBy("region_name", "day").agg(*means).dropna(subset=MEASURES)
    region = Window.partitionBy("region_name")
    return days.select("region_name", "day", *(
        F.coalesce(F.try_divide(F.col(m), F.stddev_pop(m).over(region)), F.lit(0.0)).alias(m) for m in MEASURES))


def nearest_earlier(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, earlier row and distance of the ``k`` nearest earlier rows of each, nearest first; ties go to the later row."""
    rows, others, distances = [], [], []
    for row in range(1, len(values)):
        apart = np.sqrt(((values[:row] - values[row]) ** 2).sum(1))[::-1]
        near = np.flatnonzero(apart <= np.partition(apart, min(k, row) - 1)[min(k, row) - 1])
        near = near[np.argsort(apart[near], kind="stable")][:k]
        rows.append(np.full(len(near), row))
        others.append(row - 1 - near)
        distances.append(apart[near])
    if not rows:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    return np.concatenate(rows), np.concatenate(others), np.concatenate(distances)


def similar_days(records: DataFrame, registry: DataFrame, k: int = SIMILAR_DAYS) -> DataFrame:
    """For each region's day its ``k`` nearest earlier days, by the distance of their scaled means.

    All records are reduced to one row per region and day, of which a region has 365 a
    year; those are searched exactly, a region at a time.
    """

    def search(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        row, other, distance = nearest_earlier(days[MEASURES].to_numpy(), k)
        rank = pd.Series(row).groupby(row).cumcount() + 1
        return pd.DataFrame({
            "region_name": days["region_name"].iloc[0], "day": days["day"].to_numpy()[row], "rank": rank.to_numpy(),
            "similar_day": days["day"].to_numpy()[other], "distance": distance})

    return region_days(records, registry).groupBy("region_name").applyInPandas(
        search, "region_name string, day date, rank int, similar_day date, distance double")
