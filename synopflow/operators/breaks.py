"""Break points: dates from which a station reads differently against its neighbours."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from synopflow.operators.estimates import daily_means
from synopflow.operators.neighbours import nearest_stations
from synopflow.session import work_dir
from synopflow.stored import stored

NEIGHBOURS = 10
MIN_PERIOD_DAYS = 30


def period_starts(values: np.ndarray, min_length: int = MIN_PERIOD_DAYS) -> list[int]:
    """Where the periods of a series begin that together cost least.

    A period holds ``min_length`` values or more and costs their squared deviations from
    its mean plus ln(n) times the mean squared change between successive values of the
    series. Of equal totals the one with fewer periods is taken.
    """
    n = len(values)
    if n < 2 * min_length:
        return [0] if n else []
    penalty = math.log(n) * float(np.mean(np.diff(values) ** 2))
    centred = values - values.mean()
    total, squares = np.append(0, np.cumsum(centred)), np.append(0, np.cumsum(centred**2))
    cost, periods, begins = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0] = 0
    for end in range(min_length, n + 1):
        starts = np.arange(end - min_length + 1)
        deviations = squares[end] - squares[starts] - (total[end] - total[starts]) ** 2 / (end - starts)
        costs = cost[starts] + np.maximum(deviations, 0) + penalty
        # Sums of the same values in another order differ in their last digits.
        least = starts[costs <= costs.min() + 1e-9 * (1 + squares[n])]
        begins[end] = least[np.argmin(periods[least])]
        cost[end], periods[end] = costs[begins[end]], periods[begins[end]] + 1
    found, end = [], n
    while end:
        end = int(begins[end])
        found.append(end)
    return found[::-1]


def neighbour_differences(days: DataFrame, registry: DataFrame) -> DataFrame:
    """Each station's daily mean minus that of its nearest ``NEIGHBOURS`` stations, for days with both."""
    places = registry.join(days.select("station_id").distinct(), "station_id", "left_semi")
    itself = places.select("station_id", F.col("station_id").alias("neighbour_id"))
    # Spark knows the size of stored pairs and broadcasts them only while they are small.
    pairs = stored(nearest_stations(places, NEIGHBOURS).unionAll(itself), "neighbours")
    # All stations of a day meet in one task, so their means aren't sent to each neighbour.
    by_day = days.withColumnRenamed("station_id", "neighbour_id").repartition("day")
    own = F.col("station_id") == F.col("neighbour_id")
    # Only the right side of a left join can be broadcast, never the days.
    met = by_day.join(pairs, "neighbour_id", "left").groupBy("station_id", "day").agg(
        F.max(F.when(own, F.col("temperature_c"))).alias("own_c"), F.avg(F.when(~own, F.col("temperature_c"))).alias("around_c"))
    return met.select("station_id", "day", (F.col("own_c") - F.col("around_c")).alias("difference_c")).where("difference_c IS NOT NULL")


def break_points(records: DataFrame, registry: DataFrame, min_days: int = MIN_PERIOD_DAYS) -> DataFrame:
    """The periods in which each station kept its difference to its neighbours, and the shift between them.

    Returns ``station_id``, ``first_day``, ``last_day``, ``n_days``, ``mean_difference_c`` and
    ``shift_c`` from the period before. Only daily figures reach the search, which takes one station at a time.
    """
    work_dir(records.sparkSession)
    days = daily_means(records, registry).checkpoint()

    def periods(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("day", ignore_index=True)
        starts = period_starts(series["difference_c"].to_numpy(), min_days)
        ends = [*starts[1:], len(series)]
        return pd.DataFrame({
            "station_id": series["station_id"].iloc[0], "first_day": series["day"].iloc[starts].to_numpy(),
            "last_day": series["day"].iloc[[e - 1 for e in ends]].to_numpy(), "n_days": np.subtract(ends, starts),
            "mean_difference_c": [series["difference_c"].iloc[s:e].mean() for s, e in zip(starts, ends)]})

    found = neighbour_differences(days, registry).groupBy("station_id").applyInPandas(
        periods, "station_id string, first_day date, last_day date, n_days bigint, mean_difference_c double")
    before = F.lag("mean_difference_c").over(Window.partitionBy("station_id").orderBy("first_day"))
    return found.withColumn("shift_c", F.col("mean_difference_c") - before)
