"""Estimates from station readings: missing temperatures and day-ahead forecasts."""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from synopflow.operators.enrich import with_observed_at
from synopflow.operators.neighbours import cube, cubes_around, distance_km
from synopflow.session import work_dir

MAX_DONOR_KM = 200.0

# Forecasts begin on this day; the model learns from earlier days only.
FORECAST_FROM = "2024-07-01"
RECENT_DAYS = 7


def _registered_readings(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Timed records of registered stations; ``temperature_c`` is NULL where it was NaN."""
    timed = with_observed_at(records.select("station_id", "observed_at_raw", "temperature_c"))
    read = timed.where(F.col("observed_at").isNotNull()).withColumn(
        "temperature_c", F.when(~F.isnan("temperature_c"), F.col("temperature_c").cast("double")))
    return read.join(registry.select("station_id"), "station_id", "left_semi")


def missing_temperatures(records: DataFrame, registry: DataFrame, max_km: float = MAX_DONOR_KM) -> DataFrame:
    """Per station and time without a temperature, that of the nearest station that has one at the same time.

    Records are reduced to one mean per station and time. A donor is at most ``max_km``
    away; of equally near ones the first id is taken, and without any the estimate is
    NULL. Candidates meet by time and cube of space, so only stations near each other
    are compared.
    """
    places = registry.select(
        "station_id", F.col("latitude").cast("double").alias("latitude"), F.col("longitude").cast("double").alias("longitude"))
    means = _registered_readings(records, registry).groupBy("station_id", "observed_at").agg(F.avg("temperature_c").alias("reading"))
    placed = means.join(places, "station_id").withColumns(cube(max_km))
    donors = placed.where("reading IS NOT NULL").select(
        F.col("station_id").alias("donor_station_id"), "observed_at", "x", "y", "z",
        F.col("latitude").alias("donor_latitude"), F.col("longitude").alias("donor_longitude"), "reading")
    lacking = placed.where("reading IS NULL").drop("reading")
    km = distance_km(F.col("latitude"), F.col("longitude"), F.col("donor_latitude"), F.col("donor_longitude"))
    near = cubes_around(lacking).join(donors, ["observed_at", "x", "y", "z"]).withColumn("distance_km", km).where(F.col("distance_km") <= max_km)
    nearest = near.groupBy("station_id", "observed_at").agg(
        F.min(F.struct("distance_km", "donor_station_id", "reading")).alias("donor"))
    return lacking.select("station_id", "observed_at").join(nearest, ["station_id", "observed_at"], "left").select(
        "station_id", "observed_at", "donor.donor_station_id", "donor.distance_km", F.col("donor.reading").alias("estimated_temperature_c"))


def daily_means(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Mean °C of each registered station per UTC day with a reading: ``station_id``, ``day``, ``temperature_c``."""
    read = _registered_readings(records, registry).where("temperature_c IS NOT NULL")
    return read.groupBy("station_id", "day").agg(F.avg("temperature_c").alias("temperature_c"))


def temperature_forecast(records: DataFrame, registry: DataFrame, first_day: str = FORECAST_FROM) -> DataFrame:
    """Each station's mean °C per UTC day from ``first_day`` on, beside a forecast made from earlier days.

    A linear model of the latest daily mean, the mean of the latest ``RECENT_DAYS`` ones,
    the mean of all earlier ones and the season. It is fitted on days before ``first_day``,
    so no forecast rests on its own or a later day. With no such days to learn
    from, the forecast is the mean of the latest daily means.
    """
    work_dir(records.sparkSession)
    days = daily_means(records, registry).withColumnRenamed("temperature_c", "actual_temperature_c").checkpoint()
    by_day = Window.partitionBy("station_id").orderBy("day")
    season = F.dayofyear("day") * F.lit(2 * math.pi / 365.25)
    known = {
        "previous_temperature_c": F.lag("actual_temperature_c").over(by_day),
        "recent": F.avg("actual_temperature_c").over(by_day.rowsBetween(-RECENT_DAYS, -1)),
        "usual": F.avg("actual_temperature_c").over(by_day.rowsBetween(Window.unboundedPreceding, -1)),
        "season_sin": F.sin(season), "season_cos": F.cos(season),
    }
    rows = VectorAssembler(inputCols=list(known), outputCol="known").transform(
        days.withColumns(known).where("previous_temperature_c IS NOT NULL"))
    past, wanted = rows.where(F.col("day") < F.lit(first_day)), rows.where(F.col("day") >= F.lit(first_day))
    if past.isEmpty():
        forecast = wanted.withColumn("forecast_temperature_c", F.col("recent"))
    else:
        model = LinearRegression(featuresCol="known", labelCol="actual_temperature_c", predictionCol="forecast_temperature_c", regParam=0.01)
        forecast = model.fit(past).transform(wanted)
    return forecast.select("station_id", "day", "actual_temperature_c", "previous_temperature_c", "forecast_temperature_c")
