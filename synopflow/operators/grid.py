"""Station readings spread over a regular grid of points."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synopflow.operators.estimates import daily_means
from synopflow.operators.neighbours import EARTH_RADIUS_KM, distance_km

STEPS_PER_DEGREE = 2
NEAR_KM = 100.0


def points_near(registry: DataFrame, max_km: float = NEAR_KM, steps: int = STEPS_PER_DEGREE) -> DataFrame:
    """``station_id``, the ``point_latitude`` and ``point_longitude`` of every grid point within ``max_km`` of it, and their ``km``.

    A station's reach gives the rows of points it can touch, and on each row the longitudes,
    so no station meets a point further away than the next one on its row.
    """
    latitude, longitude = F.col("latitude").cast("double"), F.col("longitude").cast("double")
    reach = math.degrees(max_km / EARTH_RADIUS_KM)
    rows = F.sequence(
        F.greatest(F.ceil((latitude - reach) * steps), F.lit(-90 * steps)), F.least(F.floor((latitude + reach) * steps), F.lit(90 * steps)))
    on_rows = registry.select("station_id", latitude.alias("lat"), longitude.alias("lon"), F.explode(rows).alias("row")).withColumn(
        "point_latitude", F.col("row") / steps)
    # How far along its row a point can lie: all around the globe next to a pole.
    across = F.pow(F.sin(F.radians(F.col("point_latitude") - F.col("lat")) / 2), 2)
    share = (math.sin(max_km / EARTH_RADIUS_KM / 2) ** 2 - across) / F.greatest(
        F.cos(F.radians("lat")) * F.cos(F.radians("point_latitude")), F.lit(1e-12))
    width = F.when(share >= 1, 180.0).otherwise(F.degrees(2 * F.asin(F.sqrt(F.greatest(share, F.lit(0.0))))))
    first = F.floor((F.col("lon") - width) * steps)
    last = F.least(F.ceil((F.col("lon") + width) * steps), first + 360 * steps - 1)
    points = on_rows.select("station_id", "lat", "lon", "point_latitude", F.explode(F.sequence(first, last)).alias("column")).withColumn(
        "point_longitude", F.pmod(F.col("column") + 180 * steps, F.lit(360 * steps)) / steps - 180)
    km = distance_km(F.col("lat"), F.col("lon"), F.col("point_latitude"), F.col("point_longitude"))
    return points.select("station_id", "point_latitude", "point_longitude", km.alias("km")).where(F.col("km") <= max_km)


def daily_grid(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Mean °C per UTC day and grid point with a station near it, nearer stations weighing more.

    A station's weight is 1 / (1 + d²) for its distance d in km. Points near each station are
    found once; readings are reduced to daily means before they meet them.
    """
    near = daily_means(records, registry).join(points_near(registry), "station_id")
    weight = 1 / (1 + F.col("km") * F.col("km"))
    mean = F.sum(F.col("temperature_c") * weight) / F.sum(weight)
    # Rounding must not carry a mean past the readings it is made of.
    value = F.least(F.greatest(mean, F.min("temperature_c")), F.max("temperature_c"))
    return near.groupBy("day", F.col("point_latitude").alias("latitude"), F.col("point_longitude").alias("longitude")).agg(
        F.count("*").alias("n_stations"), value.alias("temperature_c"))
