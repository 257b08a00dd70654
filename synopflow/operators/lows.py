"""Areas of low pressure followed across the station network."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from synopflow.operators.components import connected_components
from synopflow.operators.enrich import with_observed_at
from synopflow.operators.neighbours import EARTH_RADIUS_KM, cube
from synopflow.session import work_dir

LOW_BELOW_PA = 100_000.0
LINK_KM = 150.0
STEP_MICROS = 3 * 3_600_000_000
# Cubes between two readings that can be linked: a cube's edge is the link over the square root of 3.
CUBES_APART = 2


def any_within(here: np.ndarray, there: np.ndarray, km: float) -> bool:
    """Whether a place of ``here`` and one of ``there`` are at most ``km`` apart; rows are x, y, z in km, latitude and longitude in radians."""
    for _ in range(2):  # Only places that near to the other side's bounding box can be.
        low, high = there[:, :3].min(axis=0), there[:, :3].max(axis=0)
        off = np.maximum(np.maximum(low - here[:, :3], here[:, :3] - high), 0)
        here, there = there, here[(off**2).sum(axis=1) <= km**2 * (1 + 1e-9)]
        if not len(there):
            return False
    here = here[np.argsort(((here[:, :3] - there[:, :3].mean(axis=0)) ** 2).sum(axis=1))]
    for start in range(0, len(here), 16):
        lat, lon = here[start:start + 16, 3, None], here[start:start + 16, 4, None]
        h = np.sin((there[:, 3] - lat) / 2) ** 2 + np.cos(lat) * np.cos(there[:, 3]) * np.sin((there[:, 4] - lon) / 2) ** 2
        if (2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(h, 1))) <= km).any():
            return True
    return False


def cube_links(low: DataFrame, link_km: float) -> DataFrame:
    """``area`` and ``other``, times and cubes that hold linked readings: as many pairs as it takes to connect all that are linked.

    ``low`` has a row per reading with its ``area`` and its place. A task compares the readings of one time with
    each other and with those 3 hours later, cube by cube, and stops at a pair's first link.
    """
    def linked(step: pd.DataFrame) -> pd.DataFrame:
        lat, lon = np.radians(step["latitude"].to_numpy()), np.radians(step["longitude"].to_numpy())
        x, y, z = (EARTH_RADIUS_KM * axis for axis in (np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)))
        places = np.column_stack([x, y, z, lat, lon])
        cubes = {key: places[rows] for key, rows in step.groupby(["at", "x", "y", "z"]).indices.items()}
        keys = np.array(list(cubes), dtype=np.int64).reshape(-1, 4)
        found, now, group = [], step["step"].iloc[0], {key: [key] for key in cubes}
        for key in map(tuple, keys[keys[:, 0] == now].tolist()):
            for other in map(tuple, keys[(np.abs(keys[:, 1:] - key[1:]) <= CUBES_APART).all(axis=1)].tolist()):
                if other <= key or group[key] is group[other]:
                    continue
                if other[1:] == key[1:] or any_within(cubes[key], cubes[other], link_km):
                    found.append((*key, *other))
                    more, fewer = sorted((group[key], group[other]), key=len, reverse=True)
                    more += fewer
                    group.update(dict.fromkeys(fewer, more))
        return pd.DataFrame(found, columns=[*"abcdefgh"], dtype="int64")

    steps = low.select("area.*", "latitude", "longitude", F.explode(F.array("area.at", F.col("area.at") - STEP_MICROS)).alias("step"))
    # The rows are few but costly, so they are dealt out to all tasks whatever their size.
    dealt = steps.repartition(int(low.sparkSession.conf.get("spark.sql.shuffle.partitions")), "step")
    pairs = dealt.groupBy("step").applyInPandas(linked, ", ".join(f"{c} long" for c in "abcdefgh"))
    named = lambda columns: F.struct(*(F.col(c).alias(name) for c, name in zip(columns, ("at", "x", "y", "z"))))
    return pairs.select(named("abcd").alias("area"), named("efgh").alias("other"))


def low_tracks(records: DataFrame, registry: DataFrame, below_pa: float = LOW_BELOW_PA, link_km: float = LINK_KM) -> DataFrame:
    """Each low's stations, lowest pressure and centre at every 3-hourly time, with where and when it began.

    A reading is a station's mean sea-level pressure at one time. Readings below ``below_pa``
    belong to one low when they are at most 3 hours and ``link_km`` apart, directly or
    through others. All readings of one time within a cube of space that is ``link_km`` across are
    linked, so lows are put together from cubes: links grow with the area and the times, not with pairs of stations.
    """
    work_dir(records.sparkSession)
    timed = with_observed_at(records.select("station_id", "observed_at_raw", "sea_level_pressure")).where(
        (F.unix_micros("observed_at") % STEP_MICROS == 0) & F.col("sea_level_pressure").isNotNull() & ~F.isnan("sea_level_pressure"))
    known = timed.join(registry.select("station_id"), "station_id", "left_semi")
    readings = known.groupBy("station_id", "observed_at").agg(F.avg(F.col("sea_level_pressure").cast("double")).alias("pa"))
    degrees = (F.col(c).cast("double").alias(c) for c in ("latitude", "longitude"))
    places = registry.select("station_id", *degrees).dropDuplicates(["station_id"])
    # The straight line through the earth is a little shorter than the way along its surface.
    across = 2 * EARTH_RADIUS_KM * math.sin(link_km / 2 / EARTH_RADIUS_KM) * (1 - 1e-9)
    axes = (axis.cast("long").alias(name) for name, axis in cube(across / math.sqrt(3)).items())
    low = readings.where(F.col("pa") < below_pa).join(places, "station_id").withColumn(
        "area", F.struct(F.unix_micros("observed_at").alias("at"), *axes)).checkpoint()

    lows = low.join(connected_components(cube_links(low, link_km), "area", "other"), F.col("area") == F.col("node"), "left")
    found = lows.groupBy(F.coalesce("component", "area").alias("low"), "observed_at").agg(
        F.count("*").alias("n_stations"), F.min("station_id").alias("first_id"), F.min(F.struct("pa", "station_id")).alias("centre"))
    # A low is named by its first reading.
    start = F.min(F.struct("observed_at", "first_id")).over(Window.partitionBy("low"))
    return found.withColumn("start", start).select(
        F.col("start.observed_at").alias("start_at"), F.col("start.first_id").alias("start_station_id"), "observed_at", "n_stations",
        F.col("centre.pa").alias("lowest_pressure_pa"), F.col("centre.station_id").alias("centre_station_id"))
