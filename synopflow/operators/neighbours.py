"""The nearest places of every place, found without comparing all with all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from synopflow.session import work_dir

EARTH_RADIUS_KM = 6371.0
FIRST_EDGE_KM, SHORTEST_EDGE_KM = 200.0, 0.1


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance between two places given in degrees."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    across = F.sin((F.radians(lon_b) - F.radians(lon_a)) / 2)
    h = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(across, 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def cube(edge_km: float) -> dict[str, Column]:
    """``x``, ``y`` and ``z`` of the cube of space that holds a place: no place within ``edge_km`` is further than one cube off."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return {name: F.floor(axis * F.lit(EARTH_RADIUS_KM / edge_km)).cast("int") for name, axis in axes.items()}


def cubes_around(placed: DataFrame) -> DataFrame:
    """Rows with a cube repeated for the cube itself and its 26 neighbours."""
    for axis in "xyz":
        placed = placed.withColumn(axis, F.explode(F.array(*(F.col(axis) + step for step in (-1, 0, 1)))))
    return placed


def _placed(places: DataFrame) -> DataFrame:
    degrees = (F.col(c).cast("double").alias(c) for c in ("latitude", "longitude"))
    return places.select("station_id", *degrees)


def _near(places: DataFrame, others: DataFrame, edge_km: float) -> DataFrame:
    """``station_id``, ``neighbour_id`` and ``km`` of all pairs in the same or neighbouring cubes."""
    others = others.withColumns(cube(edge_km)).select(
        F.col("station_id").alias("neighbour_id"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "x", "y", "z")
    km = distance_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
    return cubes_around(places.withColumns(cube(edge_km))).join(others, ["x", "y", "z"]).select("station_id", "neighbour_id", km.alias("km"))


def _first_edge(places: DataFrame, k: int) -> float:
    """``FIRST_EDGE_KM``, or less where stations are so dense that one would share its cube with many more than ``k``."""
    edge = FIRST_EDGE_KM
    while edge > SHORTEST_EDGE_KM:
        cubes = places.groupBy(*cube(edge).values()).agg(F.count("*").cast("double").alias("n"))
        shared = cubes.agg(F.sum(F.col("n") * F.col("n")) / F.sum("n")).first()[0]
        if not shared or shared <= 4 * k:
            break
        edge /= 4
    return edge


def nearest_stations(places: DataFrame, k: int) -> DataFrame:
    """``station_id`` and ``neighbour_id`` for the ``k`` nearest other stations of each, or all if fewer.

    ``places`` holds ``station_id``, ``latitude`` and ``longitude``, each station once; of
    equally near ones the first id counts. Stations meet others in their own and the
    neighbouring cubes of space. Those whose ``k``-th nearest is further off than the
    edge of a cube look again among larger cubes, until a cube holds half the globe. The denser
    the network, the smaller the first cubes, so the pairs compared grow with the number of stations.
    """
    work_dir(places.sparkSession)
    places = _placed(places)
    # Of stations at one place, only the first ids can be among the nearest of any other.
    at_place = Window.partitionBy("latitude", "longitude").orderBy("station_id")
    others = places.withColumn("at_place", F.row_number().over(at_place)).where(F.col("at_place") <= k + 1).drop("at_place").checkpoint()
    pending, found, edge = places, None, _first_edge(others, k)
    while True:
        by_distance = Window.partitionBy("station_id").orderBy("km", "neighbour_id")
        ranked = _near(pending, others, edge).where("station_id <> neighbour_id").withColumn(
            "rank", F.row_number().over(by_distance)).where(F.col("rank") <= k)
        last_round = edge > 2 * EARTH_RADIUS_KM
        if not last_round:
            certain = ranked.where((F.col("rank") == k) & (F.col("km") <= edge)).select("station_id")
            ranked = ranked.join(certain, "station_id", "left_semi")
        ranked = ranked.select("station_id", "neighbour_id").checkpoint()
        found = ranked if found is None else found.unionAll(ranked)
        pending = pending.join(ranked.select("station_id").distinct(), "station_id", "left_anti").checkpoint()
        if last_round or pending.isEmpty():
            return found
        edge *= 4
