"""Searches and summaries against SQL or a plain search, and small made-up cases."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duckdb_result
from synopflow.operators import grid, lows, percentiles, place_names, similar_days
from synopflow.operators.enrich import with_observed_at
from synopflow.plans import analyses
from synopflow.sources import landing_files, observation_records, station_registry


@pytest.mark.parametrize("name", [
    "sheet_station_match", "similar_weather_days", "region_monthly_bulletin", "daily_temperature_grid", "contradictory_measurements"])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_job_matches_sql(spark, request, which, name):
    base_dir = request.getfixturevalue(which)
    found = getattr(analyses, name)(spark, base_dir)
    assert found.count() > 0
    assert_same_rows(found, duckdb_result(base_dir, getattr(analyses, f"{name.upper()}_SQL")))


@pytest.mark.parametrize("which, updates", [("sf_mid", 3), ("odd_dir", 1)])
def test_percentiles_are_within_a_hundredth(spark, request, which, updates):
    base_dir = request.getfixturevalue(which)
    rows = with_observed_at(observation_records(spark, base_dir).join(landing_files(spark, base_dir).select("source_file").distinct(), "source_file"))
    values = rows.where("station_id IS NOT NULL AND observed_at IS NOT NULL AND temperature_c IS NOT NULL AND NOT isnan(temperature_c)")
    groups = {tuple(key): part.to_numpy() for key, part in values.select(*percentiles.KEYS, "temperature_c").toPandas().groupby(
        percentiles.KEYS)["temperature_c"]}
    found = analyses.temperature_percentiles(spark, base_dir, updates=updates).collect()
    assert len(found) == len(groups)
    for row in found:
        group = groups[row.station_id, row.year, row.month]
        assert row.n_temperatures == len(group) and row.p10_c <= row.p50_c <= row.p90_c
        for name, q in percentiles.PERCENTILES.items():
            assert (group < row[name]).mean() <= q + 0.01 and (group <= row[name]).mean() >= q - 0.01


def test_percentiles_of_many_values_count_no_file_twice(spark, scratch_dir):
    rng = np.random.default_rng(5)
    frame = pd.DataFrame({
        "station_id": "A", "observed_at_raw": "2024-01-05T00:00:00Z", "temperature_c": rng.normal(5, 9, 60_000).astype("float32"),
        "source_file": np.repeat([f"f{k}" for k in range(6)], 10_000)})
    records = spark.createDataFrame(frame)
    path = f"{scratch_dir}/summaries"
    for last in (0, 0, 3, 2, 5):
        version = percentiles.update_summaries(records, records.where(F.col("source_file") <= f"f{last}"), path)
    assert version == 2
    row = percentiles.read_percentiles(spark, path).first()
    assert row.n_temperatures == 60_000
    for name, q in percentiles.PERCENTILES.items():
        assert abs((frame.temperature_c <= row[name]).mean() - q) < 0.01


def test_names_within_edits_of_all_names(spark):
    rng = np.random.default_rng(3)
    names = ["", "a", "ab", "abc", "saint jean", "saint jea", "aint jean", "st jean", "ville", "villle", "vile", "le mans", "les mans"]
    names += ["".join(rng.choice(list("ab "), n)).strip() for n in rng.integers(0, 9, 80)]
    spelt, registered = sorted(set(names[::2])), sorted(set(names[1::2]))

    def edits(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            previous, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (x != y)))
        return row[-1]

    expected = {(a, b, edits(a, b)) for a in spelt for b in registered if edits(a, b) <= 2}
    found = place_names.names_within_edits(
        spark.createDataFrame([(n,) for n in spelt], "a string"), spark.createDataFrame([(n,) for n in registered], "b string"))
    assert {tuple(r) for r in found.collect()} == expected


def test_plain_names():
    assert place_names.plain_name("  L'Haÿ-les--Roses_") == "l hay les roses"
    assert place_names.plain_name("ÉTAMPES 2") == place_names.plain_name("Étampes 2") == "etampes 2"


def test_grid_points_near_poles_and_the_date_line(spark):
    places = [("pole", 89.6, 12.0), ("line", 0.1, 179.9), ("south", -90.0, 0.0), ("home", 48.0, 2.25)]

    def km(lat_a, lon_a, lat_b, lon_b):
        a, b = math.radians(lat_a), math.radians(lat_b)
        h = math.sin((b - a) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin(math.radians(lon_b - lon_a) / 2) ** 2
        return 2 * 6371 * math.asin(min(1, math.sqrt(h)))

    expected = {(s, i / 2, j / 2) for s, lat, lon in places for i in range(-180, 181) for j in range(-360, 360) if km(lat, lon, i / 2, j / 2) <= 100}
    found = grid.points_near(spark.createDataFrame(places, "station_id string, latitude double, longitude double")).collect()
    assert len(found) == len(expected) and {tuple(r)[:3] for r in found} == expected


def test_nearest_earlier_ties_go_to_the_later_day():
    row, other, distance = similar_days.nearest_earlier(np.array([[0.0], [1.0], [0.0], [0.5]]), 2)
    assert list(zip(row, other, distance)) == [(1, 0, 1.0), (2, 0, 0.0), (2, 1, 1.0), (3, 2, 0.5), (3, 1, 0.5)]
    assert len(similar_days.nearest_earlier(np.zeros((1, 4)), 5)[0]) == 0


def _tracks_by_search(readings, places):
    """Lows by visiting every linked pair: ``readings`` maps (time in hours, station) to pressure."""
    def km(a, b):
        (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, places[s]) for s in (a, b))
        h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
        return 2 * 6371 * math.asin(min(1, math.sqrt(h)))

    near = {(a, b) for a in places for b in places if km(a, b) <= 150}
    low, rows = {k for k, pa in readings.items() if pa < 100_000}, set()
    while low:
        seen, open_nodes = set(), [min(low)]
        while open_nodes:
            node = open_nodes.pop()
            if node in low:
                low.remove(node)
                seen.add(node)
                open_nodes += [n for n in low if abs(n[0] - node[0]) <= 3 and (n[1], node[1]) in near]
        times = defaultdict(list)
        for time, station in seen:
            times[time].append((readings[time, station], station))
        start = min(seen)
        rows |= {(*start, time, len(found), *min(found)) for time, found in times.items()}
    return rows


def test_low_tracks_equal_a_plain_search(spark, sf_mid):
    registry = {r.station_id: (r.latitude, r.longitude) for r in station_registry(spark, sf_mid).collect()}
    timed = with_observed_at(observation_records(spark, sf_mid)).where("NOT isnan(sea_level_pressure)").select(
        "station_id", (F.unix_seconds("observed_at") / 3600).alias("hour"), F.col("sea_level_pressure").cast("double").alias("pa")).dropna().toPandas()
    timed = timed[timed.station_id.isin(registry.keys()) & (timed.hour % 3 == 0)]
    readings = timed.groupby(["hour", "station_id"])["pa"].mean().to_dict()
    hour = lambda t: t.timestamp() / 3600
    found = {(hour(r.start_at), r.start_station_id, hour(r.observed_at), r.n_stations, r.lowest_pressure_pa, r.centre_station_id)
             for r in analyses.pressure_low_tracks(spark, sf_mid).collect()}
    rounded = lambda rows: sorted((*r[:4], round(r[4], 3), r[5]) for r in rows)
    assert found and rounded(found) == rounded(_tracks_by_search(readings, registry))


def test_links_of_a_low_do_not_grow_with_pairs_of_stations(spark, monkeypatch):
    counts, components = [], lows.connected_components

    def counted(links, a, b):
        counts.append(links.count())
        return components(links, a, b)

    monkeypatch.setattr(lows, "connected_components", counted)
    registry = spark.range(400).selectExpr("CAST(id AS STRING) AS station_id", "48 + id / 1000 AS latitude", "2 + id / 1000 AS longitude")
    times = "explode(array('2024-01-01T00:00:00Z', '2024-01-01T03:00:00Z')) AS observed_at_raw"
    records = registry.selectExpr("station_id", times, "CAST(99000 + latitude AS FLOAT) AS sea_level_pressure")
    found = lows.low_tracks(records, registry).collect()
    assert [(r.start_station_id, r.n_stations, r.centre_station_id) for r in found] == [("0", 400, "0")] * 2
    assert counts[0] < 400
