"""Break points against a search over all ways to cut a series, and neighbours against all distances."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from synopflow.operators import breaks, neighbours


def _all_cuts(n: int, min_length: int):
    if n < min_length:
        return
    yield [0]
    for start in range(min_length, n - min_length + 1):
        for cuts in _all_cuts(start, min_length):
            yield [*cuts, start]


def _cost(values, starts):
    penalty = math.log(len(values)) * np.mean(np.diff(values) ** 2)
    return sum(np.sum((part - part.mean()) ** 2) + penalty for part in np.split(values, starts[1:]))


@pytest.mark.parametrize("seed", range(40))
def test_cheapest_of_all_cuts(seed):
    rng = np.random.default_rng(seed)
    values = np.repeat(rng.integers(0, 4, 5) * 2.0, rng.integers(1, 5, 5)) + rng.normal(0, 0.3, 100)[0]
    values = values + rng.normal(0, [0.0, 0.4][seed % 2], len(values))
    if len(values) < 4:
        return
    found = breaks.period_starts(values, 2)
    best = min(_all_cuts(len(values), 2), key=lambda cuts: (round(_cost(values, cuts), 8), len(cuts)))
    assert _cost(values, found) == pytest.approx(_cost(values, best), abs=1e-8)
    assert len(found) == len(best)


def test_short_and_constant_series():
    assert breaks.period_starts(np.zeros(0)) == []
    assert breaks.period_starts(np.arange(59.0)) == [0]
    assert breaks.period_starts(np.full(400, 0.1)) == [0]


def test_a_moved_station(spark):
    # Made up for the test: station s00 reads 3 degrees more from 10 April on.
    registry = spark.createDataFrame(
        [(f"s{k:02d}", 45.0 + k / 10, 2.0) for k in range(12)], "station_id string, latitude float, longitude float")
    rng, rows = random.Random(1), []
    for day in range(200):
        date = dt.date(2024, 1, 1) + dt.timedelta(day)
        for k in range(12):
            shift = 3 if k == 0 and day >= 100 else 0
            rows.append((f"s{k:02d}", f"{date}T12:00:00Z", 10 + shift + rng.gauss(0, 0.2)))
    records = spark.createDataFrame(rows, "station_id string, observed_at_raw string, temperature_c float")
    found = [r for r in breaks.break_points(records, registry).collect() if r.station_id == "s00"]
    assert sorted((r.first_day, r.n_days) for r in found) == [(dt.date(2024, 1, 1), 100), (dt.date(2024, 4, 10), 100)]
    assert {r.shift_c if r.shift_c is None else round(r.shift_c) for r in found} == {None, 3}


def test_differences_send_each_daily_mean_once(spark):
    registry = spark.createDataFrame(
        [("alone", None, None), ("silent", 45.0, 2.0), *((f"s{k:02d}", 45.0 + k / 10, 2.0) for k in range(12))],
        "station_id string, latitude float, longitude float")
    day, next_day = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    means = {(f"s{k:02d}", day): float(k * k) for k in range(12)} | {("s00", next_day): 5.0, ("s03", next_day): 1.0, ("alone", day): 9.0}
    days = spark.createDataFrame([(*key, mean) for key, mean in means.items()], "station_id string, day date, temperature_c double")
    found = breaks.neighbour_differences(days, registry)
    expected = {("s00", next_day): 4.0, ("s03", next_day): -4.0}
    for k in range(12):
        nearest = sorted((abs(k - other), other) for other in range(12) if other != k)[:10]
        expected[f"s{k:02d}", day] = k * k - sum(other * other for _, other in nearest) / 10
    assert {(r.station_id, r.day): r.difference_c for r in found.collect()} == pytest.approx(expected)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(day#" in plan
    assert "hashpartitioning(station_id#" not in plan


@pytest.mark.parametrize("k", [1, 4])
def test_nearest_of_all_stations(spark, k):
    rng = random.Random(k)
    places = [(f"s{i}", rng.uniform(44, 50), rng.uniform(-2, 6)) for i in range(60)]
    places += [("far", -89.0, 10.0), ("dateline", 0.0, 180.0), ("beyond", 0.0, -179.5), ("same", *places[0][1:])]

    def km(a, b):
        lat_a, lat_b = math.radians(a[1]), math.radians(b[1])
        h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
        return round(math.asin(math.sqrt(h)), 12)

    expected = {(a[0], b[0]) for a in places for b in sorted((b for b in places if b != a), key=lambda b: (km(a, b), b[0]))[:k]}
    found = neighbours.nearest_stations(spark.createDataFrame(places, "station_id string, latitude double, longitude double"), k)
    assert {tuple(r) for r in found.collect()} == expected


def test_a_dense_network_compares_few_pairs(spark, monkeypatch):
    rng, compared = random.Random(5), []
    places = [(f"a{i:04d}", rng.uniform(48, 49), rng.uniform(2, 3)) for i in range(1500)] + [(f"b{i:04d}", 48.5, 2.5) for i in range(1500)]
    near = neighbours._near

    def counted(*args):
        pairs = near(*args)
        compared.append(pairs.count())
        return pairs

    monkeypatch.setattr(neighbours, "_near", counted)
    found = neighbours.nearest_stations(spark.createDataFrame(places, "station_id string, latitude double, longitude double"), 3)
    assert sum(compared) < 100 * len(places)
    assert found.count() == 3 * len(places)
    assert {r.neighbour_id for r in found.where("station_id = 'b0001'").collect()} == {"b0000", "b0002", "b0003"}
