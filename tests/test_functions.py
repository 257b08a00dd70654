"""Column functions and aggregates on small hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from synopflow.functions import calendar_columns, kelvin_to_celsius, parse_observed_at, split_month_and_index
from synopflow.operators import temperature


TIME_CASES = [
    ("2023-01-15T12:00:00+01:00", dt.datetime(2023, 1, 15, 11, 0)),
    ("2023-01-15T12:00:00+0100", dt.datetime(2023, 1, 15, 11, 0)),
    ("2023-01-15T12:00:00Z", dt.datetime(2023, 1, 15, 12, 0)),
    ("2023-01-15T12:00:00+00:00", dt.datetime(2023, 1, 15, 12, 0)),
    ("2023-01-15T12:00:00-0330", dt.datetime(2023, 1, 15, 15, 30)),
    ("2024-02-29T12:00:00Z", dt.datetime(2024, 2, 29, 12, 0)),
    ("2023-02-29T12:00:00Z", None),
    ("2023-13-05T12:00:00Z", None),
    ("2023-01-15T12:00:00+01:00 ", None),
    (" 2023-01-15T12:00:00Z", None),
    ("2023-01-15 12:00:00Z", None),
    ("2023-01-15T12:00:00", None),
    ("2023-01-15", None),
    ("16/01/2023 10:00", None),
    ("mq", None),
    ("", None),
    ("2023-01-15T24:00:00Z", None),
    ("2023-01-15T12:00:00.5Z", None),
    (None, None),
]


def test_parse_observed_at(spark):
    df = spark.createDataFrame([(raw,) for raw, _ in TIME_CASES], "raw string")
    got = [r.ts for r in df.select(parse_observed_at("raw").alias("ts")).collect()]
    assert got == [want for _, want in TIME_CASES]


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
def test_calendar_fields_ignore_session_zone(spark, session_zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        df = spark.createDataFrame([("2023-01-31T23:30:00Z",), ("2023-07-01T22:30:00Z",)], "raw string")
        ts = parse_observed_at("raw")
        utc = calendar_columns(ts)
        paris = calendar_columns(ts, "Europe/Paris")
        rows = df.select(utc["day"].alias("d"), utc["month"].alias("m"), paris["day"].alias("pd"),
                         paris["month"].alias("pm")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [(r.d, r.m, r.pd, r.pm) for r in rows] == [
        (dt.date(2023, 1, 31), 1, dt.date(2023, 2, 1), 2),
        (dt.date(2023, 7, 1), 7, dt.date(2023, 7, 2), 7),
    ]


def test_kelvin_to_celsius_keeps_null_and_nan(spark):
    df = spark.createDataFrame([(273.15,), (None,), (float("nan"),)], "k float")
    got = [r.c for r in df.select(kelvin_to_celsius("k").alias("c")).collect()]
    assert abs(got[0]) < 1e-4 and got[1] is None and math.isnan(got[2])


def test_split_month_and_index(spark):
    cases = [("7,123", 7, 123), ("7,,123", 7, 123), ("7", 7, None), ("x,8589934592", None, 8589934592),
             (None, None, None), (" 7, 12", 7, 12), ("7,", 7, None), ("12,x", 12, None)]
    df = spark.createDataFrame([(c[0],) for c in cases], "month_and_index string")
    got = df.withColumns(split_month_and_index()).collect()
    assert [(r.month_of_year, r.row_index) for r in got] == [(m, i) for _, m, i in cases]


# Invented observations covering offsets, a month boundary, a leap day, pooled years,
# an all-NULL department, a NULL department and an unparseable time.
EDGE_ROWS = [
    ("07005", "2023-01-15T12:00:00+01:00", 270.0, "Somme"),
    ("07005", "2023-02-01T00:30:00+01:00", 274.0, "Somme"),
    ("07006", "2024-01-15T12:00:00Z", 281.0, "Somme"),
    ("07761", "2023-07-01T12:00:00+0200", 300.0, "Corse-du-Sud"),
    ("07761", "2023-07-01T15:00:00+02:00", None, "Corse-du-Sud"),
    ("07110", "2024-02-29T12:00:00+01:00", None, "Finistère"),
    ("61968", "junk", 290.0, None),
]


@pytest.fixture()
def edge(spark):
    return spark.createDataFrame(
        EDGE_ROWS, "station_id string, observed_at_raw string, temperature_k float, department_name string"
    )


def _approx(rows, want):
    assert len(rows) == len(want)
    for got, exp in zip(rows, want):
        for g, e in zip(got, exp):
            if isinstance(e, float):
                assert g is not None and abs(g - e) < 1e-9, (got, exp)
            else:
                assert g == e, (got, exp)


def test_monthly_mean_utc_and_paris(edge):
    utc = [tuple(r) for r in temperature.monthly_mean(edge).collect()]
    _approx(utc, [(None, 16.85), (1, 1.85), (2, None), (7, 26.85)])
    paris = [tuple(r) for r in temperature.monthly_mean(edge, time_zone="Europe/Paris").collect()]
    _approx(paris, [(None, 16.85), (1, 2.35), (2, 0.85), (7, 26.85)])


def test_department_range(edge):
    got = sorted((tuple(r) for r in temperature.department_range(edge).collect()), key=lambda r: r[0] or "")
    _approx(got, [(None, 16.85, 16.85), ("Corse-du-Sud", 26.85, 26.85), ("Finistère", None, None),
                  ("Somme", -3.15, 7.85)])


def test_daily_mean_kelvin(edge):
    got = sorted((tuple(r) for r in temperature.daily_mean(edge).collect()), key=lambda r: str(r[0]))
    _approx(got, [(dt.date(2023, 1, 15), 270.0), (dt.date(2023, 1, 31), 274.0), (dt.date(2023, 7, 1), 300.0),
                  (dt.date(2024, 1, 15), 281.0), (dt.date(2024, 2, 29), None), (None, 290.0)])


def test_nan_ranks_above_numbers(spark):
    df = spark.createDataFrame(
        [("a", 280.0), ("a", float("nan")), ("b", float("nan")), ("c", 270.0)],
        "department_name string, temperature_k float",
    )
    got = {r.department_name: (r.min_temperature_c, r.max_temperature_c) for r in temperature.department_range(df).collect()}
    assert abs(got["a"][0] - 6.85) < 1e-9 and math.isnan(got["a"][1])
    assert math.isnan(got["b"][0]) and math.isnan(got["b"][1])
    assert abs(got["c"][0] + 3.15) < 1e-9


def test_name_variants_group_case_accents_and_trailing_spaces(spark):
    import unicodedata

    from synopflow.operators.coverage import name_variants

    names = ["Haute-Lisière"] * 3 + ["HAUTE-LISIÈRE", "Haute-Lisière ", unicodedata.normalize("NFD", "Haute-Lisière"),
                                     "Haute-Lisiere", "Somme", None]
    df = spark.createDataFrame([(n,) for n in names], "department_name string")
    got = sorted((r.canonical_name, r.department_name, r.n_rows, r.n_spellings) for r in name_variants(df).collect())
    assert [g[1] for g in got] == sorted(["HAUTE-LISIÈRE", "Haute-Lisière", "Haute-Lisière ",
                                          unicodedata.normalize("NFD", "Haute-Lisière")])
    assert all(g[0] == "Haute-Lisière" and g[3] == 4 for g in got)


def _python_instant(raw):
    """The same rule in plain Python, as a brute-force reference."""
    import re

    if raw is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2}|[+-]\d{4})", raw):
        return None
    try:
        local = dt.datetime.strptime(raw[:19], "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    offset = raw[19:]
    if offset == "Z":
        return local
    sign = -1 if offset[0] == "-" else 1
    hours, minutes = int(offset[1:3]), int(offset[-2:])
    if hours > 18 or minutes > 59:
        return None
    return local - sign * dt.timedelta(hours=hours, minutes=minutes)


def test_parse_observed_at_matches_brute_force(spark):
    import random

    rng = random.Random(7)
    offsets = ["Z", "+01:00", "+0100", "-02:30", "+00:00", "-0000", "+14:00", "", " ", "+1", "+01:0", "z"]
    texts = []
    for _ in range(3000):
        year = rng.choice([2023, 2024, 1999, 2100])
        month, day = rng.randint(0, 13), rng.randint(0, 32)
        hour, minute, second = rng.randint(0, 24), rng.randint(0, 60), rng.randint(0, 60)
        sep = rng.choice(["T", "T", "T", " ", "t"])
        texts.append(f"{year:04d}-{month:02d}-{day:02d}{sep}{hour:02d}:{minute:02d}:{second:02d}{rng.choice(offsets)}")
    df = spark.createDataFrame([(t,) for t in texts], "raw string")
    got = [r.ts for r in df.select(parse_observed_at("raw").alias("ts")).collect()]
    want = [_python_instant(t) for t in texts]
    mismatches = [(t, g, w) for t, g, w in zip(texts, got, want) if g != w]
    assert not mismatches, mismatches[:5]
    assert sum(w is not None for w in want) > 100


def test_synoptic_slot_gaps_include_silent_days(spark):
    from synopflow.operators.coverage import synoptic_slot_gaps

    rows = [("A", "2023-03-01T00:00:00Z"), ("A", "2023-03-01T01:00:00+01:00"), ("A", "2023-03-01T03:10:00Z"),
            ("A", "2023-03-01T06:00:00Z"), ("A", "2023-03-03T21:00:00Z"), ("A", "bad"), ("B", "2023-03-02T12:00:00Z")]
    df = spark.createDataFrame(rows, "station_id string, observed_at_raw string")
    got = sorted(tuple(r) for r in synoptic_slot_gaps(df).collect())
    assert got == [
        ("A", dt.date(2023, 3, 1), 2, 6),
        ("A", dt.date(2023, 3, 2), 0, 8),
        ("A", dt.date(2023, 3, 3), 1, 7),
        ("B", dt.date(2023, 3, 2), 1, 7),
    ]
