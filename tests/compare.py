"""Compare a Spark result with the same result computed by DuckDB SQL.

Rows are compared as Python values (``collect`` and ``fetchall``), so NULL
and NaN stay distinct. Floats compare with a relative tolerance; DATE and
TIMESTAMP values compare as calendar values.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("observation_records", "observation_lines", "landing_files", "station_registry", "station_sheets")


def duckdb_result(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _normal(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "as_integer_ratio") and not isinstance(value, (int, float)):
        return float(value)
    return value


def _sort_key(row: tuple):
    key = []
    for v in row:
        if v is None:
            key.append((1, ""))
        elif isinstance(v, float) and math.isnan(v):
            key.append((0, "~nan"))
        elif isinstance(v, (int, float)):
            key.append((0, f"{float(v):+.6e}" if v < 0 else f"{float(v):.9e}"))
        else:
            key.append((0, str(v)))
    return tuple(key)


def _same(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return abs(fa - fb) <= tol * max(1.0, abs(fa), abs(fb))
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        da = a if isinstance(a, dt.datetime) else dt.datetime(a.year, a.month, a.day)
        db = b if isinstance(b, dt.datetime) else dt.datetime(b.year, b.month, b.day)
        return da == db
    return a == b


def assert_same_rows(spark_frame, expected: tuple[list[str], list[tuple]], ordered: bool = False,
                     tol: float = 1e-9) -> None:
    """Assert equal column names and equal rows (as multisets unless ``ordered``)."""
    names, want = expected
    assert spark_frame.columns == names, (spark_frame.columns, names)
    got = [tuple(_normal(v) for v in row) for row in spark_frame.collect()]
    want = [tuple(_normal(v) for v in row) for row in want]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    for g, w in zip(got, want):
        assert all(_same(x, y, tol) for x, y in zip(g, w)), f"{g} != {w}"
