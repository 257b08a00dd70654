"""Batch jobs over observation records agree with their SQL statements."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_result
from synopflow.plans import observations

JOBS = [
    ("monthly_mean_temperature", True),
    ("monthly_mean_temperature_paris", True),
    ("daily_mean_temperature", False),
    ("daily_mean_temperature_paris", False),
    ("year_month_mean_temperature", False),
    ("department_temperature_range", False),
    ("station_temperature_range", False),
    ("department_monthly_mean", False),
    ("department_daily_range", False),
    ("station_daily_summary", False),
    ("region_monthly_mean", False),
    ("station_monthly_coverage", False),
    ("enrich_observations", False),
    ("split_month_and_index", False),
    ("unknown_station_rows", False),
    ("file_arrival_lag", False),
    ("late_observation_drops", False),
    ("late_rows_by_delay", False),
    ("station_registry_coverage", False),
    ("repeated_observation_rows", False),
    ("department_name_variants", False),
    ("station_synoptic_gaps", False),
]


@pytest.mark.parametrize("name,ordered", JOBS)
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_job_matches_sql(spark, request, which, name, ordered):
    base_dir = request.getfixturevalue(which)
    job = getattr(observations, name)
    sql = getattr(observations, f"{name.upper()}_SQL")
    assert_same_rows(job(spark, base_dir), duckdb_result(base_dir, sql), ordered=ordered)
