"""Climate and place-name jobs agree with their SQL statements."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_result
from synopflow.plans import climate


@pytest.mark.parametrize("name", ["station_monthly_rainfall", "station_temperature_spells", "region_name_variants", "fill_missing_temperatures"])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_job_matches_sql(spark, request, which, name):
    base_dir = request.getfixturevalue(which)
    found = getattr(climate, name)(spark, base_dir)
    assert found.count() > 0
    assert_same_rows(found, duckdb_result(base_dir, getattr(climate, f"{name.upper()}_SQL")))
