"""Forecasts learn from the past only and beat the previous day's mean; donors are the nearest stations."""

from __future__ import annotations

from pyspark.sql import functions as F

from synopflow.operators import estimates
from synopflow.plans import climate
from synopflow.sources import observation_records, station_registry


def test_forecast_beats_the_previous_mean(spark, sf_mid):
    rows = climate.station_temperature_forecast(spark, sf_mid).toPandas()
    assert len(rows) and rows.notna().all().all()
    error = lambda column: ((rows[column] - rows.actual_temperature_c) ** 2).mean() ** 0.5
    assert error("forecast_temperature_c") <= 0.9 * error("previous_temperature_c")


def test_forecast_does_not_see_its_own_or_later_days(spark, sf_small):
    records, registry = observation_records(spark, sf_small), station_registry(spark, sf_small)
    # Made up for the test: every observation from September on is 40 degrees warmer.
    later = F.col("observed_at_raw") >= "2024-09-02"
    changed = records.withColumn("temperature_c", F.when(later, F.col("temperature_c") + 40).otherwise(F.col("temperature_c")))
    until = lambda df: {(r.station_id, r.day): r.forecast_temperature_c for r in df.where("day <= '2024-09-01'").collect()}
    before, after = until(estimates.temperature_forecast(records, registry)), until(estimates.temperature_forecast(changed, registry))
    assert before and before.keys() == after.keys()
    assert all(abs(before[k] - after[k]) < 1e-6 for k in before)


def test_forecast_without_a_past_and_of_nothing(spark):
    registry = spark.createDataFrame([("1",)], "station_id string")
    rows = [("1", f"2024-08-0{d}T12:00:00Z", float(d)) for d in (1, 2, 4)]
    records = spark.createDataFrame(rows, "station_id string, observed_at_raw string, temperature_c float")
    found = estimates.temperature_forecast(records, registry).orderBy("day").collect()
    assert [(r.previous_temperature_c, r.forecast_temperature_c) for r in found] == [(1.0, 1.0), (2.0, 1.5)]
    assert estimates.temperature_forecast(records.limit(0), registry).count() == 0


def test_donors_across_the_date_line_and_ties(spark):
    # Made-up stations: c and b stand at the same place, a lies across the date line, far is too far away.
    registry = spark.createDataFrame(
        [("a", 0.0, 179.9), ("c", 0.0, -179.9), ("b", 0.0, -179.9), ("far", 10.0, 0.0)], "station_id string, latitude float, longitude float")
    time = "2024-01-01T00:00:00Z"
    records = spark.createDataFrame(
        [("a", time, None), ("b", time, 5.0), ("b", time, 7.0), ("c", time, 9.0), ("far", time, float("nan"))],
        "station_id string, observed_at_raw string, temperature_c float")
    found = {r.station_id: r for r in estimates.missing_temperatures(records, registry).collect()}
    assert found.keys() == {"a", "far"}
    assert (found["a"].donor_station_id, found["a"].estimated_temperature_c) == ("b", 6.0)
    assert 22 < found["a"].distance_km < 23 and found["far"].donor_station_id is None
