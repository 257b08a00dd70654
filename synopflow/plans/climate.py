"""Climate and place-name jobs over the stored tables, each with a DuckDB statement of the same result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from synopflow.operators import breaks, climate, estimates
from synopflow.plans.observations import TIMED_RECORDS_SQL
from synopflow.sources import observation_records
from synopflow.sources.tables import read_table, station_registry

STATION_MONTHLY_RAINFALL_SQL = TIMED_RECORDS_SQL + """
, periods AS (
  SELECT station_id, observed_at - INTERVAL 1 SECOND AS within, greatest(max(CAST(precipitation_3h AS DOUBLE)), 0) AS mm
  FROM timed
  WHERE station_id IS NOT NULL AND precipitation_3h IS NOT NULL AND NOT isnan(precipitation_3h)
    AND epoch_us(observed_at) % 10800000000 = 0
  GROUP BY station_id, observed_at
)
SELECT station_id, CAST(year(within) AS INTEGER) AS year, CAST(month(within) AS INTEGER) AS month,
       count(*) AS n_periods, sum(mm) AS rainfall_mm,
       count(*) / (8.0 * max(day(last_day(within)))) AS measured_share
FROM periods GROUP BY 1, 2, 3
"""

STATION_TEMPERATURE_SPELLS_SQL = TIMED_RECORDS_SQL + """
, days AS (
  SELECT station_id, CAST(observed_at AS DATE) AS day, min(CAST(temperature_c AS DOUBLE)) AS low, max(CAST(temperature_c AS DOUBLE)) AS high
  FROM timed
  WHERE station_id IS NOT NULL AND observed_at IS NOT NULL AND temperature_c IS NOT NULL AND NOT isnan(temperature_c)
  GROUP BY 1, 2
), kinds AS (
  SELECT station_id, 'frost' AS spell_kind, day, low AS c, low AS sign FROM days WHERE low < 0
  UNION ALL SELECT station_id, 'summer', day, high, -high FROM days WHERE high > 25
), marked AS (
  SELECT *, CASE WHEN day - lag(day) OVER w = 1 THEN 0 ELSE 1 END AS begins FROM kinds
  WINDOW w AS (PARTITION BY station_id, spell_kind ORDER BY day)
), runs AS (
  SELECT *, sum(begins) OVER (PARTITION BY station_id, spell_kind ORDER BY day) AS run FROM marked
)
SELECT station_id, spell_kind, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days, arg_min(c, sign) AS extreme_temperature_c
FROM runs GROUP BY station_id, spell_kind, run
"""

REGION_NAME_VARIANTS_SQL = """
WITH written AS (
  SELECT station_id, region_name, commune_name FROM observation_records
  UNION ALL SELECT station_id, region_name, commune_name FROM station_sheets
), named AS (
  SELECT 'region' AS area_kind, r.region_name AS official_name, w.region_name AS spelling
  FROM written w JOIN station_registry r USING (station_id)
  UNION ALL
  SELECT 'commune', r.commune_name, w.commune_name FROM written w JOIN station_registry r USING (station_id)
), counted AS (
  SELECT area_kind, official_name, spelling, count(*) AS n_rows FROM named
  WHERE official_name IS NOT NULL AND spelling IS NOT NULL GROUP BY ALL
)
SELECT *, first_value(spelling) OVER (PARTITION BY area_kind, official_name ORDER BY n_rows DESC, spelling) AS usual_spelling
FROM counted QUALIFY count(*) OVER (PARTITION BY area_kind, official_name) > 1
"""

FILL_MISSING_TEMPERATURES_SQL = TIMED_RECORDS_SQL + """
, readings AS (
  SELECT t.station_id, t.observed_at, any_value(r.latitude::DOUBLE) AS lat, any_value(r.longitude::DOUBLE) AS lon,
         avg(CAST(t.temperature_c AS DOUBLE)) FILTER (WHERE NOT isnan(t.temperature_c)) AS reading
  FROM timed AS t JOIN station_registry AS r USING (station_id) WHERE t.observed_at IS NOT NULL GROUP BY 1, 2
), pairs AS (
  SELECT m.station_id, m.observed_at, d.station_id AS donor, d.reading,
         2 * 6371 * asin(sqrt(least(1, pow(sin(radians(d.lat - m.lat) / 2), 2)
           + cos(radians(m.lat)) * cos(radians(d.lat)) * pow(sin(radians(d.lon - m.lon) / 2), 2)))) AS km
  FROM readings AS m JOIN readings AS d USING (observed_at) WHERE m.reading IS NULL AND d.reading IS NOT NULL
), nearest AS (
  SELECT * FROM pairs WHERE km <= 200 QUALIFY row_number() OVER (PARTITION BY station_id, observed_at ORDER BY km, donor) = 1
)
SELECT m.station_id, m.observed_at, n.donor AS donor_station_id, n.km AS distance_km, n.reading AS estimated_temperature_c
FROM readings AS m LEFT JOIN nearest AS n USING (station_id, observed_at) WHERE m.reading IS NULL
"""


def fill_missing_temperatures(spark: SparkSession, base_dir: str) -> DataFrame:
    """An estimate for every station and time without a temperature, from the nearest station that has one."""
    return estimates.missing_temperatures(observation_records(spark, base_dir), station_registry(spark, base_dir))


def station_temperature_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day-ahead forecasts of each station's mean temperature beside what was then measured."""
    return estimates.temperature_forecast(observation_records(spark, base_dir), station_registry(spark, base_dir))


def station_break_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dates at which each station's temperatures shift against its neighbours'."""
    return breaks.break_points(observation_records(spark, base_dir), station_registry(spark, base_dir))


def station_monthly_rainfall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rainfall per station and month, no period counted twice, with the share of the month measured."""
    return climate.monthly_rainfall(observation_records(spark, base_dir))


def station_temperature_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each station's spells of consecutive frost or summer days."""
    return climate.temperature_spells(observation_records(spark, base_dir))


def region_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Region and commune names written in several ways, to plan a normalised key."""
    return climate.place_name_variants(
        observation_records(spark, base_dir), read_table(spark, base_dir, "station_sheets"), station_registry(spark, base_dir))
