"""Searches and summaries over the stored tables, with a DuckDB statement of the same result where one exists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synopflow.operators import bulletin, contradictions, grid, lows, percentiles, place_names, similar_days
from synopflow.plans.climate import STATION_MONTHLY_RAINFALL_SQL
from synopflow.plans.observations import TIMED_RECORDS_SQL
from synopflow.session import new_run_dir
from synopflow.sources import landing_files, observation_records
from synopflow.sources.tables import read_table, station_registry


def _plain_name_sql(name: str) -> str:
    return rf"trim(regexp_replace(strip_accents(lower({name})), '[^\p{{L}}\p{{N}}]+', ' ', 'g'))"


SHEET_STATION_MATCH_SQL = f"""
WITH spelt AS (
  SELECT DISTINCT commune_name, region_name, {_plain_name_sql("commune_name")} AS commune, {_plain_name_sql("region_name")} AS region
  FROM station_sheets WHERE commune_name IS NOT NULL
), official AS (
  SELECT DISTINCT commune_name, region_name, {_plain_name_sql("commune_name")} AS commune, {_plain_name_sql("region_name")} AS region
  FROM station_registry WHERE commune_name IS NOT NULL
), matches AS (
  SELECT s.commune_name AS spelt_commune, s.region_name AS spelt_region, o.commune_name, o.region_name,
         levenshtein(s.commune, o.commune) + coalesce(levenshtein(s.region, o.region), 0) AS distance
  FROM spelt AS s JOIN official AS o ON levenshtein(s.commune, o.commune) <= 2
  QUALIFY row_number() OVER (PARTITION BY s.commune_name, s.region_name ORDER BY distance, o.commune_name, o.region_name NULLS FIRST) = 1
)
SELECT sheet_id, m.commune_name, m.region_name, CAST(m.distance AS INTEGER) AS distance,
       CASE WHEN m.distance IS NOT NULL THEN coalesce(r.station_id IS NOT NULL AND r.commune_name = m.commune_name
            AND r.region_name IS NOT DISTINCT FROM m.region_name, false) END AS is_right
FROM station_sheets AS s
LEFT JOIN matches AS m ON m.spelt_commune = s.commune_name AND m.spelt_region IS NOT DISTINCT FROM s.region_name
LEFT JOIN station_registry AS r USING (station_id)
"""

SIMILAR_WEATHER_DAYS_SQL = TIMED_RECORDS_SQL + """
, days AS (
  SELECT r.region_name, CAST(t.observed_at AS DATE) AS day,
         avg(CAST(t.temperature_c AS DOUBLE)) FILTER (WHERE NOT isnan(t.temperature_c)) AS a,
         avg(CAST(t.sea_level_pressure AS DOUBLE)) FILTER (WHERE NOT isnan(t.sea_level_pressure)) AS b,
         avg(CAST(t.humidity AS DOUBLE)) FILTER (WHERE NOT isnan(t.humidity)) AS c,
         avg(CAST(t.wind_speed_10min AS DOUBLE)) FILTER (WHERE NOT isnan(t.wind_speed_10min)) AS d
  FROM timed AS t JOIN station_registry AS r USING (station_id)
  WHERE t.observed_at IS NOT NULL AND r.region_name IS NOT NULL GROUP BY 1, 2
), complete AS (
  SELECT * FROM days WHERE a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL AND d IS NOT NULL
), spread AS (
  SELECT region_name, nullif(stddev_pop(a), 0) AS sa, nullif(stddev_pop(b), 0) AS sb, nullif(stddev_pop(c), 0) AS sc, nullif(stddev_pop(d), 0) AS sd
  FROM complete GROUP BY 1
), pairs AS (
  SELECT region_name, x.day, y.day AS similar_day,
         sqrt(coalesce(pow((x.a - y.a) / sa, 2), 0) + coalesce(pow((x.b - y.b) / sb, 2), 0)
              + coalesce(pow((x.c - y.c) / sc, 2), 0) + coalesce(pow((x.d - y.d) / sd, 2), 0)) AS distance
  FROM complete AS x JOIN complete AS y USING (region_name) JOIN spread USING (region_name) WHERE y.day < x.day
)
SELECT region_name, day, CAST(row_number() OVER (PARTITION BY region_name, day ORDER BY distance, similar_day DESC) AS INTEGER) AS rank,
       similar_day, distance
FROM pairs QUALIFY rank <= 5
"""


def _pair_sql(lower: str, upper: str) -> str:
    a, b = (f"greatest({f}, 0)" if f.startswith("precipitation") else f for f in (lower, upper))
    return f"""SELECT station_id, '{lower}' AS lower_field, '{upper}' AS upper_field,
       count(*) AS n_compared, count(*) FILTER (WHERE {a} > {b}) AS n_contradictions
FROM observation_records WHERE NOT isnan({lower}) AND NOT isnan({upper}) GROUP BY 1 HAVING n_contradictions > 0"""


CONTRADICTORY_MEASUREMENTS_SQL = " UNION ALL ".join(_pair_sql(*pair) for pair in contradictions.ORDERED_PAIRS)

DAILY_TEMPERATURE_GRID_SQL = TIMED_RECORDS_SQL + """
, days AS (
  SELECT t.station_id, CAST(t.observed_at AS DATE) AS day, CAST(r.latitude AS DOUBLE) AS lat, CAST(r.longitude AS DOUBLE) AS lon,
         avg(CAST(t.temperature_c AS DOUBLE)) AS c
  FROM timed AS t JOIN station_registry AS r USING (station_id)
  WHERE t.observed_at IS NOT NULL AND t.temperature_c IS NOT NULL AND NOT isnan(t.temperature_c) GROUP BY 1, 2, 3, 4
), points AS (
  SELECT a.i / 2.0::DOUBLE AS latitude, b.i / 2.0::DOUBLE AS longitude FROM range(-180, 181) AS a(i), range(-360, 360) AS b(i)
), near AS (
  SELECT s.station_id, p.latitude, p.longitude,
         2 * 6371 * asin(sqrt(least(1, pow(sin(radians(p.latitude - s.lat) / 2), 2)
           + cos(radians(s.lat)) * cos(radians(p.latitude)) * pow(sin(radians(p.longitude - s.lon) / 2), 2)))) AS km
  FROM (SELECT DISTINCT station_id, lat, lon FROM days) AS s JOIN points AS p ON abs(p.latitude - s.lat) < 1
)
SELECT day, latitude, longitude, count(*) AS n_stations, sum(c / (1 + km * km)) / sum(1 / (1 + km * km)) AS temperature_c
FROM days JOIN near USING (station_id) WHERE km <= 100 GROUP BY 1, 2, 3
"""

REGION_MONTHLY_BULLETIN_SQL = TIMED_RECORDS_SQL + f"""
, rows AS (
  SELECT r.region_name, t.station_id, t.observed_at, CAST(year(t.observed_at) AS INTEGER) AS year, CAST(month(t.observed_at) AS INTEGER) AS month,
         CASE WHEN NOT isnan(t.temperature_c) THEN CAST(t.temperature_c AS DOUBLE) END AS c,
         CASE WHEN NOT isnan(t.gust_10min) THEN CAST(t.gust_10min AS DOUBLE) END AS gust
  FROM timed AS t JOIN station_registry AS r USING (station_id) WHERE t.observed_at IS NOT NULL AND r.region_name IS NOT NULL
), means AS (SELECT region_name, year, month, avg(c) AS c FROM rows GROUP BY ALL)
, frost AS (
  SELECT region_name, year, month, avg(CAST(low < 0 AS INTEGER)) AS frost_share
  FROM (SELECT region_name, year, month, station_id, CAST(observed_at AS DATE) AS day, min(c) AS low FROM rows GROUP BY ALL) GROUP BY ALL
), gusts AS (
  SELECT * FROM rows WHERE gust IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY region_name, year, month ORDER BY gust DESC, observed_at, station_id) = 1
), stations AS ({STATION_MONTHLY_RAINFALL_SQL})
, rain AS (
  SELECT r.region_name, s.year, s.month, sum(s.rainfall_mm) / sum(s.measured_share) AS rainfall_mm
  FROM stations AS s JOIN station_registry AS r USING (station_id) GROUP BY ALL
)
SELECT m.region_name, m.year, m.month, m.c AS mean_temperature_c, m.c - b.c AS change_c, rain.rainfall_mm, f.frost_share,
       g.gust AS highest_gust, g.observed_at AS gust_at, g.station_id AS gust_station_id
FROM means AS m LEFT JOIN means AS b ON b.region_name = m.region_name AND b.year = m.year - 1 AND b.month = m.month
LEFT JOIN rain ON rain.region_name = m.region_name AND rain.year = m.year AND rain.month = m.month
LEFT JOIN frost AS f ON f.region_name = m.region_name AND f.year = m.year AND f.month = m.month
LEFT JOIN gusts AS g ON g.region_name = m.region_name AND g.year = m.year AND g.month = m.month
"""


def temperature_percentiles(spark: SparkSession, base_dir: str, path: str | None = None, updates: int = 3) -> DataFrame:
    """Percentiles of the temperature per station and month, from summaries that landed files are added to.

    Files are added in order of landing, in ``updates`` steps. With the ``path`` of an
    earlier call, only files that landed since are read.
    """
    path = path or f"{new_run_dir(spark, 'temperature_percentiles')}/summaries"
    records, files = observation_records(spark, base_dir), landing_files(spark, base_dir)
    shares = [k / updates for k in range(1, updates + 1)]
    for landed_until in files.agg(F.percentile_approx("modified_at", shares, 10_000)).first()[0] or []:
        percentiles.update_summaries(records, files.where(F.col("modified_at") <= landed_until), path)
    return percentiles.read_percentiles(spark, path)


def sheet_station_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """The registered place that each station sheet's misspelt names mean, checked against the sheet's station."""
    return place_names.match_places(read_table(spark, base_dir, "station_sheets"), station_registry(spark, base_dir))


def pressure_low_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Areas of low pressure followed from one observation time to the next."""
    return lows.low_tracks(observation_records(spark, base_dir), station_registry(spark, base_dir))


def similar_weather_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five earlier days most like each region's day."""
    return similar_days.similar_days(observation_records(spark, base_dir), station_registry(spark, base_dir))


def region_monthly_bulletin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each region's month in figures, beside the year before."""
    return bulletin.monthly_bulletin(observation_records(spark, base_dir), station_registry(spark, base_dir))


def daily_temperature_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """A map of each day's temperature on a grid of half degrees."""
    return grid.daily_grid(observation_records(spark, base_dir), station_registry(spark, base_dir))


def contradictory_measurements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stations whose measurements contradict each other, to find faulty sensors and feeds."""
    return contradictions.contradictions(observation_records(spark, base_dir))
