"""Batch jobs over the typed observation records.

Each job takes ``(spark, base_dir)``: the folder holding the stored tables.
Each returns a lazy DataFrame whose columns are the job's published result.
Where a job's result can be stated in SQL, the module holds that statement as
a constant named for what it computes (DuckDB dialect, over the stored tables
registered as views under their names); the test suite runs both and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from synopflow.operators import coverage, enrich, lateness, temperature
from synopflow.schema import COLUMN_NAMES
from synopflow.sources import landing_files, observation_records, station_registry

PARIS = "Europe/Paris"

# --- SQL statements of the same results --------------------------------------

# Observation time as an instant (naive UTC TIMESTAMP): the text must be exactly
# date 'T' time followed by Z, ±HH:MM or ±HHMM; anything else is NULL.
OBSERVED_AT_SQL = r"""
CASE WHEN regexp_full_match(observed_at_raw,
          '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2}|[+-]\d{4})')
     THEN try_strptime(substr(observed_at_raw, 1, 19), '%Y-%m-%dT%H:%M:%S')
          - CASE WHEN substr(observed_at_raw, 20) = 'Z' THEN to_minutes(CAST(0 AS BIGINT))
                 ELSE to_minutes(CAST((CASE WHEN substr(observed_at_raw, 20, 1) = '-' THEN -1 ELSE 1 END)
                      * (CAST(substr(observed_at_raw, 21, 2) AS BIGINT) * 60
                         + CAST(right(observed_at_raw, 2) AS BIGINT)) AS BIGINT))
            END
END"""

TIMED_RECORDS_SQL = f"""
WITH timed AS (
  SELECT *, {OBSERVED_AT_SQL} AS observed_at FROM observation_records
)
"""

MONTHLY_MEAN_TEMPERATURE_SQL = TIMED_RECORDS_SQL + """
SELECT CAST(month(observed_at) AS INTEGER) AS month,
       avg(temperature_k) - 273.15 AS avg_temperature_c
FROM timed GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

MONTHLY_MEAN_TEMPERATURE_PARIS_SQL = TIMED_RECORDS_SQL + """
SELECT CAST(month(timezone('Europe/Paris', timezone('UTC', observed_at))) AS INTEGER) AS month,
       avg(temperature_k) - 273.15 AS avg_temperature_c
FROM timed GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

DAILY_MEAN_TEMPERATURE_SQL = TIMED_RECORDS_SQL + """
SELECT CAST(observed_at AS DATE) AS day, avg(temperature_k) AS avg_temperature_k
FROM timed GROUP BY 1
"""

DAILY_MEAN_TEMPERATURE_PARIS_SQL = TIMED_RECORDS_SQL + """
SELECT CAST(timezone('Europe/Paris', timezone('UTC', observed_at)) AS DATE) AS day,
       avg(temperature_k) AS avg_temperature_k
FROM timed GROUP BY 1
"""

YEAR_MONTH_MEAN_TEMPERATURE_SQL = TIMED_RECORDS_SQL + """
SELECT CAST(year(observed_at) AS INTEGER) AS year, CAST(month(observed_at) AS INTEGER) AS month,
       avg(temperature_k) - 273.15 AS avg_temperature_c
FROM timed GROUP BY 1, 2
"""

DEPARTMENT_TEMPERATURE_RANGE_SQL = """
SELECT department_name,
       CAST(min(temperature_k) AS DOUBLE) - 273.15 AS min_temperature_c,
       CAST(max(temperature_k) AS DOUBLE) - 273.15 AS max_temperature_c
FROM observation_records GROUP BY 1
"""

STATION_TEMPERATURE_RANGE_SQL = """
SELECT station_id,
       CAST(min(temperature_k) AS DOUBLE) - 273.15 AS min_temperature_c,
       CAST(max(temperature_k) AS DOUBLE) - 273.15 AS max_temperature_c
FROM observation_records GROUP BY 1
"""

DEPARTMENT_MONTHLY_MEAN_SQL = TIMED_RECORDS_SQL + """
SELECT department_name, CAST(month(observed_at) AS INTEGER) AS month,
       avg(temperature_k) - 273.15 AS avg_temperature_c
FROM timed GROUP BY 1, 2
"""

DEPARTMENT_DAILY_RANGE_SQL = TIMED_RECORDS_SQL + """
SELECT department_name, CAST(observed_at AS DATE) AS day,
       CAST(min(temperature_k) AS DOUBLE) - 273.15 AS min_temperature_c,
       CAST(max(temperature_k) AS DOUBLE) - 273.15 AS max_temperature_c
FROM timed GROUP BY 1, 2
"""

STATION_DAILY_SUMMARY_SQL = TIMED_RECORDS_SQL + """
SELECT station_id, CAST(observed_at AS DATE) AS day,
       count(*) AS n_rows, count(temperature_k) AS n_temperatures,
       avg(temperature_k) - 273.15 AS mean_temperature_c,
       CAST(min(temperature_k) AS DOUBLE) - 273.15 AS min_temperature_c,
       CAST(max(temperature_k) AS DOUBLE) - 273.15 AS max_temperature_c
FROM timed GROUP BY 1, 2
"""

REGION_MONTHLY_MEAN_SQL = TIMED_RECORDS_SQL + """
SELECT region_code, region_name,
       CAST(year(observed_at) AS INTEGER) AS year, CAST(month(observed_at) AS INTEGER) AS month,
       count(*) AS n_rows, avg(temperature_k) - 273.15 AS avg_temperature_c
FROM timed GROUP BY 1, 2, 3, 4
"""

STATION_MONTHLY_COVERAGE_SQL = TIMED_RECORDS_SQL + """
SELECT station_id, CAST(year(observed_at) AS INTEGER) AS year, CAST(month(observed_at) AS INTEGER) AS month,
       count(*) AS n_rows, count(DISTINCT observed_at) AS n_distinct_times,
       count(temperature_k) AS n_temperatures
FROM timed GROUP BY 1, 2, 3
"""

ENRICH_OBSERVATIONS_SQL = TIMED_RECORDS_SQL + """
SELECT station_id, observed_at_raw, temperature_k, observed_at,
       CAST(year(observed_at) AS INTEGER) AS year, CAST(month(observed_at) AS INTEGER) AS month,
       CAST(observed_at AS DATE) AS day, CAST(temperature_k AS DOUBLE) - 273.15 AS temperature_c
FROM timed
"""

SPLIT_MONTH_AND_INDEX_SQL = """
SELECT month_and_index,
       TRY_CAST(trim(split_part(month_and_index, ',', 1)) AS INTEGER) AS month_of_year,
       CASE WHEN strpos(month_and_index, ',') > 0
            THEN TRY_CAST(trim(split_part(month_and_index, ',', -1)) AS BIGINT) END AS row_index
FROM observation_records
"""

UNKNOWN_STATION_ROWS_SQL = """
SELECT o.station_id, count(*) AS n_rows
FROM observation_records AS o
WHERE NOT EXISTS (SELECT 1 FROM station_registry AS s WHERE s.station_id = o.station_id)
GROUP BY 1
"""

FILE_ARRIVAL_LAG_SQL = TIMED_RECORDS_SQL + """
SELECT f.source_file, timezone('UTC', f.modified_at) AS modified_at, r.n_rows,
       r.min_observed_at, r.max_observed_at,
       CAST(floor((epoch_us(timezone('UTC', f.modified_at)) - epoch_us(r.max_observed_at)) / 1000000) AS BIGINT)
         AS lag_seconds
FROM landing_files AS f
JOIN (SELECT source_file, count(*) AS n_rows, min(observed_at) AS min_observed_at,
             max(observed_at) AS max_observed_at
      FROM timed GROUP BY 1) AS r USING (source_file)
"""

# Per landed file: the newest observation time of all files that arrived before it.
ARRIVALS_SQL = TIMED_RECORDS_SQL + """
, per_file AS (
  SELECT source_file, max(observed_at) AS file_max FROM timed
  WHERE observed_at IS NOT NULL GROUP BY 1
), arrivals AS (
  SELECT f.source_file, timezone('UTC', f.modified_at) AS modified_at,
         max(p.file_max) OVER (ORDER BY f.modified_at, f.source_file
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM landing_files AS f JOIN per_file AS p USING (source_file)
)
"""

LATE_OBSERVATION_DROPS_SQL = ARRIVALS_SQL + """
SELECT a.source_file, a.modified_at, a.latest_before - INTERVAL 3 HOUR AS watermark,
       count(*) AS n_late_rows, min(t.observed_at) AS earliest_late_observed_at
FROM timed AS t JOIN arrivals AS a USING (source_file)
WHERE t.observed_at IS NOT NULL
  AND CAST(t.observed_at AS DATE) + INTERVAL 1 DAY <= a.latest_before - INTERVAL 3 HOUR
GROUP BY 1, 2, 3
"""

LATE_ROWS_BY_DELAY_SQL = ARRIVALS_SQL + """
, delays AS (SELECT CAST(unnest([1, 3, 6, 12, 24, 72, 168]) AS INTEGER) AS delay_hours)
SELECT d.delay_hours,
       CAST(count(*) FILTER (WHERE CAST(t.observed_at AS DATE) + INTERVAL 1 DAY
                                   <= a.latest_before - to_hours(CAST(d.delay_hours AS BIGINT))) AS BIGINT)
         AS n_late_rows,
       CAST(count(t.observed_at) AS BIGINT) AS n_timed_rows,
       CASE WHEN count(t.observed_at) > 0
            THEN count(*) FILTER (WHERE CAST(t.observed_at AS DATE) + INTERVAL 1 DAY
                                        <= a.latest_before - to_hours(CAST(d.delay_hours AS BIGINT)))
                 / count(t.observed_at) END AS late_fraction
FROM delays AS d
LEFT JOIN (timed AS t LEFT JOIN arrivals AS a USING (source_file)) ON t.observed_at IS NOT NULL
GROUP BY 1
"""

STATION_REGISTRY_COVERAGE_SQL = TIMED_RECORDS_SQL + """
, per_station AS (
  SELECT station_id, count(*) AS n_rows, count(DISTINCT CAST(observed_at AS DATE)) AS n_days_reported,
         min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at
  FROM timed GROUP BY 1
)
SELECT s.station_id, s.station_name, s.department_name, s.opened_on,
       coalesce(p.n_rows, 0) AS n_rows, coalesce(p.n_days_reported, 0) AS n_days_reported,
       p.first_observed_at, p.last_observed_at
FROM station_registry AS s LEFT JOIN per_station AS p USING (station_id)
"""

_CONTENT = ", ".join(COLUMN_NAMES)

REPEATED_OBSERVATION_ROWS_SQL = f"""
WITH per_file AS (
  SELECT {_CONTENT}, source_file, count(*) AS n FROM observation_records GROUP BY ALL
), arrived AS (
  SELECT p.*, f.modified_at FROM per_file AS p LEFT JOIN landing_files AS f USING (source_file)
), judged AS (
  SELECT *, (min({{'m': modified_at, 's': source_file}}) OVER (PARTITION BY {_CONTENT})).s AS first_file
  FROM arrived
)
SELECT source_file, CAST(sum(n) AS BIGINT) AS n_rows, CAST(sum(n - 1) AS BIGINT) AS n_repeated_in_file,
       CAST(sum(CASE WHEN first_file <> source_file THEN n ELSE 0 END) AS BIGINT) AS n_redelivered
FROM judged GROUP BY 1
"""

DEPARTMENT_NAME_VARIANTS_SQL = """
WITH spellings AS (
  SELECT department_name, count(*) AS n_rows,
         rtrim(lower(nfc_normalize(department_name)), ' ') AS name_key
  FROM observation_records WHERE department_name IS NOT NULL GROUP BY 1
), judged AS (
  SELECT first(department_name ORDER BY n_rows DESC, department_name) OVER (PARTITION BY name_key) AS canonical_name,
         department_name, n_rows, count(*) OVER (PARTITION BY name_key) AS n_spellings
  FROM spellings
)
SELECT * FROM judged WHERE n_spellings > 1
"""

STATION_SYNOPTIC_GAPS_SQL = TIMED_RECORDS_SQL + """
, timed_rows AS (SELECT station_id, observed_at, CAST(observed_at AS DATE) AS day FROM timed
                 WHERE observed_at IS NOT NULL)
, spans AS (SELECT station_id, min(day) AS first_day, max(day) AS last_day FROM timed_rows GROUP BY 1)
, days AS (
  SELECT station_id, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM spans
)
, slots AS (
  SELECT station_id, day, count(DISTINCT observed_at) AS n FROM timed_rows
  WHERE epoch_us(observed_at) % 10800000000 = 0 GROUP BY 1, 2
)
SELECT d.station_id, d.day, CAST(coalesce(s.n, 0) AS BIGINT) AS n_reported_slots,
       CAST(8 - coalesce(s.n, 0) AS BIGINT) AS n_missing_slots
FROM days AS d LEFT JOIN slots AS s
  ON d.station_id IS NOT DISTINCT FROM s.station_id AND d.day = s.day
"""


# --- Jobs ---------------------------------------------------------------------


def monthly_mean_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean °C per UTC month of year, pooling all years and stations, ordered by month."""
    return temperature.monthly_mean(observation_records(spark, base_dir))


def monthly_mean_temperature_paris(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean °C per month of year in Europe/Paris civil time, ordered by month."""
    return temperature.monthly_mean(observation_records(spark, base_dir), time_zone=PARIS)


def daily_mean_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean kelvin per UTC calendar day over all stations."""
    return temperature.daily_mean(observation_records(spark, base_dir))


def daily_mean_temperature_paris(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean kelvin per Europe/Paris calendar day over all stations."""
    return temperature.daily_mean(observation_records(spark, base_dir), time_zone=PARIS)


def year_month_mean_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean °C per UTC calendar year and month."""
    return temperature.year_month_mean(observation_records(spark, base_dir))


def department_temperature_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimum and maximum °C per department name (exact text)."""
    return temperature.department_range(observation_records(spark, base_dir))


def station_temperature_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimum and maximum °C per station id (exact text)."""
    return temperature.station_range(observation_records(spark, base_dir))


def department_monthly_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean °C per department and UTC month of year."""
    return temperature.department_monthly_mean(observation_records(spark, base_dir))


def department_daily_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimum and maximum °C per department and UTC day."""
    return temperature.department_daily_range(observation_records(spark, base_dir))


def station_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and UTC day: counts and mean, minimum and maximum °C."""
    return temperature.station_daily_summary(observation_records(spark, base_dir))


def region_monthly_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and mean °C per region, UTC year and month."""
    return temperature.region_monthly_mean(observation_records(spark, base_dir))


def station_monthly_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and UTC calendar month: rows, distinct observation instants, rows with a temperature."""
    return coverage.station_monthly_coverage(observation_records(spark, base_dir))


def enrich_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record with its parsed time, UTC calendar fields and a Celsius temperature."""
    enriched = enrich.enrich_observations(observation_records(spark, base_dir))
    return enriched.select(
        "station_id", "observed_at_raw", "temperature_k", "observed_at", "year", "month", "day", "temperature_c"
    )


def split_month_and_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fused trailing field split into month of year and source row index."""
    split = enrich.with_month_and_index(observation_records(spark, base_dir))
    return split.select("month_and_index", "month_of_year", "row_index")


def unknown_station_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station ids of the records that match no registered station, with their row counts."""
    return coverage.unknown_station_rows(observation_records(spark, base_dir), station_registry(spark, base_dir))


def file_arrival_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed file with records: rows, time span and arrival lag after its newest observation."""
    return coverage.file_arrival_lag(observation_records(spark, base_dir), landing_files(spark, base_dir))



def late_observation_drops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed file: rows a 3-hour watermark on UTC days would drop as late, given arrival order."""
    return lateness.late_observation_drops(observation_records(spark, base_dir), landing_files(spark, base_dir), 3)


def late_rows_by_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows each candidate watermark delay would drop as late, to choose the delay of daily streams."""
    return lateness.late_rows_by_delay(observation_records(spark, base_dir), landing_files(spark, base_dir))


def station_registry_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per registered station: rows, distinct days reported and first and last observation, silent stations included."""
    return coverage.registry_coverage(observation_records(spark, base_dir), station_registry(spark, base_dir))


def repeated_observation_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed file: rows repeated within the file and rows already delivered by an earlier file."""
    return coverage.repeated_rows(observation_records(spark, base_dir), landing_files(spark, base_dir))


def department_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Department names written several ways (case, accent encoding, trailing spaces), with row counts."""
    return coverage.name_variants(observation_records(spark, base_dir), "department_name")


def station_synoptic_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and UTC day of its active span: 3-hourly synoptic slots reported and missing."""
    return coverage.synoptic_slot_gaps(observation_records(spark, base_dir))
