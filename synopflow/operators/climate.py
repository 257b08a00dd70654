"""Station climate figures: monthly rainfall, spells of frost or summer days, and place-name spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from synopflow.operators.enrich import with_observed_at

PERIOD_HOURS = 3
FROST_BELOW_C = 0.0
SUMMER_ABOVE_C = 25.0


def monthly_rainfall(records: DataFrame) -> DataFrame:
    """Per station and UTC month: measured 3-hour periods, total rain in mm and the share of the month measured.

    Only readings on the 3-hourly grid count, each station and time once with its
    largest value, so no rain is counted twice. Negative readings are traces and
    count as 0. A period belongs to the month in which it began.
    """
    read = with_observed_at(records.select("station_id", "observed_at_raw", "precipitation_3h"))
    seconds = F.unix_micros("observed_at")
    on_grid = read.where(
        F.col("station_id").isNotNull() & F.col("precipitation_3h").isNotNull() & ~F.isnan("precipitation_3h")
        & (seconds % F.lit(PERIOD_HOURS * 3_600_000_000) == 0))
    periods = on_grid.groupBy("station_id", "observed_at").agg(F.max("precipitation_3h").cast("double").alias("mm"))
    # The day in which a period began, from the instant, whatever the session's time zone.
    began = F.date_add(F.lit("1970-01-01").cast("date"), F.floor((seconds - 1) / F.lit(86_400_000_000)).cast("int"))
    by_month = periods.select("station_id", F.greatest("mm", F.lit(0.0)).alias("mm"), F.trunc(began, "month").alias("first_day"))
    totals = by_month.groupBy("station_id", "first_day").agg(F.count("*").alias("n_periods"), F.sum("mm").alias("rainfall_mm"))
    in_month = F.dayofmonth(F.last_day("first_day")) * F.lit(24 // PERIOD_HOURS)
    return totals.select(
        "station_id", F.year("first_day").alias("year"), F.month("first_day").alias("month"),
        "n_periods", "rainfall_mm", (F.col("n_periods") / in_month).alias("measured_share"))


def temperature_spells(records: DataFrame) -> DataFrame:
    """Longest runs of consecutive frost or summer days per station, with length and most extreme °C.

    A frost day has a reading below 0 °C and a summer day one above 25 °C. A day
    without readings ends a spell. Readings are reduced to days before any run is sought.
    """
    read = with_observed_at(records.select("station_id", "observed_at_raw", "temperature_c")).where(
        F.col("station_id").isNotNull() & F.col("observed_at").isNotNull()
        & F.col("temperature_c").isNotNull() & ~F.isnan("temperature_c"))
    days = read.groupBy("station_id", "day").agg(
        F.min("temperature_c").cast("double").alias("low"), F.max("temperature_c").cast("double").alias("high"))
    frost = days.where(F.col("low") < FROST_BELOW_C).select("station_id", F.lit("frost").alias("spell_kind"), "day", F.col("low").alias("c"))
    summer = days.where(F.col("high") > SUMMER_ABOVE_C).select("station_id", F.lit("summer").alias("spell_kind"), "day", F.col("high").alias("c"))
    in_order = Window.partitionBy("station_id", "spell_kind").orderBy("day")
    # Consecutive days keep the same distance to their rank.
    runs = frost.unionByName(summer).withColumn("run", F.unix_date("day") - F.row_number().over(in_order))
    extreme = F.when(F.col("spell_kind") == "frost", F.min("c")).otherwise(F.max("c"))
    return runs.groupBy("station_id", "spell_kind", "run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").alias("n_days"),
        extreme.alias("extreme_temperature_c")).drop("run")


def place_name_variants(records: DataFrame, sheets: DataFrame, registry: DataFrame) -> DataFrame:
    """Region and commune names written in more than one way, each spelling with its rows and the usual one.

    Written names are the same name when the registry gives their stations the same
    official name. Rows are counted per station and spelling before they meet the registry.
    """
    kinds = {"region": "region_name", "commune": "commune_name"}

    def by_kind(table: DataFrame, name: str) -> DataFrame:
        pairs = F.array(*(F.struct(F.lit(k).alias("area_kind"), F.col(c).alias(name)) for k, c in kinds.items()))
        return table.select("station_id", F.inline(pairs)).where(F.col(name).isNotNull())

    columns = ["station_id", *kinds.values()]
    written = by_kind(records.select(columns).unionAll(sheets.select(columns)), "spelling")
    per_station = written.groupBy("station_id", "area_kind", "spelling").agg(F.count("*").alias("n"))
    official = by_kind(registry, "official_name")
    spellings = per_station.join(official, ["station_id", "area_kind"]).groupBy("area_kind", "official_name", "spelling").agg(
        F.sum("n").alias("n_rows"))
    name = Window.partitionBy("area_kind", "official_name")
    usual = F.first("spelling").over(name.orderBy(F.desc("n_rows"), "spelling"))
    return spellings.withColumns({"usual_spelling": usual, "spellings": F.count("*").over(name)}).where("spellings > 1").drop("spellings")
