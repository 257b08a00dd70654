"""Monthly weather bulletins per region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synopflow.operators.climate import FROST_BELOW_C, monthly_rainfall
from synopflow.operators.enrich import with_observed_at

MONTH = ["region_name", "year", "month"]


def _valid(field: str) -> Column:
    return F.when(~F.isnan(field), F.col(field).cast("double"))


def monthly_bulletin(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Per region and UTC month: temperature and its change on the year before, rainfall, frost and the strongest gust.

    Records are reduced to one row per station and day before they meet the regions. A
    figure without values is NULL; ``frost_share`` is the share of station days below 0 °C.
    """
    regions = registry.where("region_name IS NOT NULL").select("station_id", "region_name")
    timed = with_observed_at(records.select("station_id", "observed_at_raw", "temperature_c", "gust_10min")).where("observed_at IS NOT NULL")
    # The smallest is the strongest gust, at its first time and station.
    gust = F.when(_valid("gust_10min").isNotNull(), F.struct((-_valid("gust_10min")).alias("calm"), "observed_at", "station_id"))
    days = timed.groupBy("station_id", "year", "month", "day").agg(
        F.sum(_valid("temperature_c")).alias("degrees"), F.count(_valid("temperature_c")).alias("n_read"),
        F.min(_valid("temperature_c")).alias("low"), F.min(gust).alias("gust"))
    months = days.join(regions, "station_id").groupBy(*MONTH).agg(
        F.try_divide(F.sum("degrees"), F.sum("n_read")).alias("mean_temperature_c"),
        F.try_divide(F.count_if(F.col("low") < FROST_BELOW_C), F.count("low")).alias("frost_share"), F.min("gust").alias("gust"))
    rain = monthly_rainfall(records).join(regions, "station_id").groupBy(*MONTH).agg(
        F.try_divide(F.sum("rainfall_mm"), F.sum("measured_share")).alias("rainfall_mm"))
    year_before = months.select("region_name", (F.col("year") + 1).alias("year"), "month", F.col("mean_temperature_c").alias("before_c"))
    return months.join(rain, MONTH, "left").join(year_before, MONTH, "left").select(
        *MONTH, "mean_temperature_c", (F.col("mean_temperature_c") - F.col("before_c")).alias("change_c"), "rainfall_mm", "frost_share",
        (-F.col("gust.calm")).alias("highest_gust"), F.col("gust.observed_at").alias("gust_at"), F.col("gust.station_id").alias("gust_station_id"))
