"""Temperature percentiles from stored summaries that new files are added to.

A summary is a quantile sketch: a few kilobytes that stand for any number of temperatures
and can be merged. An update reads the files it hasn't counted yet, summarises them
and merges the result with what is stored. Summaries and the list of counted files are one
version, which counts once its list is written, so an update that breaks off changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synopflow.operators.enrich import with_observed_at
from synopflow.streaming.storage import list_names, path_exists

KEYS = ["station_id", "year", "month"]
PERCENTILES = {"p10_c": 0.1, "p50_c": 0.5, "p90_c": 0.9}
# Ranks are off by about 2.3 / k**0.9 at most: 0.3 % here. Groups of up to k values are exact.
SKETCH_K = 1_600


def summaries(records: DataFrame) -> DataFrame:
    """A sketch of ``temperature_c`` per station and UTC month, and the number of temperatures in it."""
    read = with_observed_at(records.select("station_id", "observed_at_raw", "temperature_c")).where(
        F.col("station_id").isNotNull() & F.col("observed_at").isNotNull() & F.col("temperature_c").isNotNull() & ~F.isnan("temperature_c"))
    return read.groupBy(*KEYS).agg(
        F.count("*").alias("n_temperatures"), F.kll_sketch_agg_double(F.col("temperature_c").cast("double"), SKETCH_K).alias("sketch"))


def _versions(spark: SparkSession, path: str) -> tuple[int, int]:
    """The newest complete version, -1 for none, and the next free number."""
    found = [int(name.split("=")[1]) for name in list_names(spark, path) if name.startswith("version=")]
    complete = [v for v in found if path_exists(spark, f"{path}/version={v}/files/_SUCCESS")]
    return max(complete, default=-1), max(found, default=-1) + 1


def update_summaries(records: DataFrame, files: DataFrame, path: str) -> int:
    """Add the records of the listed ``files`` to the summaries at ``path``, but for files that are in them already.

    ``files`` has a ``source_file`` column. Returns the version that holds them all.
    """
    spark = records.sparkSession
    current, following = _versions(spark, path)
    new = files.select("source_file").distinct()
    stored = f"{path}/version={current}"
    if current >= 0:
        new = new.join(spark.read.parquet(f"{stored}/files"), "source_file", "left_anti")
        if new.isEmpty():
            return current
    merged = summaries(records.join(new, "source_file", "left_semi"))
    if current >= 0:
        merged = merged.unionByName(spark.read.parquet(f"{stored}/summaries")).groupBy(*KEYS).agg(
            F.sum("n_temperatures").alias("n_temperatures"), F.kll_merge_agg_double("sketch", SKETCH_K).alias("sketch"))
        new = new.unionByName(spark.read.parquet(f"{stored}/files"))
    merged.write.parquet(f"{path}/version={following}/summaries")
    new.write.parquet(f"{path}/version={following}/files")
    return following


def read_percentiles(spark: SparkSession, path: str) -> DataFrame:
    """``n_temperatures`` and the percentiles of every station and month in the newest summaries."""
    stored = spark.read.parquet(f"{path}/version={_versions(spark, path)[0]}/summaries")
    values = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in PERCENTILES.items()]
    return stored.select(*KEYS, "n_temperatures", *values)
