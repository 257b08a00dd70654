"""Readers for the stored tables: observation records, raw export lines,
the landed-file listing and the station registry.

Tables are Parquet; callers pass the folder that holds them. Readers return
lazy DataFrames, so later projections and filters reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

OBSERVATION_RECORDS = "observation_records"
OBSERVATION_LINES = "observation_lines"
LANDING_FILES = "landing_files"
STATION_REGISTRY = "station_registry"


def table_path(base_dir: str, name: str) -> str:
    """Path of a table stored as ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Any stored table by name."""
    return spark.read.parquet(table_path(base_dir, name))


def observation_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed observation records: the 82-field record plus ``source_file``."""
    return read_table(spark, base_dir, OBSERVATION_RECORDS)


def observation_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Physical lines of the raw CSV exports: ``source_file``, ``line_number``, ``line``."""
    return read_table(spark, base_dir, OBSERVATION_LINES)


def landing_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per landed file: ``source_file``, ``modified_at``, ``size_bytes``."""
    return read_table(spark, base_dir, LANDING_FILES)


def station_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per registered station, keyed by ``station_id``."""
    return read_table(spark, base_dir, STATION_REGISTRY)
