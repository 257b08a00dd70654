"""Readers: stored tables, raw export lines and CSV files (batch and stream)."""

from synopflow.sources.csv_files import read_csv, read_observation_files
from synopflow.sources.lines import data_lines, malformed_reason, scan_text, scan_typed
from synopflow.sources.tables import (
    landing_files,
    observation_lines,
    observation_records,
    read_table,
    station_registry,
    table_path,
)

__all__ = [
    "data_lines",
    "landing_files",
    "malformed_reason",
    "observation_lines",
    "observation_records",
    "read_csv",
    "read_observation_files",
    "read_table",
    "scan_text",
    "scan_typed",
    "station_registry",
    "table_path",
]
