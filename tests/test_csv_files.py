"""Landed-file and raw-line readers bind all 82 fields by position, with the same typing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from landed import write_landed_file
from synopflow.schema import COLUMN_NAMES, FLOAT_COLUMNS, HEADER_LINE, SOURCE_NAMES
from synopflow.sources import read_csv, read_observation_files, scan_typed

# One made-up line whose every field differs from every other, with accents and a
# quoted separator in the station name.
DISTINCT = {
    name: (f"{i}.5" if name in FLOAT_COLUMNS else f"v{i}é")
    for i, name in enumerate(COLUMN_NAMES)
}
DISTINCT["station_name"] = '"ST;MARTIN"'


def _expected(name):
    if name in FLOAT_COLUMNS:
        return float(DISTINCT[name])
    return "ST;MARTIN" if name == "station_name" else DISTINCT[name]


def test_file_reader_binds_every_position(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "landing")
    write_landed_file(folder, "one.csv", [DISTINCT], 1_700_000_000)
    row = read_observation_files(spark, folder).collect()[0]
    assert [row[c] for c in COLUMN_NAMES] == [_expected(c) for c in COLUMN_NAMES]


def test_line_parser_types_like_the_file_reader(spark):
    line = ";".join(DISTINCT[c] for c in COLUMN_NAMES)
    lines = spark.createDataFrame([("f.csv", 2, line)], "source_file string, line_number bigint, line string")
    row = scan_typed(lines).collect()[0]
    assert [row[c] for c in COLUMN_NAMES] == [_expected(c) for c in COLUMN_NAMES]


def test_read_csv_keeps_every_field_as_text(spark, scratch_dir):
    path = os.path.join(scratch_dir, "plain.csv")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(HEADER_LINE + "\n")
        handle.write(";".join(f"x{i} " for i in range(len(SOURCE_NAMES))) + "\n")
    df = read_csv(spark, path, sep=";")
    assert len(df.columns) == len(SOURCE_NAMES)
    assert all(dict(df.dtypes)[c] == "string" for c in df.columns)
    first = df.select(F.col(f"`{df.columns[0]}`")).collect()[0][0]
    assert first == "x0 "
