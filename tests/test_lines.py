"""Raw lines: header and blank detection, field typing and the quarantine reasons."""

from __future__ import annotations

import math

from synopflow.operators import quarantine
from synopflow.schema import COLUMN_NAMES, FIELD_COUNT, HEADER_LINE
from synopflow.sources import data_lines, scan_typed


def _line(**values) -> str:
    return ";".join(values.get(c, "") for c in COLUMN_NAMES)


def _lines(spark, texts):
    return spark.createDataFrame(
        [("landing/raw/f.csv", i + 1, t) for i, t in enumerate(texts)], "source_file string, line_number bigint, line string"
    )


# Made-up export lines for the test: headers with and without a byte-order mark,
# blank lines, carriage returns, decimal commas, "mq", NaN, quoted and unquoted separators.
def _sample(spark):
    good = _line(station_id="07005", observed_at_raw="2023-01-15T12:00:00Z", temperature_k="281.85")
    return _lines(spark, [
        "\ufeff" + HEADER_LINE,
        good,
        good + "\r",
        "",
        HEADER_LINE + "\r",
        _line(station_id="07005", temperature_k="283,15"),
        _line(station_id="07005", temperature_k="mq"),
        _line(station_id="07005", temperature_k="NaN", station_name='"A;B"'),
        _line(station_id="07005", station_name="A;B"),
        "07005;2023",
        good,
    ])


def test_headers_and_blank_lines_are_not_data(spark):
    lines = _sample(spark)
    kept = [r.line_number for r in data_lines(lines).orderBy("line_number").collect()]
    assert kept == [2, 3, 6, 7, 8, 9, 10, 11]
    assert len(HEADER_LINE.split(";")) == FIELD_COUNT == 82


def test_typing_keeps_other_fields(spark):
    rows = {r.line_number: r for r in scan_typed(_sample(spark)).collect()}
    assert abs(rows[3].temperature_k - 281.85) < 1e-4 and rows[3].month_and_index is None
    assert rows[6].temperature_k is None and rows[6].station_id == "07005"
    assert math.isnan(rows[8].temperature_k) and rows[8].station_name == "A;B"


def test_quarantine_reasons(spark):
    got = {r.line_number: (r.reason, r.line) for r in quarantine.malformed_lines(_sample(spark)).collect()}
    assert {k: v[0] for k, v in got.items()} == {6: "bad_number", 7: "bad_number", 9: "field_count", 10: "field_count"}
    typed = {r.line_number for r in quarantine.typed_lines(_sample(spark)).collect()}
    assert typed == {2, 3, 8, 11}


def test_quarantine_written_apart(spark, scratch_dir):
    paths = quarantine.write_typed_and_quarantine(_sample(spark), scratch_dir + "/lines")
    bad = quarantine.read_quarantine(spark, paths["table"]).collect()
    good = quarantine.read_typed(spark, paths["table"]).collect()
    assert sorted(r.line_number for r in bad) == [6, 7, 9, 10]
    assert sorted(r.line_number for r in good) == [2, 3, 8, 11]
    assert all(not r.line.endswith("\r") for r in bad)
