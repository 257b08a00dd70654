"""Raw export lines: from physical lines to CSV records.

The raw exports are stored one physical line per row (``source_file``,
``line_number``, ``line``). A line is parsed where it sits, with Spark's own
CSV parser (``from_csv``), so no file has to be re-read and no line moves to
another task. The parser is the same one that reads landed files, so a line
typed here gets the same values as the same line read from a file.

Line-level dirt handled here: a UTF-8 byte-order mark before a header, a
trailing carriage return, header lines (first field ``ID OMM station``, also
when repeated mid-file) and blank lines. Header and blank lines are not data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synopflow.schema import (
    COLUMN_NAMES,
    OBSERVATION_FIELDS,
    FIELD_COUNT,
    FLOAT_COLUMNS,
    SEPARATOR,
    SOURCE_NAMES,
    SURPLUS,
    observation_schema,
    to_ddl,
)

BYTE_ORDER_MARK = "\ufeff"
CORRUPT = "_corrupt_record"

TEXT_DDL = to_ddl(observation_schema(as_text=True)) + f", `{CORRUPT}` string"
TYPED_DDL = to_ddl(observation_schema()) + f", `{CORRUPT}` string"
CSV_OPTIONS = {"sep": SEPARATOR, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}


def clean_line(line: Column) -> Column:
    """The line without a leading byte-order mark and without one final carriage return."""
    no_bom = F.regexp_replace(line, "^" + BYTE_ORDER_MARK, "")
    return F.regexp_replace(no_bom, "\r\\z", "")


def is_header(text: Column) -> Column:
    """True for a header line: its first field is the first source field name."""
    return F.substring_index(text, SEPARATOR, 1) == F.lit(SOURCE_NAMES[0])


def is_blank(text: Column) -> Column:
    return F.length(F.trim(text)) == 0


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines only, with ``text``: the line without byte-order mark or final carriage return.

    Keeps ``source_file``, ``line_number`` and ``line`` as stored. A line sent
    twice stays twice, under its two line numbers.
    """
    text = clean_line(F.col("line"))
    return (
        lines.select("source_file", "line_number", "line", text.alias("text"))
        .where(~is_header(F.col("text")) & ~is_blank(F.col("text")))
    )


def parse_text_fields(text: Column) -> Column:
    """Struct of the 82 fields as text, plus ``_corrupt_record`` set when the field count is not 82."""
    return F.from_csv(text, TEXT_DDL, CSV_OPTIONS)


def parse_typed_fields(text: Column) -> Column:
    """Struct of the typed 82-field record, as the landed-file reader types it."""
    return F.from_csv(text, TYPED_DDL, CSV_OPTIONS)


# The first 82 fields of a line with their separators; the group is what follows them.
# A quoted field is taken whole, so a separator inside it does not count.
AFTER_LAST_FIELD = rf'^(?:(?>"(?:[^"]|"")*"(?={SEPARATOR})|[^{SEPARATOR}]*){SEPARATOR}){{{FIELD_COUNT}}}(.*)$'


def split_text(rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns, then the 82 fields of ``text`` as text, then ``surplus_fields``.

    Empty fields are NULL. ``surplus_fields`` is the text after the separator that ends
    the 82nd field, as written, and NULL where nothing follows.
    """
    parsed = rows.select(*keep, "text", parse_text_fields(F.col("text")).alias("r"))
    after = F.nullif(F.regexp_extract("text", AFTER_LAST_FIELD, 1), F.lit(""))
    surplus = F.when(F.col("r")[CORRUPT].isNotNull(), after)
    return parsed.select(*keep, *[F.col("r")[c].alias(c) for c in COLUMN_NAMES], surplus.alias(SURPLUS))


def scan_text(lines: DataFrame) -> DataFrame:
    """Data lines split into their fields, every field as text (see ``split_text``)."""
    return split_text(data_lines(lines), ["source_file", "line_number"])


def scan_typed(lines: DataFrame) -> DataFrame:
    """Data lines typed as the 82-field observation record.

    Malformed values become NULL field by field; the rest of the line keeps
    its values. NaN stays NaN.
    """
    parsed = data_lines(lines).select(
        "source_file", "line_number", parse_typed_fields(F.col("text")).alias("r")
    )
    return parsed.select("source_file", "line_number", *[F.col("r")[c].alias(c) for c in COLUMN_NAMES])


# Separator used to join the float fields of one line for a single pattern check, and
# the accepted text of one float field: empty, NaN, or a decimal number with an
# optional sign, point and exponent.
_JOIN = "\u001f"
_NUMBER_OR_EMPTY = r"(?:|NaN|[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)"
ALL_FLOATS_WELL_FORMED = f"^{_NUMBER_OR_EMPTY}(?:{_JOIN}{_NUMBER_OR_EMPTY})*$"


def reason_from_fields(fields: Column) -> Column:
    """'field_count', 'bad_number' or NULL, given the text-field struct of ``parse_text_fields``.

    'field_count' when the line does not split into exactly 82 fields (a
    quoted separator does not split); otherwise 'bad_number' when a float field
    holds non-empty text that is neither a decimal number nor NaN. The float
    fields are checked with one pattern over their joined texts.
    """
    floats = F.concat_ws(_JOIN, *[fields[c] for c in FLOAT_COLUMNS])
    return (
        F.when(fields[CORRUPT].isNotNull(), F.lit("field_count"))
        .when(~floats.rlike(ALL_FLOATS_WELL_FORMED), F.lit("bad_number"))
    )


def typed_from_fields(fields: Column) -> Column:
    """The typed 82-field record from the text-field struct, for lines whose numbers are well formed.

    On such lines a cast reads every float exactly as the CSV reader does, so
    a line needs to be split only once.
    """
    return F.struct(*[fields[name].try_cast(dtype).alias(name) for _, name, dtype in OBSERVATION_FIELDS])


def judge_line(text: Column) -> Column:
    """Struct of ``reason`` (see ``reason_from_fields``) and the typed record ``r``, from one parse of the line."""
    return F.transform(
        F.array(parse_text_fields(text)),
        lambda f: F.struct(reason_from_fields(f).alias("reason"), typed_from_fields(f).alias("r")),
    )[0]


def malformed_reason(text: Column) -> Column:
    """'field_count', 'bad_number' or NULL for a data line's text (see ``reason_from_fields``).

    The parsed struct is bound once as a lambda variable, so every field check
    reads the same parse even where the optimizer copies this expression into
    a pushed-down filter.
    """
    return F.transform(F.array(parse_text_fields(text)), reason_from_fields)[0]


__all__ = [
    "FIELD_COUNT",
    "clean_line",
    "data_lines",
    "is_blank",
    "is_header",
    "judge_line",
    "malformed_reason",
    "parse_text_fields",
    "parse_typed_fields",
    "reason_from_fields",
    "scan_text",
    "scan_typed",
    "split_text",
]
