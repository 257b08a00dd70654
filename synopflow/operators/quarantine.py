"""Quarantine of raw export lines that do not fit the typed observation record.

A data line is malformed when it does not split into exactly 82 fields
('field_count'; a quoted separator does not split) or when a float field
holds non-empty text that is neither a decimal number nor NaN ('bad_number').
Malformed lines are written apart from the typed table, so downstream
aggregates only see lines that fit while nothing is silently lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synopflow.schema import COLUMN_NAMES
from synopflow.sources.lines import (
    data_lines,
    judge_line,
    parse_text_fields,
    reason_from_fields,
    typed_from_fields,
)


def _without_final_return(line: str = "line"):
    return F.regexp_replace(line, "\r\\z", "").alias("line")


def judged_lines(lines: DataFrame) -> DataFrame:
    """Data lines with ``reason`` (NULL when the line fits) and the typed record ``r``.

    Plain projections: the line is parsed once into text fields, and the reason
    and the typed record are derived from those fields; code generation keeps
    the one parse as a common subexpression. For projections and writes; to
    filter on the reason use ``malformed_lines`` or ``typed_lines``.
    """
    parsed = data_lines(lines).select(
        "source_file", "line_number", _without_final_return(), parse_text_fields(F.col("text")).alias("f")
    )
    return parsed.select(
        "source_file",
        "line_number",
        "line",
        reason_from_fields(F.col("f")).alias("reason"),
        typed_from_fields(F.col("f")).alias("r"),
    )


def _judged_for_filtering(lines: DataFrame) -> DataFrame:
    """As ``judged_lines``, with the parse bound once inside one expression.

    A filter on the reason is pushed below the projections with the reason's
    expression copied into it; binding the parse as a lambda variable keeps
    that copy to a single parse per line.
    """
    judged = data_lines(lines).select(
        "source_file", "line_number", _without_final_return(), judge_line(F.col("text")).alias("j")
    )
    return judged.select("source_file", "line_number", "line", F.col("j.reason").alias("reason"), F.col("j.r").alias("r"))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """``source_file``, ``line_number``, ``line`` (without final carriage return) and ``reason``."""
    judged = _judged_for_filtering(lines)
    return judged.where(F.col("reason").isNotNull()).select("source_file", "line_number", "line", "reason")


def typed_lines(lines: DataFrame) -> DataFrame:
    """Lines that fit, typed as the 82-field record, with ``source_file`` and ``line_number``."""
    judged = _judged_for_filtering(lines).where(F.col("reason").isNull())
    return judged.select("source_file", "line_number", *[F.col("r")[c].alias(c) for c in COLUMN_NAMES])


def write_typed_and_quarantine(lines: DataFrame, output_dir: str, mode: str = "errorifexists") -> dict[str, str]:
    """Write lines that fit (typed) and malformed lines (text and reason) apart, in one pass.

    One Parquet table partitioned by ``quarantined``: ``quarantined=false``
    holds the typed records, ``quarantined=true`` the malformed lines as
    stored with their reason. Each line is read and parsed once.
    """
    judged = judged_lines(lines)
    bad = F.col("reason").isNotNull()
    laid_out = judged.select(
        "source_file",
        "line_number",
        F.when(bad, F.col("line")).alias("line"),
        "reason",
        *[F.when(~bad, F.col("r")[c]).alias(c) for c in COLUMN_NAMES],
        bad.alias("quarantined"),
    )
    laid_out.write.mode(mode).partitionBy("quarantined").parquet(output_dir)
    return {"table": output_dir, "typed": f"{output_dir}/quarantined=false", "quarantine": f"{output_dir}/quarantined=true"}


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """The malformed lines of a table written by ``write_typed_and_quarantine``."""
    stored = spark.read.parquet(table).where(F.col("quarantined").cast("boolean"))
    return stored.select("source_file", "line_number", "line", "reason")


def read_typed(spark: SparkSession, table: str) -> DataFrame:
    """The typed records of a table written by ``write_typed_and_quarantine``."""
    stored = spark.read.parquet(table).where(~F.col("quarantined").cast("boolean"))
    return stored.select("source_file", "line_number", *COLUMN_NAMES)
