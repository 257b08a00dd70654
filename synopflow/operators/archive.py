"""A clean archive of the raw exports: typed records by month, malformed lines set apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synopflow.operators.enrich import with_observed_at
from synopflow.operators.quarantine import malformed_lines
from synopflow.schema import COLUMN_NAMES
from synopflow.sources.lines import data_lines, judge_line

STATION_ID_CHARS = 5


def merged_records(lines: DataFrame) -> DataFrame:
    """Lines that fit the typed record, each text once: its first line, ``n_lines`` and the 82 fields.

    Copies are merged before a text is parsed, and collapse map-side however many there are.
    """
    texts = data_lines(lines).groupBy("text").agg(
        F.min(F.struct("source_file", "line_number")).alias("first"), F.count("*").alias("n_lines"))
    judged = texts.select("first.*", "n_lines", judge_line(F.col("text")).alias("j")).where("j.reason IS NULL")
    return judged.select("source_file", "line_number", "n_lines", *(F.col(f"j.r.{c}").alias(c) for c in COLUMN_NAMES))


def with_registered_station(records: DataFrame, registry: DataFrame) -> DataFrame:
    """``records`` with the registry's ``registered_department`` and ``registered_region``.

    A station id that is only registered with leading zeros gets them; one that isn't
    registered at all stays as read, with NULL names.
    """
    def names(role: str) -> DataFrame:
        return registry.select(F.col("station_id").alias(f"{role}_id"), F.struct("department_name", "region_name").alias(role))

    short = F.when(F.length("station_id") < STATION_ID_CHARS, F.lpad("station_id", STATION_ID_CHARS, "0"))
    found = records.join(names("exact"), F.col("station_id") == F.col("exact_id"), "left").join(
        names("padded"), F.col("exact_id").isNull() & (short == F.col("padded_id")), "left")
    place = F.coalesce("exact", "padded")
    return found.withColumns({
        "station_id": F.coalesce("padded_id", "station_id"), "registered_department": place["department_name"],
        "registered_region": place["region_name"]}).drop("exact_id", "exact", "padded_id", "padded")


def write_archive(lines: DataFrame, registry: DataFrame, output_dir: str) -> DataFrame:
    """Write ``records/`` by year and month and ``malformed/`` under ``output_dir``; return the records as stored.

    Months are laid out by a rebalancing shuffle, which splits large months over several
    files and gathers small ones. Records without a valid time have NULL as year and month.
    """
    malformed_lines(lines).write.parquet(f"{output_dir}/malformed")
    records = with_observed_at(with_registered_station(merged_records(lines), registry)).drop("day")
    records.hint("rebalance", "year", "month").write.partitionBy("year", "month").parquet(f"{output_dir}/records")
    return lines.sparkSession.read.schema(records.schema).parquet(f"{output_dir}/records")
