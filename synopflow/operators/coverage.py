"""Completeness and provenance checks over observation records.

All three jobs aggregate the records first (map-side partial aggregation)
and only then join the small per-key results to the registry or the file
listing, so no join ever carries raw observation rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from synopflow.functions.records import record_digest
from synopflow.operators.enrich import with_observed_at
from synopflow.operators.ordering import dense_index

MICROS_PER_SECOND = 1_000_000


def station_monthly_coverage(records: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Per station, year and month: rows, distinct observation instants and rows with a temperature.

    Texts that spell the same instant with different offsets count once among
    the distinct times; unparsed times count as rows but not as times.
    """
    return (
        with_observed_at(records, time_zone)
        .groupBy("station_id", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("observed_at").alias("n_distinct_times"),
            F.count("temperature_k").alias("n_temperatures"),
        )
    )


def unknown_station_rows(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Record station ids with no exact match in the registry, and their row counts.

    Ids are compared as exact text; a NULL id never matches. Counting happens
    before the anti-join, so the join sees one row per distinct id.
    """
    per_station = records.groupBy("station_id").agg(F.count(F.lit(1)).alias("n_rows"))
    known = registry.select("station_id").where(F.col("station_id").isNotNull())
    return per_station.join(known, on="station_id", how="left_anti")


def file_arrival_lag(records: DataFrame, files: DataFrame) -> DataFrame:
    """Per landed file with records: rows, observed time span and seconds from newest observation to arrival.

    ``lag_seconds`` is rounded down and may be negative; it is NULL when no
    time of the file parses.
    """
    per_file = (
        with_observed_at(records)
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("observed_at").alias("min_observed_at"),
            F.max("observed_at").alias("max_observed_at"),
        )
    )
    lag_micros = F.unix_micros("modified_at") - F.unix_micros("max_observed_at")
    return per_file.join(files.select("source_file", "modified_at"), on="source_file").select(
        "source_file",
        "modified_at",
        "n_rows",
        "min_observed_at",
        "max_observed_at",
        F.floor(lag_micros / F.lit(MICROS_PER_SECOND)).cast("bigint").alias("lag_seconds"),
    )


def registry_coverage(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Per registered station: rows, distinct UTC days reported, first and last observation instants.

    Records are aggregated per station id first; the registry is then joined
    on the small result, so stations that never reported appear with
    ``n_rows`` 0 and NULL times, and unregistered ids are left out.
    """
    per_station = (
        with_observed_at(records.select("station_id", "observed_at_raw"))
        .groupBy("station_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("day").alias("n_days_reported"),
            F.min("observed_at").alias("first_observed_at"),
            F.max("observed_at").alias("last_observed_at"),
        )
    )
    stations = registry.select("station_id", "station_name", "department_name", "opened_on")
    joined = stations.join(per_station, on="station_id", how="left")
    return joined.select(
        "station_id",
        "station_name",
        "department_name",
        "opened_on",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.col("n_days_reported"), F.lit(0)).cast("bigint").alias("n_days_reported"),
        "first_observed_at",
        "last_observed_at",
    )


def repeated_rows(records: DataFrame, files: DataFrame) -> DataFrame:
    """Per landed file: rows, rows repeating another row of the same file, rows first delivered by an earlier file.

    Rows are equal when all 82 fields are equal (NULLs equal, NaNs equal), which a
    digest of them tells. Copies are first counted per (digest, file), which collapses repeats
    map-side however many there are. Files are numbered in landing order
    (``modified_at``, then name). The first file of each content counts its copies as
    new; what else a file holds was delivered before. Files missing from the
    listing have no landing order and no redelivered rows.
    """
    per_file = records.select(record_digest().alias("content"), "source_file").groupBy("content", "source_file").agg(
        F.count(F.lit(1)).alias("n"))
    ranks = dense_index(files.select("source_file", "modified_at"), ["modified_at", "source_file"], unique=True,
                        name="arrival").select("source_file", "arrival")
    ranked = per_file.join(ranks, on="source_file", how="left")
    totals = per_file.groupBy("source_file").agg(
        F.sum("n").cast("bigint").alias("n_rows"), F.sum(F.col("n") - 1).cast("bigint").alias("n_repeated_in_file"))
    first = ranked.where(F.col("arrival").isNotNull()).groupBy("content").agg(
        F.min("arrival").alias("arrival"), F.min_by("n", "arrival").alias("n"))
    new = first.groupBy("arrival").agg(F.sum("n").alias("n_new"))
    listed = totals.join(ranks, "source_file", "left").join(new, "arrival", "left")
    redelivered = F.when(F.col("arrival").isNotNull(), F.col("n_rows") - F.coalesce("n_new", F.lit(0))).otherwise(0)
    return listed.select("source_file", "n_rows", "n_repeated_in_file", redelivered.cast("bigint").alias("n_redelivered"))


# Collation under which two department names are spellings of the same name:
# case-insensitive, canonically equivalent accents equal (composed or
# decomposed), trailing spaces ignored.
SAME_NAME_COLLATION = "UNICODE_CI_RTRIM"


def name_variants(records: DataFrame, column: str = "department_name") -> DataFrame:
    """Spellings of one name that differ only by case, accent encoding or trailing spaces.

    Rows are counted per exact spelling first (partial aggregation), then the
    small table of spellings is grouped under ``SAME_NAME_COLLATION``. One row
    per spelling of a name written in more than one way: ``canonical_name``
    (the most frequent spelling, ties by binary text order), the spelling,
    its ``n_rows`` and the group's ``n_spellings``. NULL names are left out.
    """
    spellings = records.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))
    keyed = spellings.withColumn("_name_key", F.collate(F.col(column), SAME_NAME_COLLATION))
    group = Window.partitionBy("_name_key")
    ranked = Window.partitionBy("_name_key").orderBy(F.col("n_rows").desc(), F.col(column).asc())
    judged = keyed.select(
        F.first(column).over(ranked).alias("canonical_name"),
        column,
        "n_rows",
        F.count(F.lit(1)).over(group).alias("n_spellings"),
    )
    return judged.where(F.col("n_spellings") > 1)


# Synoptic observations are due every 3 hours from 00 UTC: 8 slots a day.
SLOT_HOURS = 3
SLOTS_PER_DAY = 24 // SLOT_HOURS


def synoptic_slot_gaps(records: DataFrame) -> DataFrame:
    """Per station and UTC day of its active span: synoptic slots reported and missing.

    A slot is a UTC instant at 00, 03, ..., 21 h sharp; an observation at such
    an instant reports its slot (repeats and other offsets of the same instant
    count once). Every day between a station's first and last timed
    observation appears, days without any report included, so a silent day
    shows ``n_missing_slots`` = 8. Records are reduced to one row per station and day
    in a single scan; each then also stands for the silent days up to the next one.
    """
    timed = with_observed_at(records.select("station_id", "observed_at_raw")).where(F.col("observed_at").isNotNull())
    micros = F.unix_micros("observed_at")
    slot_micros = SLOT_HOURS * 3_600_000_000
    slot = F.pmod(F.floor(micros / F.lit(slot_micros)), F.lit(SLOTS_PER_DAY)).cast("int")
    # One bit for each slot reported.
    bit = F.when(micros % F.lit(slot_micros) == 0, F.call_function("shiftleft", F.lit(1), slot)).otherwise(0)
    days = timed.groupBy("station_id", "day").agg(F.bit_count(F.bit_or(bit)).alias("n_slots"))
    next_day = F.lead("day").over(Window.partitionBy("station_id").orderBy("day"))
    spans = days.withColumn("until", F.coalesce(F.date_sub(next_day, 1), "day"))
    grid = spans.select("station_id", F.posexplode(F.sequence("day", "until")).alias("silent", "day"), "n_slots")
    reported = F.when(F.col("silent") == 0, F.col("n_slots")).otherwise(0).cast("bigint")
    return grid.select(
        "station_id", "day", reported.alias("n_reported_slots"), (F.lit(SLOTS_PER_DAY) - reported).cast("bigint").alias("n_missing_slots"))
