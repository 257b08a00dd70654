"""CSV file readers, batch and streaming.

``read_csv`` reads any CSV with a header, every field as text.
``read_observation_files`` reads landed observation files with the fixed
82-field schema bound by position (the header line is skipped, not trusted),
as a batch or as a file stream. Area codes and labels are read as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from synopflow.schema import SEPARATOR, observation_schema

# Reader options that keep texts exactly as written: no trimming, empty fields NULL.
TEXT_PRESERVING = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark skips files that are this much older than the newest one; its default is a week.
ANY_AGE = "36500d"


def read_csv(spark: SparkSession, path: str, sep: str = ",", header: bool = True, **options: str) -> DataFrame:
    """A CSV file or folder with column names from the header and every field as a string."""
    reader = spark.read.option("header", str(header).lower()).option("sep", sep).options(**TEXT_PRESERVING)
    return reader.options(**options).csv(path)


def read_observation_files(
    spark: SparkSession,
    path: str,
    *,
    streaming: bool = False,
    with_row_index: bool = False,
    recursive: bool = True,
    max_files_per_trigger: int | None = None,
    sep: str = SEPARATOR,
    **options: str,
) -> DataFrame:
    """Landed observation CSV files typed as the 82-field record.

    ``with_row_index`` expects the fields that the chunked export adds. ``recursive``
    also reads files in nested folders (such as ``chunk_id=`` folders of an
    export). In streaming mode, files are taken in modification-time order and
    ``max_files_per_trigger`` bounds a micro-batch. No file is skipped for its
    age. For a landing folder that keeps growing, pass ``cleanSource="archive"``
    with ``sourceArchiveDir`` in ``options`` so each trigger lists fewer files.
    """
    schema = observation_schema(with_row_index=with_row_index)
    source = spark.readStream if streaming else spark.read
    reader = (
        source.schema(schema)
        .option("header", "true")
        .option("sep", sep)
        .option("mode", "PERMISSIVE")
        .options(**TEXT_PRESERVING)
    )
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if streaming:
        reader = reader.option("maxFileAge", ANY_AGE)
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.options(**options).csv(path)
