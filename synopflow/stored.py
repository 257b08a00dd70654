"""Intermediate results kept as Parquet in the shared work folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from synopflow.session import new_run_dir
from synopflow.streaming.storage import delete_path

# Folders made within the innermost ``removed_afterwards`` block.
_MADE: ContextVar[list[str] | None] = ContextVar("made", default=None)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a fresh folder of the work folder and read back.

    Later passes then see the same rows however often they run, also after an
    executor is lost, and nothing upstream is computed twice.
    """
    run_dir = new_run_dir(df.sparkSession, purpose)
    made = _MADE.get()
    if made is not None:
        made.append(run_dir)
    path = f"{run_dir}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def removed_afterwards(spark: SparkSession) -> Iterator[None]:
    """Remove what ``stored`` writes within the block at its end, once the results that read it are written."""
    made: list[str] = []
    before = _MADE.set(made)
    try:
        yield
    finally:
        _MADE.reset(before)
        for path in made:
            delete_path(spark, path)
