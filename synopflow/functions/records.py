"""Expressions over the whole 82-field record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from synopflow.schema import COLUMN_NAMES, FLOAT_COLUMNS


def record_digest() -> Column:
    """SHA-256 of all 82 fields: equal for equal records, with NULL, NaN and zero equal to themselves."""
    fields = [(F.col(c) + F.lit(0).cast("float") if c in FLOAT_COLUMNS else F.col(c)).alias(c) for c in COLUMN_NAMES]
    return F.unhex(F.sha2(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}), 256))
