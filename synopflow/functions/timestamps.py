"""Observation time parsing and calendar fields.

Observation times arrive as ISO text with an offset, in two spellings of the
offset: ``+01:00`` (and ``Z``) or ``+0100``. A text is a valid time only when it
is exactly ``yyyy-MM-ddTHH:mm:ss`` followed by ``Z``, ``±HH:MM`` or ``±HHMM``;
everything else (spaces, day-first dates, missing offsets, impossible dates)
becomes NULL rather than an error, so one bad row never fails a job.

Calendar fields are computed from the instant, not from the session time
zone, so results are the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape of an observation time: date, 'T', time, then Z, ±HH:MM or ±HHMM.
OBSERVED_AT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2}|[+-]\d{4})$"
# Datetime patterns for the two offset spellings.
COLON_OFFSET_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"
COMPACT_OFFSET_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXX"

MICROS_PER_DAY = 86_400_000_000


def _as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def parse_observed_at(raw: Column | str) -> Column:
    """Instant (TIMESTAMP) of an observation time text, NULL when it is not valid."""
    text = _as_column(raw)
    parsed = F.coalesce(
        F.try_to_timestamp(text, F.lit(COLON_OFFSET_FORMAT)),
        F.try_to_timestamp(text, F.lit(COMPACT_OFFSET_FORMAT)),
    )
    return F.when(text.rlike(OBSERVED_AT_PATTERN), parsed)


def civil_date(ts: Column | str, time_zone: str = "UTC") -> Column:
    """Calendar date (DATE) of an instant in the given civil time zone.

    Independent of the session time zone: the instant is shifted by the zone's
    offset at that instant and the day is taken from epoch microseconds.
    """
    instant = _as_column(ts)
    if time_zone.upper() not in ("UTC", "Z", "GMT", "+00:00"):
        instant = F.from_utc_timestamp(instant, time_zone)
    days = F.floor(F.unix_micros(instant) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def calendar_columns(ts: Column | str, time_zone: str = "UTC") -> dict[str, Column]:
    """``year`` INT, ``month`` INT and ``day`` DATE of an instant in a civil time zone."""
    day = civil_date(ts, time_zone)
    return {"year": F.year(day), "month": F.month(day), "day": day}
