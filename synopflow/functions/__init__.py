"""Column functions: time parsing, calendar fields, units and field splitting.

Every function returns a built-in Spark expression, so they run inside
whole-stage code generation on the executors.
"""

from synopflow.functions.fields import month_of_year, source_row_index, split_month_and_index
from synopflow.functions.timestamps import (
    calendar_columns,
    civil_date,
    parse_observed_at,
)
from synopflow.functions.units import KELVIN_OFFSET, kelvin_to_celsius

__all__ = [
    "KELVIN_OFFSET",
    "calendar_columns",
    "civil_date",
    "kelvin_to_celsius",
    "month_of_year",
    "parse_observed_at",
    "source_row_index",
    "split_month_and_index",
]
