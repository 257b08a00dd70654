"""Unit conversions applied to temperatures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offset between the kelvin and Celsius scales.
KELVIN_OFFSET = 273.15


def kelvin_to_celsius(kelvin: Column | str) -> Column:
    """Celsius DOUBLE from a kelvin value; NULL stays NULL and NaN stays NaN."""
    value = F.col(kelvin) if isinstance(kelvin, str) else kelvin
    return value.cast("double") - F.lit(KELVIN_OFFSET)
