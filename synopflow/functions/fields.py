"""Field-level helpers for the fused trailing field of the observation record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def month_of_year(fused: Column | str) -> Column:
    """INT read from the text before the first comma (all of it without a comma), else NULL."""
    text = _as_column(fused)
    return F.trim(F.substring_index(text, ",", 1)).try_cast("int")


def source_row_index(fused: Column | str) -> Column:
    """BIGINT read from the text after the last comma; NULL without a comma or when not an integer."""
    text = _as_column(fused)
    tail = F.trim(F.substring_index(text, ",", -1))
    return F.when(F.instr(text, ",") > 0, tail.try_cast("bigint"))


def split_month_and_index(fused: Column | str = "month_and_index") -> dict[str, Column]:
    """``month_of_year`` and ``row_index`` columns split from a fused ``"7,123"`` field."""
    return {"month_of_year": month_of_year(fused), "row_index": source_row_index(fused)}
