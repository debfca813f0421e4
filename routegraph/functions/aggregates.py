"""Aggregate expressions shared by the reports. Both support map-side partial aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, when, zeroifnull


def total(column: Column | str, where: Column | None = None) -> Column:
    """Sum ``column``, optionally filtered by ``where``. Return 0 instead of null if no rows match."""
    column = col(column) if isinstance(column, str) else column
    return zeroifnull(F.sum(column if where is None else when(where, column)))


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return the non-null value with the highest count, given one row per value. Ties go to the lowest value."""
    return F.min(when(isnotnull(value_col), struct(-col(count_col), value_col)))[
        value_col
    ]
