"""Column expressions for route endpoints, durations and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, date_from_unix_date, floor, unix_seconds, when

_SECONDS_PER_DAY = 86_400


def unordered_pair(
    left_col: str, right_col: str, aliases: tuple[str, str] = ("lo", "hi")
) -> list[Column]:
    """Return two columns in ascending order, so both directions of a route map to the same pair.

    ``least`` and ``greatest`` skip nulls and would turn a route with a null endpoint into a self-loop.
    """
    is_ordered = col(left_col) <= col(right_col)
    return [
        when(is_ordered, col(left_col)).otherwise(col(right_col)).alias(aliases[0]),
        when(is_ordered, col(right_col)).otherwise(col(left_col)).alias(aliases[1]),
    ]


def route_scope(dep_col: str = "dep_country", arr_col: str = "arr_country") -> Column:
    """Return ``Domestic`` if both locations are non-null and equal, otherwise ``International``."""
    return when(col(dep_col) == col(arr_col), "Domestic").otherwise("International")


def usable_weight(column: str = "flight_duration") -> Column:
    """Return the route weight if positive, otherwise null. Zero and negative values mean "not recorded"."""
    return when(col(column) > 0, col(column))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
