"""Route version history (SCD Type 2) and point-in-time queries.

A route's *timeline* has one row for its initial state and one per change timestamp. No-op changes are retained because
a late-arriving change can turn them into real ones. Rows that start a version carry its version number and end time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from routegraph.core.ordering import number_rows, add_running_totals
from routegraph.core.scratch import materialize
from routegraph.core.skew import join_aggregate, hot_keys
from routegraph.schemas import ROUTE_VALUE_COLUMNS

MOMENT = ("route_id", "changed_at")
_STATE = ("deleted", *ROUTE_VALUE_COLUMNS)


def build_timelines(states: DataFrame) -> DataFrame:
    """Build timelines from rows with ``route_id, changed_at, change_id, deleted`` and the route value columns.

    A null ``changed_at`` marks the initial state. For a given route and timestamp, the highest ``change_id`` is kept.
    ``states`` is read twice, first to detect hot keys: routes with too many changes for a single task.
    """
    hot_route_ids = hot_keys(states, "route_id")
    if not hot_route_ids:
        return _build_short_timelines(states)
    is_hot_key = isnull("route_id") | col("route_id").isin(*hot_route_ids).eqNullSafe(
        True
    )
    return _build_short_timelines(states.filter(~is_hot_key)).unionByName(
        _build_long_timelines(states.filter(is_hot_key))
    )


def _deduplicate_changes(states: DataFrame) -> DataFrame:
    latest = states.groupBy(*MOMENT).agg(
        F.max(struct("change_id", *_STATE)).alias("latest")
    )
    return latest.select(*MOMENT, "latest.*")


def _period_end_columns() -> list[Column]:
    """Return the ``valid_to`` and ``ended_by`` columns that a change sets on the previous version."""
    ended_by = when(col("deleted"), "delete").otherwise("update")
    return [col("changed_at").alias("valid_to"), ended_by.alias("ended_by")]


def _build_short_timelines(states: DataFrame) -> DataFrame:
    """Build timelines with window functions that share a single shuffle by route and a single sort."""
    state = struct(*_STATE)
    route_window = Window.partitionBy("route_id").orderBy("changed_at")
    is_change = isnotnull("route_id") & ~state.eqNullSafe(lag(state).over(route_window))
    deduplicated = _deduplicate_changes(states.repartition("route_id"))
    flagged = deduplicated.withColumn(
        "change", when(is_change, struct(*_period_end_columns()))
    )
    is_start = isnotnull("change") & ~col("deleted")
    version = count_if(is_start).over(
        route_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    next_change = expr(
        "lead(change) IGNORE NULLS OVER (PARTITION BY route_id ORDER BY changed_at)"
    )
    periods = flagged.withColumns(
        {
            "version": when(is_start, version.cast("int")),
            "end": when(is_start, next_change),
        }
    )
    return periods.select(*deduplicated.columns, "version", "end.*")


def _build_long_timelines(states: DataFrame) -> DataFrame:
    """Build timelines by self-joining on distributed row numbers, so a route's changes need not fit in one task."""
    numbered = number_rows(_deduplicate_changes(states), MOMENT, "number")
    state = struct(*_STATE)
    is_active = (~col("deleted")).cast("int")
    previous_states = numbered.select(
        "route_id", (col("number") + 1).alias("number"), state.alias("before")
    )
    with_previous = numbered.join(previous_states, ["route_id", "number"], "left")
    changes = with_previous.filter(~state.eqNullSafe(col("before"))).select(
        *MOMENT, "number", "deleted"
    )

    indexed_changes = materialize(
        add_running_totals(
            changes, ["number"], {"step": lit(1), "n_versions": is_active}
        )
    )
    next_changes = indexed_changes.select(
        "route_id", (col("step") - 1).alias("step"), *_period_end_columns()
    )
    version_starts = indexed_changes.filter(~col("deleted"))
    first_versions = version_starts.groupBy("route_id").agg(
        F.min("n_versions").alias("first")
    )
    version = (col("n_versions") - col("first") + 1).cast("int").alias("version")
    periods = join_aggregate(version_starts, first_versions, ["route_id"]).join(
        next_changes, ["route_id", "step"], "left"
    )
    return numbered.join(
        periods.select("number", version, "valid_to", "ended_by"), "number", "left"
    ).drop("number")


def build_route_versions(timeline: DataFrame) -> DataFrame:
    """Return one row per route and contiguous period of unchanged values. An unbounded start or end is null."""
    period_columns = [col("changed_at").alias("valid_from"), "valid_to", "ended_by"]
    return timeline.filter(isnotnull("version")).select(
        "route_id", "version", *period_columns, *ROUTE_VALUE_COLUMNS
    )


def routes_as_of(history: DataFrame, moment: datetime) -> DataFrame:
    """Return the routes table as of ``moment``, given the output of :func:`build_route_versions`.

    ``valid_from`` is inclusive and ``valid_to`` is exclusive.
    """
    is_future = col("valid_from") > moment
    is_expired = col("valid_to") <= moment
    return history.filter(~(is_future | is_expired).eqNullSafe(True)).select(
        "route_id", *ROUTE_VALUE_COLUMNS
    )
