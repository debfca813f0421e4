"""Reconcile a full delivery with the stored graph at the service level.

A *service* is keyed by its stripped airline, departure and arrival names, because a delivery has no ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    collect_set,
    concat,
    count_if,
    isnotnull,
    lit,
    sort_array,
    when,
)

from routegraph.functions.aggregates import total
from routegraph.functions.text import equipment_types
from routegraph.graph import ARRIVAL, DEPARTURE, OPERATOR, RouteGraph
from routegraph.operators.cleaning import strip_cells

SERVICE_KEY = ("airline_name", "dep_name", "arr_name")
COUNT_COLUMNS = ("n_stored", "n_delivered")
_AIRCRAFT_TYPE_COLUMNS = ("stored_types", "delivered_types")


def aggregate_services(graph: RouteGraph, records: DataFrame) -> DataFrame:
    """Return each service's stored and delivered row counts and its distinct ``stored_types`` and ``delivered_types``.

    Rows with a null name or an id that does not resolve to one are also counted. With map-side aggregation, a task
    shuffles each service key once, with its distinct equipment lists, regardless of the number of rows and types.
    """
    routes = graph.routes
    for role in (DEPARTURE, ARRIVAL, OPERATOR):
        routes = graph.with_properties(routes, role, ["name"], "left")
    stored, delivered = (
        df.select(*SERVICE_KEY, "equipment", lit(side).alias("side"))
        for side, df in enumerate((routes, records))
    )
    aggregations = []
    for side, (count_column, types_column) in enumerate(
        zip(COUNT_COLUMNS, _AIRCRAFT_TYPE_COLUMNS)
    ):
        matches_side = col("side") == side
        equipment_lists = collect_set(
            when(matches_side & _has_service_key(), col("equipment"))
        )
        aggregations += [
            count_if(matches_side).alias(count_column),
            equipment_types(array_join(equipment_lists, ";")).alias(types_column),
        ]
    return (
        strip_cells(stored.union(delivered), SERVICE_KEY)
        .groupBy(*SERVICE_KEY)
        .agg(*aggregations)
    )


def count_rows_without_service() -> dict[str, Column]:
    """Return expressions over :func:`aggregate_services` output that count each side's rows with an incomplete key."""
    return {
        count_column: total(count_column, where=~_has_service_key())
        for count_column in COUNT_COLUMNS
    }


def service_differences(service_stats: DataFrame) -> DataFrame:
    """Return the services whose row counts or aircraft types differ, labelled as added, withdrawn or changed."""

    def format_difference(left: str, right: str) -> Column:
        return array_join(sort_array(array_except(left, right)), ";")

    n_stored, n_delivered = map(col, COUNT_COLUMNS)
    change_type = (
        when(n_stored == 0, "added")
        .when(n_delivered == 0, "withdrawn")
        .otherwise("changed")
    )
    return (
        service_stats.filter(_has_service_key())
        .withColumns(
            {
                "types_added": format_difference(*reversed(_AIRCRAFT_TYPE_COLUMNS)),
                "types_dropped": format_difference(*_AIRCRAFT_TYPE_COLUMNS),
            }
        )
        .filter(
            (n_stored != n_delivered) | (concat("types_added", "types_dropped") != "")
        )
        .select(
            *SERVICE_KEY,
            change_type.alias("change"),
            *COUNT_COLUMNS,
            "types_added",
            "types_dropped",
        )
    )


def _has_service_key() -> Column:
    has_airline, has_departure, has_arrival = map(isnotnull, SERVICE_KEY)
    return has_airline & has_departure & has_arrival
