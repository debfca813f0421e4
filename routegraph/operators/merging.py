"""Merge incoming batches and change feeds into the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when, zeroifnull

from routegraph.operators.cleaning import LOCATION_COLUMNS
from routegraph.operators.normalizing import assign_entity_ids
from routegraph.schemas import ROUTE_VALUE_COLUMNS

DELETE = "delete"


def merge_airports(airports: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert one incoming row per name. Existing airports keep their ids; new names get the next sequential ids.

    An incoming null never overwrites a stored value. ``status`` is inserted, updated or unchanged.
    """
    updates = incoming.select(
        "name", *[col(field).alias(f"new_{field}") for field in LOCATION_COLUMNS]
    )
    merged_location = [
        coalesce(f"new_{field}", field).alias(field) for field in LOCATION_COLUMNS
    ]
    status = when(
        struct(*merged_location) == struct(*LOCATION_COLUMNS), "unchanged"
    ).otherwise("updated")
    existing = airports.join(updates, "name", "left").select(
        "airport_id", "name", *merged_location, status.alias("status")
    )

    new_airports = incoming.join(
        airports.select("name").distinct(), "name", "left_anti"
    )
    max_id = airports.agg(zeroifnull(F.max("airport_id"))).scalar()
    inserted = assign_entity_ids(new_airports, ["name"], "_number").select(
        (max_id + col("_number")).alias("airport_id"),
        "name",
        *LOCATION_COLUMNS,
        lit("inserted").alias("status"),
    )
    return existing.unionByName(inserted)


def route_states(changes: DataFrame) -> DataFrame:
    """Return the route state after each change: the new values, or ``deleted`` with null values."""
    is_delete = col("op") == DELETE
    values = [when(~is_delete, col(name)).alias(name) for name in ROUTE_VALUE_COLUMNS]
    return changes.select(
        "route_id", "change_id", "changed_at", is_delete.alias("deleted"), *values
    )


def get_latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state per route, breaking ties by highest ``change_id``. Supports streaming DataFrames."""
    latest = F.max(struct("changed_at", "change_id", "deleted", *ROUTE_VALUE_COLUMNS))
    latest_per_route = states.groupBy("route_id").agg(latest.alias("_latest"))
    return latest_per_route.select("route_id", "_latest.*").select(*states.columns)


def merge_routes(routes: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each route's latest change. ``status`` is inserted, updated or unchanged; deleted routes are dropped."""
    before = routes.select("route_id", struct(*ROUTE_VALUE_COLUMNS).alias("before"))
    after = get_latest_states(route_states(changes)).select(
        "route_id", "deleted", struct(*ROUTE_VALUE_COLUMNS).alias("after")
    )
    has_changed = col("before") != col("after")
    status = (
        when(isnull("before"), "inserted")
        .when(has_changed, "updated")
        .otherwise("unchanged")
    )
    return (
        before.join(after, "route_id", "full")
        .filter(~col("deleted").eqNullSafe(True))
        .withColumn("values", coalesce("after", "before"))
        .select("route_id", "values.*", status.alias("status"))
    )
