"""Streaming jobs that consume the route change feed.

The feed contains duplicates and rows that arrive weeks late, and no change may be dropped. These streams
therefore set no watermark, and their state grows with the number of routes or changes processed.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, lit, unix_micros, when

from routegraph.core.scratch import materialize
from routegraph.functions.routes import utc_date
from routegraph.graph import RouteGraph
from routegraph.operators.degrees import (
    MAJOR_HUB_DEGREE,
    total_degrees,
    explode_endpoints,
)
from routegraph.operators.merging import DELETE, get_latest_states, route_states
from routegraph.sources.store import PendingVersion
from routegraph.streaming.runner import (
    StreamJob,
    add_to_stored_totals,
    commit_batches,
    open_store,
    materialize_batch,
)


def follow_route_states(
    changes: DataFrame, output: str, interval: str | None = None
) -> StreamJob:
    """Upsert the latest state of each changed route into ``route_states``.

    A deleted route is kept as a tombstone marked ``deleted``, so that an older change cannot restore it.
    """
    states = get_latest_states(route_states(changes))
    store = open_store(changes.sparkSession, output, {"route_states": states.schema})

    def write_batch(batch: DataFrame, pending: PendingVersion) -> None:
        # A stateful stream ignores the rebalance hint, but its state is already partitioned by route.
        pending.upsert("route_states", batch, ["route_id"], shuffled=True)

    return StreamJob(
        commit_batches(states, store, write_batch, "update", interval),
        store,
        "route_states",
        ["route_id"],
    )


def follow_degrees(
    changes: DataFrame,
    graph: RouteGraph,
    output: str,
    interval: str | None = None,
    hub_degree: int = MAJOR_HUB_DEGREE,
) -> StreamJob:
    """Maintain each airport's degree and major-hub status in ``degrees``, initialized from ``graph``.

    Each batch decrements the degrees of its routes' old endpoints and increments those of the new ones. The graph is
    loaded once into bucketed tables; after that, a batch reads only the buckets for its own routes and airports.
    """
    edge_columns = ["route_id", "dep_airport_id", "arr_airport_id"]
    states = get_latest_states(route_states(changes)).select(*edge_columns)
    degrees_schema = "airport_id bigint, degree_before bigint, degree_after bigint, major_hub boolean"
    store = open_store(
        changes.sparkSession,
        output,
        {"route_ends": states.schema, "degrees": degrees_schema},
    )
    is_major_hub = (col("degree_after") >= hub_degree).alias("major_hub")
    if store.last_version() is None:
        baseline = total_degrees(graph).toDF("airport_id", "degree_before")
        initial_degrees = baseline.withColumn("degree_after", col("degree_before"))
        with store.commit() as initial_version:
            initial_version.upsert(
                "route_ends", graph.routes.select(*edge_columns), ["route_id"]
            )
            initial_version.upsert(
                "degrees", initial_degrees.select("*", is_major_hub), ["airport_id"]
            )

    def write_batch(batch: DataFrame, pending: PendingVersion) -> None:
        new_routes = materialize_batch(batch, store)
        old_routes = store.read(
            "route_ends", ["route_id"], new_routes.select("route_id")
        )
        signed = materialize(
            new_routes.withColumn("sign", lit(1)).unionByName(
                old_routes.withColumn("sign", lit(-1))
            )
        )
        # Every airport has a row in degrees, so this lookup also identifies which endpoints are known airports.
        stored = materialize(
            store.read(
                "degrees", ["airport_id"], signed.select(explode_endpoints()).dropna()
            )
        )
        edges = replace(graph.with_routes(signed), airports=stored).edges()
        deltas = (
            edges.select(explode_endpoints(), "sign")
            .groupBy("airport_id")
            .agg(F.sum("sign").alias("shift"))
        )
        totals = stored.join(deltas, "airport_id").withColumn(
            "degree_after", col("degree_after") + col("shift")
        )
        pending.upsert("route_ends", new_routes, ["route_id"])
        pending.upsert(
            "degrees",
            totals.select("airport_id", "degree_before", "degree_after", is_major_hub),
            ["airport_id"],
        )

    return StreamJob(
        commit_batches(states, store, write_batch, "update", interval),
        store,
        "degrees",
        ["airport_id"],
    )


def follow_daily_changes(
    changes: DataFrame,
    output: str,
    interval: str | None = None,
    allowed_delay: timedelta = timedelta(hours=24),
) -> StreamJob:
    """Count each airline's upserts, deletes and distinct routes per UTC day in ``daily_changes``.

    Redelivered changes are deduplicated. A change received more than ``allowed_delay`` after it was made goes to
    ``late_changes`` instead; lateness depends only on the row's timestamps, never on processing time.
    """
    key = ["change_date", "airline_id"]
    counts_schema = "change_date date, airline_id bigint, n_upserts bigint, n_deletes bigint, n_routes bigint"
    store = open_store(
        changes.sparkSession,
        output,
        {"daily_changes": counts_schema, "late_changes": changes.schema},
    )

    # Each on-time change emits two events: one for the operation, and one marking its route as changed that day.
    # A single stateful operator deduplicates the events, so that all three counts are additive.
    delay = unix_micros("received_at") - unix_micros("changed_at")
    is_late = delay > allowed_delay // timedelta(microseconds=1)
    operation = when(col("op") == DELETE, "deletes").otherwise("upserts")
    event_kinds = when(is_late, array(lit("late"))).otherwise(
        array(operation, lit("routes"))
    )
    events = (
        changes.select(
            "*",
            utc_date("changed_at").alias("change_date"),
            explode(event_kinds).alias("kind"),
        )
        .withColumn(
            "subject",
            when(col("kind") == "routes", col("route_id")).otherwise(col("change_id")),
        )
        .dropDuplicates([*key, "kind", "subject"])
    )
    count_exprs = [
        count_if(col("kind") == kind).alias(f"n_{kind}")
        for kind in ("upserts", "deletes", "routes")
    ]

    def write_batch(batch: DataFrame, pending: PendingVersion) -> None:
        new_events = materialize_batch(batch, store)
        pending.append(
            "late_changes",
            new_events.filter(col("kind") == "late").select(*changes.columns),
        )
        increments = (
            new_events.filter(col("kind") != "late").groupBy(*key).agg(*count_exprs)
        )
        pending.upsert(
            "daily_changes",
            add_to_stored_totals(store, "daily_changes", key, increments),
            key,
        )

    return StreamJob(
        commit_batches(events, store, write_batch, interval=interval),
        store,
        "daily_changes",
        key,
    )
