"""Weighted shortest paths with no hop limit.

Dijkstra's algorithm finalizes one airport at a time. Relaxing the edges of all updated airports in
parallel (Bellman-Ford) finds the same costs in as many iterations as the longest optimal path has hops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from routegraph.algorithms.iteration import (
    Adjacency,
    adjacency,
    iterate,
    own,
    repeat_step,
    iterate_until_converged,
    add_self_loops,
)
from routegraph.core.reports import report
from routegraph.functions.routes import usable_weight
from routegraph.graph import RouteGraph
from routegraph.operators.paths import SEQUENCE_SEPARATOR

_STEPS_PER_CHECKPOINT = 4


def shortest_path(
    graph: RouteGraph, source: str, target: str, weight: str | None = "flight_duration"
) -> DataFrame:
    """Return the lowest-cost path between two airport names, if any, as ``total_cost, hops, route_sequence``.

    Routes without a positive ``weight`` are excluded and counted in ``shortest_path_report``. If ``weight``
    is None, every flight costs 1. Ties are broken by fewest hops, then by the lowest sequence of airport ids.
    """
    if weight:
        n_excluded = graph.routes.filter(usable_weight(weight).isNull()).count()
        report(graph.routes.sparkSession, "shortest_path", routes_left_out=n_excluded)
        edges = graph.legs(weight)
    else:
        edges = graph.arcs().select("src", "dst", lit(1).cast("bigint").alias("weight"))

    zero_cost = lit(0).cast(edges.schema["weight"].dataType)
    initial_state = graph.nodes(source).select(
        "node",
        struct(
            zero_cost.alias("cost"), lit(0).alias("hops"), array("node").alias("path")
        ).alias("best"),
        lit(True).alias("changed"),
    )
    nodes = graph.airports.select(
        col("airport_id").alias("node"), (col("name") == target).alias("goal")
    )
    metrics = {
        "arrival": F.min(when(col("goal"), col("best.cost"))),
        "open": F.min(when(col("changed"), col("best.cost"))),
    }
    # Carry the goal flag on the edges so a target is detected in the step that first reaches it.
    edges = edges.join(nodes.withColumnRenamed("node", "dst"), "dst")
    cost_bound = None
    with adjacency(add_self_loops(edges, nodes)) as network:
        for staged in iterate(
            initial_state,
            repeat_step(
                lambda state: _relax_edges(network, state, cost_bound),
                _STEPS_PER_CHECKPOINT,
            ),
            metrics,
        ):
            cost_bound, min_frontier_cost = (
                staged.metrics["arrival"],
                staged.metrics["open"],
            )
            if min_frontier_cost is None or (
                cost_bound is not None and min_frontier_cost >= cost_bound
            ):
                break

    path_nodes = (
        staged.rows.filter("goal")
        .orderBy("best")
        .limit(1)
        .select(
            col("best.cost").alias("total_cost"),
            "best.hops",
            posexplode("best.path").alias("place", "airport_id"),
        )
    )
    ordered_names = sort_array(collect_list(struct("place", "name")))["name"]
    return (
        path_nodes.join(graph.airports, "airport_id")
        .groupBy("total_cost", "hops")
        .agg(array_join(ordered_names, SEQUENCE_SEPARATOR).alias("route_sequence"))
    )


def travel_times(graph: RouteGraph, source: str) -> DataFrame:
    """Every airport's fewest flights and least flying time from the airports called ``source``.

    The two may come from different paths: flights without a usable duration count for the first only.
    """
    initial_state = graph.nodes(source).select(
        "node",
        lit(0).alias("min_hops"),
        lit(0).cast("bigint").alias("min_minutes"),
        lit(True).alias("changed"),
    )
    min_hops = F.min(col("min_hops") + when(col("stay"), 0).otherwise(1))
    min_minutes = F.min(
        col("min_minutes") + when(col("stay"), 0).otherwise(col("weight"))
    )
    changed = ~(
        min_hops.eqNullSafe(own("min_hops"))
        & min_minutes.eqNullSafe(own("min_minutes"))
    )
    edges = graph.arcs(weight="flight_duration").drop("multiplicity")
    with adjacency(add_self_loops(edges, graph.nodes())) as network:

        def relax(state: DataFrame) -> DataFrame:
            messages = network.send(state).filter(col("stay") | col("changed"))
            return (
                messages.groupBy("node")
                .agg(min_hops, min_minutes, changed)
                .toDF(*initial_state.columns)
            )

        distances = iterate_until_converged(
            initial_state, repeat_step(relax, _STEPS_PER_CHECKPOINT)
        )
    return (
        graph.nodes()
        .join(distances, "node", "left")
        .withColumnRenamed("node", "airport_id")
    )


def _relax_edges(
    network: Adjacency, state: DataFrame, cost_bound: float | None
) -> DataFrame:
    """Extend each newly improved path by one hop, pruning candidates that cost more than ``cost_bound``."""
    cost = col("best.cost") + col("weight")
    should_extend = (
        col("changed") if cost_bound is None else col("changed") & (cost <= cost_bound)
    )
    candidate = struct(
        cost.alias("cost"),
        (col("best.hops") + 1).alias("hops"),
        array_append("best.path", col("node")).alias("path"),
    )
    best = F.min(when(col("stay"), col("best")).otherwise(candidate))
    return (
        network.send(state.select("node", "best", "changed"))
        .filter(col("stay") | should_extend)
        .groupBy("node")
        .agg(
            best.alias("best"),
            (~best.eqNullSafe(own("best"))).alias("changed"),
            F.max("goal").alias("goal"),
        )
    )
