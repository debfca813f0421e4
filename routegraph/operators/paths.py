"""Find all paths between two airports within a maximum number of hops.

A *path* may revisit an airport, including its endpoints, but never uses an edge twice. Parallel edges
are merged into one arc before the search, and a path may use that arc up to ``multiplicity`` times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_remove,
    col,
    count,
    count_if,
    lit,
    size,
    struct,
    when,
)

from routegraph.core.concurrency import run_concurrently
from routegraph.core.ordering import top_k_per_group
from routegraph.core.reshaping import union_all
from routegraph.core.scratch import materialize
from routegraph.core.skew import repartition_by_key
from routegraph.graph import RouteGraph

SEQUENCE_SEPARATOR = " > "
_HOP_COLUMNS = {1: "one_hop", 2: "two_hops", 3: "three_hops"}


def bounded_paths(
    graph: RouteGraph, source: str, target: str, min_hops: int = 1, max_hops: int = 3
) -> DataFrame:
    """Return the distinct airport name sequences from any airport named ``source`` to any named ``target``."""
    sequences = _find_name_sequences(graph, source, target, min_hops, max_hops)
    return sequences.select(
        "hops", array_join("names", SEQUENCE_SEPARATOR).alias("route_sequence")
    )


def bounded_path_count(
    graph: RouteGraph, source: str, target: str, min_hops: int = 1, max_hops: int = 3
) -> DataFrame:
    """Return one row counting the sequences from :func:`bounded_paths`, in total and by length."""
    counts_by_length = [
        count_if(col("hops") == hops).alias(_HOP_COLUMNS.get(hops, f"hops_{hops}"))
        for hops in range(min_hops, max_hops + 1)
    ]
    sequences = _find_name_sequences(graph, source, target, min_hops, max_hops)
    return sequences.agg(count("*").alias("distinct_routes"), *counts_by_length)


def single_carrier_paths(
    graph: RouteGraph, source: str, target: str, max_hops: int = 3
) -> DataFrame:
    """The airlines that connect two airports on their own, with their distinct sequences and fewest flights."""
    per_airline = (
        _find_name_sequences(graph, source, target, 1, max_hops, same=["airline_id"])
        .groupBy("airline_id")
        .agg(count("*").alias("distinct_routes"), F.min("hops").alias("min_hops"))
    )
    return graph.airlines.select("airline_id", "name").join(per_airline, "airline_id")


def _find_name_sequences(
    graph: RouteGraph,
    source: str,
    target: str,
    min_hops: int,
    max_hops: int,
    same: Sequence[str] = (),
) -> DataFrame:
    """Return distinct ``hops, names`` rows for paths whose edges all match on the ``same`` columns."""
    if not 1 <= min_hops <= max_hops:
        raise ValueError("Expected 1 <= min_hops <= max_hops")
    candidate_arcs = _find_candidate_arcs(graph, source, target, max_hops, same)
    # Keeping ``max_hops`` final arcs per airport is enough: all lead to the same name, and no path can exhaust them.
    final_arcs = top_k_per_group(
        candidate_arcs.filter(col("to_go") == 0), ["src", *same], ["dst"], max_hops
    )
    paths = graph.nodes(source).select(
        col("node").alias("src"),
        array(lit(source)).alias("names"),
        array().cast("array<struct<src: bigint, dst: bigint>>").alias("steps"),
    )
    completed_paths = []
    for hops in range(1, max_hops + 1):
        paths = _extend_paths(
            paths,
            candidate_arcs if hops < max_hops else final_arcs,
            max_hops - hops,
            same,
        )
        if hops >= min_hops:
            completed_paths.append(
                paths.filter("arrived").select(*same, lit(hops).alias("hops"), "names")
            )
        if hops < max_hops - 1:
            # Deduplicate paths that differ only in which same-named airport they passed through.
            paths = repartition_by_key(paths, *paths.columns).distinct()
    return union_all(completed_paths).distinct()


def _extend_paths(
    paths: DataFrame,
    candidate_arcs: DataFrame,
    remaining_hops: int,
    same: Sequence[str],
) -> DataFrame:
    """Extend each path by one hop, after which up to ``remaining_hops`` more may follow.

    The ``steps`` column tracks the arcs that a path has used and could still revisit.
    """
    arcs = candidate_arcs.filter(col("to_go") <= remaining_hops)
    step = struct("src", "dst")
    prior_uses = size("steps") - size(array_remove("steps", step))
    can_revisit = (
        when(col("src") == col("dst"), 1).otherwise(2) + col("to_go") <= remaining_hops
    )
    return (
        paths.join(
            arcs, [column for column in ("src", *same) if column in paths.columns]
        )
        .filter(prior_uses < col("multiplicity"))
        .select(
            col("dst").alias("src"),
            *same,
            array_append("names", col("name")).alias("names"),
            when(can_revisit, array_append("steps", step))
            .otherwise(col("steps"))
            .alias("steps"),
            (col("to_go") == 0).alias("arrived"),
        )
    )


def _find_candidate_arcs(
    graph: RouteGraph, source: str, target: str, max_hops: int, same: Sequence[str]
) -> DataFrame:
    """Return the arcs usable within ``max_hops``, with their destination's ``name`` and hops to the target (``to_go``).

    A bidirectional BFS searches halfway from each endpoint. Unvisited airports get the search radius plus
    one as their distance. This is a lower bound, so no valid path is lost when the routes of intermediate
    hubs are pruned during the scan.
    """
    forward_radius = (max_hops - 1) // 2
    backward_radius = max_hops - 1 - forward_radius
    distances = run_concurrently(
        graph.routes.sparkSession,
        {
            "source": lambda: _find_nodes_within_hops(
                graph, source, forward_radius, "dep_airport_id", "arr_airport_id"
            ),
            "target": lambda: _find_nodes_within_hops(
                graph, target, backward_radius, "arr_airport_id", "dep_airport_id"
            ),
        },
    )
    routes = (
        graph.routes.join(
            distances["source"].toDF("dep_airport_id", "so_far"),
            "dep_airport_id",
            "left",
        )
        .join(
            distances["target"].toDF("arr_airport_id", "to_go"),
            "arr_airport_id",
            "left",
        )
        .fillna({"so_far": forward_radius + 1, "to_go": backward_radius + 1})
        .filter(col("so_far") + 1 + col("to_go") <= max_hops)
    )
    arcs = graph.with_routes(routes).arcs(per=[*same, "to_go"])
    return materialize(
        arcs.join(graph.airports.select(col("airport_id").alias("dst"), "name"), "dst")
    )


def _find_nodes_within_hops(
    graph: RouteGraph, name: str, radius: int, from_column: str, to_column: str
) -> DataFrame:
    """Return ``node, hops`` for the ids within ``radius`` hops of any airport named ``name``."""
    visited = graph.nodes(name).withColumn("hops", lit(0))
    for hops in range(radius):
        frontier = visited.filter(col("hops") == hops).select(
            col("node").alias(from_column)
        )
        neighbours = graph.routes.join(frontier, from_column, "left_semi").select(
            to_column, lit(hops + 1)
        )
        visited = materialize(
            visited.union(neighbours).groupBy("node").agg(F.min("hops").alias("hops"))
        )
    return visited
