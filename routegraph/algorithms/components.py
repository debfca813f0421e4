"""Connected and strongly connected components."""

from __future__ import annotations

import math
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, min_by, when

from routegraph.algorithms.iteration import (
    adjacency,
    lot,
    own,
    repeat_step,
    iterate_until_converged,
    add_self_loops,
)
from routegraph.algorithms.kernels import forest
from routegraph.core.scratch import materialize, stage
from routegraph.core.skew import join_aggregate, get_shuffle_partitions
from routegraph.functions.routes import unordered_pair
from routegraph.graph import RouteGraph

MIN_LINKS_PER_TASK = 100_000
_ENDS = ("src", "dst")
_STEPS_PER_SAVE = 3


def connected_components(graph: RouteGraph) -> DataFrame:
    """Return each airport's weakly connected component: its id (the lowest airport id) and its size."""
    labels = component_labels(get_airport_pairs(graph))
    return assign_component_ids(graph.nodes(), labels).toDF(
        "airport_id", "component_id", "component_size"
    )


def strongly_connected_components(graph: RouteGraph) -> DataFrame:
    """Return each airport's strongly connected component: its id (the lowest airport id) and its size.

    Airports connected by two-way routes are contracted first, which leaves few one-way edges to process.
    """
    pairs = materialize(get_airport_pairs(graph))
    self_labels = graph.nodes().withColumn("label", F.col("node"))
    contracted = materialize(
        compose_labels(
            self_labels,
            component_labels(pairs.filter(F.col("forward") & F.col("backward"))),
        )
    )
    labels = compose_labels(
        contracted,
        _compute_scc_labels(
            relabel_edges(
                pairs.filter(F.col("forward") != F.col("backward")), contracted
            )
        ),
    )
    return assign_component_ids(graph.nodes(), labels).toDF(
        "airport_id", "component_id", "component_size"
    )


def get_airport_pairs(graph: RouteGraph) -> DataFrame:
    """Return distinct unordered route endpoints with ``forward`` and ``backward`` flags, excluding self-loops."""
    is_forward = F.col("dep_airport_id") < F.col("arr_airport_id")
    pairs = (
        graph.routes.filter(F.col("dep_airport_id") != F.col("arr_airport_id"))
        .groupBy(*unordered_pair("dep_airport_id", "arr_airport_id", _ENDS))
        .agg(
            bool_or(is_forward).alias("forward"), bool_or(~is_forward).alias("backward")
        )
    )
    return graph.between_airports(pairs, *_ENDS)


def component_labels(edges: DataFrame) -> DataFrame:
    """Return ``node, label`` for the endpoints of undirected ``src, dst`` edges; a label is a node of the component.

    Edges are partitioned round-robin, and each task reduces its partition to star graphs. Each node is
    then labelled with the first of its star centres in a random order, and the stars' edges are
    relabelled. This contracts the graph by at least a constant factor regardless of topology, so even a
    long chain needs only a logarithmic number of passes (Bögeholz, Brand and Todor, ICDE 2020).
    """
    remaining = stage(edges.select(*_ENDS))
    mappings = []
    while remaining.count:
        n_tasks = min(
            math.ceil(remaining.count / MIN_LINKS_PER_TASK),
            get_shuffle_partitions(edges.sparkSession),
        )
        reduce_partition = partial(forest.stars, len(mappings))
        partitioned = remaining.rows.repartition(n_tasks)
        stars = stage(
            partitioned.mapInArrow(
                reduce_partition, "node bigint, centre bigint, lot bigint"
            )
        )
        mapping = stage(
            stars.rows.groupBy("node").agg(min_by("centre", "lot").alias("label"))
        )
        mappings.append(mapping.rows)
        if mapping.count == stars.count:
            # No node belongs to more than one star, so each star is a complete component.
            break
        relabelled = relabel_edges(stars.rows.drop("lot").toDF(*_ENDS), mappings[-1])
        previous = remaining
        remaining = stage(relabelled.select(*unordered_pair(*_ENDS, _ENDS)).distinct())
        previous.discard()
        stars.discard()
    labels = mappings.pop() if mappings else remaining.rows.toDF("node", "label")
    while mappings:
        labels = compose_labels(mappings.pop(), labels)
    return labels


def assign_component_ids(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each ``node`` with its component's ``lowest`` id and ``size``. Unlabelled nodes are singletons."""
    members = materialize(
        nodes.join(labels, "node", "left").select(
            "node", coalesce("label", "node").alias("label")
        )
    )
    component_stats = members.groupBy("label").agg(
        F.min("node").alias("lowest"), F.count("*").alias("size")
    )
    return join_aggregate(members, component_stats, ["label"]).drop("label")


def compose_labels(first: DataFrame, second: DataFrame) -> DataFrame:
    """Compose two ``node, label`` mappings. Labels with no entry in ``second`` are unchanged."""
    joined = join_aggregate(first, second.toDF("label", "next"), ["label"], "left")
    return joined.select("node", coalesce("next", "label").alias("label"))


def relabel_edges(
    edges: DataFrame, labels: DataFrame, ends: tuple[str, str] = _ENDS
) -> DataFrame:
    """Replace both endpoints of each edge with their labels and drop self-loops."""
    for endpoint in ends:
        labelled = edges.join(labels.toDF(endpoint, "label"), endpoint, "left")
        edges = labelled.withColumn(endpoint, coalesce("label", endpoint)).drop("label")
    return edges.filter(F.col(ends[0]) != F.col(ends[1]))


def _compute_scc_labels(edges: DataFrame) -> DataFrame:
    """Return ``node, label`` for the strongly connected components of edges flagged ``forward`` or ``backward``.

    Find each node's minimum ancestor and minimum descendant under a random ordering. If they are
    the same node, it becomes the component label. Nodes that differ in either value cannot be in the
    same component, so the edges between them are dropped and the search repeats on the remainder.
    """
    edges = edges.select("src", "dst", "forward", "backward")
    symmetric = edges.union(edges.select("dst", "src", "backward", "forward"))
    remaining = stage(
        symmetric.groupBy(*_ENDS).agg(
            *[bool_or(flag).alias(flag) for flag in ("forward", "backward")]
        )
    )
    labels = remaining.rows.select(
        F.col("src").alias("node"), F.col("src").alias("label")
    ).limit(0)
    for seed in count():
        if not remaining.count:
            return labels
        candidates = _find_min_ancestor_and_descendant(remaining.rows, seed)
        is_resolved = F.col("ancestor") == F.col("descendant")
        labels = labels.union(candidates.filter(is_resolved).select("node", "ancestor"))
        unresolved = candidates.filter(~is_resolved)
        active_edges = remaining.rows.join(
            unresolved.withColumnRenamed("node", "src"), "src"
        ).join(
            unresolved.withColumnRenamed("node", "dst"),
            ["dst", "ancestor", "descendant"],
            "left_semi",
        )
        remaining = stage(active_edges.select(*remaining.rows.columns))


def _find_min_ancestor_and_descendant(arcs: DataFrame, seed: int) -> DataFrame:
    """Return each ``node`` with its minimum ``ancestor`` and ``descendant`` under the seeded random ordering."""
    direction_flags = {"ancestor": "forward", "descendant": "backward"}
    nodes = arcs.select(F.col("src").alias("node")).distinct()
    min_aggs = {
        col: min_by(col, when(F.col("stay") | F.col(flag), lot(seed, col)))
        for col, flag in direction_flags.items()
    }
    changed = (min_aggs["ancestor"] != own("ancestor")) | (
        min_aggs["descendant"] != own("descendant")
    )
    with adjacency(add_self_loops(arcs, nodes)) as network:

        def propagate(state: DataFrame) -> DataFrame:
            messages = network.send(state.select("node", *direction_flags)).groupBy(
                "node"
            )
            return messages.agg(
                *[agg.alias(col) for col, agg in min_aggs.items()],
                changed.alias("changed"),
            )

        def shortcut_and_propagate(state: DataFrame) -> DataFrame:
            # Pointer jumping: reachability is transitive, so long one-way chains converge in few passes.
            jumped = state
            for col in direction_flags:
                pointers = state.select(
                    F.col("node").alias(col), F.col(col).alias("further")
                )
                jumped = (
                    jumped.join(pointers, col)
                    .drop(col)
                    .withColumnRenamed("further", col)
                )
            return repeat_step(propagate, _STEPS_PER_SAVE)(jumped)

        initial_state = nodes.select(
            "node", *[F.col("node").alias(col) for col in direction_flags]
        )
        return iterate_until_converged(
            materialize(propagate(initial_state)), shortcut_and_propagate
        )
