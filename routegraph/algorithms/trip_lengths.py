"""The fewest flights between many given pairs of airports, without a search of the whole network for each.

One search from and to the largest hubs, a bit for each, gives every pair its best way through any of them (Farhan
et al., 2019). A shorter way must avoid them all. It is looked for from both ends of the pair, always extending the
end that has fewer routes ahead, and only for as long as it could still be shorter. Any number of searches may
stand at the same airport, so they are dealt to the tasks by their pair and the airport's routes follow them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrays_zip,
    bit_or,
    bitwise_not,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    flatten,
    inline,
    isnull,
    least,
    lit,
    struct,
    transform,
    when,
    zeroifnull,
)

from routegraph.algorithms.iteration import adjacency, own, add_self_loops
from routegraph.core.ordering import top_k
from routegraph.core.reshaping import create_literal_table, union_all
from routegraph.core.scratch import materialize, stage
from routegraph.core.skew import (
    can_broadcast,
    join_broadcast_or_salted,
    look_up,
    one_shard,
    shard_count,
)
from routegraph.functions.aggregates import total

# Limited to one hub per bit of a positive signed 64-bit integer.
N_HUBS = 63
# Each node's adjacency list is split into shards of at most roughly this many edges.
ARCS_PER_LIST = 10_000
_STEPS_PER_SAVE = 4
_PAIR = ["origin", "destination"]
_WAYS = {"from_hubs": True, "to_hubs": False}


def fewest_hops(arcs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return ``origin, destination, hops`` over distinct ``src, dst`` edges; ``hops`` is null only if unreachable.

    ``pairs`` must be distinct, and each origin must differ from its destination.
    """
    forward_edges = materialize(
        arcs.filter(col("src") != col("dst")).select(
            "src", "dst", lit(True).alias("forward")
        )
    )
    all_edges = forward_edges.union(forward_edges.select("dst", "src", ~col("forward")))
    degrees = materialize(all_edges.groupBy(col("src").alias("node")).count())
    hubs = [row.node for row in top_k(degrees, "count", N_HUBS, ["node"]).collect()]
    hub_distances = _compute_hub_distances(all_edges, degrees.select("node"), hubs)
    lookups = {
        endpoint: hub_distances.select(col("node").alias(endpoint), direction)
        for endpoint, direction in zip(_PAIR, ("to_hubs", "from_hubs"))
    }
    labeled_pairs = look_up(pairs.select(*_PAIR), lookups)

    def get_hops_via_hubs(to_hub: Column) -> Column:
        return transform(
            "from_hubs",
            lambda from_hub: when(
                to_hub.hubs.bitwiseAND(from_hub.hubs) != 0, to_hub.hops + from_hub.hops
            ),
        )

    upper_bounds = labeled_pairs.select(
        *_PAIR,
        array_min(flatten(transform("to_hubs", get_hops_via_hubs))).alias("hops"),
    )
    return _tighten_distance_bounds(
        all_edges.filter(~col("src").isin(*hubs) & ~col("dst").isin(*hubs)),
        upper_bounds,
    )


def _compute_hub_distances(
    arcs: DataFrame, nodes: DataFrame, hubs: list[int]
) -> DataFrame:
    """Return ``node, from_hubs, to_hubs``, listing per ``hops`` the ``hubs`` bitmask at exactly that distance, if any.

    Nodes propagate only newly reached hubs. The state is a few bitmasks per node; earlier levels stay in staged tables.
    """
    seed_rows = [(hub, *[1 << bit] * 4) for bit, hub in enumerate(hubs)]
    mask_schema = ", ".join(
        f"{direction} bigint, {direction}_0 bigint" for direction in _WAYS
    )
    state = create_literal_table(
        arcs.sparkSession, seed_rows, f"node bigint, {mask_schema}"
    )
    hub_levels = [_extract_hub_levels(state, [0])]
    with adjacency(add_self_loops(arcs, nodes)) as network:
        for first_level in count(1, _STEPS_PER_SAVE):
            levels = range(first_level, first_level + _STEPS_PER_SAVE)
            for hops in levels:
                messages = network.send(state).filter(
                    col("stay") | _has_new_hubs(hops - 1)
                )
                unstaged_columns = [
                    f"{direction}_{level}"
                    for direction in _WAYS
                    for level in range(first_level, hops)
                ]
                state = messages.groupBy("node").agg(
                    *_hub_reach_aggregates(hops),
                    *[own(column).alias(column) for column in unstaged_columns],
                )
            staged = stage(state, n_changed=count_if(_has_new_hubs(hops)))
            state = staged.rows
            hub_levels.append(_extract_hub_levels(state, levels))
            if not staged.metrics["n_changed"]:
                break
    return materialize(
        union_all(hub_levels)
        .groupBy("node")
        .agg(*[collect_list(direction).alias(direction) for direction in _WAYS])
    )


def _hub_reach_aggregates(hops: int) -> Iterator[Column]:
    """Yield two bitmask aggregates of a node's messages per direction: all hubs reached, and those new at this hop."""
    for direction, is_forward in _WAYS.items():
        visited_mask = zeroifnull(own(direction))
        received_mask = zeroifnull(
            bit_or(when(col("forward") == is_forward, col(f"{direction}_{hops - 1}")))
        )
        yield visited_mask.bitwiseOR(received_mask).alias(direction)
        yield bitwise_not(visited_mask).bitwiseAND(received_mask).alias(
            f"{direction}_{hops}"
        )


def _has_new_hubs(hops: int) -> Column:
    has_new_forward, has_new_backward = (
        col(f"{direction}_{hops}") != 0 for direction in _WAYS
    )
    return has_new_forward | has_new_backward


def _extract_hub_levels(state: DataFrame, levels: Iterable[int]) -> DataFrame:
    """Return a row per node and BFS level with new hubs, with a ``hops, hubs`` struct per direction that has any."""

    def build_level_struct(direction: str, hops: int) -> Column:
        hub_mask = col(f"{direction}_{hops}")
        return when(
            hub_mask != 0, struct(lit(hops).alias("hops"), hub_mask.alias("hubs"))
        ).alias(direction)

    level_structs = [
        struct(*[build_level_struct(direction, hops) for direction in _WAYS])
        for hops in levels
    ]
    return state.select("node", inline(array(*level_structs))).dropna(
        how="all", subset=list(_WAYS)
    )


def _tighten_distance_bounds(arcs: DataFrame, upper_bounds: DataFrame) -> DataFrame:
    """Lower each pair's ``hops`` if a bidirectional BFS over ``arcs`` finds a shorter path.

    Each search's state is its visited nodes. For frontier nodes, ``ahead`` holds the number of edges to expand.
    """
    edge_counts = arcs.groupBy("forward", col("src").alias("node")).agg(
        F.count("*").alias("ahead")
    )
    staged_counts = stage(edge_counts, most=zeroifnull(F.max("ahead")))
    degrees = staged_counts.rows
    shard = one_shard(
        "dst", shard_count(lit(staged_counts.metrics["most"]), ARCS_PER_LIST)
    )
    edges_with_degree = look_up(
        arcs, {"dst": degrees.toDF("forward", "dst", "beyond")}, within=["forward"]
    )
    partition_key = ["forward", "src", "shard"]
    grouped = (
        edges_with_degree.withColumn("shard", shard)
        .repartition(*partition_key)
        .groupBy(*partition_key)
    )
    edges_by_shard = grouped.agg(collect_list(struct("dst", "beyond")).alias("arcs"))
    adjacency_lists = materialize(
        edges_by_shard.select("forward", "src", "arcs.dst", "arcs.beyond")
    )
    endpoints = [
        struct(lit(endpoint == "origin").alias("forward"), col(endpoint).alias("node"))
        for endpoint in _PAIR
    ]
    seeds = upper_bounds.select("*", inline(array(*endpoints)), lit(False).alias("met"))
    visited = stage(look_up(seeds, {"node": degrees}, within=["forward"]))
    key = [*_PAIR, "hops"]
    results = []
    forward_fanout = total("ahead", where=col("forward"))
    backward_fanout = total("ahead", where=~col("forward"))
    for depth in count():
        hops = when(bool_or("met"), depth).otherwise(F.min("hops"))
        is_active = (least(forward_fanout, backward_fanout) > 0) & coalesce(
            hops > depth + 1, lit(True)
        )
        search_aggregates = [
            hops.alias("hops"),
            when(is_active, forward_fanout <= backward_fanout).alias("extended"),
        ]
        searches = stage(
            visited.rows.groupBy(*_PAIR).agg(*search_aggregates),
            n_open=F.count("extended"),
        )
        results.append(searches.rows.filter(isnull("extended")).select(*key))
        if not searches.metrics["n_open"]:
            visited.discard()
            return union_all(results)
        active_visited = visited.rows.join(searches.rows.drop("hops").dropna(), _PAIR)
        is_expanding = col("forward") == col("extended")
        frontier = active_visited.filter(
            is_expanding & (col("ahead") > 0)
        ).withColumnRenamed("node", "src")
        # The last few searches can run for many iterations, so avoid shuffling the whole graph in each one.
        visited_keys = visited.rows.select("forward", col("node").alias("src"))
        required_lists = (
            adjacency_lists.join(visited_keys, visited_keys.columns, "left_semi")
            if can_broadcast(visited_keys)
            else adjacency_lists
        )
        frontier_lists = join_broadcast_or_salted(
            frontier, required_lists, visited_keys.columns, struct(*_PAIR)
        )
        neighbors = frontier_lists.select(
            *key, "forward", inline(arrays_zip("dst", "beyond"))
        )
        reached = neighbors.select(*key, "forward", "dst", zeroifnull("beyond"))
        already_visited = active_visited.select(
            *key,
            "forward",
            "node",
            zeroifnull(when(~is_expanding, col("ahead"))).alias("ahead"),
        )
        frontiers_meet = bool_or("forward") & ~bool_and("forward")
        node_aggregates = [
            bool_or("forward").alias("forward"),
            F.min("ahead").alias("ahead"),
            frontiers_meet.alias("met"),
        ]
        merged = (
            already_visited.union(reached).groupBy(*key, "node").agg(*node_aggregates)
        )
        # After the last hop that could improve the bound, all that matters is whether the frontiers met.
        can_prune = (
            col("hops").eqNullSafe(depth + 2)
            & ~col("met")
            & (col("node") != col("origin"))
        )
        previous_visited = visited
        visited = stage(merged.filter(~can_prune))
        previous_visited.discard()
