"""Approximate counts of the airports within a few flights of each airport (Boldi, Rosa and Vigna, WWW 2011)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from routegraph.algorithms.iteration import add_self_loops
from routegraph.algorithms.locality import with_homes
from routegraph.core.reshaping import union_all
from routegraph.core.scratch import materialize, stage
from routegraph.core.skew import one_shard
from routegraph.graph import RouteGraph


def estimate_reachable_airports(
    graph: RouteGraph, max_hops: int = 3, sketch_bits: int = 13
) -> DataFrame:
    """Estimate how many other airports are ``reachable`` from each airport within each hop limit.

    Hubs connect nearly every pair of airports, so exact reachability sets need quadratic space.
    Each airport instead merges its destinations' HyperLogLog sketches, of at most ``2 ** sketch_bits``
    bytes and a standard error of ``1.04 / sqrt(2 ** sketch_bits)``. Small sets are counted exactly.

    Each task handles one graph partition and receives each sketch once, however many of its airports need it.
    Only hub sketches are partially aggregated, in the partitions of the hub's destinations.
    """
    routing_table, n_partitions = _build_routing_table(graph)
    estimates = []
    messages = routing_table
    sketch_agg = hll_sketch_agg("dst", sketch_bits)
    n_reachable = hll_sketch_estimate("sketch") - 1
    for hops in range(1, max_hops + 1):
        received = messages.repartitionById(n_partitions, "part").select(
            "*", inline("receivers")
        )
        merged = (
            received.groupBy("part", "node", "is_hub")
            .agg(sketch_agg.alias("sketch"))
            .withColumn("others", n_reachable)
        )
        state = materialize(
            merged.withColumn(
                "sketch", when(col("is_hub") | (hops < max_hops), col("sketch"))
            )
        )
        if n_partitions > 1:
            hubs = (
                state.filter("is_hub")
                .groupBy("node")
                .agg(hll_union_agg("sketch").alias("sketch"))
            )
            state = union_all(
                [
                    state.filter(~col("is_hub")),
                    materialize(hubs.withColumn("others", n_reachable)),
                ]
            )
        estimates.append(state.select("node", lit(hops).alias("max_hops"), "others"))
        # Sketches are far larger in memory than on disk, so force a sort-merge join over a broadcast or hash join.
        sketches = state.select(col("node").alias("dst"), "sketch").hint("merge")
        messages = routing_table.join(sketches, "dst")
        sketch_agg = hll_union_agg("sketch")
    running_max = F.max("others").over(Window.partitionBy("node").orderBy("max_hops"))
    return union_all(estimates).select(
        col("node").alias("airport_id"), "max_hops", running_max.alias("reachable")
    )


def _build_routing_table(graph: RouteGraph) -> tuple[DataFrame, int]:
    """Return the ``receivers`` (``dst`` and its in-neighbours) per ``dst`` and ``part``, and the partition count."""
    arcs = stage(add_self_loops(graph.arcs().select("src", "dst"), graph.nodes()))
    assigned_arcs, n_partitions = with_homes(arcs)
    partition_id = (
        coalesce("src_home", "dst_home", one_shard("dst", lit(n_partitions)))
        .cast("int")
        .alias("part")
    )
    receiver = struct(col("src").alias("node"), isnull("src_home").alias("is_hub"))
    routing_table = materialize(
        assigned_arcs.groupBy("dst", partition_id).agg(
            collect_list(receiver).alias("receivers")
        )
    )
    arcs.discard()
    return routing_table, n_partitions
