"""Network fragmentation as the largest hubs are closed one by one.

Connected components are computed once, with all hubs closed. Each of these base components gets a
bitmask of its adjacent hubs, so reopening hubs only requires merging the components they connect.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    explode,
    get,
    getbit,
    isnull,
    least,
    lit,
    nullifzero,
    posexplode,
    sequence,
    when,
    zeroifnull,
)

from routegraph.algorithms.components import component_labels, get_airport_pairs
from routegraph.core.reshaping import union_all
from routegraph.core.scratch import materialize, stage
from routegraph.functions.aggregates import total
from routegraph.graph import RouteGraph
from routegraph.operators.degrees import largest_airports

MAX_HUBS = 62


@dataclass(frozen=True)
class _HubClosureOrder:
    """Hub airport ids in closure order."""

    ids: list[int]

    def as_array(self) -> Column:
        return lit(self.ids).cast("array<bigint>")

    def turn(self, airport_col: str) -> Column:
        """Return the airport's 1-based position in the closure order, or null if it is not a hub."""
        return nullifzero(array_position(self.as_array(), col(airport_col))).cast("int")

    def bit(self, airport_col: str) -> Column:
        """Return the airport's single-bit mask, or 0 if it is not a hub."""
        return zeroifnull(
            call_function(
                "shiftleft", lit(1).cast("bigint"), self.turn(airport_col) - 1
            )
        )


def hub_closure_impact(graph: RouteGraph, n_hubs: int = 10) -> DataFrame:
    """Return the edges lost, component count and largest component size for 0 to ``n_hubs`` closed hubs."""
    if not 0 <= n_hubs <= MAX_HUBS:
        raise ValueError(f"n_hubs must be between 0 and {MAX_HUBS}")
    hubs = _HubClosureOrder(
        [row.airport_id for row in largest_airports(graph, n_hubs).collect()]
    )

    def explode_scenarios(start: Column | str) -> Column:
        return explode(sequence(start, lit(len(hubs.ids)))).alias("n_closed")

    lost_at = least(hubs.turn("dep_airport_id"), hubs.turn("arr_airport_id")).alias(
        "lost_at"
    )
    edges_lost = (
        graph.edges()
        .groupBy(lost_at)
        .count()
        .select(explode_scenarios("lost_at"), "count")
    )
    all_scenarios = graph.routes.sparkSession.range(1).select(explode_scenarios(lit(0)))
    return (
        union_all(
            [
                _components_per_scenario(
                    _count_components_by_hub_mask(graph, hubs), hubs
                ),
                edges_lost,
                all_scenarios,
            ]
        )
        .groupBy("n_closed")
        .agg(
            get(hubs.as_array(), col("n_closed") - 1).alias("closed_airport_id"),
            total("count").alias("edges_lost"),
            total("n_components").alias("n_components"),
            zeroifnull(F.max("largest")).alias("largest_component"),
        )
        .orderBy("n_closed")
    )


def _count_components_by_hub_mask(
    graph: RouteGraph, hubs: _HubClosureOrder
) -> DataFrame:
    """Count base components by ``mask``. Each hub is a singleton component with its closure position in ``turn``."""
    pairs = materialize(get_airport_pairs(graph).select("src", "dst"))
    labels = component_labels(
        pairs.filter(hubs.turn("src").isNull() & hubs.turn("dst").isNull())
    )
    # Assign each hub-to-hub edge to the hub that closes later, so a closed hub never connects open ones.
    closes_earlier = hubs.turn("dst") < coalesce(hubs.turn("src"), lit(MAX_HUBS + 1))
    adjacent_hubs = (
        pairs.union(pairs.select("dst", "src"))
        .filter(closes_earlier)
        .select("src", hubs.bit("dst"))
    )
    return (
        graph.nodes()
        .withColumn("mask", hubs.bit("node"))
        .union(adjacent_hubs)
        .groupBy("node")
        .agg(bit_or("mask").alias("mask"))
        .join(labels, "node", "left")
        .groupBy(coalesce("label", "node").alias("label"))
        .agg(bit_or("mask").alias("mask"), count("*").alias("size"))
        .groupBy("mask", hubs.turn("label").alias("turn"))
        .agg(
            count("*").alias("n_pieces"),
            F.sum("size").alias("size"),
            F.max("size").alias("largest"),
        )
    )


def _components_per_scenario(
    base_components: DataFrame, hubs: _HubClosureOrder
) -> DataFrame:
    """Per scenario, return one row per ``group`` of connected open hubs and one for components adjacent to none."""
    mask = col("mask")
    mask_aggs = {
        str(hub): bit_or(when(getbit(mask, lit(hub)) == 1, mask))
        for hub in range(len(hubs.ids))
    }
    staged = stage(base_components, **mask_aggs)
    adjacency_masks = [staged.metrics[hub] for hub in mask_aggs]

    def get_hub_group(n_closed: int) -> Column:
        matches = [
            when(mask.bitwiseAND(group) != 0, group)
            for group in _connected_open_hub_masks(adjacency_masks, n_closed)
        ]
        return coalesce(*matches, lit(0))

    groups = posexplode(
        array(*map(get_hub_group, range(len(adjacency_masks) + 1)))
    ).alias("n_closed", "group")
    has_open_hub = col("group") != 0
    return (
        staged.rows.select("*", groups)
        .filter(isnull("turn") | (col("turn") > col("n_closed")))
        .groupBy("n_closed", "group")
        .agg(
            when(has_open_hub, 1).otherwise(F.sum("n_pieces")).alias("n_components"),
            when(has_open_hub, F.sum("size"))
            .otherwise(F.max("largest"))
            .alias("largest"),
        )
    )


def _connected_open_hub_masks(adjacency_masks: list[int], n_closed: int) -> list[int]:
    """Return a bitmask for each connected group of open hubs, given each hub's mask of linked hubs."""
    groups: list[int] = []
    for mask in adjacency_masks[n_closed:]:
        group = mask >> n_closed << n_closed
        group |= sum(other for other in groups if other & group)
        groups = [*(other for other in groups if not other & group), group]
    return groups
