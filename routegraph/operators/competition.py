"""Find airlines that serve the same airport pairs, in either direction. All results are exact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    col,
    count,
    expr,
    getbit,
    max_by,
    posexplode,
)

from routegraph.core.ordering import top_k
from routegraph.core.reshaping import create_literal_table
from routegraph.core.scratch import materialize
from routegraph.functions.routes import unordered_pair
from routegraph.graph import AIRLINE, RouteGraph
from routegraph.operators.overlaps import PAIR_KEY, HOT_PAIR_THRESHOLD, AirlineNetworks

_MASK_BITS = 64


def competing_carriers(
    graph: RouteGraph,
    k: int = 5,
    leaders: int = _MASK_BITS,
    small_crowd: int = HOT_PAIR_THRESHOLD,
) -> DataFrame:
    """Return the ``k`` airline pairs that share the most airport pairs; ``airline1`` has the lower id.

    The ``leaders`` largest airlines are compared first, using one bitmask per airport pair. An airline's
    route count is an upper bound on its overlap, so this usually determines the ranking. Otherwise, the
    ``k``-th score is used as the threshold for a search over all airlines with enough routes to reach it.
    """
    if not 0 < leaders <= _MASK_BITS:
        raise ValueError(f"leaders must be between 1 and {_MASK_BITS}")
    route_counts = graph.known(
        graph.routes.groupBy("airline_id").agg(count("*").alias("n_routes")),
        AIRLINE,
        "airline_id",
    )
    top_airlines = top_k(
        route_counts, "n_routes", leaders + 1, ["airline_id"]
    ).collect()
    ranking = _rank_by_name(
        graph,
        _count_top_airline_overlaps(
            graph, [row.airline_id for row in top_airlines[:leaders]]
        ),
        k,
    )
    top_pairs = ranking.collect()
    min_shared = top_pairs[-1].shared_routes if 0 < k == len(top_pairs) else 1
    if all(airline.n_routes < min_shared for airline in top_airlines[leaders:]):
        return create_literal_table(ranking.sparkSession, top_pairs, ranking.schema)

    candidates = materialize(route_counts.filter(col("n_routes") >= min_shared))
    networks = AirlineNetworks.of(
        graph.with_routes(graph.routes.join(candidates, "airline_id", "left_semi")),
        small_crowd,
    )
    overlaps = networks.large_overlaps(lambda shared, *_: shared >= min_shared)
    return _rank_by_name(
        graph, overlaps.select(*_airline_pair_columns(), "shared_routes"), k
    )


def similar_airlines(
    graph: RouteGraph,
    min_similarity: float = 0.5,
    small_crowd: int = HOT_PAIR_THRESHOLD,
) -> DataFrame:
    """Return all airline pairs whose networks have at least the given Jaccard similarity."""

    def jaccard(shared: Column, size1: Column, size2: Column) -> Column:
        return shared / (size1 + size2 - shared)

    overlaps = AirlineNetworks.of(graph, small_crowd).large_overlaps(
        lambda *counts: jaccard(*counts) >= min_similarity
    )
    similarity = jaccard(col("shared_routes"), col("one.size"), col("other.size"))
    return overlaps.select(
        *_airline_pair_columns(), "shared_routes", similarity.alias("similarity")
    )


def closest_competitor(
    graph: RouteGraph, small_crowd: int = HOT_PAIR_THRESHOLD
) -> DataFrame:
    """Return each airline's competitor count and the competitor that shares the most airport pairs.

    Ties are broken by the lowest competitor id.
    """
    closest = (
        AirlineNetworks.of(graph, small_crowd)
        .rivals()
        .groupBy("airline", "shared_routes")
        .agg(
            F.min("competitor_id").alias("competitor_id"),
            F.sum("n_competitors").alias("n_competitors"),
        )
        .groupBy("airline")
        .agg(
            max_by("competitor_id", "shared_routes").alias("competitor_id"),
            F.max("shared_routes").alias("shared_routes"),
            F.sum("n_competitors").alias("n_competitors"),
        )
    )
    return closest.select(
        "airline.airline_id",
        "competitor_id",
        "shared_routes",
        col("airline.size").alias("own_routes"),
        (col("shared_routes") / col("airline.size")).alias("overlap_share"),
        "n_competitors",
    )


def _airline_pair_columns() -> list[Column]:
    return unordered_pair(
        "one.airline_id", "other.airline_id", ("airline1_id", "airline2_id")
    )


def _rank_by_name(graph: RouteGraph, overlaps: DataFrame, k: int) -> DataFrame:
    for side in ("airline1", "airline2"):
        overlaps = overlaps.join(
            graph.airlines.select("airline_id", "name").toDF(f"{side}_id", side),
            f"{side}_id",
        )
    return top_k(
        overlaps.select("airline1", "airline2", "shared_routes"),
        "shared_routes",
        k,
        ["airline1", "airline2"],
    )


def _count_top_airline_overlaps(
    graph: RouteGraph, airline_ids: Sequence[int]
) -> DataFrame:
    """Count shared airport pairs among up to 64 airlines, pre-aggregating pairs with the same bitmask."""
    id_array = expr(f"array({', '.join(map(str, airline_ids))})").cast("array<bigint>")
    bit_index = (array_position(id_array, col("airline_id")) - 1).cast("int")
    masks = (
        graph.routes.select(
            *unordered_pair("dep_airport_id", "arr_airport_id"), bit_index.alias("bit")
        )
        .filter(col("bit") >= 0)
        .groupBy(*PAIR_KEY)
        .agg(expr("bit_or(1L << bit)").alias("mask"))
        .filter(bit_count("mask") > 1)
    )
    overlaps = graph.between_airports(masks, *PAIR_KEY).groupBy("mask").count()
    for side in ("airline1_id", "airline2_id"):
        exploded = overlaps.select("*", posexplode(id_array).alias("bit", side))
        overlaps = exploded.filter(getbit("mask", "bit") == 1).drop("bit")
    ordered_pairs = overlaps.filter(col("airline1_id") < col("airline2_id"))
    return ordered_pairs.groupBy("airline1_id", "airline2_id").agg(
        F.sum("count").alias("shared_routes")
    )
