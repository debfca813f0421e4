"""Reports on airport communities, with membership given as ``airport_id, community_id`` rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    isnotnull,
    sort_array,
    try_divide,
)

from routegraph.core.ordering import top_k_per_group, top_k
from routegraph.functions.aggregates import most_frequent, total
from routegraph.graph import RouteGraph


def community_summary(
    graph: RouteGraph, members: DataFrame, k: int | None = 10, sample_size: int = 5
) -> DataFrame:
    """Return the ``k`` largest communities, each with its first ``sample_size`` non-null countries by airport id."""
    size_column = "airports_in_community"
    largest = top_k(
        members.groupBy("community_id").agg(count("*").alias(size_column)),
        size_column,
        k,
        ["community_id"],
    )
    members_with_country = members.join(
        graph.airports.filter(isnotnull("country")), "airport_id"
    )
    samples = (
        top_k_per_group(
            members_with_country, ["community_id"], ["airport_id"], sample_size
        )
        .groupBy("community_id")
        .agg(sort_array(collect_list("country")).alias("countries"))
    )
    summary = largest.join(samples, "community_id", "left").select(
        "community_id",
        size_column,
        concat_ws(";", "countries").alias("sample_countries"),
    )
    return top_k(summary, size_column, k, ["community_id"])


def community_bridges(graph: RouteGraph, members: DataFrame) -> DataFrame:
    """Count each airport's intra- and inter-community edges, and the other communities it links to."""
    is_internal = col("community_id") == col("reached")
    edge_counts = (
        graph.arcs(undirected=True)
        .join(members.toDF("dst", "reached"), "dst")
        .groupBy(col("src").alias("airport_id"), "reached")
        .agg(F.sum("multiplicity").alias("n_edges"))
    )
    return (
        members.join(edge_counts, "airport_id", "left")
        .groupBy("airport_id", "community_id")
        .agg(
            total("n_edges", where=is_internal).alias("internal_edges"),
            total("n_edges", where=~is_internal).alias("external_edges"),
            count_if(~is_internal).alias("linked_communities"),
        )
    )


def community_cohesion(graph: RouteGraph, members: DataFrame) -> DataFrame:
    """Measure each community's density and isolation, to identify dense markets with few external connections.

    ``density`` is the fraction of its airport pairs that are served, and ``external_share`` the fraction of
    its incident edges that lead to another community. Each is null when its denominator is zero.
    """
    is_internal = col("community_id") == col("reached")
    edge_counts = (
        graph.arcs(undirected=True)
        .join(members.toDF("src", "community_id"), "src")
        .join(members.toDF("dst", "reached"), "dst")
        .groupBy("community_id")
        .agg(
            total("multiplicity", where=is_internal & (col("src") <= col("dst"))).alias(
                "internal_edges"
            ),
            total("multiplicity", where=~is_internal).alias("external_edges"),
            count_if(is_internal & (col("src") != col("dst"))).alias(
                "served_both_ways"
            ),
        )
    )
    sizes = members.groupBy("community_id").agg(count("*").alias("n_airports"))
    ratios = {
        "density": try_divide(
            col("served_both_ways") / col("n_airports"), col("n_airports") - 1
        ),
        "external_share": try_divide(
            "external_edges", col("internal_edges") + col("external_edges")
        ),
    }
    return (
        sizes.join(edge_counts, "community_id", "left")
        .fillna(0)
        .withColumns(ratios)
        .drop("served_both_ways")
    )


def airline_region_exposure(graph: RouteGraph, members: DataFrame) -> DataFrame:
    """Return each active airline's home community (most departures) and its fraction of inter-community edges."""
    departures = (
        graph.routes.join(
            members.toDF("dep_airport_id", "community_id"), "dep_airport_id"
        )
        .join(members.toDF("arr_airport_id", "reached"), "arr_airport_id")
        .groupBy("airline_id", "community_id")
        .agg(
            count("*").alias("n_edges"),
            count_if(col("community_id") != col("reached")).alias("n_crossing"),
        )
    )
    exposure = departures.groupBy("airline_id").agg(
        most_frequent("community_id", "n_edges").alias("home_community_id"),
        F.sum("n_edges").alias("n_edges"),
        (F.sum("n_crossing") / F.sum("n_edges")).alias("crossing_share"),
    )
    return graph.airlines.select("airline_id", "name").join(exposure, "airline_id")
