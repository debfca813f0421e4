"""Centrality, communities, components and resilience of the network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from routegraph.algorithms import betweenness as bridging
from routegraph.algorithms import (
    bypasses,
    closures,
    communities,
    components,
    cut_airports,
    reach,
)
from routegraph.algorithms import pagerank as importance
from routegraph.core.reshaping import union_all
from routegraph.core.scratch import create_scratch_folder
from routegraph.operators import regions
from routegraph.plans.ranking import run_airport_ranking, run_community_detection
from routegraph.sources.tables import read_graph


def project_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the directed and undirected edge projections used by the graph algorithms."""
    graph = read_graph(spark, data_dir)
    return union_all(
        graph.arcs(orientation == "undirected", "flight_duration").select(
            lit(orientation).alias("orientation"), "*"
        )
        for orientation in ("directed", "undirected")
    )


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten airports by PageRank after twenty iterations."""
    return importance.pagerank(read_graph(spark, data_dir))


def airport_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's converged PageRank and degree."""
    return run_airport_ranking(
        read_graph(spark, data_dir), create_scratch_folder(spark, "ranking")
    )


def betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten airports by exact betweenness centrality."""
    return bridging.betweenness(read_graph(spark, data_dir))


def betweenness_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each airport's betweenness centrality, with the sample size determined by the error bounds."""
    scores = bridging.estimate_betweenness(read_graph(spark, data_dir))
    return scores.withColumnRenamed("score", "betweenness_estimate")


def reach_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of airports reachable from each airport within one, two and three hops."""
    return reach.estimate_reachable_airports(read_graph(spark, data_dir))


def louvain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each airport to a Louvain community."""
    return communities.louvain(read_graph(spark, data_dir)).members


def louvain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest communities with their sizes and example countries."""
    return run_community_detection(
        read_graph(spark, data_dir), create_scratch_folder(spark, "communities")
    )


def community_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each airport's intra-community and inter-community routes."""
    graph = read_graph(spark, data_dir)
    return regions.community_bridges(graph, communities.louvain(graph).members)


def community_cohesion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each community's internal cohesion and connectivity to other communities."""
    graph = read_graph(spark, data_dir)
    return regions.community_cohesion(graph, communities.louvain(graph).members)


def airline_region_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's home community and the share of its routes that cross communities."""
    graph = read_graph(spark, data_dir)
    return regions.airline_region_exposure(graph, communities.louvain(graph).members)


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the network."""
    return components.connected_components(read_graph(spark, data_dir))


def round_trip_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components (groups of mutually reachable airports)."""
    return components.strongly_connected_components(read_graph(spark, data_dir))


def hub_closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure network fragmentation as the ten largest hubs are removed in sequence."""
    return closures.hub_closure_impact(read_graph(spark, data_dir))


def single_points_of_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the articulation points (airports whose closure would disconnect other airports)."""
    return cut_airports.find_articulation_points(read_graph(spark, data_dir))


def new_route_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score up to twenty candidate inter-community routes by how much each reduces the load on bridge airports."""
    graph = read_graph(spark, data_dir)
    return bypasses.new_route_value(graph, communities.louvain(graph).members)
