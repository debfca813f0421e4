"""Queries that find paths and itineraries between airports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routegraph.algorithms import shortest_paths
from routegraph.learning.routes import with_estimated_durations
from routegraph.operators import paths, trips
from routegraph.queries.parameters import SOURCE_AIRPORT, TARGET_AIRPORT
from routegraph.sources.tables import read_graph, read_table


def bounded_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all distinct paths of at most three hops between two airports."""
    return paths.bounded_paths(
        read_graph(spark, data_dir), SOURCE_AIRPORT, TARGET_AIRPORT
    )


def bounded_path_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct paths of at most three hops between two airports, in total and by path length."""
    return paths.bounded_path_count(
        read_graph(spark, data_dir), SOURCE_AIRPORT, TARGET_AIRPORT
    )


def single_carrier_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airlines with a single-carrier path of at most three hops between two airports."""
    return paths.single_carrier_paths(
        read_graph(spark, data_dir), SOURCE_AIRPORT, TARGET_AIRPORT
    )


def shortest_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest path between two airports, weighted by flight duration."""
    return shortest_paths.shortest_path(
        read_graph(spark, data_dir), SOURCE_AIRPORT, TARGET_AIRPORT
    )


def fewest_flights_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """The itinerary with the fewest flights between two airports, which needs no durations."""
    return shortest_paths.shortest_path(
        read_graph(spark, data_dir), SOURCE_AIRPORT, TARGET_AIRPORT, weight=None
    )


def travel_times_from_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fewest flights and the least flying time from one airport to every other."""
    return shortest_paths.travel_times(read_graph(spark, data_dir), SOURCE_AIRPORT)


def estimated_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fewest flights and the least flying time from one airport, with missing durations estimated."""
    return shortest_paths.travel_times(
        with_estimated_durations(read_graph(spark, data_dir)), SOURCE_AIRPORT
    )


def trip_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count paths of at most three hops for each requested origin-destination pair."""
    return trips.trip_path_counts(
        read_graph(spark, data_dir), read_table(spark, data_dir, "trip_requests")
    )


def trip_best_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fastest itinerary of at most three hops for each trip request."""
    return trips.trip_best_itineraries(
        read_graph(spark, data_dir), read_table(spark, data_dir, "trip_requests")
    )
