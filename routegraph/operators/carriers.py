"""Queries on individual airlines and their route networks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    lit,
    posexplode,
    struct,
    zeroifnull,
)

from routegraph.functions.aggregates import most_frequent, total
from routegraph.graph import DEPARTURE, OPERATES, RouteGraph
from routegraph.operators.lookups import match_nodes
from routegraph.operators.traffic import explode_aircraft_types


def active_carriers(graph: RouteGraph, country: str) -> DataFrame:
    """Return the sorted, distinct names of a country's airlines that depart from at least one airport."""
    airlines = match_nodes(graph.airlines, country=country).select(
        "airline_id", col("name").alias("airline_name")
    )
    # Avoid a semi-join: it would be pushed below the selective join and check the airports of all airlines.
    routes = graph.operates.join(airlines, "airline_id")
    departures = graph.with_properties(
        routes, DEPARTURE, properties=[], edge_type=OPERATES
    )
    return departures.select("airline_name").distinct().orderBy("airline_name")


def airline_profile(graph: RouteGraph) -> DataFrame:
    """Return each airline's network size, coverage, aircraft type count, domestic share and top departure airport."""
    endpoints = [
        struct(
            col(f"{prefix}_airport_id").alias("airport_id"),
            col(f"{prefix}_country").alias("country"),
            lit(prefix == "dep").alias("departs"),
        )
        for prefix in ("dep", "arr")
    ]
    airport_stats = (
        graph.triplets(["country"])
        .withColumn("domestic", col("dep_country") == col("arr_country"))
        .select("airline_id", "domestic", inline(array(*endpoints)))
        .groupBy("airline_id", "airport_id", "country")
        .agg(
            count_if("departs").alias("departures"),
            count_if(col("departs") & col("domestic")).alias("domestic"),
        )
    )
    country_stats = airport_stats.groupBy("airline_id", "country").agg(
        F.sum("departures").alias("departures"),
        F.sum("domestic").alias("domestic"),
        count("*").alias("n_airports"),
        F.min(struct(-col("departures"), "airport_id")).alias("base"),
    )
    network_stats = country_stats.groupBy("airline_id").agg(
        F.sum("departures").alias("n_edges"),
        F.sum("n_airports").alias("n_airports"),
        count("country").alias("n_countries"),
        (F.sum("domestic") / F.sum("departures")).alias("domestic_share"),
        F.min("base")["airport_id"].alias("main_base_id"),
    )
    n_types = count_distinct("aircraft_type").alias("n_aircraft_types")
    fleet_stats = (
        explode_aircraft_types(graph.edges()).groupBy("airline_id").agg(n_types)
    )
    counts = [
        zeroifnull(name).alias(name)
        for name in ("n_edges", "n_airports", "n_countries", "n_aircraft_types")
    ]
    return (
        graph.airlines.join(network_stats, "airline_id", "left")
        .join(fleet_stats, "airline_id", "left")
        .select("airline_id", "name", *counts, "domestic_share", "main_base_id")
    )


def suspect_airline_links(graph: RouteGraph, min_home_share: float = 0.1) -> DataFrame:
    """Flag airlines whose edges rarely start or end in their home country, a sign of misattributed routes.

    ``likely_country`` is the most frequent country among the airline's edge endpoints.
    """
    airlines = graph.airlines.filter(isnotnull("country"))
    edge_counts = (
        graph.triplets(["country"])
        .groupBy("airline_id", "dep_country", "arr_country")
        .count()
    )
    is_home_edge = col("country").isin(col("dep_country"), col("arr_country"))
    # Each edge explodes into two endpoint rows. Count it only on the first to avoid double counting.
    is_departure = col("end") == 0
    country_stats = (
        edge_counts.join(airlines, "airline_id")
        .select(
            "*", posexplode(array("dep_country", "arr_country")).alias("end", "visited")
        )
        .groupBy("airline_id", "name", "country", "visited")
        .agg(
            F.sum("count").alias("n_ends"),
            total("count", where=is_departure).alias("n_edges"),
            total("count", where=is_departure & is_home_edge).alias("n_home_edges"),
        )
    )
    airline_stats = country_stats.groupBy("airline_id", "name", "country").agg(
        F.sum("n_edges").alias("n_edges"),
        F.sum("n_home_edges").alias("n_home_edges"),
        most_frequent("visited", "n_ends").alias("likely_country"),
    )
    return airline_stats.withColumn(
        "suspect", col("n_home_edges") / col("n_edges") < min_home_share
    )
