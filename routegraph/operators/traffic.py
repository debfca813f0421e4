"""Routes counted by scope, country, airport pair and aircraft type."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    split,
    zeroifnull,
)

from routegraph.core.ordering import top_k
from routegraph.functions.aggregates import most_frequent
from routegraph.functions.routes import route_scope, unordered_pair
from routegraph.functions.text import equipment_types, strip
from routegraph.graph import RouteGraph

_NAME_PAIR = ("airport1", "airport2")
_ID_PAIR = ("airport1_id", "airport2_id")


def explode_aircraft_types(routes: DataFrame, separator: str = ";") -> DataFrame:
    """One row per route and listed ``aircraft_type``. Repeats stay, which keeps this inside generated code."""
    pieces = routes.withColumn(
        "aircraft_type", explode(split("equipment", re.escape(separator)))
    )
    return pieces.withColumn("aircraft_type", strip("aircraft_type")).filter(
        col("aircraft_type") != ""
    )


def route_scope_counts(graph: RouteGraph, attribute: str = "country") -> DataFrame:
    """The number of domestic and of international edges."""
    scope = route_scope(f"dep_{attribute}", f"arr_{attribute}").alias("route_type")
    return (
        graph.triplets([attribute])
        .groupBy(scope)
        .agg(count("*").alias("record_count"))
        .orderBy("route_type")
    )


def busiest_pairs(graph: RouteGraph, k: int | None = 1) -> DataFrame:
    """The pairs of airport names with the most edges, both directions together."""
    counts = (
        graph.triplets(["name"])
        .groupBy(*unordered_pair("dep_name", "arr_name", _NAME_PAIR))
        .agg(count("*").alias("total_records"))
    )
    return top_k(counts, "total_records", k, _NAME_PAIR)


def equipment_diversity(
    graph: RouteGraph, k: int | None = 5, separator: str = ";"
) -> DataFrame:
    """The pairs of airport names served by the most distinct aircraft types, over all airlines."""
    edges = graph.triplets(["name"]).select(
        *unordered_pair("dep_name", "arr_name", _NAME_PAIR), "equipment"
    )
    uses = explode_aircraft_types(edges, separator)
    counts = uses.groupBy(*_NAME_PAIR).agg(
        count_distinct("aircraft_type").alias("distinct_types")
    )
    return top_k(counts, "distinct_types", k, _NAME_PAIR)


def equipment_frequencies(graph: RouteGraph) -> DataFrame:
    """Per aircraft type: the edges that list it, and their distinct airlines and airport pairs."""
    uses = graph.edges().select(
        "airline_id",
        *unordered_pair("dep_airport_id", "arr_airport_id"),
        explode(equipment_types("equipment")).alias("aircraft_type"),
    )
    return uses.groupBy("aircraft_type").agg(
        count("*").alias("n_edges"),
        count_distinct("airline_id").alias("n_airlines"),
        count_distinct("lo", "hi").alias("n_airport_pairs"),
    )


def country_flows(graph: RouteGraph) -> DataFrame:
    """Edges, airport pairs and airlines from each country to each other, and their share of its departures."""
    flows = (
        graph.triplets(["country"])
        .groupBy("dep_country", "arr_country")
        .agg(
            count("*").alias("n_edges"),
            count_distinct("dep_airport_id", "arr_airport_id").alias("n_airport_pairs"),
            count_distinct("airline_id").alias("n_airlines"),
        )
    )
    # The window sees one row per destination country, however many routes there are.
    return flows.withColumn(
        "share",
        col("n_edges") / F.sum("n_edges").over(Window.partitionBy("dep_country")),
    )


def pair_competition(graph: RouteGraph) -> DataFrame:
    """Per served airport pair: its edges, airlines, aircraft types, leading airline and directions."""
    edges = graph.edges().select(
        "*", *unordered_pair("dep_airport_id", "arr_airport_id", _ID_PAIR)
    )
    per_airline = edges.groupBy(*_ID_PAIR, "airline_id").agg(
        count("*").alias("n_edges"),
        bool_or(col("dep_airport_id") == col("airport1_id")).alias("outbound"),
        bool_or(col("arr_airport_id") == col("airport1_id")).alias("inbound"),
    )
    pairs = per_airline.groupBy(*_ID_PAIR).agg(
        F.sum("n_edges").alias("n_edges"),
        count("airline_id").alias("n_airlines"),
        most_frequent("airline_id", "n_edges").alias("leading_airline_id"),
        (bool_or("outbound") & bool_or("inbound")).alias("both_ways"),
    )
    n_types = count_distinct("aircraft_type").alias("n_aircraft_types")
    fleets = explode_aircraft_types(edges).groupBy(*_ID_PAIR).agg(n_types)
    return pairs.join(fleets, list(_ID_PAIR), "left").select(
        *_ID_PAIR,
        "n_edges",
        "n_airlines",
        zeroifnull("n_aircraft_types").alias("n_aircraft_types"),
        "leading_airline_id",
        "both_ways",
    )
