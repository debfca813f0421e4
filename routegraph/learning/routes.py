"""Predict a route's duration, aircraft type and airline from similar routes.

Each model takes a ``held_out`` condition. Matching routes are excluded from training and
used as the test set to evaluate the model.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, isnotnull, lit, ln, upper, when

from routegraph.core.scratch import materialize
from routegraph.functions.routes import unordered_pair, usable_weight
from routegraph.functions.text import equipment_types
from routegraph.graph import RouteGraph
from routegraph.learning.backoff import (
    Contexts,
    Predictions,
    accuracy,
    predict_with_backoff,
    evaluate,
    leading_label,
    median_label,
    median_relative_error,
)
from routegraph.operators.carriers import suspect_airline_links

_PAIR_COLUMNS = ("lo", "hi")
_COUNTRY_COLUMNS = ("country1", "country2")

DURATION_CONTEXTS: Contexts = (
    _PAIR_COLUMNS,
    ("dep_airport_id", "arr_country"),
    ("arr_airport_id", "dep_country"),
    _COUNTRY_COLUMNS,
    ("main_type",),
    (),
)
EQUIPMENT_CONTEXTS: Contexts = (
    ("airline_id", *_PAIR_COLUMNS),
    ("airline_id", "haul"),
    _PAIR_COLUMNS,
    ("airline_id",),
    ("haul",),
    (),
)
AIRLINE_CONTEXTS: Contexts = (
    (*_PAIR_COLUMNS, "main_type"),
    ("dep_airport_id", "arr_country", "main_type"),
    ("arr_airport_id", "dep_country", "main_type"),
    (*_COUNTRY_COLUMNS, "main_type"),
    _PAIR_COLUMNS,
    _COUNTRY_COLUMNS,
)


def predict_flight_duration(graph: RouteGraph, held_out: Column) -> Predictions:
    """Predict flight minutes for edges without a positive duration, scored by median relative error."""
    features = _build_features(
        graph.triplets(["country"]), usable_weight(), held_out, DURATION_CONTEXTS
    )
    predictions = predict_with_backoff(
        features, ["route_id"], DURATION_CONTEXTS, median_label
    )
    columns = [
        "route_id",
        "held_out",
        col("prediction").cast("double").alias("predicted_minutes"),
    ]
    return evaluate(predictions, "duration_error", median_relative_error(), columns)


def with_estimated_durations(graph: RouteGraph) -> RouteGraph:
    """Return the graph with missing or non-positive durations imputed, so path searches can use those edges."""
    estimates = predict_flight_duration(graph, held_out=lit(False)).rows
    minutes = coalesce(usable_weight(), col("predicted_minutes").cast("int"))
    routes = graph.routes.join(estimates, "route_id", "left").withColumn(
        "flight_duration", minutes
    )
    return graph.with_routes(routes.select(*graph.routes.columns))


def predict_equipment(graph: RouteGraph, held_out: Column) -> Predictions:
    """Predict the main (first listed) aircraft type for edges with no equipment, scored by accuracy."""
    features = _build_features(
        graph.triplets(["country"]), col("main_type"), held_out, EQUIPMENT_CONTEXTS
    )
    predictions = predict_with_backoff(
        features, ["route_id"], EQUIPMENT_CONTEXTS, leading_label
    )
    columns = ["route_id", "held_out", col("prediction").alias("predicted_type")]
    return evaluate(predictions, "equipment_accuracy", accuracy(), columns)


def reattribute_route_airlines(graph: RouteGraph, held_out: Column) -> Predictions:
    """Propose a replacement airline for routes that appear misattributed, scored by accuracy.

    A route is suspect if its airline is null or unknown, or if it has no endpoint in the airline's country
    and hardly any of that airline's routes do. Country comparison is case-insensitive. The model learns which
    airline flies which aircraft where from the home-country routes of the remaining, trusted airlines. It is
    evaluated on the ``held_out`` subset, then refitted on all of them. Every context determines both endpoint
    countries, so a proposed airline is based in one of them. ``proposed_airline_id`` is null if no trusted
    airline flies a comparable route.
    """
    nodes = {
        name: graph.tables()[name].withColumn("country", upper("country"))
        for name in ("airports", "airlines")
    }
    graph = replace(graph, **nodes)
    suspect_flags = suspect_airline_links(graph).select("airline_id", "suspect")
    airlines = materialize(
        graph.airlines.join(suspect_flags, "airline_id", "left").fillna(
            {"suspect": False}
        )
    )
    is_home_route = (
        col("country").isin(col("dep_country"), col("arr_country")).eqNullSafe(True)
    )
    routes = (
        graph.triplets(["country"])
        .join(airlines, "airline_id", "left")
        .fillna({"suspect": True})
    )
    trusted_or_suspect = routes.filter(col("suspect") != is_home_route)
    label = when(is_home_route, col("airline_id"))
    features = materialize(
        _build_features(
            trusted_or_suspect, label, held_out, (*AIRLINE_CONTEXTS, ("airline_id",))
        )
    )

    test_predictions = predict_with_backoff(
        features.filter(isnotnull("label")),
        ["route_id"],
        AIRLINE_CONTEXTS,
        leading_label,
    )
    predictions = predict_with_backoff(
        features.withColumn("held_out", lit(False)),
        ["route_id"],
        AIRLINE_CONTEXTS,
        leading_label,
    )
    proposals = predictions.select(
        "route_id",
        "airline_id",
        col("prediction").alias("proposed_airline_id"),
        "confidence",
    )
    return replace(
        evaluate(test_predictions, "airline_accuracy", accuracy(), ["route_id"]),
        rows=proposals,
    )


def _build_features(
    edges: DataFrame, label: Column, held_out: Column, contexts: Contexts
) -> DataFrame:
    """Return ``route_id``, ``label``, ``held_out`` and only the feature columns used by ``contexts``."""
    enriched_edges = edges.select(
        "*",
        *unordered_pair("dep_airport_id", "arr_airport_id", _PAIR_COLUMNS),
        *unordered_pair("dep_country", "arr_country", _COUNTRY_COLUMNS),
        get(equipment_types("equipment"), 0).alias("main_type"),
        # Log-scale duration buckets, each about 40% longer than the previous one.
        F.round(3 * ln(usable_weight())).alias("haul"),
    )
    feature_cols = dict.fromkeys(feature for context in contexts for feature in context)
    return enriched_edges.select(
        "route_id",
        *feature_cols,
        label.alias("label"),
        held_out.eqNullSafe(True).alias("held_out"),
    )
