"""Infer an airport's country from the route network."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit

from routegraph.core.reshaping import union_all
from routegraph.core.scratch import materialize
from routegraph.core.skew import join_aggregate
from routegraph.functions.aggregates import most_frequent
from routegraph.graph import RouteGraph
from routegraph.learning.backoff import (
    Predictions,
    accuracy,
    evaluate,
    is_training_row,
    leading_label,
)

# Vote weight per evidence source. City counts for less because city names repeat across countries.
_EVIDENCE_WEIGHTS = {
    "neighbours": 1.0,
    "registration": 1.0,
    "airlines": 1.0,
    "city": 0.3,
}
_TYPICAL_MINUTES = 120


def predict_airport_country(graph: RouteGraph, held_out: Column) -> Predictions:
    """Predict the country of airports that have none or match ``held_out``, scored by accuracy.

    Four evidence sources each distribute one weighted vote: the countries of the airport's neighbours,
    weighted by proximity; where its airlines are registered; where those airlines mostly fly; and the
    country of other airports in its city. Airports with no evidence fall back to the most common country.
    """
    airports = graph.airports.withColumn(
        "held_out", held_out.eqNullSafe(True)
    ).withColumnRenamed("country", "label")
    train_df = airports.filter(is_training_row())
    target_df = airports.filter(~is_training_row())
    top_countries = _select_country_by_vote(
        _build_country_evidence(graph, train_df, target_df)
    )
    fallback = (
        train_df.groupBy("label").count().agg(most_frequent("label", "count")).scalar()
    )
    predictions = target_df.join(top_countries, "airport_id", "left").withColumn(
        "prediction", coalesce("country", fallback)
    )
    columns = ["airport_id", "held_out", col("prediction").alias("predicted_country")]
    return evaluate(predictions, "country_accuracy", accuracy(), columns)


def _build_country_evidence(
    graph: RouteGraph, train_df: DataFrame, target_df: DataFrame
) -> dict[str, DataFrame]:
    """Build (airport, country, score) rows per evidence source, limited to countries in ``train_df``."""
    neighbours = (
        graph.arcs(undirected=True, weight="flight_duration")
        .join(target_df.select(col("airport_id").alias("src")), "src", "left_semi")
        .join(train_df.select(col("airport_id").alias("dst"), "label"), "dst")
        .select(
            "src",
            "label",
            col("multiplicity") / coalesce("weight", lit(_TYPICAL_MINUTES)),
        )
    )
    endpoint_id = explode(array("dep_airport_id", "arr_airport_id")).alias("airport_id")
    endpoints = graph.edges().select(endpoint_id, "airline_id").dropna()
    route_counts = materialize(endpoints.groupBy("airport_id", "airline_id").count())
    target_counts = route_counts.join(target_df, "airport_id", "left_semi")
    registrations = graph.airlines.select("airline_id", col("country").alias("label"))
    valid_registrations = materialize(
        join_aggregate(registrations, train_df.select("label").distinct(), ["label"])
    )
    return {
        "neighbours": neighbours,
        "registration": target_counts.join(valid_registrations, "airline_id").select(
            "airport_id", "label", "count"
        ),
        "airlines": _most_common_country_evidence(
            target_counts, route_counts.join(train_df, "airport_id"), "airline_id"
        ),
        "city": _most_common_country_evidence(target_df, train_df, "city"),
    }


def _most_common_country_evidence(
    target_df: DataFrame, examples: DataFrame, join_key: str
) -> DataFrame:
    """Return, per target row, the most common country among examples with the same ``join_key``, and its confidence."""
    model = leading_label(examples.select(col(join_key).alias("context"), "label"))
    matches = join_aggregate(
        target_df.select("airport_id", col(join_key).alias("context")),
        model,
        ["context"],
    )
    return matches.select("airport_id", "prediction", "confidence")


def _select_country_by_vote(evidence: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``airport_id, country``, choosing the country with the highest weighted vote share."""
    votes = union_all(
        df.toDF("airport_id", "country", "hint").withColumns(
            {"kind": lit(kind), "weight": lit(_EVIDENCE_WEIGHTS[kind])}
        )
        for kind, df in evidence.items()
    )
    # Votes are aggregated first, so each window partition has only one row per country.
    vote_share = (
        col("weight")
        * col("hint")
        / F.sum("hint").over(Window.partitionBy("airport_id", "kind"))
    )
    return (
        votes.groupBy("airport_id", "kind", "weight", "country")
        .agg(F.sum("hint").alias("hint"))
        .repartition("airport_id")
        .withColumn("share", vote_share)
        .groupBy("airport_id", "country")
        .agg(F.round(F.sum("share"), 9).alias("share"))
        .groupBy("airport_id")
        .agg(most_frequent("country", "share").alias("country"))
    )
