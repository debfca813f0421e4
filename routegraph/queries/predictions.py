"""Queries that predict missing values and links. Each also scores a holdout set for model evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from routegraph.learning import airports, links, routes
from routegraph.sources.tables import read_graph


def _is_held_out(id_column: str) -> Column:
    return col(id_column) % 5 == 0


def predict_flight_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the flight duration for routes missing one and for held-out routes."""
    return routes.predict_flight_duration(
        read_graph(spark, data_dir), _is_held_out("route_id")
    ).rows


def predict_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the primary aircraft type for routes missing one and for held-out routes."""
    return routes.predict_equipment(
        read_graph(spark, data_dir), _is_held_out("route_id")
    ).rows


def predict_airport_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the country for airports missing one and for held-out airports."""
    return airports.predict_airport_country(
        read_graph(spark, data_dir), _is_held_out("airport_id")
    ).rows


def predict_new_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict five new routes per airport. Airport pairs whose IDs sum to a multiple of ten are held out."""
    is_held_out = (col("dep_airport_id") % 10 + col("arr_airport_id") % 10) % 10 == 0
    return links.predict_new_routes(read_graph(spark, data_dir), is_held_out).rows


def reattribute_route_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a more likely airline for each route that appears misattributed."""
    return routes.reattribute_route_airlines(
        read_graph(spark, data_dir), _is_held_out("route_id")
    ).rows
