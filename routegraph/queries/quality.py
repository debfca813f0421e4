"""Queries that profile, validate and update the loaded graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routegraph.core.scratch import create_scratch_folder
from routegraph.operators import metadata, validation
from routegraph.plans.updates import run_route_merge
from routegraph.plans.validation import run_graph_validation
from routegraph.sources.tables import read_graph, read_graph_as_stored, read_table


def graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nodes per label and edges per type."""
    return metadata.graph_counts(read_graph(spark, data_dir))


def property_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null and null values for airport city and country."""
    return metadata.property_completeness(
        read_table(spark, data_dir, "airports"), ["city", "country"]
    )


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the properties of each node label and edge type, with data types and non-null counts."""
    return metadata.schema_profile(read_graph(spark, data_dir))


def schema_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge type's source and target labels and distinct node counts."""
    return metadata.schema_graph(read_graph(spark, data_dir))


def operates_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between the stored OPERATES edges and the routes."""
    graph = read_graph(spark, data_dir)
    return validation.operates_reconciliation(graph.routes, graph.operates)


def graph_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the referential integrity, uniqueness and completeness checks and return their results."""
    return run_graph_validation(
        read_graph_as_stored(spark, data_dir),
        create_scratch_folder(spark, "validation"),
    )


def merge_route_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the routes, marking each resulting row inserted, updated or unchanged."""
    routes, changes = (
        read_table(spark, data_dir, table) for table in ("routes", "route_changes")
    )
    return run_route_merge(routes, changes, create_scratch_folder(spark, "routes"))
