"""Queries that run each streaming job until it has processed all available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routegraph.core.scratch import create_scratch_folder
from routegraph.sources.tables import read_graph, read_table, stream_table
from routegraph.streaming import changes, deliveries, trips


def stream_route_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all available route files and return the cleaned and corrected records."""
    # One CSV file's lines may span several of the table's data files and must arrive in the same micro-batch.
    lines = stream_table(spark, data_dir, "route_csv_lines", files_per_batch=None)
    corrections = read_table(spark, data_dir, "airport_corrections")
    return deliveries.follow_route_files(
        lines, corrections, create_scratch_folder(spark, "records")
    ).finish()


def stream_conflict_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airports with conflicting locations and the record where each conflict first occurred."""
    records = stream_table(spark, data_dir, "route_records")
    corrections = read_table(spark, data_dir, "airport_corrections")
    return deliveries.follow_conflicts(
        records, corrections, create_scratch_folder(spark, "conflicts")
    ).finish()


def stream_route_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each route in the change feed."""
    change_feed = stream_table(spark, data_dir, "route_changes")
    return changes.follow_route_states(
        change_feed, create_scratch_folder(spark, "states")
    ).finish()


def stream_airport_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's degree before and after applying the change feed."""
    change_feed = stream_table(spark, data_dir, "route_changes")
    return changes.follow_degrees(
        change_feed,
        read_graph(spark, data_dir),
        create_scratch_folder(spark, "degrees"),
    ).finish()


def stream_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count route changes per airline and day, excluding duplicate and late events."""
    change_feed = stream_table(spark, data_dir, "route_changes")
    return changes.follow_daily_changes(
        change_feed, create_scratch_folder(spark, "daily")
    ).finish()


def stream_trip_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily trip requests by coverage: direct, one stop, longer or unreachable, and invalid."""
    requests = stream_table(spark, data_dir, "trip_requests")
    return trips.follow_trip_coverage(
        requests, read_graph(spark, data_dir), create_scratch_folder(spark, "coverage")
    ).finish()
