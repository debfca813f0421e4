"""Operational jobs on the loaded graph: export, incoming data checks, route history and closure planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_diff

from routegraph.core.reshaping import union_all
from routegraph.core.scratch import create_scratch_folder
from routegraph.graph import EDGE_TYPES, NODE_LABELS
from routegraph.operators.loading import union_edge_tables, union_node_tables
from routegraph.plans import contingency, handover, history, intake
from routegraph.queries.parameters import CLOSED_COUNTRY
from routegraph.sources.tables import read_graph, read_table


def graph_handover_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the graph to CSV, rebuild it from the export alone and return all nodes and edges."""
    scratch_dir = create_scratch_folder(spark, "handover")
    rebuilt_graph = handover.run_graph_handover(
        read_graph(spark, data_dir), f"{scratch_dir}/export", f"{scratch_dir}/graph"
    )
    nodes = union_node_tables(
        {label: rebuilt_graph.table(label) for label in NODE_LABELS}
    )
    edges = union_edge_tables(
        {edge_type: rebuilt_graph.table(edge_type) for edge_type in EDGE_TYPES}
    )
    return union_all(
        [nodes, edges.withColumnRenamed("edge_type", "label").drop("flight_duration")]
    )


def route_delivery_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the services that importing the raw records would add, withdraw or change."""
    records = read_table(spark, data_dir, "route_records")
    return intake.run_delivery_diff(
        read_graph(spark, data_dir),
        records,
        create_scratch_folder(spark, "differences"),
    )


def airport_name_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw airport name to a canonical name and airport ID, merging misspellings."""
    return intake.run_name_merge(
        read_table(spark, data_dir, "route_records"),
        create_scratch_folder(spark, "names"),
    )


def route_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 route history in two batches: changes received within 24 hours, then late-arriving ones."""
    routes, changes = (
        read_table(spark, data_dir, table) for table in ("routes", "route_changes")
    )
    output_dir = create_scratch_folder(spark, "history")
    is_late = timestamp_diff("hour", "changed_at", "received_at") >= 24
    history.run_route_history(routes, changes.filter(~is_late), output_dir)
    return history.run_route_history(routes, changes.filter(is_late), output_dir)


def airspace_closure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each requested trip as unreachable, needing more hops or unaffected when a country's airports close."""
    graph = read_graph(spark, data_dir)
    requests = read_table(spark, data_dir, "trip_requests")
    return contingency.run_airspace_closure(
        graph, requests, CLOSED_COUNTRY, create_scratch_folder(spark, "closure")
    )


def alternate_airports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's three nearest served alternates and how many of its destinations each covers."""
    graph = read_graph(spark, data_dir)
    registry = read_table(spark, data_dir, "airport_registry")
    return contingency.run_alternate_airports(
        graph, registry, create_scratch_folder(spark, "alternates")
    )
