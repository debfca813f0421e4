"""Queries that ingest raw route files, and export and import a graph as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from routegraph.core.reshaping import union_all
from routegraph.core.scratch import create_scratch_folder
from routegraph.graph import EDGE_TYPES, NODE_LABELS
from routegraph.operators import loading
from routegraph.operators.normalizing import flatten_routes
from routegraph.plans import etl, graph_import
from routegraph.sources.csv_lines import detect_header_drift, get_valid_records
from routegraph.sources.tables import read_graph, read_table


def _read_parsed_export(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return loading.parse_export(read_table(spark, data_dir, "graph_csv_lines"))


def read_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the route files into nine string columns, with a per-file record number."""
    return etl.read_route_files(
        read_table(spark, data_dir, "route_csv_lines"),
        create_scratch_folder(spark, "quarantine"),
    )


def header_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra and reordered columns and the malformed line count for each route file."""
    return detect_header_drift(read_table(spark, data_dir, "route_csv_lines"))


def route_etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ETL job on the route files and return each exported route with its airline and airports."""
    lines, corrections = (
        read_table(spark, data_dir, table)
        for table in ("route_csv_lines", "airport_corrections")
    )
    return flatten_routes(
        etl.run_route_etl(lines, corrections, create_scratch_folder(spark, "export"))
    )


def write_tables_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four graph tables as CSV, read them back and return the union of their rows."""
    output = create_scratch_folder(spark, "export")
    etl.export_graph(read_graph(spark, data_dir), output)
    exported = etl.read_exported_graph(spark, output)
    combined_df = union_all(
        df.withColumn("table_name", lit(name)) for name, df in exported.tables().items()
    )
    id_columns = [
        "airport_id",
        "airline_id",
        "route_id",
        "dep_airport_id",
        "arr_airport_id",
    ]
    return combined_df.select(
        "table_name", *id_columns, "name", "city", "country", "equipment"
    )


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate airport and airline ids in the export."""
    parsed = _read_parsed_export(spark, data_dir)
    return loading.union_node_tables(
        {
            label: loading.unique_violations(
                get_valid_records(parsed[label.table]), label.key
            )
            for label in NODE_LABELS
        }
    )


def load_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airports and airlines successfully loaded from the export."""
    checked_nodes = graph_import.check_nodes(_read_parsed_export(spark, data_dir))
    return loading.union_node_tables(
        {
            label: loading.select_loaded_rows(lines.rows, label)
            for label, lines in checked_nodes.items()
        }
    )


def load_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exported route and operates record with its outcome: loaded or missing an endpoint."""
    records = {
        table: get_valid_records(lines)
        for table, lines in _read_parsed_export(spark, data_dir).items()
    }
    node_ids = loading.get_node_ids(records)
    return loading.union_edge_tables(
        {
            edge_type: loading.load_edges(
                records[edge_type.table], edge_type, node_ids
            ).drop("file_name", "line_id")
            for edge_type in EDGE_TYPES
        }
    )


def graph_import_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the CSV export into typed tables and count the loaded, rejected and malformed rows."""
    export_lines = read_table(spark, data_dir, "graph_csv_lines")
    return graph_import.run_graph_import(
        spark, export_lines, create_scratch_folder(spark, "graph")
    )


def graph_import_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import one batch of the CSV export, resume in a second run, and return the stored edges."""
    export_lines = read_table(spark, data_dir, "graph_csv_lines")
    output = create_scratch_folder(spark, "graph")
    graph_import.import_in_batches(spark, export_lines, output, batches=3, stop_after=1)
    graph_import.import_in_batches(spark, export_lines, output)
    graph = graph_import.read_imported_graph(spark, output)
    return loading.union_edge_tables(
        {edge_type: graph.table(edge_type) for edge_type in EDGE_TYPES}
    ).drop("flight_duration")
