"""Pre-import checks on a full snapshot: diff it against the graph and detect misspelled names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation

from routegraph.core.reports import report
from routegraph.core.scratch import scratch_scope
from routegraph.graph import RouteGraph
from routegraph.operators.aliases import merge_name_variants, rename_airports
from routegraph.operators.cleaning import strip_cells
from routegraph.operators.services import (
    count_rows_without_service,
    service_differences,
    aggregate_services,
)
from routegraph.sources.store import TableStore


@scratch_scope()
def run_delivery_diff(graph: RouteGraph, records: DataFrame, output: str) -> DataFrame:
    """Compare raw records with the graph, and publish added, removed and changed services as ``differences``.

    ``no_service_report`` counts the rows excluded from each side because one of the three names is missing.
    """
    spark = records.sparkSession
    observation = Observation()
    excluded_counts = [
        count.alias(side) for side, count in count_rows_without_service().items()
    ]
    services = aggregate_services(graph, records).observe(observation, *excluded_counts)
    with TableStore(spark, output).commit() as pending_version:
        differences = pending_version.replace(
            "differences", service_differences(services)
        )
        pending_version.replace(
            "no_service_report", report(spark, "no_service", **observation.get)
        )
    return differences


@scratch_scope()
def run_name_merge(records: DataFrame, output: str) -> DataFrame:
    """Publish the airport name variant groups as ``names``, and the trimmed ``route_records`` with canonical names."""
    trimmed = strip_cells(records)
    with TableStore(records.sparkSession, output).commit() as pending_version:
        name_mapping = pending_version.replace("names", merge_name_variants(trimmed))
        pending_version.replace("route_records", rename_airports(trimmed, name_mapping))
    return name_mapping
