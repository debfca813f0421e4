"""Publish new versions of the graph tables after an airport upsert, a change feed merge or an enrichment."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from routegraph.core.reports import report
from routegraph.core.scratch import materialize
from routegraph.operators.cleaning import (
    LOCATION_COLUMNS,
    correct_variants,
    stack_roles,
    strip_cells,
)
from routegraph.operators.loading import require_unique
from routegraph.operators.merging import merge_airports, merge_routes
from routegraph.operators.metadata import property_completeness
from routegraph.operators.normalizing import canonicalize, derive_operates
from routegraph.operators.registry import add_time_zones
from routegraph.sources.store import TableStore


def run_airport_merge(
    airports: DataFrame, records: DataFrame, corrections: DataFrame, output: str
) -> DataFrame:
    """Upsert airports from raw records and publish ``airports``. Duplicate ids raise before anything is published.

    The returned DataFrame includes each airport's merge ``status`` for this run, which is not published.
    """
    variants = correct_variants(stack_roles(strip_cells(records)), corrections)
    incoming_airports = materialize(canonicalize(variants, ["name"], LOCATION_COLUMNS))
    merged = materialize(merge_airports(airports, incoming_airports))
    require_unique(merged, "airport_id", "airports")
    TableStore(airports.sparkSession, output).publish(
        {"airports": merged.drop("status")}
    )
    return merged


def run_route_merge(
    routes: DataFrame,
    changes: DataFrame,
    output: str,
    nodes: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Apply a change feed and publish ``routes`` together with the derived ``operates`` table.

    Pass ``nodes`` if ``output`` will be read as a graph and does not contain the node tables yet. The
    returned DataFrame includes each route's merge ``status`` for this run, which is not published.
    """
    merged = materialize(merge_routes(routes, changes))
    edges = {"routes": merged.drop("status"), "operates": derive_operates(merged)}
    TableStore(routes.sparkSession, output).publish({**(nodes or {}), **edges})
    return merged


def run_time_zone_enrichment(
    airports: DataFrame, registry: DataFrame, output: str
) -> DataFrame:
    """Publish ``airports`` with a nullable ``time_zone``, and its completeness counts as ``time_zone_report``."""
    spark = airports.sparkSession
    with TableStore(spark, output).commit() as transaction:
        enriched = transaction.replace("airports", add_time_zones(airports, registry))
        counts = property_completeness(enriched, ["time_zone"]).first()
        transaction.replace(
            "time_zone_report", report(spark, "time_zone", **counts.asDict())
        )
    return enriched
