"""Export a graph as CSV, and verify with a round-trip import that it can be rebuilt from the files alone."""

from __future__ import annotations

from routegraph.core.concurrency import run_concurrently
from routegraph.graph import RouteGraph
from routegraph.plans.etl import export_graph
from routegraph.plans.graph_import import read_imported_graph, run_graph_import


def run_graph_handover(graph: RouteGraph, export: str, target: str) -> RouteGraph:
    """Publish the graph as CSV under ``export``, reimport it into ``target``, and return the imported graph.

    After every run, the ``_LATEST`` file in ``export`` points external readers to the current files. Nothing is
    committed to ``target`` if a node id is duplicated, or if loaded plus rejected rows differ from the source counts.
    """
    spark = graph.routes.sparkSession
    export_graph(graph, export)
    n_exported = run_concurrently(
        spark, {table: df.count for table, df in graph.tables().items()}
    )
    run_graph_import(
        spark, export, target, strict=True, multiline=True, n_expected=n_exported
    )
    return read_imported_graph(spark, target)
