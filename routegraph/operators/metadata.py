"""Profile a loaded graph: row counts, property completeness and schema."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)
from pyspark.sql.types import DataType, FractionalType, IntegralType

from routegraph.core.reshaping import union_all
from routegraph.graph import EDGE_TYPES, NODE_LABELS, RouteGraph


def graph_counts(graph: RouteGraph) -> DataFrame:
    """Count nodes per label and edges per type."""
    tables = {label.name: graph.table(label) for label in NODE_LABELS}
    tables |= {edge_type.name: graph.edges(edge_type) for edge_type in EDGE_TYPES}
    row_count = count("*").alias("count")
    return union_all(
        df.agg(lit(name).alias("label"), row_count) for name, df in tables.items()
    )


def property_completeness(nodes: DataFrame, properties: Sequence[str]) -> DataFrame:
    """Return one row with the ``total`` node count and each property's non-null and null counts."""
    counts = [count("*").alias("total")]
    for name in properties:
        counts += [
            count(name).alias(f"has_{name}"),
            count_if(isnull(name)).alias(f"missing_{name}"),
        ]
    return nodes.agg(*counts)


def schema_profile(
    graph: RouteGraph, required: Collection[tuple[str, str]] = ()
) -> DataFrame:
    """List the properties of every node label and edge type, with their data types and non-null counts.

    ``mandatory`` marks the (label, property) pairs declared in ``required``; it is not inferred from the data.
    """
    node_profiles = [
        _profile_columns("node", label.name, graph.table(label), label.key, required)
        for label in NODE_LABELS
    ]
    edge_profiles = [
        _profile_columns(
            "edge", edge.name, edge.properties_of(graph.edges(edge)), None, required
        )
        for edge in EDGE_TYPES
    ]
    return union_all(node_profiles + edge_profiles).orderBy("label", "property")


def schema_graph(graph: RouteGraph) -> DataFrame:
    """Return each edge type's source and target labels, edge count, and distinct source and target node counts."""
    return union_all(
        graph.edges(edge_type).agg(
            lit(edge_type.source.label.name).alias("src_label"),
            lit(edge_type.name).alias("edge_type"),
            lit(edge_type.target.label.name).alias("dst_label"),
            count("*").alias("n_edges"),
            count_distinct(edge_type.source.column).alias("n_sources"),
            count_distinct(edge_type.target.column).alias("n_targets"),
        )
        for edge_type in EDGE_TYPES
    )


def _profile_columns(
    kind: str,
    label: str,
    df: DataFrame,
    key: str | None,
    required: Collection[tuple[str, str]],
) -> DataFrame:
    """Profile ``df`` in a single pass: one row per column, or one row with a null property if it has no columns."""
    column_types = {
        field.name: _format_type_name(field.dataType) for field in df.schema
    } or {None: None}
    column_stats = [
        struct(
            lit(name).cast("string").alias("property"),
            lit(type_name).cast("string").alias("type"),
            count("*").alias("n_rows"),
            count(name or lit(None)).alias("n_present"),
            lit((label, name) in required).alias("mandatory"),
            lit(key is not None and name == key).alias("is_key"),
        )
        for name, type_name in column_types.items()
    ]
    return df.agg(array(*column_stats).alias("entries")).select(
        lit(kind).alias("kind"), lit(label).alias("label"), inline("entries")
    )


def _format_type_name(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "INTEGER"
    return (
        "FLOAT"
        if isinstance(data_type, FractionalType)
        else data_type.simpleString().upper()
    )
