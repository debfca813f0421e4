"""Load a graph from its CSV export: cast ids, enforce unique keys and check the referential integrity of edges.

Nothing is dropped silently. Every record gets an ``outcome``, which is either ``loaded`` or a rejection reason.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, struct, when
from pyspark.sql.types import LongType

from routegraph.core.reshaping import union_all
from routegraph.core.scratch import materialize
from routegraph.core.skew import join_aggregate, look_up
from routegraph.errors import DataQualityError
from routegraph.functions.text import lenient_id
from routegraph.graph import NODE_LABELS, EdgeType, NodeLabel
from routegraph.schemas import EXPORT_SCHEMAS
from routegraph.sources.csv_lines import parse_file_headers, parse_lines

LOADED = "loaded"
REPEATED_ID = "repeated_id"


def parse_export(lines: DataFrame) -> dict[str, DataFrame]:
    """Parse the lines in each of the export's four folders, leniently casting ids to integers."""
    headers = parse_file_headers(lines, ["folder", "file_name"])
    parsed = {}
    for table, schema in EXPORT_SCHEMAS.items():
        records = parse_lines(
            lines.filter(col("folder") == table),
            headers,
            {name: name for name in schema.names},
        )
        id_columns = {
            field.name: lenient_id(field.name)
            for field in schema
            if field.dataType == LongType()
        }
        parsed[table] = records.withColumns(id_columns).drop("folder")
    return parsed


def unique_violations(df: DataFrame, key: str) -> DataFrame:
    """Return the duplicate non-null keys with their row count ``n``."""
    return (
        df.filter(isnotnull(key))
        .groupBy(key)
        .agg(count("*").alias("n"))
        .filter(col("n") > 1)
    )


def require_unique(df: DataFrame, key: str, table: str) -> None:
    """Raise :class:`DataQualityError` with a few example keys if any non-null key is duplicated."""
    duplicates = unique_violations(df, key).take(5)
    if duplicates:
        raise DataQualityError(
            f"{table}.{key} is not unique, for example {[row[key] for row in duplicates]}"
        )


def load_nodes(records: DataFrame, key: str) -> DataFrame:
    """Mark the first record per key in file order as loaded and the rest as duplicates. Null keys always load.

    Reads ``records`` twice. Only the duplicate keys are joined back, and there are usually few of them.
    """
    file_position = struct("file_name", "line_id")
    duplicates = (
        records.groupBy(key)
        .agg(F.min(file_position).alias("_first"), count(key).alias("_n"))
        .filter(col("_n") > 1)
    )
    outcome = when(file_position != col("_first"), REPEATED_ID).otherwise(LOADED)
    return join_aggregate(records, duplicates, [key], "left").select(
        *records.columns, outcome.alias("outcome")
    )


def get_node_ids(records: Mapping[str, DataFrame]) -> dict[NodeLabel, DataFrame]:
    """Return the distinct ids of each node table. Edge validation needs no other node data."""
    ids = union_node_tables(
        {label: records[label.table].select(label.key) for label in NODE_LABELS}
    )
    distinct_ids = materialize(ids.distinct())
    return {
        label: distinct_ids.filter(col("label") == label.name).toDF("label", label.key)
        for label in NODE_LABELS
    }


def load_edges(
    records: DataFrame, edge_type: EdgeType, nodes: Mapping[NodeLabel, DataFrame]
) -> DataFrame:
    """Mark each record as loaded if both endpoints exist in ``nodes``, whose non-null keys must be unique."""
    lookups = {
        endpoint.column: nodes[endpoint.label].select(
            col(endpoint.label.key).alias(endpoint.column), lit(True).alias(flag)
        )
        for endpoint, flag in (
            (edge_type.source, "_source"),
            (edge_type.target, "_target"),
        )
    }
    outcome = (
        when(col("_source") & col("_target"), LOADED)
        .when(col("_source"), "missing_target")
        .when(col("_target"), "missing_source")
        .otherwise("missing_both")
    )
    return look_up(records, lookups).select(*records.columns, outcome.alias("outcome"))


def select_loaded_rows(
    validated: DataFrame, element_type: NodeLabel | EdgeType
) -> DataFrame:
    """Return the records marked as loaded, with only the columns of their export schema."""
    return validated.filter(col("outcome") == LOADED).select(
        *EXPORT_SCHEMAS[element_type.table].names
    )


def union_node_tables(tables: Mapping[NodeLabel, DataFrame]) -> DataFrame:
    """Union node tables into one DataFrame with ``label, node_id`` and all remaining columns."""
    return union_all(
        df.select(
            lit(label.name).alias("label"),
            col(label.key).alias("node_id"),
            *df.drop(label.key).columns,
        )
        for label, df in tables.items()
    )


def union_edge_tables(tables: Mapping[EdgeType, DataFrame]) -> DataFrame:
    """Union edge tables into one DataFrame with ``edge_type, src_id, dst_id`` and all remaining columns."""
    return union_all(
        df.select(
            lit(edge_type.name).alias("edge_type"),
            col(edge_type.source.column).alias("src_id"),
            col(edge_type.target.column).alias("dst_id"),
            *edge_type.properties_of(df).columns,
        )
        for edge_type, df in tables.items()
    )
