"""Validate a loaded graph's schema and integrity before it is queried."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from routegraph.core.reshaping import create_literal_table
from routegraph.errors import DataQualityError
from routegraph.graph import RouteGraph
from routegraph.operators.validation import integrity_checks, schema_differences
from routegraph.schemas import TABLE_SCHEMAS
from routegraph.sources.store import TableStore

log = logging.getLogger(__name__)

_DIFFERENCES_SCHEMA = (
    "table_name string, column_name string, declared_type string, stored_type string"
)


def run_graph_validation(
    graph: RouteGraph, output: str, strict: bool = False
) -> DataFrame:
    """Publish the ``checks`` and ``schema_differences`` tables, and return the check results.

    If ``strict`` is set, a failed check or schema difference raises ``DataQualityError`` after publishing.
    """
    spark = graph.routes.sparkSession
    differences = schema_differences(graph)
    conformed = RouteGraph(
        **{
            table: _conform_to_schema(df, TABLE_SCHEMAS[table])
            for table, df in graph.tables().items()
        }
    )
    report = TableStore(spark, output).publish(
        {
            "checks": integrity_checks(conformed),
            "schema_differences": create_literal_table(
                spark, differences, _DIFFERENCES_SCHEMA
            ),
        }
    )
    failures = sorted(
        row.check_name for row in report["checks"].filter(~col("passed")).collect()
    )
    for table, column, declared_type, stored_type in differences:
        failures.append(f"{table}.{column} is {stored_type} instead of {declared_type}")
    if failures:
        message = f"The graph fails validation: {', '.join(failures)}"
        if strict:
            raise DataQualityError(message)
        log.warning(message)
    return report["checks"]


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast to the declared schema, adding missing columns as nulls, so checks can run despite schema drift."""
    padded_df = df.withColumns(
        {name: lit(None) for name in schema.names if name not in df.columns}
    )
    return padded_df.select(
        *[col(field.name).try_cast(field.dataType) for field in schema]
    )
