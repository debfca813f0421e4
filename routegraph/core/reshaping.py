"""Helpers for renaming columns and for unioning and creating DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def normalize_columns(rows: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select columns by their trimmed names and rename them; ``column_mapping`` maps new names to old.

    If a name is duplicated, the first column is used. Missing columns are filled with nulls.
    """
    names = [name.strip() for name in rows.columns]
    positional_df = rows.toDF(*[f"_{index}" for index in range(len(names))])
    return positional_df.select(
        *[
            (
                col(f"_{names.index(old_name)}")
                if old_name in names
                else lit(None).cast("string")
            ).alias(new_name)
            for new_name, old_name in column_mapping.items()
        ]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def compute_metrics(rows: DataFrame, **metrics: Column) -> DataFrame:
    """Evaluate aggregates in one pass and unpivot them into ``metric, value`` rows."""
    aggregated = rows.agg(*[metric.alias(name) for name, metric in metrics.items()])
    return aggregated.unpivot([], list(metrics), "metric", "value")


def create_literal_table(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via an Arrow table, which unlike a plain list can be read without Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema)


def quoted(name: str) -> str:
    """Quote a column name with backticks so it can contain special characters."""
    return f"`{name.replace('`', '``')}`"
