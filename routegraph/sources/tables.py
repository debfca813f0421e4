"""Read the input tables, stored as ``<folder>/<table>.parquet`` files or folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routegraph.core.filesystem import list_names
from routegraph.graph import RouteGraph
from routegraph.schemas import EXPORT_SCHEMAS, TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_graph(spark: SparkSession, data_dir: str) -> RouteGraph:
    """Read the four graph tables with their declared schemas."""
    return RouteGraph(
        **{name: read_table(spark, data_dir, name) for name in EXPORT_SCHEMAS}
    )


def read_graph_as_stored(spark: SparkSession, data_dir: str) -> RouteGraph:
    """Read the four graph tables with the schemas stored in their Parquet files."""
    return RouteGraph(
        **{
            name: spark.read.parquet(table_path(data_dir, name))
            for name in EXPORT_SCHEMAS
        }
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = 2_000
) -> DataFrame:
    """Read a table as a file stream. Without a file limit, each micro-batch processes all available files."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(data_dir, name)
    if list_names(spark, path) == [f"{name}.parquet"]:
        # The file source accepts a folder or a glob pattern, but not the path of a single file.
        path = f"{data_dir}/{{{name}.parquet}}"
    return reader.parquet(path)
