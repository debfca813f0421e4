"""Read and write well-formed RFC 4180 CSV with headers, using Spark's built-in CSV data source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct
from pyspark.sql.types import StructType

from routegraph.core.ordering import number_rows
from routegraph.core.reshaping import normalize_columns
from routegraph.functions.text import null_if_in
from routegraph.schemas import (
    MISSING_VALUE_MARKERS,
    RECORD_COLUMNS,
    ROUTE_FILE_HEADERS,
    TABLE_SCHEMAS,
)

# Override Spark's defaults, which escape quotes with a backslash, trim values and auto-detect line endings.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so keep each file small enough for a single task.
_ROWS_PER_FILE = 2_000_000


def write_csv_table(df: DataFrame, folder: str) -> None:
    """Write a table as CSV to a new folder, with a header in every file."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(folder)


def read_csv_table(
    spark: SparkSession, folders: str | list[str], schema: StructType
) -> DataFrame:
    """Read a table written by :func:`write_csv_table`. Empty strings become null; other values are unchanged."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(folders)
    )


def read_raw_csv(
    spark: SparkSession, path: str, null_markers: Sequence[str] = MISSING_VALUE_MARKERS
) -> DataFrame:
    """Read route files that share the same header into raw records numbered by ``src_order``.

    Unlike :mod:`routegraph.sources.csv_lines`, this accepts line breaks inside quoted fields. The trade-off is that
    each file is read by a single task and malformed lines are not detected.
    """
    position = struct("_metadata.file_path", monotonically_increasing_id())
    with_position = _read_csv_as_strings(spark, path).withColumn("_place", position)
    records = normalize_columns(
        with_position, {"place": "_place", **ROUTE_FILE_HEADERS}
    )
    records = records.withColumns(
        {column: null_if_in(col(column), null_markers) for column in RECORD_COLUMNS}
    )
    return number_rows(records, ["place"], "src_order").drop("place")


def read_corrections(spark: SparkSession, path: str) -> DataFrame:
    """Read a manually maintained CSV of location corrections, with name, city and country columns in any order."""
    return _read_csv_as_strings(spark, path).select(
        *TABLE_SCHEMAS["airport_corrections"].names
    )


def _read_csv_as_strings(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.csv(
        path, header=True, escape='"', multiLine=True, enforceSchema=False
    )
