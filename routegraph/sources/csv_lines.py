"""Read incoming CSV files line by line so that schema drift and malformed lines can be reported.

A *line table* has the columns that identify a file, a ``line_id`` that orders the file's lines,
and ``line_text``. A file's first line is its header. Subsequent blank lines are ignored; any other
line is a *record* if it is valid CSV with no more fields than the header, and *malformed* otherwise.
Lines are joined to their header rather than grouped by file, so a large file is distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    expr,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from routegraph.core.ordering import add_group_row_number, number_rows
from routegraph.core.scratch import materialize, stage
from routegraph.errors import DataQualityError
from routegraph.functions.csv import split_fields, unquote
from routegraph.functions.text import null_if_in, strip
from routegraph.schemas import (
    EXPORT_SCHEMAS,
    MISSING_VALUE_MARKERS,
    RECORD_COLUMNS,
    ROUTE_FILE_HEADERS,
)


def scan_lines(text_df: DataFrame) -> DataFrame:
    """Tag each row of a batch or streaming text scan with its source file and block offset."""
    return text_df.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line_text"),
    )


def number_lines(scanned: DataFrame) -> DataFrame:
    """Convert :func:`scan_lines` output to a line table, where ``line_id`` is the line number within each file.

    Extra columns are materialized with the lines, so that filters on them can be pushed down to the scan.
    """
    with_position = materialize(
        scanned.withColumn("position", monotonically_increasing_id())
    )
    numbered = add_group_row_number(
        with_position, ["file_name"], run="block", position="position", name="line_id"
    )
    return numbered.select("line_id", *scanned.drop("block").columns)


def read_lines(
    spark: SparkSession, path: str | list[str], **of_file: Column
) -> DataFrame:
    """Read text files or folders into a line table. ``of_file`` adds columns derived from ``file_name``."""
    return number_lines(scan_lines(spark.read.text(path)).withColumns(of_file))


def read_multiline(
    spark: SparkSession, path: str | list[str], **of_file: Column
) -> DataFrame:
    """Read a line table, merging each record with quoted line breaks into one row with its first line's number.

    A line continues a record if an odd number of quotes precede it. Spark's built-in multiline reader would be limited
    to one task per file. An unclosed quote would consume the rest of its file, so it raises ``DataQualityError``.

    Lines with an odd number of quotes alternately open and close multiline records, so only those need sorting.
    """
    is_unbalanced = regexp_count("line_text", lit('"')) % 2 == 1
    flagged = number_lines(
        scan_lines(spark.read.text(path, lineSep="\n")).withColumns(
            {**of_file, "uneven": is_unbalanced}
        )
    )
    lines = flagged.drop("uneven")
    unbalanced = stage(flagged.filter("uneven").select("file_name", "line_id"))
    records = (
        _merge_multiline_records(lines, unbalanced.rows) if unbalanced.count else lines
    )
    text = regexp_replace("line_text", r"\r\z", "").alias("line_text")
    return records.select("line_id", "file_name", text, *of_file)


def _merge_multiline_records(lines: DataFrame, unbalanced: DataFrame) -> DataFrame:
    """Merge each span between a pair of ``unbalanced`` lines in a file (1st to 2nd, 3rd to 4th, etc.) into one row."""
    if (
        unclosed := unbalanced.groupBy("file_name")
        .count()
        .filter(col("count") % 2 == 1)
        .first()
    ):
        raise DataQualityError(f"{unclosed.file_name} has a quote that is never closed")
    line_key = ["file_name", "line_id"]
    pairs = number_rows(unbalanced, line_key, "number").groupBy(
        "file_name", expr("(number + 1) DIV 2")
    )
    spans = pairs.agg(F.min("line_id").alias("first"), F.max("line_id").alias("last"))
    span_lines = materialize(
        spans.select(
            "file_name", "first", explode(sequence("first", "last")).alias("line_id")
        )
    )
    text = array_join(
        sort_array(collect_list(struct("line_id", "line_text")))["line_text"], "\n"
    )
    file_key = lines.drop("line_id", "line_text").columns
    merged = (
        lines.join(span_lines, line_key)
        .groupBy(*file_key, "first")
        .agg(text)
        .toDF(*file_key, "line_id", "line_text")
    )
    return lines.join(span_lines, line_key, "left_anti").unionByName(
        materialize(merged)
    )


def read_export_lines(
    spark: SparkSession, folder: str, multiline: bool = False
) -> DataFrame:
    """Read a graph export's four subfolders into a line table, with the subfolder name in the ``folder`` column."""
    read_fn = read_multiline if multiline else read_lines
    return read_fn(
        spark,
        [f"{folder}/{table}" for table in EXPORT_SCHEMAS],
        folder=element_at(split("file_name", "/"), -2),
    )


def parse_file_headers(
    lines: DataFrame, file_key: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Return each file's ``header_id`` and trimmed ``header`` names. A malformed header yields an empty array."""
    header_lines = lines.groupBy(*file_key).agg(
        F.min("line_id").alias("header_id"),
        min_by("line_text", "line_id").alias("line_text"),
    )
    names = transform(
        split_fields(col("line_text")), lambda field: strip(unquote(field))
    )
    return materialize(
        header_lines.select(
            *file_key, "header_id", coalesce(names, array()).alias("header")
        )
    )


def parse_lines(
    lines: DataFrame,
    headers: DataFrame,
    columns: Mapping[str, str],
    null_markers: Sequence[str] = (),
) -> DataFrame:
    """Return one row per non-blank data line: the raw line, its parse error in ``damage`` (or null) and its fields.

    ``columns`` maps each output column to its header name. A field is null if it is empty, matches one of
    ``null_markers``, is past the end of the line or has no column in the header.
    """
    file_key = [column for column in headers.columns if column in lines.columns]
    indices = [
        array_position("header", name).cast("int") - 1 for name in columns.values()
    ]
    layouts = headers.select(
        *file_key,
        "header_id",
        size("header").alias("width"),
        array(*indices).alias("places"),
    )
    data_lines = lines.join(layouts, file_key).filter(
        (col("line_id") > col("header_id")) & (strip("line_text") != "")
    )
    # Exploding a one-element array blocks predicate pushdown, which would re-evaluate the split in later filters.
    data_lines = data_lines.withColumn(
        "fields", explode(array(split_fields(col("line_text"))))
    )
    parse_error = when(col("fields").isNull(), "bad_quoting").when(
        size("fields") > col("width"), "too_many_fields"
    )
    parsed = data_lines.select(
        *lines.columns,
        parse_error.alias("damage"),
        *[
            unquote(get("fields", col("places")[index])).alias(column)
            for index, column in enumerate(columns)
        ],
    )
    return parsed.withColumns(
        {column: null_if_in(col(column), ["", *null_markers]) for column in columns}
    )


def parse_route_files(
    lines: DataFrame, null_markers: Sequence[str] = MISSING_VALUE_MARKERS
) -> DataFrame:
    """Parse route files into nine string columns with standardized names; see :func:`parse_lines`."""
    return parse_lines(
        lines, parse_file_headers(lines), ROUTE_FILE_HEADERS, null_markers
    )


def get_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the records that parsed without errors."""
    return parsed.filter(col("damage").isNull()).drop("damage", "line_text")


def get_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines with their file name, line ID, raw text and failure reason."""
    return parsed.filter(col("damage").isNotNull()).select(
        "file_name", "line_id", "line_text", col("damage").alias("reason")
    )


def number_route_records(parsed: DataFrame) -> DataFrame:
    """Return the valid route records, numbered within each file by ``record_no``."""
    numbered = number_rows(
        get_valid_records(parsed), ["line_id"], "record_no", within=["file_name"]
    )
    return numbered.select("file_name", "record_no", *RECORD_COLUMNS)


def detect_header_drift(
    lines: DataFrame, expected: Sequence[str] = tuple(ROUTE_FILE_HEADERS.values())
) -> DataFrame:
    """Report how each file's header differs from ``expected``, with counts of valid records and malformed lines."""
    headers = parse_file_headers(lines)
    counts = (
        parse_lines(lines, headers, {})
        .groupBy("file_name")
        .agg(
            count_if(col("damage").isNull()).alias("n_records"),
            count("damage").alias("n_damaged"),
        )
    )
    expected_header = lit(list(expected))
    return headers.join(counts, "file_name", "left").select(
        "file_name",
        size("header").alias("n_columns"),
        array_join(array_except(expected_header, "header"), ";").alias(
            "missing_columns"
        ),
        size(F.filter("header", lambda name: ~name.isin(*expected))).alias("n_extra"),
        (
            array_intersect("header", expected_header)
            != array_intersect(expected_header, "header")
        ).alias("reordered"),
        zeroifnull("n_records").alias("n_records"),
        zeroifnull("n_damaged").alias("n_damaged"),
    )
