"""Transform raw route files into clean airports, airlines, routes and operates tables with surrogate keys."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnotnull, when

from routegraph.core.concurrency import run_concurrently
from routegraph.core.reshaping import create_literal_table
from routegraph.core.scratch import materialize, scratch_scope, stage
from routegraph.errors import DataQualityError
from routegraph.functions.aggregates import total
from routegraph.graph import RouteGraph
from routegraph.operators import cleaning
from routegraph.operators.loading import require_unique
from routegraph.operators.normalizing import (
    assign_record_ids,
    build_graph,
    unresolved_keys,
)
from routegraph.operators.traffic import route_scope_counts
from routegraph.schemas import EXPORT_SCHEMAS, RECORD_COLUMNS
from routegraph.sources.csv_lines import (
    get_malformed_lines,
    number_route_records,
    parse_route_files,
    read_lines,
    get_valid_records,
)
from routegraph.sources.store import PendingVersion, TableStore

log = logging.getLogger(__name__)

_SAMPLE_ROWS = 5


def run_route_etl(
    source: str | DataFrame, corrections: DataFrame, output: str, vote: str = "distinct"
) -> RouteGraph:
    """Read route files from a path or a DataFrame of lines, and publish them with :func:`normalize_records`.

    Malformed lines are excluded and published as ``damaged_lines``.
    """
    lines = (
        read_lines(corrections.sparkSession, source)
        if isinstance(source, str)
        else source
    )
    parsed = _parse_once(lines)
    records_with_ids = assign_record_ids(
        get_valid_records(parsed), ["file_name", "line_id"]
    )
    records = records_with_ids.withColumn("src_order", col("route_id"))
    return normalize_records(
        records,
        corrections,
        output,
        vote,
        {"damaged_lines": get_malformed_lines(parsed)},
    )


def normalize_records(
    records: DataFrame,
    corrections: DataFrame,
    output: str,
    vote: str = "distinct",
    reports: Mapping[str, DataFrame] | None = None,
) -> RouteGraph:
    """Trim, audit, correct and normalize raw records into a graph, and export it as CSV.

    The export overwrites previous output. In addition to the four tables, it contains ``conflicts_before``,
    ``conflicts_after``, ``correction_log``, a ``summary`` with sample rows, and any additional ``reports``.
    """
    require_unique(corrections, "name", "corrections")
    records = cleaning.strip_cells(records, RECORD_COLUMNS)
    variants = materialize(cleaning.stack_roles(records))
    graph = build_graph(records, cleaning.correct_variants(variants, corrections), vote)
    audits = {
        "conflicts_before": cleaning.audit_conflicts(variants),
        "conflicts_after": cleaning.residual_conflicts(variants, corrections),
        "correction_log": cleaning.correction_log(variants, corrections),
    }
    with TableStore(records.sparkSession, output, csv=True).commit() as pending_version:
        written_tables = pending_version.replace_all(
            {**graph.tables(), **audits, **(reports or {})}
        )
        _publish_summary(written_tables, pending_version)
    return graph


def read_route_files(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse route records and number them per file. Malformed lines are published to ``quarantine_path``."""
    parsed = _parse_once(lines)
    TableStore(lines.sparkSession, quarantine_path).publish(
        {"damaged_lines": get_malformed_lines(parsed)}
    )
    return number_route_records(parsed)


def records_to_route_scope(
    records: DataFrame, corrections: DataFrame, output: str
) -> DataFrame:
    """Export raw records as a graph, read it back and count its domestic and international edges."""
    with scratch_scope():
        normalize_records(records, corrections, output)
    graph = read_exported_graph(records.sparkSession, output)
    counts = stage(route_scope_counts(graph), total=total("record_count"))
    n_edges = graph.edges().count()
    if counts.metrics["total"] != n_edges:
        raise DataQualityError(
            f"The scopes add up to {counts.metrics['total']}, but the graph has {n_edges} edges"
        )
    return counts.rows.orderBy("route_type")


def export_graph(graph: RouteGraph, output: str) -> str:
    """Publish a graph's four tables as CSV, overwriting previous output, and return their directory."""
    with TableStore(
        graph.routes.sparkSession, output, csv=True
    ).commit() as pending_version:
        pending_version.replace_all(
            {
                table: df.select(*EXPORT_SCHEMAS[table].names)
                for table, df in graph.tables().items()
            }
        )
    return pending_version.folder


def read_exported_graph(spark: SparkSession, output: str) -> RouteGraph:
    """Read the latest graph export in ``output``. CSV cannot tell empty strings from nulls, so both read as null."""
    store = TableStore(spark, output, csv=True, schemas=EXPORT_SCHEMAS)
    return RouteGraph(**{table: store.read(table) for table in EXPORT_SCHEMAS})


def warn_unresolved(routes: DataFrame, **columns: str) -> DataFrame:
    """Return the counts from :func:`unresolved_keys`, logging a warning if any is nonzero."""
    counts = unresolved_keys(routes, **columns)
    row = counts.first()
    if any(row):
        log.warning("Routes with unresolved ids are kept: %s", row.asDict())
    return create_literal_table(routes.sparkSession, [row], counts.schema)


def _parse_once(lines: DataFrame) -> DataFrame:
    malformed_text = when(isnotnull("damage"), col("line_text"))
    parsed = stage(
        parse_route_files(lines).withColumn("line_text", malformed_text),
        n_damaged=F.count("damage"),
    )
    if parsed.metrics["n_damaged"]:
        log.warning(
            "%d of %d lines are damaged and were set aside",
            parsed.metrics["n_damaged"],
            parsed.count,
        )
    return parsed.rows


def _publish_summary(
    written_tables: Mapping[str, DataFrame], pending_version: PendingVersion
) -> None:
    """Log and publish the audit totals, and each table's row count and sample rows."""
    spark = pending_version.store.spark
    totals = {
        "conflicting names before correction": written_tables["conflicts_before"].agg(
            count_distinct("name")
        ),
        "places fixed": written_tables["correction_log"].agg(total("rows_fixed")),
        "conflicting names after correction": written_tables["conflicts_after"].agg(
            count_distinct("name")
        ),
    }
    samples = {
        table: written_tables[table]
        .orderBy(*EXPORT_SCHEMAS[table].names[:2])
        .limit(_SAMPLE_ROWS)
        for table in EXPORT_SCHEMAS
    }
    actions = {item: df.collect for item, df in (totals | samples).items()}
    results = run_concurrently(
        spark,
        {**actions, "unresolved": partial(warn_unresolved, written_tables["routes"])},
    )

    summary = [(item, results[item][0][0], None) for item in totals]
    summary += [
        (
            table,
            pending_version.counts[table],
            json.dumps(results[table], ensure_ascii=False),
        )
        for table in samples
    ]
    pending_version.replace(
        "summary",
        create_literal_table(
            spark, summary, "item string, count bigint, sample string"
        ),
    )
    for item, count, sample in summary:
        log.info("%s: %d %s", item, count, sample or "")
