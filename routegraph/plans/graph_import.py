"""Import a graph's CSV export into typed tables, in a single commit or in resumable batches."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from routegraph.core.concurrency import run_concurrently
from routegraph.core.reshaping import create_literal_table, union_all
from routegraph.core.scratch import (
    StagedTable,
    materialize,
    create_scratch_folder,
    scratch_scope,
    stage,
)
from routegraph.errors import DataQualityError
from routegraph.graph import EDGE_TYPES, NODE_LABELS, EdgeType, NodeLabel, RouteGraph
from routegraph.operators.loading import (
    LOADED,
    load_edges,
    load_nodes,
    select_loaded_rows,
    parse_export,
    require_unique,
)
from routegraph.schemas import EXPORT_SCHEMAS, TABLE_SCHEMAS
from routegraph.sources.csv_lines import read_export_lines
from routegraph.sources.store import TableStore

log = logging.getLogger(__name__)

_SUMMARY_SCHEMA = "label string, n_records bigint, n_loaded bigint, n_rejected bigint, n_damaged bigint"


@scratch_scope()
def run_graph_import(
    spark: SparkSession,
    export: str | DataFrame,
    target: str,
    strict: bool = False,
    multiline: bool = False,
    n_expected: Mapping[str, int] | None = None,
) -> DataFrame:
    """Import an export directory or a DataFrame of lines, overwriting any previous import, and return a summary.

    Rejected records and malformed lines are written to the ``quarantine`` table with a reason. Nothing is
    published if a written table has the wrong row count or, with ``strict``, if a node id is duplicated.
    With ``multiline``, files in a directory may contain line breaks in quoted fields. ``n_expected`` is
    the expected total of loaded and rejected records per table.
    """
    parsed = parse_export(_read_export_lines(spark, export, multiline))
    validated: dict[NodeLabel | EdgeType, StagedTable] = check_nodes(parsed, strict)
    nodes = {
        label: select_loaded_rows(validated[label].rows, label) for label in NODE_LABELS
    }
    validated |= _run_for_each_kind(
        spark,
        EDGE_TYPES,
        lambda kind: _count_outcomes(load_edges(parsed[kind.table], kind, nodes), kind),
    )

    tables = {
        kind.table: select_loaded_rows(staged.rows, kind)
        for kind, staged in validated.items()
    }
    tables["quarantine"] = _build_quarantine_table(
        {kind: staged.rows for kind, staged in validated.items()}
    )
    with TableStore(spark, target).commit() as pending_version:
        written_tables = pending_version.replace_all(tables)
        row_counts = _run_for_each_kind(
            spark, tuple(validated), lambda kind: written_tables[kind.table].count()
        )
        summary = []
        for kind, staged in validated.items():
            if row_counts[kind] != staged.metrics["n_loaded"]:
                raise DataQualityError(
                    f"{kind.table} holds {row_counts[kind]} rows instead of {staged.metrics['n_loaded']}"
                )
            n_records = staged.count - staged.metrics["n_damaged"]
            if n_expected and n_records != n_expected[kind.table]:
                raise DataQualityError(
                    f"{kind.table} has {n_records} records instead of {n_expected[kind.table]}"
                )
            summary.append(
                (
                    kind.name,
                    n_records,
                    row_counts[kind],
                    n_records - row_counts[kind],
                    staged.metrics["n_damaged"],
                )
            )
        return pending_version.replace(
            "summary", create_literal_table(spark, summary, _SUMMARY_SCHEMA)
        )


@scratch_scope()
def import_in_batches(
    spark: SparkSession,
    export: str | DataFrame,
    target: str,
    batches: int = 16,
    stop_after: int | None = None,
    multiline: bool = False,
) -> int:
    """Import the nodes, then the edges in separately committed batches. Return the number of remaining batches.

    Rerunning on the same target resumes after the last committed batch. ``stop_after`` limits the
    batches per run, so a long import can be split across several maintenance windows.
    """
    lines = _read_export_lines(spark, export, multiline)
    store = TableStore(spark, target, schemas=EXPORT_SCHEMAS)
    parsed = parse_export(lines)
    fingerprint = lines.agg(
        bit_xor(xxhash64("folder", "file_name", "line_id", "line_text"))
    ).first()[0]
    if store.last_version() is None:
        validated = {
            label: staged.rows for label, staged in check_nodes(parsed).items()
        }
        tables = {
            label.table: select_loaded_rows(df, label)
            for label, df in validated.items()
        }
        plan = create_literal_table(
            spark, [(batches, fingerprint)], "batches int, fingerprint bigint"
        )
        store.publish(
            {**tables, "quarantine": _build_quarantine_table(validated), "plan": plan}
        )
    else:
        batches, stored_fingerprint = store.read("plan").first()
        if stored_fingerprint != fingerprint:
            raise DataQualityError(f"{target} holds the import of a different export")

    pending_batches = range(store.last_version() + 1, batches + 1)
    batches_to_run = pending_batches[:stop_after]
    if batches_to_run:
        nodes = {label: store.read(label.table) for label in NODE_LABELS}
        validated = {
            kind: load_edges(parsed[kind.table], kind, nodes) for kind in EDGE_TYPES
        }
        edges = _run_for_each_kind(
            spark,
            EDGE_TYPES,
            lambda kind: _partition_by_batch(validated[kind], batches, batches_to_run),
        )
        for batch_id in batches_to_run:
            _commit_batch(
                store,
                batch_id,
                {
                    kind: df.filter(col("batch") == batch_id)
                    for kind, df in edges.items()
                },
            )
    return len(pending_batches) - len(batches_to_run)


def read_imported_graph(spark: SparkSession, target: str) -> RouteGraph:
    """Read the graph as of the latest commit.

    Routes have no duration until a change sets one. Nodes loaded with a null id remain in the stored
    tables, but cannot be referenced and are filtered out here. Edge endpoints are considered
    validated only until another job, such as a merge, replaces one of the tables.
    """
    store = TableStore(spark, target, schemas=TABLE_SCHEMAS)
    if not all(store.paths(label.table) for label in NODE_LABELS):
        raise FileNotFoundError(f"No graph has been imported into {target}")
    nodes = {
        label.table: store.read(label.table).dropna(subset=[label.key])
        for label in NODE_LABELS
    }
    edges = {kind.table: store.read(kind.table) for kind in EDGE_TYPES}

    def get_version_dirs(*tables: str) -> set[str]:
        return {
            path.rpartition("/")[0] for table in tables for path in store.paths(table)
        }

    # Only imports write the quarantine table, and every version they commit includes it.
    return RouteGraph(
        **nodes,
        **edges,
        ends_checked=get_version_dirs(*EXPORT_SCHEMAS)
        <= get_version_dirs("quarantine"),
    )


def check_nodes(
    parsed: Mapping[str, DataFrame], strict: bool = False
) -> dict[NodeLabel, StagedTable]:
    """Return the lines of both node tables with their load outcomes. Duplicate ids are logged, or raise if ``strict``."""

    def validate_label(label: NodeLabel) -> StagedTable:
        # Null out the id of a malformed line, even if its first field looks valid.
        lines = materialize(
            parsed[label.table].withColumn(
                label.key, when(isnull("damage"), col(label.key))
            )
        )
        if strict:
            require_unique(lines, label.key, label.table)
        return _count_outcomes(load_nodes(lines, label.key), label)

    return _run_for_each_kind(
        parsed["airports"].sparkSession, NODE_LABELS, validate_label
    )


def _read_export_lines(
    spark: SparkSession, export: str | DataFrame, multiline: bool
) -> DataFrame:
    """Read export lines from a plain directory or its latest published version. A DataFrame is returned unchanged."""
    if isinstance(export, str):
        return read_export_lines(
            spark, TableStore(spark, export).last_folder() or export, multiline
        )
    return export


def _run_for_each_kind(spark: SparkSession, kinds: tuple, action: Callable) -> dict:
    return run_concurrently(spark, {kind: partial(action, kind) for kind in kinds})


def _mark_malformed_lines(validated: DataFrame) -> DataFrame:
    """Set each malformed line's outcome to its parse error, and keep ``line_text`` only for lines not loaded."""
    outcome = coalesce("damage", "outcome")
    return validated.withColumns(
        {"outcome": outcome, "line_text": when(outcome != LOADED, col("line_text"))}
    )


def _count_outcomes(validated: DataFrame, kind: NodeLabel | EdgeType) -> StagedTable:
    staged = stage(
        _mark_malformed_lines(validated),
        n_loaded=count_if(col("outcome") == LOADED),
        n_damaged=count("damage"),
    )
    n_malformed = staged.metrics["n_damaged"]
    n_rejected = staged.count - staged.metrics["n_loaded"] - n_malformed
    if n_rejected or n_malformed:
        reason = "a repeated id" if isinstance(kind, NodeLabel) else "a missing end"
        log.warning(
            "%s: %d records refused for %s, %d damaged lines",
            kind.name,
            n_rejected,
            reason,
            n_malformed,
        )
    return staged


def _build_quarantine_table(
    validated: Mapping[NodeLabel | EdgeType, DataFrame],
) -> DataFrame:
    return union_all(
        lines.filter(col("outcome") != LOADED).select(
            lit(kind.name).alias("label"),
            "file_name",
            "line_id",
            "line_text",
            col("outcome").alias("reason"),
        )
        for kind, lines in validated.items()
    )


def _partition_by_batch(
    validated: DataFrame, batches: int, batches_to_run: range
) -> DataFrame:
    """Stage the rows of ``batches_to_run`` partitioned by ``batch``, so the input is parsed only once.

    A line's batch depends only on its file name and line id.
    """
    batch_id = (pmod(xxhash64("file_name", "line_id"), batches) + 1).cast("int")
    df = (
        _mark_malformed_lines(validated)
        .withColumn("batch", batch_id)
        .filter(col("batch").between(batches_to_run[0], batches_to_run[-1]))
    )
    staging_dir = create_scratch_folder(validated.sparkSession, "batches")
    df.write.mode("append").partitionBy("batch").parquet(staging_dir)
    return validated.sparkSession.read.schema(df.schema).parquet(staging_dir)


def _commit_batch(
    store: TableStore, batch_id: int, validated: Mapping[EdgeType, DataFrame]
) -> None:
    tables = {
        kind.table: select_loaded_rows(df, kind) for kind, df in validated.items()
    }
    tables["quarantine"] = _build_quarantine_table(validated)
    with store.commit(batch_id) as pending_version:
        run_concurrently(
            store.spark,
            {
                table: partial(pending_version.append, table, df)
                for table, df in tables.items()
            },
        )
    log.info("Committed batch %d: %s", batch_id, pending_version.counts)
