"""Streaming jobs that clean and audit incoming route data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from routegraph.core.ordering import top_k_per_group
from routegraph.core.scratch import materialize
from routegraph.operators.cleaning import (
    LOCATION_COLUMNS,
    apply_corrections,
    mentions,
    strip_cells,
    filter_uncorrected_variants,
)
from routegraph.operators.loading import require_unique
from routegraph.schemas import RECORD_COLUMNS
from routegraph.sources.csv_lines import (
    get_malformed_lines,
    number_lines,
    parse_route_files,
    get_valid_records,
    scan_lines,
)
from routegraph.sources.store import PendingVersion, get_latest_per_key
from routegraph.streaming.runner import (
    StreamJob,
    commit_batches,
    open_store,
    materialize_batch,
)


def follow_route_files(
    source: str | DataFrame,
    corrections: DataFrame,
    output: str,
    interval: str | None = None,
    files_per_batch: int = 10_000,
) -> StreamJob:
    """Ingest route files, appending cleaned records to ``records`` and malformed lines to ``damaged_lines``.

    ``source`` is the landing folder for CSV files, or a stream of lines that never splits a file across batches.
    """
    spark = corrections.sparkSession
    require_unique(corrections, "name", "corrections")
    columns = ["file_name", *RECORD_COLUMNS]
    store = open_store(
        spark, output, {"records": ", ".join(f"{name} string" for name in columns)}
    )
    is_file_source = isinstance(source, str)

    def write_batch(batch: DataFrame, pending: PendingVersion) -> None:
        parsed = materialize(
            parse_route_files(number_lines(batch) if is_file_source else batch)
        )
        records = strip_cells(get_valid_records(parsed), RECORD_COLUMNS).select(
            *columns
        )
        pending.append("records", apply_corrections(records, corrections))
        pending.append("damaged_lines", get_malformed_lines(parsed))

    if is_file_source:
        source = scan_lines(
            spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(source)
        )
    return StreamJob(
        commit_batches(source, store, write_batch, interval=interval), store, "records"
    )


def follow_conflicts(
    records: DataFrame, corrections: DataFrame, output: str, interval: str | None = None
) -> StreamJob:
    """Maintain the ``conflicts`` table of airport names that still have multiple locations after correction.

    The streaming state holds one row per variant. Each batch recomputes only the affected names;
    ``conflict_src_order`` is the position in the file where a name's second variant first appears.
    """
    variant_key = ["name", *LOCATION_COLUMNS]
    variants = (
        mentions(strip_cells(records, RECORD_COLUMNS))
        .filter(isnotnull("name"))
        .groupBy(*variant_key)
        .agg(
            count("*").alias("n_mentions"), F.min("src_order").alias("first_src_order")
        )
    )
    conflicts_schema = (
        "name string, n_variants bigint, n_mentions bigint, conflict_src_order bigint"
    )
    store = open_store(
        records.sparkSession,
        output,
        {"variants": variants.schema, "conflicts": conflicts_schema},
    )

    def write_batch(batch: DataFrame, pending: PendingVersion) -> None:
        updates = filter_uncorrected_variants(
            materialize_batch(batch, store), corrections
        )
        stored = store.read("variants", variant_key, matching=updates.select("name"))
        merged = materialize(get_latest_per_key([updates, stored], variant_key))
        totals = merged.groupBy("name").agg(
            count("*").alias("n_variants"), F.sum("n_mentions").alias("n_mentions")
        )
        second_variants = top_k_per_group(
            merged, ["name"], ["first_src_order"], 2
        ).filter(col("position") == 2)
        conflict_positions = second_variants.select(
            "name", col("first_src_order").alias("conflict_src_order")
        )
        pending.upsert("variants", updates, variant_key)
        pending.upsert("conflicts", totals.join(conflict_positions, "name"), ["name"])

    return StreamJob(
        commit_batches(variants, store, write_batch, "update", interval),
        store,
        "conflicts",
        ["name"],
    )
