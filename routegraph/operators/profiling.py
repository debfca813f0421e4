"""Profiling metrics for a raw delivery and the tables derived from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from routegraph.core.reshaping import compute_metrics, union_all
from routegraph.core.scratch import materialize
from routegraph.functions.aggregates import total
from routegraph.graph import RouteGraph
from routegraph.operators.cleaning import correction_log
from routegraph.schemas import RECORD_COLUMNS

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
_SKETCH_BITS = 14


def raw_profile(
    records: DataFrame, variants: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Profile stripped records as exact ``metric, value`` rows: size, distinct names, missing values and conflicts."""
    per_airline = records.groupBy("airline_name").agg(
        count("*").alias("n_rows"),
        count_if(coalesce("equipment", lit("")) == "").alias("n_unequipped"),
        count_if(coalesce(*RECORD_COLUMNS).isNull()).alias("n_empty"),
    )
    per_airport = (
        variants.filter(col("name").isNotNull())
        .groupBy("name")
        .agg(
            *[F.sum(name).alias(name) for name in ("n_departure", "n_arrival")],
            count("*").alias("n_variants"),
        )
    )
    return union_all(
        [
            compute_metrics(
                per_airline,
                total_rows=total("n_rows"),
                total_columns=lit(len(RECORD_COLUMNS)),
                airline_names=count("airline_name"),
                missing_equipment=total("n_unequipped"),
                all_null_rows=total("n_empty"),
            ),
            compute_metrics(
                per_airport,
                departure_names=count_if(col("n_departure") > 0),
                arrival_names=count_if(col("n_arrival") > 0),
                airport_names=count("*"),
                conflicting_names=count_if(col("n_variants") > 1),
            ),
            compute_metrics(
                correction_log(variants, corrections),
                values_corrected=total("rows_fixed"),
            ),
        ]
    )


def etl_summary(records: DataFrame, graph: RouteGraph) -> DataFrame:
    """Count input rows, rows per table, nodes, edges and countries for a graph normalised from ``records``.

    In such a graph every non-null id references a node, so edges are counted without a join.
    """
    row_count = count("*")
    table_metrics = union_all(
        [
            compute_metrics(records, input_rows=row_count),
            compute_metrics(
                graph.airports,
                airports=row_count,
                total_nodes=row_count,
                countries=count_distinct("country"),
            ),
            compute_metrics(graph.airlines, airlines=row_count, total_nodes=row_count),
            compute_metrics(
                graph.routes,
                routes=row_count,
                total_edges=count_if(
                    _both_not_null("dep_airport_id", "arr_airport_id")
                ),
            ),
            compute_metrics(
                graph.operates,
                operates=row_count,
                total_edges=count_if(_both_not_null("airline_id", "dep_airport_id")),
            ),
        ]
    )
    return table_metrics.groupBy("metric").agg(F.sum("value").alias("value"))


def distinct_estimates(records: DataFrame, by: str = "airline_country") -> DataFrame:
    """Estimate distinct airlines, airports and airport pairs per group and overall in a single scan.

    Only HyperLogLog sketches are shuffled, and the overall row is computed by merging the per-group sketches.
    """

    def build_sketch(is_present: Column, *columns: str) -> Column:
        # Hash the values first: sketches ignore empty strings, which are valid names here.
        return hll_sketch_agg(when(is_present, xxhash64(*columns)), _SKETCH_BITS)

    sketches = {
        name: build_sketch(isnotnull(name), name)
        for name in ("airline_name", "dep_name", "arr_name")
    }
    sketches["pair"] = build_sketch(
        _both_not_null("dep_name", "arr_name"), "dep_name", "arr_name"
    )
    per_group = materialize(
        records.groupBy(col(by).alias("_group")).agg(
            count("*").alias("n_records"),
            *[column.alias(name) for name, column in sketches.items()],
        )
    )
    overall = per_group.agg(
        total("n_records").alias("n_records"),
        *[hll_union_agg(name).alias(name) for name in sketches],
    )
    return union_all(
        [
            per_group.withColumn("is_total", lit(False)),
            overall.withColumn("is_total", lit(True)),
        ]
    ).select(
        "is_total",
        col("_group").alias(by),
        "n_records",
        hll_sketch_estimate("airline_name").alias("n_airlines"),
        hll_sketch_estimate(hll_union("dep_name", "arr_name")).alias("n_airports"),
        hll_sketch_estimate("pair").alias("n_pairs"),
    )


def _both_not_null(left: str, right: str) -> Column:
    return isnotnull(left) & isnotnull(right)
