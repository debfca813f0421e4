"""Top-k, row numbering and running totals that avoid a single-partition shuffle.

An unpartitioned window sends every row to one task. These functions instead sort into range
partitions, process each partition independently and combine only one value per partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from routegraph.core.scratch import materialize
from routegraph.core.skew import join_aggregate

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_MASK = (1 << 33) - 1


def top_k(
    rows: DataFrame, score: Column | str, k: int | None, tie_break: SortOrder = ()
) -> DataFrame:
    """Return the ``k`` highest-scoring rows, or all if ``k`` is None, breaking ties by ascending ``tie_break``."""
    ranked = rows.orderBy(desc(score), *tie_break)
    return ranked if k is None else ranked.limit(k)


def top_k_per_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: SortOrder,
    k: int,
    name: str = "position",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    Spark pushes a small constant limit down to each map task, so even a huge group shuffles only ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn(name, row_number).filter(col(name) <= k)


def add_row_number(sorted_rows: DataFrame, name: str) -> DataFrame:
    """Add consecutive row numbers to a sorted DataFrame, starting at 1."""
    indexed = _place(sorted_rows)
    offset = _partition_offsets(indexed, {name: lit(1)})[name]
    return indexed.select(
        (offset + col("_position").bitwiseAND(_ROW_MASK) + 1).alias(name),
        *sorted_rows.columns,
    )


def number_rows(
    rows: DataFrame, order_by: SortOrder, name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Number rows from 1, sorted by ``order_by`` and restarting for each ``within`` group."""
    if not within:
        return add_row_number(rows.orderBy(*order_by), name)
    indexed = _place(rows.orderBy(*within, *order_by))
    return add_group_row_number(indexed, within, "_run", "_position", name).select(
        name, *rows.columns
    )


def add_group_row_number(
    rows: DataFrame, group_by: Sequence[str], run: str, position: str, name: str
) -> DataFrame:
    """Number the rows of each group from 1. Each group must consist of sorted runs of consecutive positions."""
    run_stats = rows.groupBy(*group_by, run).agg(
        count("*").alias("_size"), F.max(position).alias("_last")
    )
    cumulative_count = F.sum("_size").over(Window.partitionBy(*group_by).orderBy(run))
    offsets = materialize(
        run_stats.select(
            *group_by, run, (cumulative_count - col("_last")).alias("_shift")
        )
    )
    return (
        rows.join(offsets, [*group_by, run])
        .withColumn(name, col(position) + col("_shift"))
        .drop("_shift")
    )


def add_running_totals(
    rows: DataFrame, order_by: SortOrder, expressions: Mapping[str, Column]
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each of the integer ``expressions``."""
    indexed = _place(rows.orderBy(*order_by))
    offsets = _partition_offsets(indexed, expressions)
    window = Window.partitionBy("_run").orderBy("_position")
    return indexed.select(
        *rows.columns,
        *[
            (offsets[name] + F.sum(value).over(window)).alias(name)
            for name, value in expressions.items()
        ],
    )


def rank_descending(rows: DataFrame, value: str, name: str) -> DataFrame:
    """Add a rank column: 1 plus the number of rows with a higher ``value``. Scans ``rows`` twice."""
    value_counts = rows.groupBy(value).agg(count("*").alias("_ties"))
    cumulative_counts = add_running_totals(
        value_counts, [desc(value)], {"_through": col("_ties")}
    )
    return join_aggregate(
        rows,
        cumulative_counts.select(
            value, (col("_through") - col("_ties") + 1).alias(name)
        ),
        [value],
    )


def _place(sorted_rows: DataFrame) -> DataFrame:
    # Range boundaries are resampled on every evaluation, so positions are only stable once materialized.
    index_columns = {
        "_run": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    return materialize(sorted_rows.withColumns(index_columns))


def _partition_offsets(
    indexed: DataFrame, expressions: Mapping[str, Column]
) -> dict[str, Column]:
    """Return each expression's sum over all preceding partitions. Collects one row per partition to the driver."""
    partition_sums = (
        indexed.groupBy("_run")
        .agg(*[F.sum(value).alias(name) for name, value in expressions.items()])
        .collect()
    )
    n_partitions = max((row["_run"] for row in partition_sums), default=0) + 1
    offset_columns = {}
    for name in expressions:
        sum_by_partition = {row["_run"]: row[name] or 0 for row in partition_sums}
        offsets = accumulate(
            (
                sum_by_partition.get(partition_id, 0)
                for partition_id in range(n_partitions)
            ),
            initial=0,
        )
        offset_columns[name] = get(
            expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), "_run"
        )
    return offset_columns
