"""Join strategies that mitigate data skew by spreading hot keys across tasks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from routegraph.core.reshaping import quoted

ROWS_PER_TASK = 100_000
# Caps the hot keys collected to the driver. Any remaining key accounts for at most 0.1% of the rows.
MAX_HOT_KEYS = 1000


def join_aggregate(
    rows: DataFrame, aggregated: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join an aggregate with one row per key back to ``rows``, as an alternative to a window over the key.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a
    shuffle, which an aggregate on the join key does not. Rebalancing it first also reveals its actual size,
    so a small aggregate is broadcast.
    """
    return rows.join(aggregated.hint("rebalance"), list(key), how)


def with_group_total(
    rows: DataFrame, n_rows: int, key: Sequence[str], value: Column | str, name: str
) -> DataFrame:
    """Add the per-key sum of ``value`` to each row. Uses a window only if ``n_rows`` fits in a single task."""
    if n_rows <= ROWS_PER_TASK:
        return rows.withColumn(name, F.sum(value).over(Window.partitionBy(*key)))
    return join_aggregate(rows, rows.groupBy(*key).agg(F.sum(value).alias(name)), key)


def join_exploded(
    exploded: DataFrame, other: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join the output of ``explode``, forcing a sort-merge join.

    Spark's size estimates ignore the fan-out, so it might otherwise broadcast far more than its threshold.
    """
    return exploded.join(other.hint("merge"), list(key), how)


def join_salted(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    member: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join skewed ``rows`` to a large table with few rows per key, using a salted key. Scans ``rows`` twice.

    Rows are sharded by a hash of ``member``, and the table's rows are replicated only to the shards that need them.
    This requires neither key counts nor AQE, which detects skew by partition size rather than by compute cost.
    """
    salted = rows.withColumn(
        "_shard", one_shard(member, lit(get_shuffle_partitions(rows.sparkSession)))
    )
    replicated = join_exploded(salted.select(*key, "_shard").distinct(), table, key)
    return join_exploded(salted, replicated, [*key, "_shard"], how).drop("_shard")


def join_broadcast_or_salted(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    member: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join to avoid a shuffle if ``table`` is known to be small, otherwise :func:`join_salted`."""
    return (
        rows.join(table, list(key), how)
        if can_broadcast(table)
        else join_salted(rows, table, key, member, how)
    )


def look_up(
    rows: DataFrame, tables: Mapping[str, DataFrame], within: Sequence[str] = ()
) -> DataFrame:
    """Left-join each lookup table on its named column plus ``within``. Each table must be unique on that join key.

    Tables known to be small are broadcast to avoid a shuffle. For the rest, an extra pass over the column finds
    the hot keys, which are then salted whether or not AQE would split them.
    """
    joined = rows
    for column, table in tables.items():
        hot_values = (
            [] if rows.isStreaming or can_broadcast(table) else hot_keys(rows, column)
        )
        joined = join_with_hot_keys(joined, table, column, hot_values, "left", within)
    return joined


def hot_keys(rows: DataFrame, column: str) -> list:
    """Return the most frequent values of a column, including null, that have too many rows for one task."""
    counts = (
        rows.groupBy(col(column).alias("key"))
        .count()
        .filter(col("count") > ROWS_PER_TASK)
    )
    return [
        row.key
        for row in counts.orderBy(desc("count"), "key").limit(MAX_HOT_KEYS).collect()
    ]


def join_with_hot_keys(
    rows: DataFrame,
    table: DataFrame,
    column: str,
    hot_values: Sequence,
    how: str = "inner",
    within: Sequence[str] = (),
    dealt_by: Sequence[str] = (),
) -> DataFrame:
    """Run an inner, left or semi join on ``column`` and ``within``, salting ``hot_values`` across all tasks.

    The salt is a hash of the row's content, or of just the ``dealt_by`` columns to allow column pruning.
    Only the table's hot-key rows are replicated. The choice of ``hot_values`` does not affect the result.
    """
    if not hot_values:
        return rows.join(table, [column, *within], how)
    is_hot = col(column).isNull() | col(column).isin(*hot_values)
    n_shards = when(is_hot, get_shuffle_partitions(rows.sparkSession)).otherwise(1)
    hash_input = struct(
        *map(
            quoted,
            dealt_by or [name for name, dtype in rows.dtypes if "map<" not in dtype],
        )
    )
    salted = rows.withColumn("_shard", one_shard(hash_input, n_shards))
    replicated = table.withColumn("_shard", every_shard(n_shards))
    return join_exploded(salted, replicated, [column, *within, "_shard"], how).drop(
        "_shard"
    )


def can_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the session's auto-broadcast threshold."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def repartition_by_key(rows: DataFrame, *key: Column | str) -> DataFrame:
    """Hash-partition rows into the full number of shuffle partitions ahead of a high fan-out operation.

    AQE coalesces partitions by byte size, so a small input with a large fan-out would otherwise run on few tasks.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shard_count(group_size: Column | str, rows_per_shard: int) -> Column:
    """Return the number of shards needed to split a group into about ``rows_per_shard`` rows each."""
    return greatest(ceil(try_divide(group_size, lit(rows_per_shard))), lit(1))


def one_shard(member: Column | str, shards: Column) -> Column:
    """Return a row's shard id (salt): the hash of ``member`` modulo ``shards``."""
    return pmod(xxhash64(member), shards)


def shard_ids(shards: Column) -> Column:
    """Return an array of the shard ids from 0 to ``shards - 1``."""
    return sequence(lit(0).cast("bigint"), shards - 1)


def every_shard(shards: Column) -> Column:
    """Replicate a row to every shard, so it still matches all the salted rows for its key."""
    return explode(shard_ids(shards))
