"""Shared helpers for iterative algorithms: pre-partitioned arcs (directed edges) and a checkpointing loop."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when, xxhash64

from routegraph.core.reshaping import union_all
from routegraph.core.scratch import StagedTable, stage
from routegraph.core.skew import (
    every_shard,
    one_shard,
    shard_count,
    get_shuffle_partitions,
)

# Nodes with more outgoing arcs than this are sharded across partitions to limit skew.
ARCS_PER_SHARD = 200_000

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Adjacency:
    """Arcs partitioned by source, so that each step shuffles only node state and messages."""

    arcs: DataFrame
    n_partitions: int
    hubs: DataFrame | None

    def send(self, state: DataFrame) -> DataFrame:
        """Send each ``node``'s state along its outgoing arcs; in the result, ``node`` is the receiver."""
        senders = state.withColumnRenamed("node", "src")
        join_keys = ["src"]
        if self.hubs is not None:
            senders = _with_shard(senders, self.hubs, every_shard)
            join_keys = ["src", "shard"]
        if self.n_partitions < get_shuffle_partitions(state.sparkSession):
            senders = senders.repartition(self.n_partitions, *join_keys)
        return self.arcs.join(
            senders.hint("shuffle_hash"), join_keys
        ).withColumnRenamed("dst", "node")


@contextmanager
def adjacency(arcs: DataFrame) -> Iterator[Adjacency]:
    """Partition and cache ``src, dst`` arcs for reuse. The cache is backed by a staged table, so it can be rebuilt."""
    spark = arcs.sparkSession
    staged = stage(arcs)
    rows = staged.rows
    partition_keys = ["src"]
    hubs = None
    if staged.count > ARCS_PER_SHARD:
        shard_counts = rows.groupBy("src").agg(
            shard_count(count("*"), ARCS_PER_SHARD).alias("shards")
        )
        if (skewed := stage(shard_counts.filter(col("shards") > 1))).count:
            rows = _with_shard(rows, skewed.rows, partial(one_shard, "dst"))
            partition_keys = ["src", "shard"]
            hubs = skewed.rows
    # Each partition adds overhead to every step, so small graphs use at most one per core.
    target_partitions = max(
        spark.sparkContext.defaultParallelism, staged.count // ARCS_PER_SHARD
    )
    n_partitions = min(get_shuffle_partitions(spark), target_partitions)
    cached_arcs = rows.repartition(n_partitions, *partition_keys).persist()
    try:
        yield Adjacency(cached_arcs, n_partitions, hubs)
    finally:
        cached_arcs.unpersist()
        staged.discard()


def add_self_loops(arcs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add a self-loop flagged ``stay`` for each node, including the node's other columns.

    A node then receives its own state with its messages. Each step reads the state only once, so
    several steps can be chained into one job without the query plan doubling at each step.
    """
    self_loops = nodes.withColumns(
        {"src": col("node"), "dst": col("node"), "stay": lit(True)}
    ).drop("node")
    return union_all([arcs.withColumn("stay", lit(False)), self_loops])


def own(value: Column | str) -> Column:
    """Return an aggregate that selects the value a node received through its ``stay`` self-loop."""
    return F.max(when(col("stay"), col(value) if isinstance(value, str) else value))


def lot(seed: int, node: str) -> Column:
    """Return a seeded random priority for each node. Hashing a single 64-bit id is one-to-one, so there are no ties."""
    return xxhash64(lit(seed), node)


def iterate(
    state: DataFrame, step: Step, metrics: Mapping[str, Column]
) -> Iterator[StagedTable]:
    """Apply ``step`` indefinitely, yielding each checkpointed state. Only the latest checkpoint is retained."""
    previous = None
    while True:
        current = stage(step(state), **metrics)
        if previous:
            previous.discard()
        yield current
        previous, state = current, current.rows


def iterate_until_converged(state: DataFrame, step: Step) -> DataFrame:
    """Apply ``step`` until no row is flagged ``changed``. The state must converge in finitely many steps."""
    checkpoints = iterate(state, step, {"n_changed": count_if("changed")})
    return next(
        staged for staged in checkpoints if not staged.metrics["n_changed"]
    ).rows.drop("changed")


def repeat_step(step: Step, n_steps: int) -> Step:
    """Return a function that applies ``step`` ``n_steps`` times."""

    def run_steps(state: DataFrame) -> DataFrame:
        for _ in range(n_steps):
            state = step(state)
        return state

    return run_steps


def _with_shard(
    rows: DataFrame, hubs: DataFrame, shard_fn: Callable[[Column], Column]
) -> DataFrame:
    return (
        rows.join(hubs, "src", "left")
        .withColumn("shard", shard_fn(coalesce("shards", lit(1))))
        .drop("shards")
    )
