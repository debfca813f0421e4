"""PageRank over the directed routes (Page et al., 1999).

``score(v) = (1 - damping) + damping * sum(score(u) / out_degree(u))`` over all edges from u to v.
Scores are not normalised, and the scores of dangling nodes (airports without departures) are not redistributed.

Airports are split into partitions of bounded size. Each partition's arcs are cached as arrays across all
iterations, so a step shuffles one array of sums per pair of connected partitions rather than one row per arc.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, row_number

from routegraph.algorithms import iteration
from routegraph.algorithms.kernels import flows
from routegraph.core.ordering import top_k
from routegraph.core.reshaping import union_all
from routegraph.core.scratch import shuffles_freed, stage
from routegraph.core.skew import look_up, one_shard, get_shuffle_partitions
from routegraph.graph import RouteGraph

# Approximate maximum number of arcs and nodes per partition.
PART_SIZE = 1_000_000
# A multiple of the short cycle lengths, so error oscillating in cycles of 2, 3, 4 or 6 airports is back in phase.
STEPS_PER_SAVE = 12
# Error decay rates cancelled by successive extrapolations, as fractions of the slowest possible rate.
_EXTRAPOLATED_RATES = (1.0, 0.7, 0.4, 0.15)


def pagerank_scores(
    graph: RouteGraph, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Return ``node, score`` after a fixed number of iterations, starting from ``1 - damping``."""
    scores = graph.nodes().withColumn("score", lit(1.0 - damping))
    step_counts = [
        min(STEPS_PER_SAVE, iterations - completed)
        for completed in range(0, iterations, STEPS_PER_SAVE)
    ]
    with _partition_graph(graph) as partitioned:

        def run_steps(state: DataFrame) -> DataFrame:
            return partitioned.advance(state, damping, step_counts.pop()).drop(
                "earlier", "previous"
            )

        checkpoints = iteration.iterate(partitioned.place(scores), run_steps, {})
        while step_counts:
            scores = next(checkpoints).rows.select("node", "score")
    return scores


def pagerank(
    graph: RouteGraph, damping: float = 0.85, iterations: int = 20, k: int | None = 10
) -> DataFrame:
    """Return the top ``k`` airports by PageRank, compared to six decimals, breaking ties by name and id."""
    scores = pagerank_scores(graph, damping, iterations).withColumnRenamed(
        "node", "airport_id"
    )
    airport_scores = graph.airports.select(
        "airport_id", col("name").alias("airport")
    ).join(scores, "airport_id")
    return top_k(airport_scores, F.round("score", 6), k, ["airport", "airport_id"])


def iterate_pagerank(
    graph: RouteGraph, scores: DataFrame, damping: float = 0.85
) -> Iterator[tuple[DataFrame, float]]:
    """Iterate ``node, score`` towards the fixed point, ``STEPS_PER_SAVE`` iterations at a time.

    Yields the scores and the maximum relative change in the last iteration.

    Error in a nearly closed subgraph decays at almost the damping rate. Extrapolating from two
    checkpoints cancels error of a known rate (Haveliwala et al., 2003), which saves a third of the iterations.
    """
    rates = (fraction * damping**STEPS_PER_SAVE for fraction in _EXTRAPOLATED_RATES)
    max_change = F.max(
        F.abs(col("score") - col("previous")) / greatest("score", lit(1.0 - damping))
    )
    with _partition_graph(graph) as partitioned:

        def run_steps(state: DataFrame) -> DataFrame:
            if "earlier" in state.columns and (rate := next(rates, 0.0)):
                state = state.withColumn(
                    "score", (col("score") - rate * col("earlier")) / (1.0 - rate)
                )
            return partitioned.advance(state, damping, STEPS_PER_SAVE)

        for staged in iteration.iterate(
            partitioned.place(scores), run_steps, {"change": max_change}
        ):
            yield staged.rows.select("node", "score"), staged.metrics["change"] or 0.0


@dataclass(frozen=True)
class _PartitionedGraph:
    """Each ``node``'s partition (``part``) and local index (``slot``), plus the edge blocks cached by partition."""

    places: DataFrame
    bundles: DataFrame
    n_parts: int

    def place(self, scores: DataFrame) -> DataFrame:
        """Build the initial state, with one row per node. Missing scores default to 0."""
        totals = scores.groupBy("node").agg(
            F.sum(col("score").cast("double")).alias("score")
        )
        return self.places.join(totals, "node", "left").fillna({"score": 0.0})

    def advance(self, state: DataFrame, damping: float, n_steps: int) -> DataFrame:
        """Run ``n_steps`` iterations, also keeping the scores before the first (``earlier``) and last (``previous``)."""
        messages = self._step(flows.start, state.select("part", "slot", "score"))
        messages = iteration.repeat_step(
            partial(self._step, partial(flows.relay, damping)), n_steps - 1
        )(messages)
        scores = self._step(
            partial(flows.finish, damping), messages, flows.SCORE_SCHEMA
        )
        return state.select("node", "part", "slot", col("score").alias("earlier")).join(
            scores, ["part", "slot"]
        )

    def _step(
        self, kernel: Callable, messages: DataFrame, schema: str = flows.MESSAGE_SCHEMA
    ) -> DataFrame:
        grouped_messages = messages.repartitionById(self.n_parts, "part").groupBy(
            "part"
        )
        return (
            self.bundles.groupBy("part")
            .cogroup(grouped_messages)
            .applyInArrow(kernel, schema)
        )


@contextmanager
def _partition_graph(graph: RouteGraph) -> Iterator[_PartitionedGraph]:
    """Partition and cache the arcs once. The cache is backed by a staged table, so it can be rebuilt."""
    spark = graph.routes.sparkSession
    arcs = stage(graph.arcs())
    # Each partition adds overhead to every step, so small graphs use at most one per core.
    n_cores = min(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))
    n_partitions = n_cores * (
        1 + (arcs.count + graph.nodes().count()) // (n_cores * PART_SIZE)
    )
    assignments = stage(_assign_node_partitions(graph.nodes(), arcs.rows, n_partitions))
    edge_blocks = stage(_build_edge_blocks(arcs.rows, assignments.rows, n_partitions))
    arcs.discard()
    cached_blocks = (
        edge_blocks.rows.repartitionById(n_partitions, "part")
        .sortWithinPartitions("part")
        .persist()
    )
    try:
        cached_blocks.count()
        with shuffles_freed(spark):
            yield _PartitionedGraph(
                assignments.rows.select("node", "part", "slot"),
                cached_blocks,
                n_partitions,
            )
    finally:
        cached_blocks.unpersist()
        edge_blocks.discard()
        assignments.discard()


def _assign_node_partitions(
    nodes: DataFrame, arcs: DataFrame, n_partitions: int
) -> DataFrame:
    """Return each node's ``part``, ``slot``, out-degree (``leaving``) and ``is_hub`` flag."""
    departures = arcs.select(col("src").alias("node"), "multiplicity")
    is_hub = count("multiplicity") > iteration.ARCS_PER_SHARD
    return (
        union_all([departures, nodes.dropna()])
        .groupBy("node")
        .agg(F.sum("multiplicity").alias("leaving"), is_hub.alias("is_hub"))
        .withColumn("part", one_shard("node", lit(n_partitions)).cast("int"))
        .withColumn(
            "slot", row_number().over(Window.partitionBy("part").orderBy("node")) - 1
        )
    )


def _build_edge_blocks(
    arcs: DataFrame, assignments: DataFrame, n_partitions: int
) -> DataFrame:
    """Pack arcs into edge blocks by partition pair, weighting each by its ``share`` of the source's score."""
    src = assignments.selectExpr(
        "node AS src",
        "part AS src_part",
        "slot AS src_slot",
        "is_hub AS from_hub",
        "leaving",
    )
    dst = assignments.selectExpr("node AS dst", "part AS dst_part", "slot AS dst_slot")
    block_keys = ["src_part", "dst_part", "from_hub"]
    weight = col("multiplicity") / col("leaving")
    weighted_arcs = look_up(arcs, {"src": src, "dst": dst}).select(
        *block_keys, "src_slot", "dst_slot", weight.alias("share")
    )
    return (
        weighted_arcs.repartition(n_partitions, *block_keys)
        .groupBy(*block_keys)
        .applyInArrow(flows.pack, flows.EDGE_BLOCK_SCHEMA)
    )
