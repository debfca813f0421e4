"""Publish each airport's converged PageRank score and its community."""

from __future__ import annotations

import logging
from contextlib import closing
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from routegraph.algorithms.communities import louvain
from routegraph.algorithms.pagerank import STEPS_PER_SAVE, iterate_pagerank
from routegraph.core.ordering import rank_descending
from routegraph.core.reports import report
from routegraph.core.scratch import materialize
from routegraph.errors import NotConvergedError
from routegraph.graph import RouteGraph
from routegraph.operators.degrees import total_degrees
from routegraph.operators.regions import community_summary
from routegraph.sources.store import TableStore

log = logging.getLogger(__name__)

# Scores of structurally equivalent airports differ by floating-point error; rounding gives them the same rank.
_SCORE_DECIMALS = 10


def run_airport_ranking(
    graph: RouteGraph,
    output: str,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_iterations: int = 500,
) -> DataFrame:
    """Publish ``airport_ranking``: each airport's degree and PageRank, and its rank by each metric.

    Scores are checkpointed to ``<output>/progress``, and a new run resumes from there. PageRank converges
    from any initial scores, so this warm start is also correct and fast after the graph has changed. The
    ranking is published only once an iteration's maximum relative score change is at most ``tolerance``.
    """
    spark = graph.routes.sparkSession
    scores = _run_pagerank_to_convergence(
        graph,
        TableStore(spark, f"{output}/progress"),
        damping,
        tolerance,
        max_iterations,
    )
    airports = materialize(
        graph.airports.select("airport_id", "name")
        .join(total_degrees(graph), "airport_id")
        .join(scores.withColumnRenamed("node", "airport_id"), "airport_id")
        .withColumn("score", F.round("score", _SCORE_DECIMALS))
    )
    ranked = rank_descending(
        rank_descending(airports, "score", "score_rank"), "degree", "degree_rank"
    )
    ranking = ranked.select(
        "airport_id", "name", "degree", "degree_rank", "score", "score_rank"
    )
    return TableStore(spark, output).publish({"airport_ranking": ranking})[
        "airport_ranking"
    ]


def run_community_detection(graph: RouteGraph, output: str, k: int = 10) -> DataFrame:
    """Publish ``communities`` and their modularity as ``report``, and return a summary of the ``k`` largest."""
    spark = graph.routes.sparkSession
    result = louvain(graph)
    metrics = report(spark, "louvain", modularity=result.modularity)
    published = TableStore(spark, output).publish(
        {"communities": result.members, "report": metrics}
    )
    return community_summary(graph, published["communities"], k)


def _run_pagerank_to_convergence(
    graph: RouteGraph,
    checkpoint_store: TableStore,
    damping: float,
    tolerance: float,
    max_iterations: int,
) -> DataFrame:
    if checkpoint_store.last_version() is None:
        initial_scores = graph.nodes().withColumn("score", lit(1.0))
    else:
        log.info("Resuming from the scores saved in %s", checkpoint_store.folder)
        initial_scores = (
            graph.nodes()
            .join(checkpoint_store.read("scores"), "node", "left")
            .fillna({"score": 1.0})
        )
    with closing(iterate_pagerank(graph, initial_scores, damping)) as iterations:
        for scores, max_change in islice(iterations, max_iterations // STEPS_PER_SAVE):
            saved_scores = checkpoint_store.publish({"scores": scores})["scores"]
            log.info(
                "The last iteration changed a score by at most %.2e of itself",
                max_change,
            )
            if max_change <= tolerance:
                return saved_scores
    raise NotConvergedError(
        f"PageRank has not converged after {max_iterations} iterations; run again to continue"
    )
