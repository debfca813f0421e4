"""Tests that PageRank keeps arcs in bounded-size partitions and that partitioning does not affect scores."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from routegraph.algorithms import iteration, pagerank
from tests.support import brute_force
from tests.support.brute_force import Network
from tests.support.tables import (
    assert_rows,
    make_ring_of_cliques,
    make_graph,
    tables_from_edges,
    collect_rows,
)


def test_extra_iterations_add_no_joins_aggregations_or_arc_shuffles(spark, monkeypatch):
    graph = make_graph(spark, *make_ring_of_cliques())
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    def count_operators(iterations):
        plans.clear()
        pagerank.pagerank_scores(graph, iterations=iterations)
        return len(re.findall("Join|Aggregate|ENSURE_REQUIREMENTS", "".join(plans)))

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    assert count_operators(5) == count_operators(1) > 0


def test_hub_arcs_are_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(pagerank, "PART_SIZE", 400)
    monkeypatch.setattr(iteration, "ARCS_PER_SHARD", 50)
    hub_edges = [edge for spoke in range(1, 1000) for edge in ((0, spoke), (spoke, 0))]
    tables = tables_from_edges(
        [*hub_edges, (0, 0), (0, 1), (1, 2), (1, 2), (2, -1), (-2, 3)], isolated=[2**60]
    )
    graph = make_graph(spark, *tables)
    with pagerank._partition_graph(graph) as partitions:
        arc_counts = dict(
            collect_rows(
                partitions.bundles.groupBy("part").agg(F.sum(length("shares")) / 8)
            )
        )
    assert sum(arc_counts.values()) == graph.arcs().count()
    assert max(arc_counts.values()) <= pagerank.PART_SIZE
    assert_rows(
        pagerank.pagerank_scores(graph, iterations=3),
        brute_force.pagerank(Network(*tables), 3).items(),
    )


def test_returns_one_score_per_id_with_duplicate_and_null_airport_ids(spark):
    airports, routes = tables_from_edges([(1, 2), (2, 3)])
    graph = make_graph(
        spark, [*airports, airports[1], (None, "Field without an id")], routes
    )
    scores = pagerank.pagerank_scores(
        graph, damping=0.5, iterations=pagerank.STEPS_PER_SAVE + 1
    )
    assert_rows(scores, [(1, 0.5), (2, 0.75), (3, 0.875)])


@pytest.mark.parametrize("iterations", [0, 2])
def test_returns_base_score_for_graph_without_routes(spark, iterations):
    graph = make_graph(spark, *tables_from_edges([], isolated=[1, 2]))
    assert_rows(
        pagerank.pagerank_scores(graph, iterations=iterations), [(1, 0.15), (2, 0.15)]
    )
