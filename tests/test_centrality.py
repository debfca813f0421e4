"""Test PageRank, betweenness and reachability against pure Python reference implementations."""

import itertools
import random
import re

import pytest

from routegraph.algorithms import iteration, pagerank
from routegraph.errors import NotConvergedError
from routegraph.plans.ranking import run_airport_ranking
from routegraph.queries import structure
from routegraph.sources.store import TableStore
from routegraph.sources.tables import read_graph
from tests.support import brute_force
from tests.support.brute_force import Network
from tests.support.tables import (
    assert_rows,
    tables_from_edges,
    collect_rows,
    write_tables,
)


def test_pagerank_is_unchanged_by_hub_sharding(spark, data_dirs, monkeypatch):
    monkeypatch.setattr(iteration, "ARCS_PER_SHARD", 4)
    scores_df = pagerank.pagerank_scores(
        read_graph(spark, data_dirs["odd"]), damping=0.5, iterations=3
    )
    assert_rows(
        scores_df,
        brute_force.pagerank(Network.read(data_dirs["odd"]), 3, damping=0.5).items(),
    )


@pytest.mark.parametrize("tables", ["medium", "odd", "empty"])
def test_ranking_converges_to_fixed_point(answer, data_dirs, tables):
    network = Network.read(data_dirs[tables])
    fixed_point = brute_force.pagerank(network, 160)
    rows = answer(structure.airport_ranking_job, tables).collect()
    assert sorted(row.airport_id for row in rows) == sorted(network.airports)
    scores = [row.score for row in rows]
    degrees = [row.degree for row in rows]
    for row in rows:
        assert row.score == pytest.approx(fixed_point[row.airport_id], rel=1e-7)
        assert (row.name, row.degree) == (
            network.name(row.airport_id),
            network.degrees[row.airport_id],
        )
        assert row.score_rank == 1 + sum(map(row.score.__lt__, scores))
        assert row.degree_rank == 1 + sum(map(row.degree.__lt__, degrees))


def test_ranking_resumes_and_publishes_only_after_convergence(
    spark, data_dirs, tmp_path
):
    graph = read_graph(spark, data_dirs["small"])
    failures = 0
    while True:
        try:
            ranking_df = run_airport_ranking(graph, str(tmp_path), max_iterations=20)
            break
        except NotConvergedError:
            failures += 1
            assert failures < 10
            assert TableStore(spark, str(tmp_path)).paths("airport_ranking") == []
    assert failures > 0
    fixed_point = brute_force.pagerank(Network.read(data_dirs["small"]), 160)
    assert dict(
        collect_rows(ranking_df.select("airport_id", "score"))
    ) == pytest.approx(fixed_point, rel=1e-7)


@pytest.mark.parametrize("tables", ["medium", "odd", "empty"])
def test_top_betweenness_matches_brute_force(answer, data_dirs, tables):
    network = Network.read(data_dirs[tables])
    scores = brute_force.betweenness(network)
    expected = [
        (node, network.name(node), network.airports[node][2], scores[node])
        for node in network.ranked(scores)
    ]
    assert_rows(answer(structure.betweenness, tables), expected[:10], ordered=True)
    assert_rows(answer(structure.betweenness_estimate, tables), scores.items())


def assert_within_bounds(estimate, exact):
    n_pairs = len(exact) * (len(exact) - 1) / 2
    assert sum(estimate.values()) == pytest.approx(sum(exact.values()), rel=0.05)
    for node, score in exact.items():
        assert abs(estimate[node] - score) <= (
            0.1 * score + 0.02 * n_pairs if score else 0
        )


def test_betweenness_estimate_finds_chain_among_many_disconnected_pairs(
    spark, tmp_path
):
    chain = [(node, node + 1) for node in range(59)]
    pairs = [(node, node + 1) for node in range(100, 40_100, 2)]
    folder = write_tables(
        tmp_path, dict(zip(("airports", "routes"), tables_from_edges(chain + pairs)))
    )
    estimate_df = structure.betweenness_estimate(spark, folder).filter(
        "betweenness_estimate != 0"
    )
    assert_rows(
        estimate_df, [(node, float(node * (59 - node))) for node in range(1, 59)]
    )


@pytest.mark.parametrize("tables", ["medium", "odd", "empty"])
def test_reach_estimates_are_within_tolerance_and_monotonic(answer, data_dirs, tables):
    network = Network.read(data_dirs[tables])
    estimates = {
        row[:2]: row[2]
        for row in collect_rows(answer(structure.reach_estimate, tables))
    }
    assert len(estimates) == 3 * len(network.airports)
    for (node, hops), estimate in estimates.items():
        exact = (
            len(brute_force.bfs_distances([node], network.successors, limit=hops)) - 1
        )
        assert abs(estimate - exact) <= 0.05 * exact
        assert estimate >= estimates.get((node, hops - 1), 0)
