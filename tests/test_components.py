"""Test connected components and resilience against pure Python graph traversals."""

import pytest

from routegraph.algorithms import closures, components, cut_airports
from routegraph.queries import structure
from tests.support import brute_force
from tests.support.brute_force import Network
from tests.support.tables import (
    assert_rows,
    make_graph,
    tables_from_edges,
    collect_rows,
    make_random_components,
)

EXPECTED = {
    structure.connected_components: lambda network: brute_force.group_rows(
        brute_force.components(network)
    ),
    structure.round_trip_components: lambda network: brute_force.group_rows(
        brute_force.strong_components(network)
    ),
    structure.single_points_of_failure: brute_force.cut_airports,
    structure.hub_closure_impact: brute_force.hub_closures,
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["medium", "odd", "empty"])
def test_query_matches_brute_force(answer, data_dirs, tables, query):
    assert_rows(answer(query, tables), EXPECTED[query](Network.read(data_dirs[tables])))


def test_strongly_connected_components_in_sparse_directed_graphs(spark):
    tables = make_random_components(seed=2)
    expected = brute_force.group_rows(brute_force.strong_components(Network(*tables)))
    assert_rows(
        components.strongly_connected_components(make_graph(spark, *tables)), expected
    )


def test_connected_components_span_multiple_partitions(spark, configure, monkeypatch):
    configure({"spark.sql.shuffle.partitions": "8"})
    monkeypatch.setattr(components, "MIN_LINKS_PER_TASK", 10)
    tables = make_random_components(seed=1)
    expected = brute_force.group_rows(brute_force.components(Network(*tables)))
    assert_rows(components.connected_components(make_graph(spark, *tables)), expected)


def test_long_chain_is_single_component(spark, monkeypatch):
    monkeypatch.setattr(components, "MIN_LINKS_PER_TASK", 10)
    graph = make_graph(
        spark, *tables_from_edges([(node, node + 1) for node in range(3000)])
    )
    assert_rows(
        components.connected_components(graph),
        [(node, 0, 3001) for node in range(3001)],
    )


def test_long_directed_cycle_is_strongly_connected_excluding_tail(spark):
    cycle = [(node, (node + 1) % 400) for node in range(400)]
    graph = make_graph(spark, *tables_from_edges([*cycle, (0, 500), (500, 501)]))
    expected = [(node, 0, 400) for node in range(400)] + [(500, 500, 1), (501, 501, 1)]
    assert_rows(components.strongly_connected_components(graph), expected)


def test_closing_all_airports_leaves_empty_graph(spark):
    tables = tables_from_edges([(1, 2), (2, 3), (3, 3), (4, 5)], isolated=[6])
    impact_df = closures.hub_closure_impact(make_graph(spark, *tables))
    assert_rows(impact_df, brute_force.hub_closures(Network(*tables)))
    assert max(collect_rows(impact_df)) == (6, 6, 4, 0, 0)
