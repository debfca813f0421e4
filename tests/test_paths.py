"""Tests for bounded path enumeration and shortest paths."""

from itertools import pairwise

import pytest

from routegraph.algorithms.shortest_paths import shortest_path
from routegraph.learning.routes import with_estimated_durations
from routegraph.operators.paths import bounded_path_count, bounded_paths
from routegraph.queries import journeys
from routegraph.queries.parameters import SOURCE_AIRPORT, TARGET_AIRPORT
from routegraph.sources.tables import read_graph
from tests.support import brute_force
from tests.support.brute_force import Network
from tests.support.tables import (
    assert_rows,
    make_graph,
    tables_from_edges,
    read_rows,
    collect_rows,
)

AIRPORTS = list(enumerate("ABCDEF", start=1))
LEGS = [
    *[(1, 2, 2), (1, 2, 3), (2, 1, 2), (2, 3, 2), (2, 3, 4), (3, 4, 1)],
    *[(1, 4, 9), (4, 1, 9), (4, 4, 1), (3, 5, 5), (4, 3, 1)],
]
EQUAL_COST_LEGS = [(1, 3, 1), (3, 5, 1), (5, 4, 2), (1, 2, 2), (2, 6, 1), (6, 4, 1)]


def graph_from_legs(spark, legs):
    routes = [
        (route_id, 1, src, dst, None, minutes)
        for route_id, (src, dst, minutes) in enumerate(legs)
    ]
    return make_graph(spark, AIRPORTS, routes)


def enumerate_trails(path, unused_legs, max_hops):
    yield path
    for index, (src, dst, _) in enumerate(unused_legs):
        if len(path) <= max_hops and src == path[-1]:
            yield from enumerate_trails(
                (*path, dst), unused_legs[:index] + unused_legs[index + 1 :], max_hops
            )


@pytest.mark.parametrize(
    ("target", "sequences"),
    [
        ("D", ["AD", "ADD", "ABAD", "ABCD", "ADCD"]),
        ("B", ["AB", "ADAB", "ABAB"]),
        ("F", []),
        ("unknown", []),
    ],
)
def test_bounded_paths_allow_repeated_airports_but_not_edges(spark, target, sequences):
    expected = [(len(sequence) - 1, " > ".join(sequence)) for sequence in sequences]
    assert_rows(bounded_paths(graph_from_legs(spark, LEGS), "A", target), expected)


@pytest.mark.parametrize(
    ("min_hops", "max_hops", "target"), [(1, 1, 2), (1, 2, 1), (2, 4, 3), (4, 6, 1)]
)
def test_custom_hop_bounds_match_brute_force(spark, min_hops, max_hops, target):
    names = dict(AIRPORTS)
    trails = {
        path
        for path in enumerate_trails((1,), LEGS, max_hops)
        if path[-1] == target and len(path) > min_hops
    }
    expected = [(len(path) - 1, " > ".join(map(names.get, path))) for path in trails]
    assert_rows(
        bounded_paths(
            graph_from_legs(spark, LEGS), "A", names[target], min_hops, max_hops
        ),
        expected,
    )


def test_path_count_is_zero_for_unreachable_target(spark):
    assert_rows(
        bounded_path_count(graph_from_legs(spark, LEGS), "A", "F"), [(0, 0, 0, 0)]
    )


def test_rejects_invalid_hop_bounds(spark):
    with pytest.raises(ValueError, match="min_hops"):
        bounded_paths(graph_from_legs(spark, LEGS), "A", "B", 3, 2)


@pytest.mark.parametrize(
    ("legs", "weight", "expected"),
    [
        (LEGS, "flight_duration", [(5, 3, "A > B > C > D")]),
        (LEGS, None, [(1, 1, "A > D")]),
        ([(1, 2, 1), (2, 4, 1), (1, 4, 2)], "flight_duration", [(2, 1, "A > D")]),
        (EQUAL_COST_LEGS, "flight_duration", [(4, 3, "A > B > F > D")]),
        ([(1, 4, 0), (1, 4, -3), (1, 4, None), (4, 1, 5)], "flight_duration", []),
    ],
    ids=[
        "cheaper detour",
        "fewest flights",
        "tie on cost",
        "tie on flights",
        "no usable weight",
    ],
)
def test_shortest_path(spark, legs, weight, expected):
    assert_rows(shortest_path(graph_from_legs(spark, legs), "A", "D", weight), expected)


@pytest.mark.parametrize("n_legs", [3, 4, 5, 8])
@pytest.mark.parametrize("dear_flight", [False, True])
def test_same_name_targets_break_ties_by_lowest_ids(spark, n_legs, dear_flight):
    low_ids, high_ids = (
        [0, *range(first_id, first_id + n_legs)] for first_id in (1, 11)
    )
    airports, routes = tables_from_edges([*pairwise(low_ids), *pairwise(high_ids)])
    names = dict(airports) | {low_ids[-1]: "Target", high_ids[-1]: "Target"}
    graph = make_graph(
        spark,
        list(names.items()),
        routes + [(99, 1, 0, high_ids[-1], None, 100)] * dear_flight,
    )
    assert_rows(
        shortest_path(graph, "Field 0", "Target"),
        [(n_legs, n_legs, " > ".join(map(names.get, low_ids)))],
    )


def test_routes_with_invalid_duration_are_reported(spark):
    shortest_path(
        graph_from_legs(spark, [(1, 4, 0), (1, 4, None), (1, 4, 7)]), "A", "D"
    )
    assert_rows(spark.table("shortest_path_report"), [("routes_left_out", 2)])


def test_prefers_lower_cost_multi_hop_path_over_direct_flight(spark):
    airports, routes = tables_from_edges([(node, node + 1) for node in range(17)])
    graph = make_graph(spark, airports, [*routes, (99, 1, 0, 17, None, 18)])
    assert_rows(
        shortest_path(graph, "Field 0", "Field 17"),
        [(17, 17, " > ".join(name for _, name in airports))],
    )


@pytest.mark.parametrize("tables", ["medium", "odd", "empty"])
def test_unbounded_searches_match_dijkstra(answer, data_dirs, tables):
    network = Network.read(data_dirs[tables])
    sources = network.called(SOURCE_AIRPORT)
    paths = brute_force.cheapest_paths(network, sources)
    hops = brute_force.bfs_distances(sources, network.successors)
    expected_times = [
        (node, hops.get(node), paths.get(node, [None])[0]) for node in network.airports
    ]
    assert_rows(answer(journeys.travel_times_from_source, tables), expected_times)

    target_paths = sorted(
        paths[node] for node in network.called(TARGET_AIRPORT) if node in paths
    )
    expected = [
        (cost, n_legs, " > ".join(map(network.name, path)))
        for cost, n_legs, path in target_paths[:1]
    ]
    assert_rows(answer(journeys.shortest_path, tables), expected)


@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_unweighted_and_estimated_searches_include_routes_without_duration(
    spark, answer, data_dirs, tables
):
    network = Network.read(data_dirs[tables])
    sources = network.called(SOURCE_AIRPORT)
    hops = brute_force.bfs_distances(sources, network.successors)
    min_hops = sorted(
        hops[node] for node in network.called(TARGET_AIRPORT) if node in hops
    )[:1]
    assert [
        row[:2] for row in collect_rows(answer(journeys.fewest_flights_path, tables))
    ] == list(zip(min_hops, min_hops))

    original = {route[0]: route for route in read_rows(data_dirs[tables], "routes")}
    imputed = collect_rows(
        with_estimated_durations(read_graph(spark, data_dirs[tables])).edges()
    )
    assert all(
        route[5] > 0
        and (route == original[route[0]] or (original[route[0]][5] or 0) <= 0)
        for route in imputed
    )
    paths = brute_force.cheapest_paths(
        Network(read_rows(data_dirs[tables], "airports"), imputed), sources
    )
    assert paths.keys() == hops.keys()
    expected_times = [
        (node, hops.get(node), paths.get(node, [None])[0]) for node in network.airports
    ]
    assert_rows(answer(journeys.estimated_travel_times, tables), expected_times)
