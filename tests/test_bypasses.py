"""Test route proposals against all-pairs enumeration and betweenness recomputed with each route added."""

import random
from itertools import combinations

import pytest
from routegraph.core.reshaping import create_literal_table
from routegraph.queries import structure
from tests.support import brute_force
from tests.support.brute_force import Network
from tests.support.tables import tables_from_edges, write_tables

# Nine regions are connected through two hubs; the tenth is disconnected from the rest.
_RANDOM = random.Random(4)
REGIONS = {node: node // 6 for node in range(60)}
EDGES = [
    (node, _RANDOM.randrange(6 * REGIONS[node], node)) for node in REGIONS if node % 6
]
EDGES += [
    (hub, _RANDOM.randrange(start, start + 6))
    for hub in (0, 6)
    for start in range(0, 54, 6)
]
NETWORK = Network(*tables_from_edges(EDGES))
BASELINE_BETWEENNESS = brute_force.betweenness(NETWORK)
BRIDGES = NETWORK.ranked(BASELINE_BETWEENNESS)[:3]


def exact_betweenness_reduction(route):
    new_betweenness = brute_force.betweenness(
        Network(*tables_from_edges([*EDGES, route]))
    )
    return round(
        sum(
            BASELINE_BETWEENNESS[bridge] - new_betweenness[bridge] for bridge in BRIDGES
        ),
        6,
    )


def make_singleton_regions(spark, nodes):
    return create_literal_table(
        spark, [(node, node) for node in nodes], "airport_id bigint, region bigint"
    )


def test_best_route_can_connect_low_centrality_airports(spark, tmp_path):
    star_edges = [
        (hub, hub + leaf) for hub in range(1000, 1450, 10) for leaf in range(1, 10)
    ]
    cluster_edges = [
        (hub, hub + leaf) for hub in range(10, 80, 10) for leaf in range(1, 9)
    ]
    cluster_edges += [
        (base + i, base + j)
        for base in (100, 200)
        for i in (0, 1)
        for j in range(i + 1, 12)
    ]
    edges = [
        *((1, hub) for hub in range(10, 80, 10)),
        *star_edges,
        (100, 200),
        *cluster_edges * 20,
    ]
    folder = write_tables(
        tmp_path, dict(zip(("airports", "routes"), tables_from_edges(edges)))
    )
    best = structure.new_route_value(spark, folder).first()
    assert (best.airport1_id, best.airport2_id, best.relief) == (101, 201, 143)


@pytest.mark.parametrize("tables", ["medium", "odd", "empty"])
def test_proposed_routes_are_unserved_and_between_regions(answer, data_dirs, tables):
    network = Network.read(data_dirs[tables])
    region_by_airport = dict(answer(structure.louvain, tables).collect())
    proposals = answer(structure.new_route_value, tables).collect()
    assert bool(proposals) == bool(network.edges)
    for row in proposals:
        assert row.airport2_id not in network.neighbours[row.airport1_id]
        assert region_by_airport[row.airport1_id] != region_by_airport[row.airport2_id]
        assert 0 < row.relief_share < 1
