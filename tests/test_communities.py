"""Test community detection: planted communities, modularity against sequential Louvain, and derived reports."""

import random
from collections import Counter
from dataclasses import replace
from itertools import combinations
from statistics import mean, multimode

import pytest
from routegraph.queries import structure
from tests.support import brute_force
from tests.support.brute_force import Network
from tests.support.tables import assert_rows, read_rows, collect_rows

_RANDOM = random.Random(7)
TOPOLOGIES = {
    "ring": [(node, (node + 1) % 60) for node in range(60)],
    "grid": [
        (node, node + step)
        for node in range(56)
        for step in (1, 8)
        if step == 8 or node % 8 < 7
    ],
    "random": [(_RANDOM.randrange(150), _RANDOM.randrange(150)) for _ in range(450)],
    "bipartite": [(left, right) for left in range(4) for right in range(4, 12)],
}


def assert_good_partition(network, community):
    assert community.keys() == network.airports.keys()
    assert all(
        community[min_id] == min_id <= node for node, min_id in community.items()
    )
    assert all(
        community[node] in component
        for component in brute_force.components(network)
        for node in component
    )
    baseline_modularity = brute_force.modularity(
        network, brute_force.sequential_louvain(network)
    )
    assert brute_force.modularity(network, community) >= baseline_modularity - 0.03


@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_bridges_and_summary_match_community_assignments(answer, data_dirs, tables):
    network = Network.read(data_dirs[tables])
    bridges = collect_rows(answer(structure.community_bridges, tables))
    community = {row[0]: row[1] for row in bridges}
    assert_good_partition(network, community)
    for node, label, n_internal, n_external, n_adjacent in bridges:
        counts = Counter(
            community[dst if src == node else src]
            for src, dst, _ in network.edges
            if node in (src, dst)
        )
        assert (n_internal, n_external, n_adjacent) == (
            counts.pop(label, 0),
            counts.total(),
            len(counts),
        )

    summary = collect_rows(answer(structure.louvain_summary, tables))
    sizes = sorted(
        Counter(community.values()).items(), key=lambda entry: (-entry[1], entry[0])
    )
    assert [row[:2] for row in summary] == sizes[:10]
    for label, _, sample in summary:
        countries = [
            network.airports[node][2]
            for node in sorted(community)
            if community[node] == label
        ]
        assert sample == ";".join(
            sorted([country for country in countries if country is not None][:5])
        )


@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_cohesion_and_exposure_match_community_assignments(answer, data_dirs, tables):
    network = Network.read(data_dirs[tables])
    community = dict(collect_rows(answer(structure.louvain, tables)))
    cohesion = []
    for label, size in Counter(community.values()).items():
        edge_counts = Counter(
            (community[src] == label) + (community[dst] == label)
            for src, dst, _ in network.edges
        )
        pairs = combinations(
            [node for node in community if community[node] == label], 2
        )
        density = (
            mean(v in network.neighbours[u] for u, v in pairs) if size > 1 else None
        )
        n_incident = edge_counts[1] + edge_counts[2]
        external_share = edge_counts[1] / n_incident if n_incident else None
        cohesion.append(
            (label, size, edge_counts[2], edge_counts[1], density, external_share)
        )
    assert_rows(answer(structure.community_cohesion, tables), cohesion)

    edges = [
        route[1:4]
        for route in read_rows(data_dirs[tables], "routes")
        if set(route[2:4]) <= community.keys()
    ]
    exposure = []
    for airline_id, name, _ in read_rows(data_dirs[tables], "airlines"):
        if label_pairs := [
            (community[src], community[dst])
            for airline, src, dst in edges
            if airline == airline_id
        ]:
            label = min(multimode(src for src, _ in label_pairs))
            exposure.append(
                (
                    airline_id,
                    name,
                    label,
                    len(label_pairs),
                    mean(src != dst for src, dst in label_pairs),
                )
            )
    assert_rows(answer(structure.airline_region_exposure, tables), exposure)
