"""Brute-force reference implementations of the graph algorithms, using plain Python rows."""

import heapq
from collections import Counter, defaultdict

import numpy as np

from tests.support.tables import read_rows


class Network:
    """In-memory airport graph that excludes routes with an unknown endpoint."""

    def __init__(self, airports, routes):
        self.airports = {row[0]: (*row, None, None)[1:4] for row in airports}
        self.edges = [
            (row[2], row[3], row[5])
            for row in routes
            if row[2] in self.airports and row[3] in self.airports
        ]
        self.successors = defaultdict(set)
        self.neighbours = defaultdict(set)
        for src, dst, _ in self.edges:
            if src != dst:
                self.successors[src].add(dst)
                self.neighbours[src].add(dst)
                self.neighbours[dst].add(src)
        self.degrees = Counter(
            node for src, dst, _ in self.edges for node in {src, dst}
        )

    @classmethod
    def read(cls, folder):
        return cls(read_rows(folder, "airports"), read_rows(folder, "routes"))

    def name(self, node):
        return self.airports[node][0]

    def called(self, name):
        return [node for node in self.airports if self.name(node) == name]

    def ranked(self, scores):
        return sorted(
            self.airports,
            key=lambda node: (-round(scores[node], 6), self.name(node), node),
        )


def bfs_distances(sources, successors, excluded=(), limit=None):
    """Return the minimum hop count to each reachable node, in BFS order."""
    distances = dict.fromkeys(sources, 0)
    queue = list(sources)
    for node in queue:
        for neighbour in successors[node] if distances[node] != limit else ():
            if neighbour not in distances and neighbour not in excluded:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def components(network, excluded=(), sources=None):
    visited, result = set(excluded), []
    for node in network.airports if sources is None else sources:
        if node not in visited:
            result.append(set(bfs_distances([node], network.neighbours, excluded)))
            visited |= result[-1]
    return result


def strong_components(network):
    predecessors = defaultdict(set)
    for src, dst, _ in network.edges:
        predecessors[dst].add(src)
    visited, result = set(), []
    for node in network.airports:
        if node not in visited:
            result.append(
                bfs_distances([node], network.successors).keys()
                & bfs_distances([node], predecessors).keys()
            )
            visited |= result[-1]
    return result


def group_rows(groups):
    return [
        (node, min_id, len(group))
        for group in groups
        for min_id in [min(group)]
        for node in group
    ]


def cut_airports(network):
    rows = []
    for node in network.airports:
        sizes = [
            len(component)
            for component in components(network, {node}, network.neighbours[node])
        ]
        if len(sizes) > 1:
            rows.append((node, len(sizes), sum(sizes) - max(sizes)))
    return rows


def hub_closures(network, n_hubs=10):
    hubs = network.ranked(network.degrees)[:n_hubs]
    rows = []
    for n_closed in range(len(hubs) + 1):
        closed = set(hubs[:n_closed])
        sizes = [len(component) for component in components(network, closed)]
        n_lost = sum(src in closed or dst in closed for src, dst, _ in network.edges)
        rows.append(
            (
                n_closed,
                hubs[n_closed - 1] if n_closed else None,
                n_lost,
                len(sizes),
                max(sizes, default=0),
            )
        )
    return rows


def cheapest_paths(network, sources):
    """Return ``(cost, hops, path)`` for each reachable node, using Dijkstra's algorithm."""
    adjacency = defaultdict(set)
    for src, dst, minutes in network.edges:
        if minutes and minutes > 0:
            adjacency[src].add((dst, minutes))
    best = {}
    queue = sorted((0, 0, (node,)) for node in sources)
    while queue:
        cost, hops, path = heapq.heappop(queue)
        if path[-1] not in best:
            best[path[-1]] = (cost, hops, path)
            for dst, minutes in adjacency[path[-1]]:
                heapq.heappush(queue, (cost + minutes, hops + 1, (*path, dst)))
    return best


def pagerank(network, iterations, damping=0.85):
    out_degrees = Counter(src for src, _, _ in network.edges)
    scores = dict.fromkeys(network.airports, 1 - damping)
    for _ in range(iterations):
        previous = scores
        scores = dict.fromkeys(network.airports, 1 - damping)
        for src, dst, _ in network.edges:
            scores[dst] += damping * previous[src] / out_degrees[src]
    return scores


def all_shortest_paths(network):
    """Yield the list of unweighted shortest paths for each connected, unordered pair of airports."""
    for source in network.airports:
        distances = bfs_distances([source], network.neighbours)
        paths = {source: [(source,)]}
        for node in list(distances)[1:]:
            parents = [
                neighbour
                for neighbour in network.neighbours[node]
                if distances[neighbour] < distances[node]
            ]
            paths[node] = [
                (*path, node) for parent in parents for path in paths[parent]
            ]
            if source < node:
                yield paths[node]


def betweenness(network):
    scores = dict.fromkeys(network.airports, 0.0)
    for paths in all_shortest_paths(network):
        for path in paths:
            for node in path[1:-1]:
                scores[node] += 1 / len(paths)
    return scores


def betweenness_reductions(network, bridges, routes):
    """Yield the reduction in the bridge airports' total betweenness from adding each route independently.

    Evaluates every source-target pair in the connected component.
    """
    nodes = list(bfs_distances(bridges[:1], network.neighbours))
    node_index = {node: i for i, node in enumerate(nodes)}
    hops = np.zeros((len(nodes),) * 2)
    n_paths = np.eye(len(nodes))
    avg_bridges = np.diag(np.isin(nodes, bridges) * 1.0)
    for paths in all_shortest_paths(network):
        if paths[0][0] in node_index:
            endpoints = [node_index[paths[0][0]], node_index[paths[0][-1]]]
            cells = (endpoints, endpoints[::-1])
            n_bridges = sum(node in bridges for path in paths for node in path)
            hops[cells], n_paths[cells], avg_bridges[cells] = (
                len(paths[0]) - 1,
                len(paths),
                n_bridges / len(paths),
            )
    for route in routes:
        u, v = map(node_index.get, route)
        source, target = np.nonzero(hops[u][:, None] + 1 + hops[v] <= hops)
        is_shorter = hops[source, u] + 1 + hops[v, target] < hops[source, target]
        n_new_paths = n_paths[source, u] * n_paths[v, target]
        share = np.where(
            is_shorter, 1, n_new_paths / (n_new_paths + n_paths[source, target])
        )
        yield float(
            share
            @ (
                avg_bridges[source, target]
                - avg_bridges[source, u]
                - avg_bridges[v, target]
            )
        )


def modularity(network, community):
    n_internal = sum(community[src] == community[dst] for src, dst, _ in network.edges)
    volumes = Counter(
        community[node] for src, dst, _ in network.edges for node in (src, dst)
    )
    m = len(network.edges)
    return (
        n_internal / m - sum((volume / (2 * m)) ** 2 for volume in volumes.values())
        if m
        else 0.0
    )


def sequential_louvain(network):
    """Return each airport's community using sequential Louvain, which moves one node at a time."""
    community = {node: node for node in network.airports}
    total_volume = 2 * len(network.edges)
    while True:
        adjacency = defaultdict(Counter)
        for src, dst, _ in network.edges:
            adjacency[community[src]][community[dst]] += 1
            adjacency[community[dst]][community[src]] += 1
        labels = _louvain_local_moves(adjacency, total_volume)
        if all(node == label for node, label in labels.items()):
            return community
        community = {
            node: labels.get(label, label) for node, label in community.items()
        }


def _louvain_local_moves(adjacency, total_volume):
    labels = {node: node for node in sorted(adjacency)}
    strength = {node: adjacency[node].total() for node in adjacency}
    volume = dict(strength)
    moved = True
    while moved:
        moved = False
        for node, old_label in labels.items():
            volume[old_label] -= strength[node]
            weights = Counter({old_label: 0})
            for neighbour, weight in adjacency[node].items():
                weights[labels[neighbour]] += weight * (neighbour != node)
            labels[node] = max(
                weights,
                key=lambda label: total_volume * weights[label]
                - strength[node] * volume[label],
            )
            volume[labels[node]] += strength[node]
            moved |= labels[node] != old_label
    return labels


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        previous, row = row, [i]
        for j, b in enumerate(right, start=1):
            row.append(min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (a != b)))
    return row[-1]
