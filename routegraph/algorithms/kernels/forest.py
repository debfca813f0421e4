"""Per-task kernels for connected components and spanning trees. Each reduces a bounded subset of the edges."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa

# Limits task memory: a chunk holds at most two million edges at Spark's default Arrow batch size.
_MAX_BATCHES_PER_CHUNK = 200
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_STEP_ENDPOINT_COLUMNS = ("src", "dst", "next_src", "next_dst")
TOUR_SEGMENT_SCHEMA = ", ".join(
    f"{name} bigint"
    for name in (
        *_STEP_ENDPOINT_COLUMNS,
        "gap",
        "head_src",
        "head_dst",
        "offset",
        "origin",
        "length",
    )
)


def stars(draw: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``node, centre, lot`` per chunk: each component's centre is its node of lowest random priority (``lot``)."""
    while chunk := list(islice(batches, _MAX_BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        endpoints = np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()])
        priorities, first_idx, node_idx = np.unique(
            _random_priorities(endpoints, draw), return_index=True, return_inverse=True
        )
        centres = _min_component_labels(len(priorities), *np.split(node_idx, 2))
        yield pa.record_batch(
            {
                "node": endpoints[first_idx],
                "centre": endpoints[first_idx][centres],
                "lot": priorities[centres],
            }
        )


def build_spanning_forest(edges: pa.Table) -> pa.Table:
    """Return the minimum spanning forest over the ``one, other`` endpoints, ranking edges by ``src, dst``."""
    edges = edges.sort_by([("src", "ascending"), ("dst", "ascending")])
    node_ids, node_idx = np.unique(
        [edges["one"].to_numpy(), edges["other"].to_numpy()], return_inverse=True
    )
    endpoints = node_idx.reshape(2, -1)
    rows = np.arange(len(edges))
    in_forest = np.zeros(len(edges), bool)
    while len(rows):
        min_edges = np.unique(endpoints.T, return_index=True)[1] // 2
        in_forest[rows[min_edges]] = True
        endpoints = _min_component_labels(len(node_ids), *endpoints[:, min_edges])[
            endpoints
        ]
        rows = rows[endpoints[0] != endpoints[1]]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return edges.filter(in_forest)


def build_tour_segments(steps: pa.Table) -> pa.Table:
    """Chain steps from arc ``src, dst`` to arc ``next_src, next_dst``, each ``gap`` positions long, into segments.

    Each arc gets its segment's head and its ``offset`` from that head. A cyclic segment is a complete tour: it
    gets a ``length`` and an ``origin``, allocated from the positions starting at this partition's ``base``. In any
    other segment, the head keeps a single step that spans the whole segment.
    """
    steps = steps.sort_by([("src", "ascending"), ("dst", "ascending")])
    node_ids, node_idx = np.unique(
        [steps[name].to_numpy() for name in _STEP_ENDPOINT_COLUMNS], return_inverse=True
    )
    src, dst, next_src, next_dst = node_idx.reshape(4, -1)
    arc_keys = src * len(node_ids) + dst
    next_keys = next_src * len(node_ids) + next_dst
    gaps = steps["gap"].to_numpy()
    rows = np.arange(len(arc_keys))
    has_successor = np.isin(next_keys, arc_keys)
    predecessors = rows.copy()
    predecessors[np.searchsorted(arc_keys, next_keys[has_successor])] = rows[
        has_successor
    ]

    min_rows, roots = _prefix_scan(predecessors, rows, np.minimum)
    in_cycle = predecessors[roots] != roots
    predecessors[min_rows[in_cycle]] = min_rows[in_cycle]
    offsets, heads = _prefix_scan(
        predecessors, np.where(predecessors == rows, 0, gaps[predecessors]), np.add
    )
    lengths, tails = np.zeros_like(rows), rows.copy()
    np.add.at(lengths, heads, gaps)
    tails[heads[~has_successor]] = rows[~has_successor]
    # Reserve the position before each tour for its root.
    origins = (
        steps["base"][0].as_py()
        + np.cumsum((lengths + 1) * (in_cycle & (heads == rows)))
        - lengths
    )
    no_step = in_cycle | (heads != rows)
    return pa.table(
        {
            **{name: steps[name] for name in _STEP_ENDPOINT_COLUMNS[:2]},
            **{
                name: steps[name].take(pa.array(tails, mask=no_step))
                for name in _STEP_ENDPOINT_COLUMNS[2:]
            },
            "gap": pa.array(lengths, mask=no_step),
            **{
                f"head_{name}": steps[name].take(heads)
                for name in _STEP_ENDPOINT_COLUMNS[:2]
            },
            "offset": offsets,
            "origin": pa.array(origins[heads], mask=~in_cycle),
            "length": pa.array(lengths[heads], mask=~in_cycle),
        }
    )


def add_range_min_max(ranges: pa.Table, intervals: pa.Table) -> pa.Table:
    """Add the min ``low`` and max ``high`` of the disjoint intervals within each ``first, last`` range, or null if none."""
    intervals = intervals.sort_by("first")
    starts = np.searchsorted(intervals["first"].to_numpy(), ranges["first"].to_numpy())
    ends = np.searchsorted(
        intervals["last"].to_numpy(), ranges["last"].to_numpy(), "right"
    )
    for name, combine in (("low", np.minimum), ("high", np.maximum)):
        extrema = np.zeros(len(ranges), np.int64)
        values = intervals[name].to_numpy()
        width = 1
        while len(values):
            matches_width = (ends - starts) // width == 1
            extrema[matches_width] = combine(
                values[starts[matches_width]], values[ends[matches_width] - width]
            )
            values = combine(values[:-width], values[width:])
            width = 2 * width
        ranges = ranges.append_column(name, pa.array(extrema, mask=starts >= ends))
    return ranges


def _prefix_scan(
    predecessors: np.ndarray, values: np.ndarray, combine: np.ufunc
) -> tuple[np.ndarray, np.ndarray]:
    """Run an inclusive prefix scan along ``predecessors`` by pointer jumping; return the values and final pointers."""
    for _ in range(len(predecessors).bit_length()):
        values = combine(values, values[predecessors])
        predecessors = predecessors[predecessors]
    return values, predecessors


def _random_priorities(ids: np.ndarray, draw: int) -> np.ndarray:
    """Return a random priority per id, seeded by ``draw``. Each mixing step is one-to-one, so there are no ties."""
    hashes = ids.view(np.uint64)
    for _ in range(3):
        hashes = (
            (hashes ^ (hashes >> np.uint64(31))) + np.uint64(draw)
        ) * _ODD_MULTIPLIER
    return hashes.view(np.int64)


def _min_component_labels(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    parent = np.arange(n_nodes)
    while src.size:
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src][roots_differ]
        dst = parent[dst][roots_differ]
    return parent
