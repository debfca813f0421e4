"""Per-task kernels for maximum inner product search (Teflioudi et al., 2015; Li et al., 2017).

Rotating into the singular vector basis preserves inner products and concentrates them in the first few coordinates.
By the Cauchy-Schwarz inequality, the remaining coordinates add at most the product of the two residual norms.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from routegraph.llm.kernels.leaders import TopKAccumulator

# Upper bounds are padded by this fraction of the product of the norms, which far exceeds any rounding error.
MARGIN = 1e-6
_QUERIES_AT_ONCE = 256
_VECTORS_AT_ONCE = 1024
_TERMS_AT_ONCE = 1 << 18


class _Vectors(NamedTuple):
    """Prepared vectors. The inner product of two ``bounding`` rows is the rotated partial sum plus a residual bound."""

    ids: np.ndarray
    norms: np.ndarray
    components: np.ndarray
    bounding: np.ndarray


def second_moments(
    n_axes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ``cell, moment`` for the lower triangle of a partition's Gram matrix over the first ``n_axes`` components."""
    moments = np.zeros((n_axes, n_axes))
    for batch in batches:
        components = _to_padded_matrix(
            pc.list_slice(batch["vector"], 0, n_axes), n_axes
        ).astype(float)
        moments += components.T @ components
    cells = np.flatnonzero(np.tril(moments))
    yield pa.record_batch({"cell": cells, "moment": moments.take(cells)})


def principal_axes(moments: np.ndarray, energy: float) -> np.ndarray:
    """Return, as columns, the fewest right singular vectors capturing an ``energy`` fraction of the total squared norm."""
    axes, eigenvalues, _ = np.linalg.svd(
        moments + np.tril(moments, -1).T, hermitian=True
    )
    return axes[
        :, : np.searchsorted(np.cumsum(eigenvalues), energy * eigenvalues.sum()) + 1
    ].copy()


def search_top_k(
    axes: np.ndarray, k: int, skip_own: bool, queries: pa.Table, shard: pa.Table
) -> pa.Table:
    """Return ``query, id, score`` for each query's top ``k`` vectors in a shard that score at least its ``floor``."""
    width = max(
        pc.max(pc.list_value_length(rows["vector"])).as_py() or 1
        for rows in (queries, shard)
    )
    query_vectors = _prepare_vectors(queries, axes, width)
    shard_vectors = _prepare_vectors(
        shard.sort_by([("norm", "descending")]), axes, width
    )
    schema = pa.schema(
        {
            "query": pa.int64(),
            "id": pa.int64(),
            "score": shard["vector"].type.value_type,
        }
    )
    top_k = TopKAccumulator(schema, queries["floor"].fill_null(-np.inf).to_numpy(), k)
    for block in _iter_growing_slices(len(shard), k + 1):
        active_queries = np.flatnonzero(
            query_vectors.norms * shard_vectors.norms[block.start] * (1 + MARGIN)
            >= top_k.floors
        )
        for query_idx, vector_idx in _iter_candidate_pairs(
            query_vectors, active_queries, shard_vectors, block, top_k.floors
        ):
            scores = _exact_products(
                query_vectors.components[query_idx],
                shard_vectors.components[vector_idx],
            )
            ids = shard_vectors.ids[vector_idx]
            is_eligible = (scores >= top_k.floors[query_idx]) & ~(
                skip_own & (query_vectors.ids[query_idx] == ids)
            )
            top_k.admit(
                query=query_idx[is_eligible],
                id=ids[is_eligible],
                score=scores[is_eligible],
            )
    results = top_k.rows()
    return results.set_column(0, "query", queries["query"].take(results["query"]))


def _iter_growing_slices(n_vectors: int, initial_size: int) -> Iterator[slice]:
    """Yield slices that start small and grow, since nothing can be pruned until score thresholds are established."""
    start = 0
    while start < n_vectors:
        end = start + min(max(start, initial_size), _VECTORS_AT_ONCE)
        yield slice(start, end)
        start = end


def _iter_candidate_pairs(
    query_vectors: _Vectors,
    active_queries: np.ndarray,
    shard_vectors: _Vectors,
    block: slice,
    thresholds: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (query, vector) index pairs whose upper bound meets the query's score threshold."""
    max_pairs = max(_TERMS_AT_ONCE // query_vectors.components.shape[1], 1)
    for query_start in range(0, len(active_queries), _QUERIES_AT_ONCE):
        queries = active_queries[query_start : query_start + _QUERIES_AT_ONCE]
        upper_bounds = query_vectors.bounding[queries] @ shard_vectors.bounding[block].T
        pairs = np.flatnonzero(upper_bounds >= thresholds[queries, None])
        for start in range(0, len(pairs), max_pairs):
            row, column = np.divmod(
                pairs[start : start + max_pairs], upper_bounds.shape[1]
            )
            yield queries[row], block.start + column


def _exact_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return np.einsum("pc,pc->p", queries, vectors)


def _prepare_vectors(rows: pa.Table, axes: np.ndarray, width: int) -> _Vectors:
    components = _to_padded_matrix(rows["vector"], max(width, len(axes)))
    norms = rows["norm"].to_numpy()
    rotated = components[:, : len(axes)].astype(float) @ axes
    residual_norms = np.sqrt(np.maximum(norms**2 - np.square(rotated).sum(axis=1), 0))
    bounding = np.column_stack([rotated, residual_norms, norms * MARGIN**0.5])
    return _Vectors(rows["id"].to_numpy(), norms, components, bounding)


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``width``."""
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        values
    )
    return matrix
