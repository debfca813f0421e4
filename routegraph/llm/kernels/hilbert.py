"""Map documents onto a Hilbert curve so that documents with similar words get nearby keys."""

from __future__ import annotations

import numpy as np

from routegraph.llm.kernels.texts import mix64, segment_ids

_N_HASH_BUCKETS = 512
_KEY_BITS = 62
_MAX_AXIS_BITS = 16


def compute_hilbert_keys(
    word_hashes: np.ndarray, bounds: np.ndarray, n_dimensions: int
) -> np.ndarray:
    """Compute each document's key from its hashed word counts by random sign projection, L2 scaling and quantisation."""
    buckets = segment_ids(bounds) * _N_HASH_BUCKETS + (
        word_hashes.view(np.int64) & (_N_HASH_BUCKETS - 1)
    )
    vectors = np.bincount(
        buckets, minlength=(len(bounds) - 1) * _N_HASH_BUCKETS
    ).reshape(-1, _N_HASH_BUCKETS)
    random_bits = mix64(
        np.arange(1, _N_HASH_BUCKETS * n_dimensions + 1, dtype=np.uint64)
    ).reshape(_N_HASH_BUCKETS, n_dimensions)
    points = vectors.astype(float) @ np.where(random_bits.view(np.int64) < 0, -1.0, 1.0)
    points /= np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)
    bits = min(_KEY_BITS // n_dimensions, _MAX_AXIS_BITS)
    coords = np.minimum(
        ((points + 1) * (1 << bits - 1)).astype(np.int64), (1 << bits) - 1
    )
    return hilbert_index(coords, bits)


def hilbert_index(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of grid coordinates (Skilling, 2004)."""
    axes = coords.T.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            in_upper_half = axis >> level & 1 == 1
            swap_mask = np.where(in_upper_half, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(in_upper_half, low_mask, swap_mask)
            axis ^= swap_mask
    # The interleaved bits are now the Gray code of the index.
    index = np.zeros(len(coords), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index
