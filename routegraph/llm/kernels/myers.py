"""Batched bit-parallel edit distance between patterns and text regions (Myers, 1999).

Each column of the dynamic programming matrix is stored as two bit vectors marking its positive and negative vertical
deltas. A *lane* holds 64 rows of one matrix. It depends on the last row of the lane above, so it lags that lane by
one column, which lets all lanes advance in lockstep.
"""

from __future__ import annotations

import numpy as np

from routegraph.llm.kernels.texts import (
    sizes_to_bounds,
    mix64,
    segment_ids,
    concat_ranges,
    slice_bounds,
)

_MAX_LANES_PER_BATCH = 1 << 14
_ONE = np.uint64(1)


class Patterns:
    """Concatenated patterns of 64-bit symbols, stored as a bitmask of matching rows per symbol and lane."""

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray) -> None:
        self._sizes = np.diff(bounds)
        self._n_lanes = -(-self._sizes // 64)
        self._first_lanes, rows = sizes_to_bounds(self._n_lanes), concat_ranges(
            0, self._sizes
        )
        lanes = self._first_lanes[segment_ids(bounds)] + rows // 64
        self._keys, key_idx = np.unique(
            symbols + mix64(lanes.view(np.uint64)), return_inverse=True
        )
        self._rows = np.zeros(len(self._keys), np.uint64)
        np.bitwise_or.at(self._rows, key_idx, _ONE << (rows % 64).view(np.uint64))

    def best_occurrences(
        self,
        pattern_ids: np.ndarray,
        text: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Return each pattern's minimum edit distance to a substring of its region, and where the first such match ends."""
        best = np.empty((2, len(pattern_ids)), np.int64)
        order = np.argsort(starts - ends - self._n_lanes[pattern_ids])
        for start, end in slice_bounds(
            self._n_lanes[pattern_ids[order]], _MAX_LANES_PER_BATCH
        ):
            batch = order[start:end]
            best[:, batch] = self._side_by_side(
                pattern_ids[batch], text, starts[batch], ends[batch]
            )
        return best

    def _side_by_side(
        self,
        pattern_ids: np.ndarray,
        text: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Match one batch. Inputs must be sorted by descending step count so that the active lanes form a prefix."""
        n_lanes = self._n_lanes[pattern_ids]
        matrix_idx = segment_ids(sizes_to_bounds(n_lanes))
        depth = concat_ranges(0, n_lanes)
        salt = mix64(
            (self._first_lanes[pattern_ids[matrix_idx]] + depth).view(np.uint64)
        )
        distance = self._sizes[pattern_ids[matrix_idx]]
        start = starts[matrix_idx]
        end = ends[matrix_idx]
        last_row = np.minimum(distance - 1 - 64 * depth, 63).view(np.uint64)
        has_lane_above = (depth > 0).astype(np.uint64)
        vert_pos = ~np.zeros_like(salt)
        vert_neg = np.zeros_like(salt)
        carry_pos, carry_neg = np.zeros((2, len(matrix_idx) + 1), np.uint64)
        best = np.stack([distance, start])
        n_steps = end - start + n_lanes[matrix_idx] - 1
        for step, n in enumerate(
            np.searchsorted(-n_steps, -np.arange(n_steps[0])).tolist()
        ):
            offset = start[:n] + (step - depth[:n])
            vert_pos = vert_pos[:n]
            vert_neg = vert_neg[:n]
            key = text.take(offset, mode="clip") + salt[:n]
            key_idx = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
            match_mask = self._rows[key_idx] * (
                (self._keys[key_idx] == key)
                & (offset >= start[:n])
                & (offset < end[:n])
            )

            carry_in_pos = carry_pos[:n] & has_lane_above[:n]
            carry_in_neg = carry_neg[:n] & has_lane_above[:n]
            diag_zero = match_mask | vert_neg | carry_in_neg
            diag_zero |= ((diag_zero & vert_pos) + vert_pos) ^ vert_pos
            horiz_pos = vert_neg | ~(diag_zero | vert_pos)
            horiz_neg = diag_zero & vert_pos
            carry_pos[1 : n + 1], carry_neg[1 : n + 1] = (
                horiz_pos >> last_row[:n] & _ONE,
                horiz_neg >> last_row[:n] & _ONE,
            )
            horiz_pos = horiz_pos << _ONE | carry_in_pos
            horiz_neg = horiz_neg << _ONE | carry_in_neg
            vert_pos = horiz_neg | ~(diag_zero | horiz_pos)
            vert_neg = diag_zero & horiz_pos

            distance = distance[:n] + (
                carry_pos[1 : n + 1] - carry_neg[1 : n + 1]
            ).view(np.int64)
            improved = np.flatnonzero(distance < best[0, :n])
            best[:, improved] = distance[improved], offset[improved] + 1
        return best[:, np.cumsum(n_lanes) - 1]
