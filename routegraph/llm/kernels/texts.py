"""Vectorised text splitting and hashing that avoids creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

# The constants of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class Spans(NamedTuple):
    """Byte ranges within concatenated texts. The spans of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span, computed by summing the hashes of its 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                (blocks[offsets] & _LOW_BYTE_MASKS.take(remaining, mode="clip"))
                + remaining.view(np.uint64) * _GOLDEN_GAMMA
            )

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_spans = np.flatnonzero(lengths > 8)
        n_extra = (lengths[long_spans] - 1) >> 3
        offsets = np.repeat(self.starts[long_spans], n_extra) + 8 * concat_ranges(
            1, n_extra
        )
        hashes[long_spans] += reduce_segments(
            hash_blocks(offsets, np.repeat(self.ends[long_spans], n_extra) - offsets),
            sizes_to_bounds(n_extra),
        )
        return hashes

    def strings(self, indices: np.ndarray) -> list[str]:
        """Decode the spans at ``indices`` to strings."""
        data = self.data.tobytes()
        ranges = zip(self.starts[indices].tolist(), self.ends[indices].tolist())
        return [data[start:end].decode(errors="replace") for start, end in ranges]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each window of ``n`` consecutive word hashes."""
    count = max(len(word_hashes) - n + 1, 0)
    hashes = word_hashes[:count].copy()
    for shift in range(1, n):
        hashes *= _GOLDEN_GAMMA
        hashes += word_hashes[shift : shift + count]
    return hashes


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to bounds: the start offset of each segment, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def reduce_segments(
    values: np.ndarray, bounds: np.ndarray, operation: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each segment with ``operation``, returning 0 for empty segments."""
    non_empty = bounds[:-1] < bounds[1:]
    reduced = operation.reduceat(values, bounds[:-1][non_empty])
    totals = np.zeros(len(non_empty), reduced.dtype)
    totals[non_empty] = reduced
    return totals


def slice_bounds(
    sizes: np.ndarray, target_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Group rows into ``(start, end)`` slices of about ``target_bytes``. Oversized rows are never split."""
    slice_ids = sizes_to_bounds(sizes)[:-1] // target_bytes
    return pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    )


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for nulls."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def rebatch_by_bytes(
    batches: Iterable[pa.Array], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split batches of texts into slices of about ``target_bytes`` to limit a task's memory usage."""
    for batch in batches:
        for start, end in slice_bounds(byte_lengths(batch), target_bytes):
            yield batch[start:end]


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their bounds. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per segment."""
    buffers = [None, pa.py_buffer(bounds * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine named columns into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mask_to_spans(data: np.ndarray, bounds: np.ndarray, mask: np.ndarray) -> Spans:
    """Return the maximal runs of bytes selected by ``mask``, split at text boundaries."""
    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(mask[1:], mask[:-1], out=is_boundary[1:-1])
    is_boundary[bounds] = True
    starts = np.flatnonzero(mask & is_boundary[:-1])
    return Spans(
        data,
        starts,
        np.flatnonzero(mask & is_boundary[1:]) + 1,
        np.searchsorted(starts, bounds),
    )


def words(texts: pa.Array) -> Spans:
    """Lowercase ASCII letters and split the texts on ASCII whitespace."""
    data, bounds = raw_bytes(pc.ascii_lower(texts))
    return mask_to_spans(
        data, bounds, (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    )
