"""Shingle sets and their parity sketches.

A parity sketch is a bit vector in which each shingle flips the bit selected by its hash. Shared shingles flip
the same bits, so the Hamming distance between two sketches is a lower bound on the size of the sets' symmetric
difference. There are three variants:

- Full: one bit per 64-bit hash, split into blocks that are each identified by the XOR of their set bit positions.
- Fitted: two to four bits per shingle, so it can distinguish sets of any size.
- Folded: a small, fixed number of bits, which is enough for short texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from routegraph.llm.kernels.texts import (
    to_binary_array,
    sizes_to_bounds,
    byte_lengths,
    to_list_array,
    mix64,
    ngram_hashes,
    segment_ids,
    concat_ranges,
    raw_bytes,
    slice_bounds,
    rebatch_by_bytes,
    to_struct_array,
    reduce_segments,
    words,
)

FOLDED_WORDS = 16
_POPCOUNT_TABLE = np.array([byte.bit_count() for byte in range(256)], np.int64)
# The maximum set size in each band.
_BAND_UPPER_BOUNDS = np.unique(np.ceil(1.5 ** np.arange(54)).astype(np.int64))


class ShingleSets(NamedTuple):
    """The sorted, distinct shingle hashes of each text, concatenated into one array."""

    hashes: np.ndarray
    bounds: np.ndarray


class BandAssignments(NamedTuple):
    """The size bands of each text and its ``slack`` in each: the maximum number of shingles a match can differ by."""

    bounds: np.ndarray
    band: np.ndarray
    slack: np.ndarray


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> ShingleSets:
    """Build the set of shingle hashes for each text.

    A text with fewer than ``shingle_words`` words has one shingle, or none if it has no words.
    """
    spans = words(texts)
    n_words = np.diff(spans.bounds)
    # Zero-pad each text so that short texts still fill one shingle.
    offsets = sizes_to_bounds(n_words + shingle_words - 1)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], n_words)] = spans.hashes()
    n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    hashes = mix64(
        ngram_hashes(padded, shingle_words)[concat_ranges(offsets[:-1], n_shingles)]
    )
    bounds = sizes_to_bounds(n_shingles)
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    np.not_equal(hashes[1:], hashes[:-1], out=is_first[1:-1])
    is_first[bounds] = True
    return ShingleSets(
        hashes[is_first[:-1]],
        bounds - np.searchsorted(np.flatnonzero(~is_first), bounds),
    )


def assign_size_bands(sizes: np.ndarray, threshold: Fraction) -> BandAssignments:
    """Assign each set to its own size band and to every band that could contain a smaller match.

    The lower bands are needed because a pair is compared in the band of its smaller set.
    """
    numerator, denominator = threshold.as_integer_ratio()
    min_band = np.searchsorted(_BAND_UPPER_BOUNDS, -(-sizes * numerator // denominator))
    n_bands = np.where(
        sizes > 0, np.searchsorted(_BAND_UPPER_BOUNDS, sizes) - min_band + 1, 0
    )
    band = concat_ranges(min_band, n_bands)
    slack = (
        np.minimum(np.repeat(sizes, n_bands), _BAND_UPPER_BOUNDS[band])
        * (denominator - numerator)
        // numerator
    )
    return BandAssignments(sizes_to_bounds(n_bands), band, slack)


def block_keys(
    sets: ShingleSets, bands: BandAssignments, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return a key for each sketch block of each band assignment, and the assignment index of each key.

    Keys match only for identical blocks at the same band and position. The band's maximum slack plus one would be
    enough blocks; using 1.5 times as many lets the caller select the rarer keys.
    """
    numerator, denominator = threshold.as_integer_ratio()
    n_blocks = (
        (_BAND_UPPER_BOUNDS[bands.band] * (denominator - numerator) // numerator + 1)
        * 3
        // 2
    )
    text_ids = segment_ids(bands.bounds)
    offsets = sizes_to_bounds(n_blocks)
    sizes = np.diff(sets.bounds)[text_ids]
    hashes = sets.hashes.take(concat_ranges(sets.bounds[text_ids], sizes))
    block_ids = (hashes >> np.uint64(33)).view(np.int64) * np.repeat(
        n_blocks, sizes
    ) >> 31
    block_ids += np.repeat(offsets[:-1], sizes)
    parities = reduce_segments(
        hashes,
        sizes_to_bounds(np.bincount(block_ids, minlength=offsets[-1])),
        np.bitwise_xor,
    )
    positions = concat_ranges((bands.band + 1) << 32, n_blocks).view(np.uint64)
    return (parities ^ mix64(positions)).view(np.int64), segment_ids(offsets)


def measure(
    shingle_words: int, threshold: Fraction, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    """Yield each text's ``n_shingles`` and its ``bands`` as a list of ``band, slack`` structs."""
    for texts in rebatch_by_bytes(batches):
        sizes = np.diff(build_shingle_sets(texts, shingle_words).bounds)
        bands = assign_size_bands(sizes, threshold)
        yield to_struct_array(
            n_shingles=sizes,
            bands=to_list_array(
                to_struct_array(band=bands.band, slack=bands.slack), bands.bounds
            ),
        )


def blocks(
    shingle_words: int, threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Explode ``node, text`` rows into one ``node, band, slack, block`` row per sketch block."""
    for batch in batches:
        for start, end in slice_bounds(byte_lengths(batch["text"])):
            sets = build_shingle_sets(batch["text"][start:end], shingle_words)
            bands = assign_size_bands(np.diff(sets.bounds), threshold)
            keys, indices = block_keys(sets, bands, threshold)
            nodes = batch["node"][start:end].to_numpy()[segment_ids(bands.bounds)]
            yield pa.record_batch(
                {
                    "node": nodes[indices],
                    "band": bands.band[indices],
                    "slack": bands.slack[indices],
                    "block": keys,
                }
            )


def sketch(shingle_words: int, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield the ``folded`` and ``fitted`` sketches of each text. Their lengths in 64-bit words are powers of two."""
    for texts in rebatch_by_bytes(batches):
        sets = build_shingle_sets(texts, shingle_words)
        fitted_widths = 1 << np.frexp(np.diff(sets.bounds) // 32)[1].astype(np.int64)
        folded = _build_parity_sketches(sets, np.full(len(texts), FOLDED_WORDS))
        yield to_struct_array(
            folded=to_list_array(*folded),
            fitted=to_binary_array(*_build_parity_sketches(sets, fitted_widths)),
        )


def distances(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Yield the Hamming distance of each pair of fitted sketches, folding the longer to the length of the shorter."""
    for pair in batches:
        for start, end in slice_bounds(sum(map(byte_lengths, pair))):
            sides = [raw_bytes(side[start:end]) for side in pair]
            widths = np.minimum(*(np.diff(bounds) // 8 for _, bounds in sides))
            offsets = sizes_to_bounds(widths)
            diff_bits = np.zeros(widths.sum(), np.uint64)
            for data, bounds in sides:
                row = segment_ids(bounds // 8)
                word = concat_ranges(0, np.diff(bounds) // 8)
                np.bitwise_xor.at(
                    diff_bits, offsets[row] + word % widths[row], data.view(np.uint64)
                )
            yield pa.array(
                reduce_segments(_POPCOUNT_TABLE[diff_bits.view(np.uint8)], 8 * offsets)
            )


def overlaps(
    shingle_words: int, batches: Iterator[tuple[pa.Array, pa.Array]]
) -> Iterator[pa.Array]:
    """Yield the number of shingles shared by each pair of texts."""
    for pair in batches:
        for start, end in slice_bounds(sum(map(byte_lengths, pair))):
            sets = [
                build_shingle_sets(texts[start:end], shingle_words) for texts in pair
            ]
            left_sets, right_sets = (
                np.split(hashes, bounds[1:-1]) for hashes, bounds in sets
            )
            n_shared = [
                len(np.intersect1d(left, right, assume_unique=True))
                for left, right in zip(left_sets, right_sets)
            ]
            yield pa.array(n_shared, pa.int64())


def _build_parity_sketches(
    sets: ShingleSets, widths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated sketches and their bounds. ``widths`` gives each sketch's length in 64-bit words."""
    text_ids = segment_ids(sets.bounds)
    bounds = sizes_to_bounds(widths)
    bit_indices = 64 * bounds[text_ids] + (
        sets.hashes.view(np.int64) & (64 * widths[text_ids] - 1)
    )
    parities = np.zeros(bounds[-1], np.int64)
    np.bitwise_xor.at(parities, bit_indices >> 6, 1 << (bit_indices & 63))
    return parities, bounds
