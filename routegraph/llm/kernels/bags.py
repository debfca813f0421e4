"""Per-task kernels for ranked lexical search.

A *bag* is a text's bag of words restricted to the query vocabulary. It is encoded as 32-bit
(term id, term frequency) pairs sorted by term id, so equal bags have identical bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from routegraph.llm.kernels.leaders import TopKAccumulator
from routegraph.llm.kernels.texts import (
    to_binary_array,
    sizes_to_bounds,
    byte_lengths,
    segment_ids,
    concat_ranges,
    raw_bytes,
    mask_to_spans,
    slice_bounds,
    rebatch_by_bytes,
    to_struct_array,
    reduce_segments,
)

BAG_SCHEMA = "n_terms bigint, bag binary"
DOC_FREQUENCY_SCHEMA = "term bigint, n_docs bigint"
TOP_K_SCHEMA = "query bigint, score bigint, members array<bigint>"
_TOP_K_ARROW_SCHEMA = pa.schema(
    {
        "query": pa.int64(),
        "id": pa.int64(),
        "score": pa.int64(),
        "members": pa.list_(pa.int64()),
    }
)
_IS_TERM_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_MAX_PRODUCTS_PER_BATCH = 1 << 18

Vocabulary = dict[bytes, int]


class InvertedIndex(NamedTuple):
    """Posting lists in CSR layout: ``bounds`` delimits each term's ``items`` and its frequencies in them (``repeats``)."""

    n_items: int
    bounds: np.ndarray
    items: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: Vocabulary) -> InvertedIndex:
        """Build the index from query texts. The vocabulary must contain all of their terms."""
        unique_terms, codes, offsets = _tokenize(texts)
        token_ids = np.array([vocabulary[term] for term in unique_terms], np.int64)[
            codes
        ]
        postings, term_freqs = np.unique(
            token_ids * len(texts) + segment_ids(offsets), return_counts=True
        )
        term_ids, items = np.divmod(postings, len(texts))
        return cls(
            len(texts),
            np.searchsorted(term_ids, np.arange(len(vocabulary) + 1)),
            items,
            term_freqs,
        )


def distinct_terms(texts: pa.Array) -> set[bytes]:
    """Return the distinct terms across all texts."""
    return set(_tokenize(texts)[0])


def build_vocabulary(terms: set[bytes]) -> Vocabulary:
    """Map each term to its index in sorted order."""
    return {term: term_id for term_id, term in enumerate(sorted(terms))}


def restrict(
    vocabulary: Callable[[], Vocabulary], batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    """Yield each text's total token count and its bag of in-vocabulary terms."""
    term_to_id = vocabulary()
    for texts in rebatch_by_bytes(batches):
        unique_terms, codes, offsets = _tokenize(texts)
        token_ids = np.array(
            [term_to_id.get(term, -1) for term in unique_terms], np.int64
        )[codes]
        doc_term_keys, term_freqs = np.unique(
            (segment_ids(offsets) << 32 | token_ids)[token_ids >= 0], return_counts=True
        )
        pairs = np.column_stack([doc_term_keys, term_freqs]).astype("<u4")
        bag_offsets = np.searchsorted(doc_term_keys, np.arange(len(offsets)) << 32)
        yield to_struct_array(
            n_terms=np.diff(offsets),
            bag=to_binary_array(pairs.ravel(), 2 * bag_offsets),
        )


def document_frequencies(
    n_terms: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the bags in a partition that contain each term."""
    counts = np.zeros(n_terms, np.int64)
    for bags in rebatch_by_bytes(batch["bag"] for batch in batches):
        np.add.at(counts, _unpack_bags(bags)[0], 1)
    yield pa.record_batch(
        {"term": np.flatnonzero(counts), "n_docs": counts[counts > 0]}
    )


def compute_idf_weights(
    term_ids: np.ndarray, doc_freqs: np.ndarray, n_docs: int
) -> np.ndarray:
    """Compute each term's inverse document frequency as an integer scaled by 1000."""
    return np.bincount(
        term_ids, np.floor(1000 * np.log((2 * n_docs + 2) / (2 * doc_freqs + 1)))
    ).astype(np.int64)


def best_classes(
    items: Callable[[], InvertedIndex],
    weights: Callable[[], np.ndarray],
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` document classes (``bag, length_factor, members``) in a partition, omitting zero scores.

    Ties are broken by a class's first member, so at least ``k`` documents outrank every member of a dropped class.
    """
    top_k = TopKAccumulator(_TOP_K_ARROW_SCHEMA, np.ones(items().n_items, np.int64), k)
    for batch in batches:
        for start, end in slice_bounds(byte_lengths(batch["bag"])):
            for classes, scores in _iter_score_batches(
                items(), weights(), batch[start:end]
            ):
                rows, queries = np.nonzero(scores >= top_k.floors)
                members = classes["members"].take(rows)
                top_k.admit(
                    query=queries,
                    id=pc.list_element(members, 0),
                    score=scores[rows, queries],
                    members=members,
                )
    yield from top_k.rows().drop_columns("id").to_batches()


def _iter_score_batches(
    items: InvertedIndex, weights: np.ndarray, classes: pa.RecordBatch
) -> Iterator[tuple]:
    """Yield small batches of classes, each with its class-by-query score matrix."""
    term_ids, term_freqs, offsets = _unpack_bags(classes["bag"])
    rows = segment_ids(offsets)
    n_postings = items.bounds[term_ids + 1] - items.bounds[term_ids]
    length_factors = classes["length_factor"].to_numpy()[rows]
    term_scores = weights[term_ids] * (
        1_000_000_000 * term_freqs // (1000 * term_freqs + 12 * length_factors)
    )
    for start, end in slice_bounds(
        reduce_segments(n_postings, offsets) + items.n_items, _MAX_PRODUCTS_PER_BATCH
    ):
        chunk = slice(offsets[start], offsets[end])
        postings = concat_ranges(items.bounds[term_ids[chunk]], n_postings[chunk])
        flat_indices = (
            np.repeat((rows[chunk] - start) * items.n_items, n_postings[chunk])
            + items.items[postings]
        )
        scores = np.zeros((end - start) * items.n_items, np.int64)
        np.add.at(
            scores,
            flat_indices,
            np.repeat(term_scores[chunk], n_postings[chunk]) * items.repeats[postings],
        )
        yield classes[start:end], scores.reshape(end - start, items.n_items)


def _tokenize(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Return the distinct terms, each token's index into them, and the token offsets of each text."""
    data, offsets = raw_bytes(pc.ascii_lower(texts))
    term_mask = _IS_TERM_BYTE[data]
    spans = mask_to_spans(data, offsets, term_mask)
    encoded = to_binary_array(
        data[term_mask], sizes_to_bounds(spans.ends - spans.starts)
    ).dictionary_encode()
    return (
        encoded.dictionary.to_pylist(),
        encoded.indices.to_numpy().astype(np.int64),
        spans.bounds,
    )


def _unpack_bags(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = raw_bytes(bags)
    term_ids, term_freqs = data.view("<u4").reshape(-1, 2).T
    return term_ids.astype(np.int64), term_freqs.astype(np.int64), offsets // 8
