"""Per-task kernels for sequence packing: tokenise documents and split them at sequence boundaries."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from routegraph.llm.kernels.hilbert import compute_hilbert_keys
from routegraph.llm.kernels.pretokens import Encoder
from routegraph.llm.kernels.texts import (
    to_binary_array,
    sizes_to_bounds,
    concat_ranges,
    raw_bytes,
    slice_bounds,
    rebatch_by_bytes,
    to_struct_array,
)


def tokenize(
    encoder: Callable[[], Encoder],
    end_id: int,
    id_type: str,
    n_dimensions: int,
    batches: Iterator[pa.Array],
) -> Iterator[pa.Array]:
    """Yield ``ids, doc_tokens, curve_key`` for each text. Token ids end with ``end_id`` and are stored as ``id_type``."""
    for texts in rebatch_by_bytes(batches):
        spans = encoder().split(texts)
        hashes = spans.hashes()
        ids, bounds = encoder().ids(spans, hashes)
        sizes = np.diff(bounds) + 1
        yield to_struct_array(
            ids=to_binary_array(
                np.insert(ids.astype(id_type), bounds[1:], end_id),
                sizes_to_bounds(sizes),
            ),
            doc_tokens=sizes,
            curve_key=compute_hilbert_keys(hashes, spans.bounds, n_dimensions),
        )


def cut(
    sequence_length: int, id_type: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split documents into chunks at sequence boundaries. ``through`` is the inclusive global running token count."""
    for batch in batches:
        for start, end in slice_bounds(batch["doc_tokens"].to_numpy()):
            docs = batch[start:end]
            sizes = docs["doc_tokens"].to_numpy()
            doc_ends = docs["through"].to_numpy()
            doc_starts = doc_ends - sizes
            n_chunks = (
                (doc_ends - 1) // sequence_length - doc_starts // sequence_length + 1
            )
            doc_idx = np.repeat(np.arange(len(docs)), n_chunks)
            sequence_ids = concat_ranges(doc_starts // sequence_length, n_chunks)
            chunk_starts = np.maximum(
                doc_starts[doc_idx], sequence_ids * sequence_length
            )
            lengths = (
                np.minimum(doc_ends[doc_idx], (sequence_ids + 1) * sequence_length)
                - chunk_starts
            )
            ids = raw_bytes(docs["ids"])[0].view(id_type).astype("<u4")
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"].take(doc_idx),
                    "start": chunk_starts - doc_starts[doc_idx],
                    "length": lengths,
                    "token_ids": to_binary_array(ids, sizes_to_bounds(lengths)).cast(
                        docs["ids"].type
                    ),
                    "doc_tokens": sizes[doc_idx],
                    "sequence_id": sequence_ids,
                    "offset": chunk_starts % sequence_length,
                }
            )
