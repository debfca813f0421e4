"""Pack documents into fixed-length training sequences, keeping similar documents adjacent."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from routegraph.core.ordering import add_running_totals
from routegraph.core.scratch import materialize
from routegraph.llm.columns import apply_arrow_udf, cache_per_worker, with_struct_fields
from routegraph.llm.kernels import pieces
from routegraph.llm.kernels.pretokens import Encoder
from routegraph.llm.tokenizer_files import load_tokenizer

_ID_BYTES = 4
_TOKENIZED_SCHEMA = "ids binary, doc_tokens bigint, curve_key bigint"
_PACKED_CHUNK_SCHEMA = "doc_id bigint, start bigint, length bigint, token_ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_length: int = 1024,
    end_id: int = 0,
    n_dimensions: int = 8,
) -> DataFrame:
    """Concatenate tokenized documents in Hilbert curve order and split the token stream into sequences.

    Each document is encoded as the token ids of its ``text`` followed by ``end_id``. Its Hilbert key is computed
    from hashed word counts projected to ``n_dimensions``. Only keys and lengths are range-sorted; the token ids are
    shuffled once, without skew, to join them to their offsets. Every sequence except the last is full, regardless
    of partitioning.

    Returns one row per chunk: ``doc_id``, ``start`` within the document, ``length``, ``token_ids`` (little-endian
    uint32), ``doc_tokens``, ``sequence_id`` (consecutive from 0) and ``offset`` within the sequence.

    A null or empty text is encoded as just ``end_id``. Every row is packed, including duplicates and rows with null
    ids. Ties on the Hilbert key are broken by id, then content hash. Other columns are ignored, and empty input
    produces no chunks.
    """
    source, encoder = load_tokenizer(tokenizer_path)
    id_dtype = "<u2" if max(encoder.n_ids, end_id + 1) <= 1 << 16 else "<u4"
    tokenize = partial(
        pieces.tokenize,
        cache_per_worker(docs.sparkSession, Encoder, *source),
        end_id,
        id_dtype,
        n_dimensions,
    )
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    tokenized = with_struct_fields(
        texts, apply_arrow_udf(tokenize, _TOKENIZED_SCHEMA, "text")
    ).drop("text")
    # monotonically_increasing_id is nondeterministic, so materialize the row ids before using them as a join key.
    staged = materialize(
        tokenized.withColumns(
            {"row": monotonically_increasing_id(), "content": xxhash64("ids")}
        )
    )
    end_offsets = add_running_totals(
        staged.drop("ids"),
        ["curve_key", "doc_id", "content"],
        {"through": col("doc_tokens")},
    )
    with_offsets = staged.select("row", "doc_id", "ids", "doc_tokens").join(
        end_offsets.select("row", "through"), "row"
    )
    return with_offsets.mapInArrow(
        partial(pieces.cut, sequence_length, id_dtype), _PACKED_CHUNK_SCHEMA
    )


def assemble_sequences(
    chunks: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, ``token_ids``, and the ``doc_ids`` and ``offsets`` of its chunks.

    Token ids are padded to ``sequence_length`` with ``pad_id``, unless the token count is a power of two.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, chunk: concat(acc, chunk)
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        sequence_length
    )
    padded = rpad(
        token_ids,
        (padded_length * _ID_BYTES).cast("int"),
        lit(pad_id.to_bytes(_ID_BYTES, "little")),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        padded.alias("token_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
