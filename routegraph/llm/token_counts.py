"""Count tokens per document to budget a training run and find texts that exceed the context window."""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length, struct

from routegraph.llm.columns import apply_arrow_udf, cache_per_worker, with_struct_fields
from routegraph.llm.kernels import pretokens
from routegraph.llm.tokenizer_files import load_tokenizer

_WARM_UP_TEXT_BYTES = 8192


def count_tokens(
    docs: DataFrame, tokenizer_path: str, limit: int = 4096, warm_up_rows: int = 2000
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` for the full ``text`` of each row, without a shuffle.

    Counts match the tokenizer's output with no special tokens, truncation or padding. Each pre-token is
    looked up by its 64-bit hash in a broadcast table of frequent pre-tokens (at most 1.5 MB), then in a
    per-worker cache, and is encoded only if both lookups miss. The table is built from up to
    ``warm_up_rows`` short texts; this affects performance but never the counts.

    Null text is treated as empty and has no tokens. All rows are kept, including duplicates. Other columns
    pass through unless an added column has the same name. Empty input returns an empty result.
    """
    source, encoder = load_tokenizer(tokenizer_path)
    sample_rows = (
        docs.select("text")
        .filter(octet_length("text") <= _WARM_UP_TEXT_BYTES)
        .take(warm_up_rows)
    )
    lookup = pretokens.frequent_pretoken_lengths(
        encoder, pa.array([text for (text,) in sample_rows], pa.string())
    )
    counter = cache_per_worker(
        docs.sparkSession, pretokens.TokenCounter, source, *lookup
    )
    n_tokens = apply_arrow_udf(
        partial(pretokens.count_tokens, counter), "bigint", "text"
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return with_struct_fields(
        docs,
        struct(
            n_bytes.alias("n_bytes"),
            n_tokens.alias("n_tokens"),
            (n_tokens > limit).alias("over_limit"),
        ),
    )
