"""Detect documents that contain benchmark test items, to prevent test set leakage into training data."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    make_valid_utf8,
    sha2,
    size,
    sort_array,
    struct,
)

from routegraph.core.reshaping import union_all
from routegraph.core.scratch import materialize
from routegraph.llm.columns import (
    iter_item_blocks,
    filter_documents,
    lent_to_workers,
    columns_except,
    apply_arrow_udf,
    cache_per_worker,
    with_struct_fields,
)
from routegraph.llm.kernels import edits

_MATCHES_SCHEMA = "array<struct<item_id: bigint, distance: bigint, end_word: bigint, n_words: bigint>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = 20,
    block_bytes: int = 1 << 24,
) -> DataFrame:
    """Add ``matches``, the ``benchmark`` items (``item_id, text``) found in ``text``, and a ``contaminated`` flag.

    Texts are compared word by word, ignoring case and punctuation; in scripts without spaces, each character is a
    word. An item matches if its edit distance to some passage is at most ``error_percent`` of its word count, rounded
    down. There is no minimum item length and there are no false negatives. Each match has the ``item_id``, the minimum
    edit ``distance``, the ``end_word`` of the first passage at that distance, and the item's ``n_words`` for weighting.

    Items are broadcast in blocks of about ``block_bytes``, with one pass per block. A single block needs no shuffle.
    Additional blocks materialize only their matches, keyed by a digest of the text, and these are joined back.

    Texts and items that are null or have no words never match. All rows are kept, including duplicates, and other
    columns pass through unless an added column replaces them. Duplicate items count once; identical texts with
    different ids each match. An empty benchmark marks all documents clean, and empty input gives empty output.
    """
    if not 0 <= error_percent < 100:
        raise ValueError("An item must keep at least one word to be found by.")
    spark = docs.sparkSession
    digest = sha2("text", 256)
    matches = array().cast(_MATCHES_SCHEMA)
    blocks = iter_item_blocks(
        benchmark.select("item_id", make_valid_utf8("text").alias("text")), block_bytes
    )
    if block := next(blocks, None):
        matches = _find_matches(
            cache_per_worker(spark, edits.ItemIndex, *block, error_percent)
        )
    block_matches = []
    for block in blocks:
        with lent_to_workers(
            spark, edits.ItemIndex, *block, error_percent
        ) as get_index:
            block_matches.append(
                materialize(
                    docs.select(
                        digest.alias("digest"),
                        explode(_find_matches(get_index)).alias("match"),
                    )
                )
            )
    if block_matches:
        matches_by_digest = (
            union_all(block_matches)
            .groupBy("digest")
            .agg(collect_set("match").alias("found"))
        )
        extra_matches = materialize(
            matches_by_digest.select(struct("digest", "found").alias("matches"))
        )
        docs = docs.select(*columns_except(docs, ["matches"])).join(
            extra_matches, digest == col("matches.digest"), "left"
        )
        matches = concat(matches, coalesce("matches.found", array()))
    with_matches = with_struct_fields(
        docs, struct(sort_array(matches).alias("matches"))
    )
    return with_matches.withColumn("contaminated", size("matches") > 0)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, error_percent: int = 20
) -> DataFrame:
    """Return the rows that match no benchmark item, unchanged."""
    annotate = partial(
        find_contamination, benchmark=benchmark, error_percent=error_percent
    )
    return filter_documents(docs, annotate, ~col("contaminated"))


def _find_matches(get_index: Callable[[], edits.ItemIndex]) -> Column:
    return apply_arrow_udf(
        partial(edits.find_items, get_index), _MATCHES_SCHEMA, make_valid_utf8("text")
    )
