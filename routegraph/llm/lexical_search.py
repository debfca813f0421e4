"""Rank all documents for each search item by BM25 (Robertson and Zaragoza, 2009), with k1 = 1.2 and b = 0.25.

Terms are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. Scores are
integers, so they do not depend on summation order. Below, ``N`` is the number of documents with at least one term,
``L`` is the total term count, and divisions round down::

    weight of a term found in df documents      w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
    length factor of a document of n terms      m = 75 + 25 * n * N / L
    score, summed over the item's terms         w * (10^9 * tf / (1000 * tf + 12 * m))

Documents with the same ``m`` and the same ``tf`` for every item term form an *equivalence class*, whose members
always get the same score. Examples are exact duplicates and pages that differ only in words absent from all items.
Each class is scored once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    col,
    collect_list,
    desc,
    explode,
    length,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from routegraph.core.ordering import top_k_per_group
from routegraph.core.reshaping import create_literal_table, union_all
from routegraph.core.scratch import StagedTable, materialize, shuffles_freed, stage
from routegraph.llm.columns import (
    iter_item_blocks,
    lent_to_workers,
    apply_arrow_udf,
    with_struct_fields,
)
from routegraph.llm.kernels import bags

_HITS = "item_id bigint, rank int, doc_id bigint, score bigint"
# Memory overhead per term in a worker's vocabulary, excluding the term's own bytes.
_TERM_BYTES = 100

Block = tuple[pa.Array, pa.Array]


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 20,
    block_bytes: int = 1 << 22,
    vocabulary_bytes: int = 1 << 26,
) -> DataFrame:
    """Return the top ``k`` documents for each item as ``item_id, rank, doc_id, score``.

    ``docs`` must have ``doc_id, text`` columns and ``items`` must have ``item_id, text``. Only positive scores are
    returned. Ranks start at 1, and ties are broken by ascending ``doc_id``, with nulls last.

    Items are broadcast in blocks of about ``block_bytes``. Blocks whose combined distinct terms fit in
    ``vocabulary_bytes`` share one scan of the full texts and the resulting equivalence classes; neither setting
    affects the result. Texts are never shuffled, and each task shuffles at most ``k`` members per class.

    Null and empty texts have no terms and never match. Duplicate documents are counted and ranked separately.
    Duplicate items count once, while different items that share an id are ranked independently. Other columns are
    ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("Ask for at least one document per item.")
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    # Stage the items because the blocks are read twice and must be identical both times.
    queries = stage(
        items.select(col("item_id").cast("bigint"), col("text").cast("string"))
    )
    hits = [create_literal_table(spark, [], _HITS)]
    blocks = iter_item_blocks(queries.rows, block_bytes)
    with shuffles_freed(spark):
        for vocabulary, n_blocks in _iter_vocabularies(
            iter_item_blocks(queries.rows, block_bytes), vocabulary_bytes
        ):
            if not (index := _indexed(texts, vocabulary, k)):
                break
            classes, weights = index
            with lent_to_workers(spark, np.asarray, weights) as get_weights:
                hits += [
                    _best_documents(classes.rows, get_weights, vocabulary, block, k)
                    for block in islice(blocks, n_blocks)
                ]
            classes.discard()
    queries.discard()
    return union_all(hits)


def _iter_vocabularies(
    blocks: Iterable[Block], vocabulary_bytes: int
) -> Iterator[tuple[bags.Vocabulary, int]]:
    """Yield a vocabulary and block count for each group of consecutive blocks whose terms fit ``vocabulary_bytes``.

    Each group has at least one block, even if that block exceeds the limit.
    """

    def estimate_bytes(terms: set[bytes]) -> int:
        return sum(map(len, terms)) + _TERM_BYTES * len(terms)

    group_terms, n_bytes, n_blocks = set(), 0, 0
    for _, texts in blocks:
        block_terms = bags.distinct_terms(texts)
        if (
            n_blocks
            and n_bytes + estimate_bytes(block_terms - group_terms) > vocabulary_bytes
        ):
            yield bags.build_vocabulary(group_terms), n_blocks
            group_terms, n_bytes, n_blocks = set(), 0, 0
        n_bytes = n_bytes + estimate_bytes(block_terms - group_terms)
        n_blocks = n_blocks + 1
        group_terms |= block_terms
    if n_blocks:
        yield bags.build_vocabulary(group_terms), n_blocks


def _indexed(
    texts: DataFrame, vocabulary: bags.Vocabulary, k: int
) -> tuple[StagedTable, np.ndarray] | None:
    """Compute equivalence classes and IDF weights from one scan of the texts. Return None if no text has any terms."""
    with lent_to_workers(texts.sparkSession, dict, vocabulary) as get_vocabulary:
        doc_bags = with_struct_fields(
            texts,
            apply_arrow_udf(
                partial(bags.restrict, get_vocabulary), bags.BAG_SCHEMA, "text"
            ),
        )
        bagged = stage(
            doc_bags.filter(col("n_terms") > 0).drop("text"), n_terms=F.sum("n_terms")
        )
    index = None
    if bagged.count:
        kernel = partial(bags.document_frequencies, len(vocabulary))
        doc_counts = (
            bagged.rows.select("bag")
            .mapInArrow(kernel, bags.DOC_FREQUENCY_SCHEMA)
            .groupBy("term")
            .sum("n_docs")
        )
        frequencies = [column.to_numpy() for column in doc_counts.toArrow().columns]
        index = stage(_classes(bagged, k)), bags.compute_idf_weights(
            *frequencies, bagged.count
        )
    bagged.discard()
    return index


def _best_documents(
    classes: DataFrame,
    weights: Callable[[], np.ndarray],
    vocabulary: bags.Vocabulary,
    block: Block,
    k: int,
) -> DataFrame:
    spark, (item_ids, item_texts) = classes.sparkSession, block
    item_id_lookup = create_literal_table(
        spark, list(enumerate(item_ids.to_pylist())), "query bigint, item_id bigint"
    )
    with lent_to_workers(
        spark, bags.InvertedIndex, *bags.InvertedIndex.of(item_texts, vocabulary)
    ) as get_index:
        top_classes = classes.mapInArrow(
            partial(bags.best_classes, get_index, weights, k), bags.TOP_K_SCHEMA
        )
        members = top_classes.select(
            "query", "score", explode("members").alias("doc_id")
        )
        ranked = top_k_per_group(
            members, ["query"], [desc("score"), asc_nulls_last("doc_id")], k, "rank"
        )
        return materialize(
            ranked.join(item_id_lookup, "query").select(
                "item_id", "rank", "doc_id", "score"
            )
        )


def _classes(bagged: StagedTable, k: int) -> DataFrame:
    """Return ``bag, length_factor, members`` for each equivalence class that contains an item term.

    ``members`` holds the class's ``k`` smallest document ids in order. Rows are sorted by hash first, so bags are
    compared in full only when their hashes match.
    """
    # Cast to decimal because the product can overflow 64 bits in a large corpus.
    scaled_length = col("n_terms").cast("decimal(19,0)") * (25 * bagged.count)
    length_factor = 75 + call_function(
        "div", scaled_length, lit(bagged.metrics["n_terms"])
    )
    candidates = bagged.rows.filter(length("bag") > 0).select(
        "doc_id", "bag", length_factor.alias("length_factor")
    )
    hashed = candidates.withColumn("hash", xxhash64("bag", "length_factor"))
    key_cols = ["hash", "length_factor", "bag"]
    top_members = top_k_per_group(hashed, key_cols, [asc_nulls_last("doc_id")], k)
    members = sort_array(collect_list(struct("position", "doc_id")))["doc_id"]
    return top_members.groupBy(*key_cols).agg(members.alias("members")).drop("hash")
