"""Find near duplicates with an exact Jaccard similarity join on word shingles, using parity sketches.

The threshold bounds the number of shingles by which a set can differ from any match: its slack. Within a size band,
all sketches are split into the same blocks, more than any slack, and each differing shingle affects one block.
Matching texts therefore share a block that is among the ``slack + 1`` rarest of each. The join uses this to

1. prune every text that has more unshared blocks than its slack, which is most of a corpus;
2. bucket each remaining distinct text by its rarest blocks (prefix filtering), which avoids boilerplate buckets;
3. filter each bucket's candidate pairs, once each, by the Hamming distance of sketches that scale with text length;
4. fetch texts only for the remaining pairs, and count their shared shingles.

Words are split on ASCII whitespace, with A to Z lowercased, and shingles are identified by 64-bit hashes.
A text shorter than a shingle counts as one shingle. A text that is null or has no words never matches.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    first,
    greatest,
    inline,
    least,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    row_number,
    struct,
    unhex,
    when,
    xxhash64,
)

from routegraph.algorithms.components import component_labels
from routegraph.core.reshaping import union_all
from routegraph.core.scratch import StagedTable, materialize, shuffles_freed, stage
from routegraph.core.skew import (
    join_aggregate,
    every_shard,
    join_exploded,
    join_salted,
    one_shard,
    shard_count,
    repartition_by_key,
)
from routegraph.functions.routes import unordered_pair
from routegraph.llm.columns import (
    WORD_PATTERN,
    columns_except,
    apply_arrow_udf,
    with_struct_fields,
)
from routegraph.llm.kernels import sketches

MEMBERS_PER_SHARD = 1024
# Comparing sketches is far cheaper than another pass over the buckets, so test up to this many pairs per member directly.
PAIRS_PER_MEMBER = 64

_MEASURES = "n_shingles bigint, bands array<struct<band: bigint, slack: bigint>>"
_SKETCHES = "folded array<bigint>, fitted binary"
_BLOCKS = "node bigint, band bigint, slack bigint, block bigint"


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be above 0 and at most 100 percent."
            )

    @property
    def threshold(self) -> Fraction:
        """The minimum similarity as an exact fraction."""
        return Fraction(self.percent, 100)


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id``, labelling each document with the smallest id in its connected component.

    Each input row yields one output row and is matched on its own text, even if the row or its id is duplicated.
    ``component_id`` is null only if all ids in the component are null. Other columns are ignored, and empty input
    gives empty output.
    """
    members = _build_doc_metadata(docs, similarity)
    canonical_ids = _find_canonical_docs(docs, members, similarity).select(
        "digest", "first.doc_id"
    )
    min_ids = (
        members.select("digest", "doc_id")
        .union(canonical_ids)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("lowest"))
    )
    component_id = when(col("n_shingles") > 0, col("lowest")).otherwise(col("doc_id"))
    return join_aggregate(members, min_ids, ["digest"]).select(
        "doc_id", "n_shingles", component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each component, unchanged. Nulls sort last and ties are broken by content.

    Rows without words are singleton components, so all are kept. Empty input gives empty output.
    """
    canonical = _find_canonical_docs(
        docs, _build_doc_metadata(docs, similarity), similarity
    )
    near_duplicates = canonical.filter(col("digest") != col("first.digest")).select(
        "digest"
    )
    sort_key = struct(
        col("doc_id").isNull(),
        "doc_id",
        struct(*columns_except(docs, ["text"])).cast("string"),
    )
    has_words = col("text").rlike(WORD_PATTERN).eqNullSafe(True)
    keyed_rows = docs.filter(has_words).select(
        _text_digest(), struct("*").alias("row"), sort_key.alias("order")
    )
    deduplicated = keyed_rows.groupBy("digest").agg(min_by("row", "order").alias("row"))
    return (
        deduplicated.join(near_duplicates, "digest", "left_anti")
        .select("row.*")
        .union(docs.filter(~has_words))
    )


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, other_id, similarity`` for every matching pair of distinct texts, using each text's smallest id.

    A group of near duplicates has quadratically many pairs; :func:`near_duplicate_groups` avoids enumerating them.
    """
    texts = _find_candidate_texts(
        docs, _build_doc_metadata(docs, similarity), similarity
    )
    buckets = _stage_unresolved_buckets(
        _bucket_members(texts, similarity).withColumn("label", col("node"))
    )
    return _verify(
        _filter_untested_pairs(
            _generate_candidate_pairs(buckets.rows, texts, similarity), []
        ),
        texts,
        similarity,
    ).select(
        least("a.doc_id", "b.doc_id").alias("doc_id"),
        greatest("a.doc_id", "b.doc_id").alias("other_id"),
        "similarity",
    )


def _text_digest() -> Column:
    return unhex(md5(coalesce("text", lit("")))).alias("digest")


def _compute_block_keys(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    kernel = partial(sketches.blocks, similarity.shingle_words, similarity.threshold)
    return texts.select("node", "text").mapInArrow(kernel, _BLOCKS)


def _build_doc_metadata(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``doc_id, digest, node, n_shingles, bands`` for every row. Exact duplicates share a digest and node."""
    measure = partial(sketches.measure, similarity.shingle_words, similarity.threshold)
    hashed = docs.select(
        "doc_id", "text", _text_digest(), xxhash64("text").alias("node")
    )
    return materialize(
        with_struct_fields(hashed, apply_arrow_udf(measure, _MEASURES, "text")).drop(
            "text"
        )
    )


def _find_candidate_texts(
    docs: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node, digest, doc_id, text, n_shingles, folded, fitted`` for each distinct text that may have a match."""
    blocks = _compute_block_keys(
        docs.select(xxhash64("text").alias("node"), "text"), similarity
    )
    node_band_key = col("node").bitwiseXOR(col("band"))
    unshared_counts = (
        blocks.groupBy("block")
        .agg(
            F.min(node_band_key).alias("holder"),
            F.max(node_band_key).alias("last_holder"),
        )
        .filter(col("holder") == col("last_holder"))
        .groupBy("holder")
        .agg(count("*").alias("n_own"))
    )
    text_bands = (
        members.select("digest", "node", "n_shingles", inline("bands"))
        .withColumn("holder", node_band_key)
        .distinct()
    )
    candidates = text_bands.join(unshared_counts, "holder", "left").filter(
        coalesce("n_own", lit(0)) <= col("slack")
    )
    by_digest = docs.select(_text_digest(), "doc_id", "text").groupBy("digest")
    deduplicated = by_digest.agg(
        F.min("doc_id").alias("doc_id"), first("text").alias("text")
    )
    sketch = apply_arrow_udf(
        partial(sketches.sketch, similarity.shingle_words), _SKETCHES, "text"
    )
    with shuffles_freed(docs.sparkSession):
        digests = materialize(candidates.select("digest", "n_shingles")).distinct()
        # Unlike a hash, a generated id cannot collide. It is only stable once materialized.
        node = monotonically_increasing_id()
        return materialize(
            with_struct_fields(deduplicated.join(digests, "digest"), sketch).withColumn(
                "node", node
            )
        )


def _bucket_members(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``block, node, weight`` for each text's rarest blocks, if shared. More typical texts get higher weights."""
    blocks = stage(_compute_block_keys(texts, similarity))
    with_counts = join_aggregate(
        blocks.rows,
        blocks.rows.groupBy("block").agg(count("*").alias("n_holders")),
        ["block"],
    )
    by_rarity = Window.partitionBy("node", "band").orderBy("n_holders", "block")
    full_window = by_rarity.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = with_counts.withColumns(
        {
            "rank": row_number().over(by_rarity),
            "weight": F.sum("n_holders").over(full_window),
        }
    )
    rarest = ranked.filter((col("rank") <= col("slack") + 1) & (col("n_holders") > 1))
    members = materialize(rarest.select("block", "node", "weight"))
    blocks.discard()
    return members


def _find_canonical_docs(
    docs: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Map each matched text's ``digest`` to ``first``, the ``doc_id, digest`` of its component's canonical document."""
    texts = _find_candidate_texts(docs, members, similarity)
    labelled = materialize(
        texts.select("node", "doc_id", "digest").join(
            _label_components(texts, similarity), "node"
        )
    )
    canonical = F.min(struct(col("doc_id").isNull(), "doc_id", "digest")).alias("first")
    return join_aggregate(
        labelled, labelled.groupBy("label").agg(canonical), ["label"]
    ).select("digest", "first")


def _label_components(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the similarity graph's connected components as ``node, label``, skipping already connected pairs.

    In each round, a bucket's highest-weight text (the pivot) is compared with the others and then removed. This
    connects a group of near duplicates in a linear number of comparisons. Once few pairs remain or progress slows,
    all remaining unconnected pairs are tested.
    """
    members = _bucket_members(texts, similarity).withColumn("label", col("node"))
    tested, edges, n_pending = [], [], math.inf

    def update_components(pairs: DataFrame) -> DataFrame:
        with shuffles_freed(texts.sparkSession):
            tested.append(_filter_untested_pairs(pairs, tested))
            edges.append(
                materialize(_verify(tested[-1], texts, similarity).select("src", "dst"))
            )
        return component_labels(union_all(edges))

    while True:
        pivots = members.groupBy("block").agg(
            F.max(struct("weight", "node", "label")).alias("pivot")
        )
        non_pivots = materialize(
            join_aggregate(members, pivots, ["block"]).filter(
                col("node") != col("pivot.node")
            )
        )
        labels = update_components(
            non_pivots.filter(col("label") != col("pivot.label")).select(
                "node", "pivot.node"
            )
        )
        relabelled = non_pivots.select("block", "node", "weight").join(
            labels, "node", "left"
        )
        buckets = _stage_unresolved_buckets(
            relabelled.withColumn("label", coalesce("label", "node"))
        )
        if not buckets.count:
            return labels
        prev_pending = n_pending
        n_pending = buckets.metrics["n_open"]
        members = buckets.rows
        if (
            n_pending <= PAIRS_PER_MEMBER * buckets.count
            or 4 * n_pending > 3 * prev_pending
        ):
            return update_components(
                _generate_candidate_pairs(members, texts, similarity)
            )


def _stage_unresolved_buckets(members: DataFrame) -> StagedTable:
    """Stage the members of buckets with multiple labels, adding the bucket's ``size`` and most common (``main``) label."""
    members = materialize(members)
    label_counts = (
        members.groupBy("block", "label")
        .agg(count("*").alias("share"))
        .groupBy("block")
    )
    buckets = label_counts.agg(
        F.sum("share").alias("size"), F.max(struct("share", "label")).alias("main")
    )
    unresolved = join_aggregate(
        members, buckets.filter(col("main.share") < col("size")), ["block"]
    )
    return stage(
        unresolved,
        n_open=F.sum(
            when(col("label") != col("main.label"), col("size").cast("double"))
        ),
    )


def _generate_candidate_pairs(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs in each bucket that have different labels and similar sketches. Large buckets are sharded."""
    member = struct(
        "node",
        "label",
        "n_shingles",
        "folded",
        (col("label") == col("main.label")).alias("is_main"),
    )
    sketched = members.join(texts.select("node", "n_shingles", "folded"), "node")
    n_shards = shard_count("size", MEMBERS_PER_SHARD)
    replicated = sketched.select(
        "block", every_shard(n_shards).alias("shard"), member.alias("a")
    ).filter(~col("a.is_main"))
    salted = sketched.select(
        "block", one_shard("node", n_shards).alias("shard"), member.alias("b")
    )
    joined = repartition_by_key(replicated, "block", "shard").join(
        repartition_by_key(salted, "block", "shard").hint("merge"), ["block", "shard"]
    )
    is_canonical_order = col("b.is_main") | (col("a.label") < col("b.label"))
    a, b = col("a.folded"), col("b.folded")
    hamming = sum(
        bit_count(a[word].bitwiseXOR(b[word])) for word in range(sketches.FOLDED_WORDS)
    )
    return joined.filter(
        is_canonical_order & _may_meet_threshold(hamming, similarity)
    ).select("a.node", "b.node")


def _filter_untested_pairs(pairs: DataFrame, tested: list[DataFrame]) -> DataFrame:
    """Return deduplicated node pairs as ``src, dst``, excluding those already tested in either order."""
    pair_key = unordered_pair("src", "dst")
    untested = (
        pairs.toDF("src", "dst")
        .groupBy(*pair_key)
        .agg(F.min("src").alias("src"), F.max("dst").alias("dst"))
    )
    if tested:
        untested = untested.join(
            union_all(tested).select(*pair_key), ["lo", "hi"], "left_anti"
        )
    return materialize(untested.select("src", "dst"))


def _may_meet_threshold(hamming: Column, similarity: SimilarityConfig) -> Column:
    """Check whether ``a`` and ``b`` can still match, using their sizes and sketches to lower-bound their difference."""
    a = col("a.n_shingles")
    b = col("b.n_shingles")
    return greatest(hamming, F.abs(a - b)) * (100 + similarity.percent) <= (a + b) * (
        100 - similarity.percent
    )


def _verify(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``src, dst, a, b, similarity`` for the node pairs that meet the similarity threshold."""
    hamming = apply_arrow_udf(sketches.distances, "bigint", "a.fitted", "b.fitted")
    candidates = _join_pair_columns(pairs, texts, "n_shingles", "fitted").filter(
        _may_meet_threshold(hamming, similarity)
    )
    return _compare_texts(
        materialize(candidates.select("src", "dst")), texts, similarity
    )


def _compare_texts(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    overlap = apply_arrow_udf(
        partial(sketches.overlaps, similarity.shingle_words),
        "bigint",
        "a.text",
        "b.text",
    )
    n_shared = col("shared")
    n_union = col("a.n_shingles") + col("b.n_shingles") - n_shared
    with_overlap = with_struct_fields(
        _join_pair_columns(pairs, texts, "doc_id", "n_shingles", "text"),
        struct(overlap.alias("shared")),
    )
    return with_overlap.filter(
        100 * n_shared >= similarity.percent * n_union
    ).withColumn("similarity", n_shared / n_union)


def _join_pair_columns(pairs: DataFrame, texts: DataFrame, *columns: str) -> DataFrame:
    """Add ``columns`` of ``src`` as struct ``a`` and of ``dst`` as struct ``b``. The ``dst`` join is salted for skew."""
    node_attrs = texts.select("node", struct(*columns))
    return join_exploded(
        join_salted(pairs, node_attrs.toDF("dst", "b"), ["dst"], "src"),
        node_attrs.toDF("src", "a"),
        ["src"],
    )
