"""Queries that take ``(spark, data_dir)`` and run each corpus operator over a full table with production settings."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    col,
    crc32,
    floor,
    lit,
    size,
    transform,
    when,
)

from routegraph.llm import (
    chat,
    decontamination,
    jaccard_join,
    language_id,
    language_model,
    licenses,
    packing,
    quality,
)
from routegraph.llm.columns import in_fold
from routegraph.llm.lexical_search import rank_documents
from routegraph.llm.token_counts import count_tokens
from routegraph.llm.tokenizer_files import get_tokenizer_path
from routegraph.llm.vector_search import top_inner_products
from routegraph.sources.tables import table_path

COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table, inferring the schema from its Parquet files."""
    return spark.read.parquet(table_path(data_dir, name))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and SentencePiece tokens per document, and flag documents that exceed a 4,096-token context."""
    return count_tokens(
        read_corpus(spark, data_dir), get_tokenizer_path(COUNTING_TOKENIZER), limit=4096
    ).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 6/7 of the corpus, with a unigram baseline."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold("doc_id", 7, 2)
    model = language_model.train_language_model(docs.filter(~held_out))
    train_tokens = lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return language_model.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and detected license."""
    return licenses.scan_licenses(read_corpus(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched items and the minimum word-level distance."""
    results = decontamination.find_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    return results.select(
        "doc_id",
        "contaminated",
        size("matches").cast("bigint").alias("n_items"),
        array_join(col("matches.item_id").cast("array<string>"), ",").alias("items"),
        array_min("matches.distance").alias("least_distance"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 85% Jaccard threshold on four-word shingles."""
    config = jaccard_join.SimilarityConfig(shingle_words=4, percent=85)
    return jaccard_join.near_duplicate_groups(read_corpus(spark, data_dir), config)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and token id checksum."""
    chunks = packing.pack_documents(
        read_corpus(spark, data_dir), get_tokenizer_path(PACKING_TOKENIZER)
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and pass/fail flag, using language profiles built from the corpus."""
    docs = read_corpus(spark, data_dir)
    return quality.assess_quality(
        docs.select("doc_id", "text"), quality.build_language_profiles(docs)
    ).drop("text")


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one masked training example per speaker in each conversation."""
    return chat.rotate_perspectives(read_corpus(spark, data_dir, "conversations"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural network, holding out a quarter of the corpus from training."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold("doc_id", 4, 2)
    model = language_id.train_language_identifier(docs.filter(~held_out))
    predictions = language_id.identify_languages(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors by inner product for every 20th embedding, quantizing components in steps of 1/64."""
    quantized = transform(
        "embedding", lambda x: when(F.abs(x) < math.inf, floor(64 * x.cast("double")))
    )
    vectors = read_corpus(spark, data_dir, "embeddings").select(
        "vec_id", quantized.alias("embedding")
    )
    return top_inner_products(
        vectors,
        vectors.filter(col("vec_id") % 20 == 0).toDF("query_id", "embedding"),
        k=20,
    )


def benchmark_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 lexical search hits per benchmark item, which also surfaces paraphrased contamination."""
    return rank_documents(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark"), k=20
    )
