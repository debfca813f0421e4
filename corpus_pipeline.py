"""Corpus preprocessing pipeline: language ID, quality filtering, deduplication, decontamination and packing.

Each stage consumes the output of the previous one. All stages except packing only filter rows and preserve the
input schema; empty input produces empty output. Texts are never truncated, null ids are treated like any other id,
and only deduplication handles duplicate rows specially. ``sf_dir`` is the directory containing the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from routegraph.core.scratch import StagedTable, stage_with_cleanup
from routegraph.llm import decontamination, jaccard_join, language_id, packing, quality
from routegraph.llm.queries import PACKING_TOKENIZER, read_corpus
from routegraph.llm.tokenizer_files import get_tokenizer_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or match no single language learned from the labelled texts."""
    return language_id.filter_by_language_score(
        docs, language_id.train_language_identifier(docs)
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, empty, short, repetitive, or match none of the corpus's language profiles."""
    return quality.filter_by_quality(docs, quality.build_language_profiles(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (80% similarity on five-word shingles).

    Identical rows are deduplicated too. Null and empty texts never match, so they are all kept.
    """
    return jaccard_join.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that contain a benchmark item, even with up to 20% of its words changed.

    Null and empty texts never match, so they are kept.
    """
    return decontamination.drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the segments with their token ids and checksums.

    A null or empty text produces only an end token, and a long text spans as many sequences as needed.
    """
    segments = packing.pack_documents(docs, get_tokenizer_path(PACKING_TOKENIZER))
    return segments.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("language_id", identify_language),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to Parquet and deleting the previous one."""
    docs = read_corpus(spark, sf_dir)
    previous: StagedTable | None = None
    for _, transform in STAGES:
        staged = stage_with_cleanup(transform, spark, docs, sf_dir)
        if previous:
            previous.discard()
        docs, previous = staged.rows, staged
    return docs
