"""Identify each document's language and language spans with a small byte-level recurrent network."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    get,
    lit,
    min_by,
    octet_length,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from routegraph.core.reshaping import create_literal_table
from routegraph.llm.columns import filter_documents, apply_arrow_udf, with_struct_fields
from routegraph.llm.kernels import gru

UNDETERMINED = "und"
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network (a few kilobytes) and the language of each output label."""

    languages: tuple[str, ...]
    network: gru.GruWeights

    def name(self, label: Column) -> Column:
        """Map an output label to its language."""
        return get(lit(list(self.languages)), label)


def train_language_identifier(
    labelled_docs: DataFrame,
    examples_per_language: int = 1000,
    max_examples: int = 200_000,
    max_bytes: int = 1 << 26,
    n_units: int = 8,
    n_updates: int = 150,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train a language identifier on only ``text`` and ``lang``, using backpropagation through time.

    Training uses a bounded sample: at most ``examples_per_language`` distinct texts per language, and at most
    ``max_examples`` and ``max_bytes`` in total. Texts are never truncated. Sampling is hash-based and considers all
    rows, so it is independent of row order. The defaults suit a handful of languages; increase ``n_units`` and
    ``n_updates`` for more.

    Rows with a null language or no letters are ignored. If no rows remain, the only language is ``und``.
    """
    valid_docs = labelled_docs.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    hashed_docs = valid_docs.select(
        col("lang").cast("string"), "text", xxhash64("text", lit(seed)).alias("draw")
    )
    sample_keys = broadcast(
        _sample_by_language(hashed_docs, examples_per_language, max_examples, max_bytes)
    )
    examples = (
        hashed_docs.join(sample_keys, ["lang", "draw"], "left_semi")
        .distinct()
        .toArrow()
    )
    if not len(examples):
        return LanguageIdentifier(
            (UNDETERMINED,), gru.init_weights(n_units, 1, np.random.default_rng(seed))
        )
    examples = examples.sort_by([("draw", "ascending"), ("lang", "ascending")])
    languages, labels = np.unique(examples["lang"].to_pylist(), return_inverse=True)
    network = gru.train(
        examples["text"].combine_chunks(),
        labels,
        len(languages),
        n_units,
        n_updates,
        seed,
    )
    return LanguageIdentifier(tuple(languages.tolist()), network)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, the mean probability over all bytes of ``text``, without a shuffle.

    Texts that are null or have no letters are labelled ``und``, which always scores 0. Ties go to the language that
    sorts first. All rows are kept, including duplicates. Other columns pass through unless an added column has the
    same name. The network processes the full text in both directions, regardless of length. Empty input returns
    no rows.
    """
    prediction = apply_arrow_udf(
        partial(gru.pooled_labels, identifier.network),
        "label int, score double",
        "text",
    )
    language = when(
        col("text").rlike(_LETTER_PATTERN), identifier.name(prediction["label"])
    ).otherwise(UNDETERMINED)
    score = when(language == UNDETERMINED, 0.0).otherwise(
        F.round(prediction["score"], 4)
    )
    return with_struct_fields(
        docs, struct(language.alias("lang_pred"), score.alias("score"))
    )


def add_language_spans(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add ``lang_spans``: the ``start``, ``end`` and ``lang`` of each single-language range of UTF-8 bytes.

    The spans cover the entire text. Null and empty texts have no spans.
    """
    kernel = partial(gru.label_spans, identifier.network)
    spans = apply_arrow_udf(
        kernel, "array<struct<start: bigint, end: bigint, label: int>>", "text"
    )
    lang_spans = transform(
        "lang_spans",
        lambda s: s.withField("lang", identifier.name(s["label"])).dropFields("label"),
    )
    return with_struct_fields(docs, struct(spans.alias("lang_spans"))).withColumn(
        "lang_spans", lang_spans
    )


def filter_by_language_score(
    docs: DataFrame, identifier: LanguageIdentifier, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose identified language scores at least ``min_score``, with their columns unchanged.

    If the identifier was not trained on any language, keep every text that contains a letter.
    """
    if identifier.languages == (UNDETERMINED,):
        return docs.filter(col("text").rlike(_LETTER_PATTERN))
    is_confident = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return filter_documents(
        docs, partial(identify_languages, identifier=identifier), is_confident
    )


def _sample_by_language(
    hashed_docs: DataFrame,
    examples_per_language: int,
    max_examples: int,
    max_bytes: int,
) -> DataFrame:
    """Return the ``lang, draw`` keys of the training sample.

    Languages are sampled round-robin so that the overall limits do not exclude any of them.
    """
    # Hash each language's texts into buckets and keep one per bucket, so a dominant language does not cause skew.
    buckets = hashed_docs.groupBy(
        "lang", pmod(xxhash64("draw"), lit(examples_per_language)).alias("slot")
    )
    candidates = buckets.agg(F.min("draw"), min_by(octet_length("text"), "draw"))
    sample_keys, remaining_bytes = [], max_bytes
    for lang, _, text_hash, n_bytes in candidates.orderBy("slot", "lang").take(
        max_examples
    ):
        if n_bytes <= remaining_bytes:
            sample_keys.append((lang, text_hash))
            remaining_bytes -= n_bytes
    return create_literal_table(
        hashed_docs.sparkSession, sample_keys, "lang string, draw bigint"
    )
