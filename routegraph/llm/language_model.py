"""Score document fluency with a word-level hidden Markov model trained on the corpus itself.

Texts are ASCII-lowercased and split on ASCII whitespace, with one end-of-text token each. Tokens are identified
by 64-bit hashes. A hidden state emits either a frequent word or a shared rare-word symbol. That symbol's
probability is divided among the rare words using add-one smoothing, with one pseudocount for unknown words.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
)

from routegraph.core.scratch import materialize, stage
from routegraph.core.skew import hot_keys, join_with_hot_keys
from routegraph.llm.columns import apply_arrow_udf, cache_per_worker, with_struct_fields
from routegraph.llm.kernels import hmm

_MIN_COUNT_FOR_SYMBOL = 3
_WORD_STATS_SCHEMA = (
    "n_tokens bigint, n_rare bigint, log_counts double, rare_log_counts double, unlisted array<bigint>, "
    "log_symbols double"
)


@dataclass(frozen=True)
class LanguageModel:
    """Fixed-size model parameters and a ``word, count`` table, which grows with the corpus and stays distributed."""

    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    rare_shares: int
    lexicon: Callable[[], hmm.Lexicon]
    states: hmm.Hmm


def train_language_model(
    docs: DataFrame,
    n_states: int = 8,
    n_iterations: int = 6,
    n_symbols: int = 8192,
    lexicon_bits: int = 19,
    seed: int = 0,
) -> LanguageModel:
    """Count the tokens in ``text``, then run ``n_iterations`` of Baum-Welch over the full corpus.

    In each iteration, every partition sums the exact expected counts of its full texts, and Spark aggregates the
    partial sums. The counts of at most ``2 ** lexicon_bits`` words are sent to executors.

    Null texts are treated as empty and contribute only an end-of-text token. Duplicate rows are counted each time.
    Empty input produces a model that treats every word as unknown.
    """
    if n_symbols > 1 << 16:
        raise ValueError(
            "Symbols are stored in two bytes, so there can be at most 65,536."
        )
    texts = docs.select("text")
    counts = texts.mapInArrow(hmm.count_words, "word bigint, count bigint").groupBy(
        "word"
    )
    vocabulary = stage(
        counts.agg(F.sum("count").alias("count")), n_tokens=F.sum("count")
    )
    n_tokens = vocabulary.metrics["n_tokens"] or 0
    words, word_counts = _frequent_words(vocabulary.rows, lexicon_bits)
    symbol_counts = word_counts[: n_symbols - 1]
    lexicon = cache_per_worker(
        docs.sparkSession,
        hmm.Lexicon,
        lexicon_bits,
        words,
        word_counts,
        len(symbol_counts),
    )

    n_rare = n_tokens - int(symbol_counts.sum())
    hmm_params = hmm.init_model(
        np.insert(symbol_counts, hmm.RARE_SYMBOL, n_rare), n_states, seed
    )
    encoded = stage(
        texts.select(
            apply_arrow_udf(partial(hmm.encode, lexicon), "binary", "text").alias(
                "symbols"
            )
        )
    )
    for _ in range(n_iterations if encoded.count else 0):
        hmm_params = _reestimate(hmm_params, encoded.rows)
    encoded.discard()
    smoothed_rare_total = n_rare + vocabulary.count - len(symbol_counts) + 1
    return LanguageModel(
        vocabulary.rows,
        n_tokens,
        vocabulary.count,
        smoothed_rare_total,
        lexicon,
        hmm_params,
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the full ``text`` of each document and return ``doc_id, n_tokens, n_known, base_score, score``.

    ``score`` is the text's exact log10 probability under the model, computed with the scaled forward algorithm.
    ``base_score`` is a baseline from a unigram model with add-one smoothing, and ``n_known`` counts the tokens seen
    in training. Frequent words are looked up map-side, so only long-tail words are shuffled. Long-tail words that
    are hot keys in ``docs`` are spread across all tasks to avoid skew.

    Null texts are treated as empty. Each input row produces one output row, including duplicate rows and rows with
    null or non-unique ids. Other columns are ignored. Empty input returns no rows.
    """
    word_stats = apply_arrow_udf(
        partial(hmm.score, model.lexicon, model.states), _WORD_STATS_SCHEMA, "text"
    )
    partial_scores = with_struct_fields(docs.select("doc_id", "text"), word_stats).drop(
        "text"
    )
    # Generated row ids are only stable once materialized.
    doc_stats = materialize(
        partial_scores.withColumn("row", monotonically_increasing_id())
    )
    tail_words = doc_stats.select("row", explode("unlisted").alias("word"))
    tail_stats = (
        join_with_hot_keys(
            tail_words,
            model.vocabulary.hint("merge"),
            "word",
            hot_keys(tail_words, "word"),
        )
        .groupBy("row")
        .agg(count("*").alias("n_found"), F.sum(log10(col("count") + 1)).alias("tail"))
    )
    tail_log_counts = coalesce("tail", lit(0.0))
    n_tokens = col("n_tokens")
    base_score = (
        col("log_counts")
        + tail_log_counts
        - n_tokens * math.log10(model.n_tokens + model.n_distinct + 1)
    )
    rare_log_prob = (
        col("rare_log_counts")
        + tail_log_counts
        - col("n_rare") * math.log10(model.rare_shares)
    )
    return (
        doc_stats.withColumn("n_listed", n_tokens - size("unlisted"))
        .join(tail_stats, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            (col("n_listed") + coalesce("n_found", lit(0))).alias("n_known"),
            base_score.alias("base_score"),
            (col("log_symbols") + rare_log_prob).alias("score"),
        )
    )


def _frequent_words(
    vocabulary: DataFrame, slot_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent word in each lexicon slot and its count, in descending order of count."""
    top_per_slot = (
        vocabulary.filter(col("count") >= _MIN_COUNT_FOR_SYMBOL)
        .groupBy(pmod("word", lit(1 << slot_bits)))
        .agg(F.max(struct("count", "word")).alias("winner"))
    )
    ranked = (
        top_per_slot.select("winner.*")
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    return ranked["word"].to_numpy(), ranked["count"].to_numpy()


def _reestimate(hmm_params: hmm.Hmm, encoded: DataFrame) -> hmm.Hmm:
    n_entries, n_states = hmm_params.entries.shape
    partial_counts = encoded.mapInArrow(
        partial(hmm.expected_counts, hmm_params), "row bigint, counts array<double>"
    )
    totals = partial_counts.groupBy("row").agg(
        *[F.sum(col("counts")[state]) for state in range(n_states)]
    )
    count_matrix = np.column_stack(totals.toArrow().sort_by("row").columns[1:])
    return hmm.normalize_counts(
        hmm.Hmm(*np.split(count_matrix, [n_entries, n_entries + n_states]))
    )
