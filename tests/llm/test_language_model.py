"""Test the hidden Markov model against brute-force state path enumeration and on held-out text."""

import itertools
import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from routegraph.core import skew
from routegraph.llm import queries, queries_sql
from routegraph.llm.columns import in_fold
from routegraph.llm.kernels import hmm
from routegraph.llm.kernels.texts import sizes_to_bounds
from routegraph.llm.language_model import score_documents, train_language_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    run_sql,
    split_words,
)
from tests.support.tables import assert_rows

SEQUENCES = [[2], [0, 1, 3, 3, 2], [1, 1, 0], [3, 0, 2, 1, 0]]
SYMBOLS = np.concatenate(SEQUENCES).astype("<u2")
BOUNDS = sizes_to_bounds(list(map(len, SEQUENCES)))
MODEL = hmm.normalize_counts(
    hmm.Hmm(
        *[np.random.default_rng(n_rows).random((n_rows, 3)) for n_rows in (1, 3, 4)]
    )
)


def path_probabilities(sequence):
    for path in itertools.product(range(3), repeat=len(sequence)):
        transition_prob = math.prod(
            MODEL.transitions[transition] for transition in itertools.pairwise(path)
        )
        yield path, MODEL.entries[0, path[0]] * transition_prob * MODEL.emissions[
            sequence, path
        ].prod()


def test_forward_algorithm_sums_over_all_state_paths():
    expected = [
        math.log10(sum(prob for _, prob in path_probabilities(sequence)))
        for sequence in SEQUENCES
    ]
    assert hmm.log_likelihoods(MODEL, SYMBOLS, BOUNDS) == pytest.approx(expected)


def test_expected_counts_match_state_path_enumeration():
    expected = hmm.Hmm(*map(np.zeros_like, MODEL))
    for sequence in SEQUENCES:
        likelihood = sum(prob for _, prob in path_probabilities(sequence))
        for path, prob in path_probabilities(sequence):
            states = np.array(path)
            expected.entries[0, path[0]] += prob / likelihood
            np.add.at(
                expected.transitions, (states[:-1], states[1:]), prob / likelihood
            )
            np.add.at(expected.emissions, (sequence, states), prob / likelihood)
    assert np.vstack(hmm.forward_backward(MODEL, SYMBOLS, BOUNDS)) == pytest.approx(
        np.vstack(expected)
    )


def reference_forward_backward(model, sequence):
    """Return a sequence's log10 likelihood and expected counts using the standard forward-backward algorithm."""
    emission_probs = model.emissions[sequence]
    forward = []
    scales = []
    for probs in emission_probs:
        joint = (
            forward[-1] @ model.transitions if forward else model.entries[0]
        ) * probs
        scales.append(joint.sum())
        forward.append(joint / scales[-1])
    counts = hmm.Hmm(*map(np.zeros_like, model))
    backward = 1.0
    for t in reversed(range(len(sequence))):
        counts.emissions[sequence[t]] += forward[t] * backward
        if t:
            transition_weights = (
                model.transitions * emission_probs[t] * backward / scales[t]
            )
            counts.transitions[:] += forward[t - 1][:, None] * transition_weights
            backward = transition_weights.sum(axis=1)
    counts.entries[0] = forward[0] * backward
    return np.log10(scales).sum(), np.vstack(counts)


def test_expected_counts_of_long_sequences_are_unaffected_by_segmentation():
    rng = np.random.default_rng(1)
    model = hmm.init_model(np.full(4, 50), n_states=3, seed=1)
    sequences = [
        rng.integers(4, size=size) for size in (1000, 3, 256, 257, 512, 1, 700)
    ]
    actual = hmm.forward_backward(
        model, np.concatenate(sequences), sizes_to_bounds(list(map(len, sequences)))
    )
    assert np.vstack(actual) == pytest.approx(
        sum(reference_forward_backward(model, sequence)[1] for sequence in sequences)
    )
    assert (actual.entries.sum(), actual.transitions.sum()) == pytest.approx(
        (7, sum(map(len, sequences)) - 7)
    )


def test_query_scores_match_sequentially_trained_reference_model(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            generate_text(seed, 90 * seed, ("north", "south")[seed % 2])
            for seed in range(12)
        ],
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    doc_tokens = [[*split_words(text), ""] for text in texts]
    train_ids = [n for n in range(len(texts)) if zlib.crc32(str(n).encode()) % 7 != 2]
    counts = Counter(token for n in train_ids for token in doc_tokens[n])
    # Random initialization depends on symbol order, where frequency ties are broken by token hash.
    hashes = {
        token: hmm.hash_tokens(pa.array([token]))[0].view(np.int64)[0]
        for token in counts
    }
    frequent_tokens = sorted(
        (token for token in counts if counts[token] >= 3),
        key=lambda token: (-counts[token], hashes[token]),
    )
    symbols = {token: symbol for symbol, token in enumerate(frequent_tokens, 1)}
    sequences = [
        [symbols.get(token, hmm.RARE_SYMBOL) for token in tokens]
        for tokens in doc_tokens
    ]
    model = hmm.init_model(
        np.bincount([symbol for n in train_ids for symbol in sequences[n]]),
        n_states=8,
        seed=0,
    )
    for _ in range(6):
        stacked_counts = sum(
            reference_forward_backward(model, sequences[n])[1] for n in train_ids
        )
        model = hmm.normalize_counts(hmm.Hmm(*np.split(stacked_counts, [1, 9])))
    smoothed_rare_total = 1 + sum(
        count + 1 for token, count in counts.items() if token not in symbols
    )
    rare_log_probs = [
        sum(
            math.log10((counts[token] + 1) / smoothed_rare_total)
            for token in tokens
            if token not in symbols
        )
        for tokens in doc_tokens
    ]
    expected = [
        reference_forward_backward(model, sequence)[0] + rare_log_prob
        for sequence, rare_log_prob in zip(sequences, rare_log_probs)
    ]
    scores = (
        queries.language_model_scores(spark, str(tmp_path)).orderBy("doc_id").collect()
    )
    assert [row.score for row in scores] == pytest.approx(expected, rel=1e-5)


def test_query_reports_unigram_baseline_and_outperforms_it_on_held_out_text(
    spark, data_dirs
):
    scores_df = queries.language_model_scores(spark, data_dirs["medium"])
    docs_df = queries.read_corpus(spark, data_dirs["medium"]).withColumn(
        "held_out", in_fold("doc_id", 7, 2)
    )
    assert_rows(
        scores_df.drop("score").orderBy("doc_id"),
        sorted(run_sql(queries_sql.UNIGRAM_SCORES, docs_df)),
        ordered=True,
    )
    held_out = scores_df.filter("held_out").collect()
    assert held_out and all(
        zlib.crc32(str(row.doc_id).encode()) % 7 == 2 for row in held_out
    )
    assert (
        sum(row.score - row.base_score for row in held_out)
        / sum(row.n_tokens for row in held_out)
        > 0.1
    )


def test_single_state_model_with_small_lexicon_matches_unigram_on_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 60_000),
        *[generate_text(seed, 400, "south") for seed in range(6)],
    ]
    docs_df = documents(spark, texts).withColumns(
        {"held_out": col("doc_id") % 4 == 2, "row": lit("clash")}
    )
    model = train_language_model(
        docs_df.filter("NOT held_out"),
        n_states=1,
        n_iterations=1,
        n_symbols=5,
        lexicon_bits=4,
    )
    scores_df = score_documents(docs_df, model).orderBy("doc_id")
    expected = [
        (row[0], *row[2:4], row[5])
        for row in sorted(run_sql(queries_sql.UNIGRAM_SCORES, docs_df))
    ]
    assert_rows(scores_df.drop("score"), expected, ordered=True)
    assert all(
        row.score == pytest.approx(row.base_score, rel=0.02)
        for row in scores_df.collect()
    )


def test_shards_tokens_that_are_skewed_only_at_scoring_time(spark, monkeypatch):
    model = train_language_model(
        documents(spark, ["a b a b a b rare"]), n_states=2, n_iterations=1
    )
    docs_df = documents(spark, ["a " + "rare unknown " * (i % 4) for i in range(40)])
    expected = [tuple(row) for row in score_documents(docs_df, model).collect()]
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10)
    sharded_df = score_documents(docs_df, model)
    assert "_shard" in sharded_df._jdf.queryExecution().executedPlan().toString()
    assert_rows(sharded_df, expected)


def test_next_token_probabilities_sum_to_one(spark):
    words = ["a", "b", "c", "rare", "rarer"]
    model = train_language_model(
        documents(spark, ["a b c a b", "a a c c b rare", "rarer", ""]),
        1,
        1,
        n_symbols=3,
    )
    scores = (
        score_documents(documents(spark, ["", *words, "unknown"]), model)
        .orderBy("doc_id")
        .collect()
    )
    eos_prob, *word_eos_probs = (10**row.score for row in scores)
    assert eos_prob + sum(word_eos_probs) / eos_prob == pytest.approx(1)


def test_handles_empty_training_set_duplicate_rows_and_null_ids(spark):
    docs_df = documents(spark, ["a b", "a b", None], ids=[1, 1, None])
    model = train_language_model(docs_df.limit(0))
    assert_rows(
        score_documents(docs_df, model),
        [(1, 3, 0, 0.0, 0.0), (1, 3, 0, 0.0, 0.0), (None, 1, 0, 0.0, 0.0)],
    )
    assert score_documents(docs_df.limit(0), model).collect() == []
