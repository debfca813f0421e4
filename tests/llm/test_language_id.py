"""Test the GRU language identifier's gradients and its accuracy on held-out text."""

import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from routegraph.llm import queries
from routegraph.llm.kernels import gru
from routegraph.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    add_language_spans,
    train_language_identifier,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
)
from tests.support.tables import assert_rows

LANGS = ["north", "south"] * 40


def training_documents(spark, partitions=3):
    texts = [generate_text(seed, 80, lang) for seed, lang in enumerate(LANGS)]
    return documents(
        spark,
        [*texts, None, "123", "no label"],
        None,
        [*LANGS, "void", "void", None],
        partitions,
    )


@pytest.fixture(scope="module")
def identifier(spark):
    return train_language_identifier(training_documents(spark), n_updates=60)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = gru.GruWeights(
        *[weights.astype(float) for weights in gru.init_weights(3, 2, rng)]
    )
    codes = (
        gru.build_byte_stream(
            pa.array([generate_text(1, 14), generate_text(2, 15, "south")])
        )
        .codes[:180]
        .reshape(3, -1)
    )
    labels = rng.integers(2, size=codes.shape)
    initial_states = rng.uniform(-1, 1, (2, 3, 3))

    def compute_loss_and_gradient(candidate):
        return gru.loss_and_gradient(candidate, codes, labels, initial_states)

    for name, weights, gradient in zip(
        network._fields, network, compute_loss_and_gradient(network)[1]
    ):
        step = 1e-6 * rng.normal(size=weights.shape)
        loss_plus, loss_minus = (
            compute_loss_and_gradient(network._replace(**{name: perturbed}))[0]
            for perturbed in (weights + step, weights - step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-5
        )


def softsign(values):
    return values / (1 + abs(values))


def reference_gru_probabilities(network, text):
    """Compute per-byte label probabilities directly from the bidirectional GRU equations."""
    byte_values = list((text or "").encode().lower())
    logits = 0
    for direction, stride in enumerate((1, -1)):
        states = np.zeros((len(byte_values) + 1, network.inputs.shape[-1]))
        for t, byte in enumerate(byte_values[::stride]):
            input_proj = network.inputs[:, 256 * direction + byte]
            hidden_proj = states[t] @ network.recurrent[:, direction]
            update, reset = (1 + softsign(input_proj[:2] + hidden_proj[:2])) / 2
            states[t + 1] = (1 - update) * states[t] + update * softsign(
                input_proj[2] + reset * hidden_proj[2]
            )
        logits = logits + states[1:][::stride] @ network.outputs[direction].T
    exp_logits = np.exp(logits + network.output_bias.T)
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@pytest.mark.parametrize("reluctance", [0, 1500])
def test_windowed_probabilities_match_reference_with_short_and_long_memory(
    monkeypatch, reluctance
):
    monkeypatch.setattr(gru, "_SCORES_AT_ONCE", 4 * 3 * gru.WINDOW)
    network = gru.init_weights(4, 3, np.random.default_rng(2))
    network.inputs[0] -= reluctance
    network.outputs[:] *= 30
    texts = [
        generate_text(1, 1500),
        *EDGE_CASE_TEXTS[:-3],
        "é" * gru.WINDOW,
        generate_text(2, 70, "south"),
        generate_text(3, 700, "south"),
    ]
    expected = [
        probs.sum(axis=0) / max(len(probs), 1)
        for probs in (reference_gru_probabilities(network, text) for text in texts)
    ]
    assert gru.mean_label_probabilities(network, pa.array(texts)) == pytest.approx(
        np.array(expected), abs=2e-5
    )


def test_predictions_match_reference_and_ties_resolve_to_first_language(
    spark, identifier
):
    texts = [
        f"{generate_text(seed, 100 * seed)} {generate_text(seed, 350, 'south')}"
        for seed in range(8)
    ]
    means = [
        reference_gru_probabilities(identifier.network, text).mean(axis=0)
        for text in texts
    ]
    rows = (
        identify_languages(documents(spark, texts), identifier)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in rows] == [
        identifier.languages[mean.argmax()] for mean in means
    ]
    assert [row.score for row in rows] == pytest.approx(
        [mean.max() for mean in means], abs=1e-4
    )
    zero_weight_model = replace(
        identifier, network=gru.GruWeights(*map(np.zeros_like, identifier.network))
    )
    assert identify_languages(documents(spark, texts[:1]), zero_weight_model).first()[
        -2:
    ] == ("north", 0.5)


def test_training_sample_contains_untruncated_texts_within_byte_limit(
    spark, monkeypatch
):
    samples = []
    monkeypatch.setattr(
        gru, "train", lambda texts, *_: samples.append(texts.to_pylist())
    )
    texts = [generate_text(seed, 500, lang) for seed, lang in enumerate(LANGS)] * 3
    model = train_language_identifier(
        documents(spark, texts, langs=LANGS * 3), max_bytes=40_000
    )
    assert model.languages == ("north", "south")
    assert (
        set(samples[0]) < set(texts)
        and 35_000 < len("".join(samples[0]).encode()) <= 40_000
    )


def test_query_is_accurate_on_held_out_documents_without_shuffle(spark, data_dirs):
    predictions_df = queries.language_predictions(spark, data_dirs["medium"])
    rows = predictions_df.join(
        queries.read_corpus(spark, data_dirs["medium"]), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97
    assert "Exchange" not in get_physical_plan(predictions_df)


def test_training_does_not_depend_on_partitioning(spark, identifier):
    retrained = train_language_identifier(
        training_documents(spark, partitions=1), n_updates=60
    )
    assert retrained.languages == ("north", "south") and all(
        map(np.array_equal, retrained.network, identifier.network)
    )


def test_prediction_uses_full_text_and_ignores_label(spark, identifier):
    docs_df = documents(
        spark,
        [f"{generate_text(100, 10_000)} {generate_text(101, 40_000, 'south')}"],
        langs=["north"],
    )
    row = identify_languages(docs_df, identifier).first()
    assert row.lang_pred == "south" and row.score == pytest.approx(0.8, abs=0.05)


def test_spans_cover_full_text_and_mark_language_boundaries(spark, identifier):
    north_prefix = generate_text(100, 50) + " "
    texts = [north_prefix + generate_text(101, 50, "south"), *EDGE_CASE_TEXTS]
    rows = (
        add_language_spans(documents(spark, texts), identifier)
        .orderBy("doc_id")
        .collect()
    )
    labels = [
        [span.lang for span in row.lang_spans for _ in range(span.start, span.end)]
        for row in rows
    ]
    assert list(map(len, labels)) == [len((text or "").encode()) for text in texts]
    assert (
        np.mean(
            [
                (label == "north") == (offset < len(north_prefix))
                for offset, label in enumerate(labels[0])
            ]
        )
        > 0.93
    )


def test_texts_without_letters_are_undetermined(spark, identifier):
    for row in identify_languages(
        documents(spark, EDGE_CASE_TEXTS), identifier
    ).collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            (row.lang_pred in LANGS and 0.5 <= row.score <= 1)
            if has_letter
            else row[-2:] == ("und", 0)
        )


def test_filter_keeps_rows_unchanged_with_or_without_training_labels(spark, identifier):
    text = generate_text(200, 30)
    docs_df = documents(
        spark, [text, text, text, None, "42"], ids=[1, 1, None, 2, 3]
    ).withColumn("score", lit("mine"))
    for model in (identifier, train_language_identifier(docs_df)):
        assert_rows(
            filter_by_language_score(docs_df, model),
            [(doc_id, text, None, "mine") for doc_id in (1, 1, None)],
        )
        assert identify_languages(docs_df.limit(0), model).collect() == []
    assert_rows(
        identify_languages(docs_df, model).select("lang_pred", "score"),
        [("und", 0.0)] * 5,
    )
