"""Per-task kernels for a hidden Markov language model (Rabiner, 1989).

Sequences are batched in descending order of length, so each time step takes a few operations on a single
matrix with one row per state and one column per active sequence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from routegraph.llm.kernels.tables import MISSING, HashTable
from routegraph.llm.kernels.texts import (
    to_binary_array,
    sizes_to_bounds,
    to_list_array,
    concat_ranges,
    raw_bytes,
    rebatch_by_bytes,
    to_struct_array,
    reduce_segments,
    words,
)

# Shared symbol for all words too rare to have a dedicated one.
RARE_SYMBOL = 0
_END_TOKEN = np.uint64(1)
_SEGMENT_TOKENS = 256
_SYMBOL_BYTES_PER_BATCH = 1 << 20


class Hmm(NamedTuple):
    """HMM probabilities or expected counts, with one column per state.

    ``entries`` has a single row for the initial state, ``transitions`` has one row per previous state, and
    ``emissions`` has one row per symbol.
    """

    entries: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray


class Lexicon:
    """Frequent words and their counts, most frequent first. The first ``vocab_size`` words get a dedicated symbol."""

    def __init__(
        self, slot_bits: int, hashes: np.ndarray, counts: np.ndarray, vocab_size: int
    ) -> None:
        self.counts = counts
        self._n_own = vocab_size
        self._ranks = HashTable(slot_bits)
        self._ranks.put(hashes.view(np.uint64), np.arange(len(hashes)))

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's frequency rank (``MISSING`` if unknown) and its symbol."""
        ranks = self._ranks.get(hashes)
        return ranks, np.where(
            (ranks != MISSING) & (ranks < self._n_own), ranks + 1, RARE_SYMBOL
        ).astype("<u2")


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes, with an end token appended to each text, and the per-text bounds."""
    spans = words(texts)
    return np.insert(
        spans.hashes(), spans.bounds[1:], _END_TOKEN
    ), spans.bounds + np.arange(len(spans.bounds))


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial ``word, count`` aggregates for each batch of texts."""
    for batch in filter(len, batches):
        hashes = np.concatenate(
            [hash_tokens(texts)[0] for texts in rebatch_by_bytes([batch["text"]])]
        )
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        yield pa.record_batch({"word": unique_hashes.view(np.int64), "count": counts})


def encode(
    lexicon: Callable[[], Lexicon], batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    """Encode each text as a sequence of two-byte symbols."""
    for texts in rebatch_by_bytes(batches):
        hashes, bounds = hash_tokens(texts)
        yield to_binary_array(lexicon().look_up(hashes)[1], bounds)


def init_model(symbol_counts: np.ndarray, n_states: int, seed: int) -> Hmm:
    """Initialise an HMM that favours self-transitions, using randomly perturbed symbol frequencies as emissions."""
    noise = np.random.default_rng(seed).lognormal(0, 1, (len(symbol_counts), n_states))
    return normalize_counts(
        Hmm(
            np.ones((1, n_states)),
            2 * n_states * np.eye(n_states),
            symbol_counts[:, None] * noise,
        )
    )


def normalize_counts(counts: Hmm, pseudo_count: float = 0.1) -> Hmm:
    """Run the M-step: convert expected counts to probabilities, with additive smoothing to avoid zeros."""
    initial, transitions, emissions = (matrix + pseudo_count for matrix in counts)
    return Hmm(
        initial / initial.sum(axis=1, keepdims=True),
        transitions / transitions.sum(axis=1, keepdims=True),
        emissions / emissions.sum(axis=0),
    )


def expected_counts(
    model: Hmm, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run the E-step on one partition, yielding ``row, counts`` for the model's three matrices stacked vertically."""
    model_f32 = Hmm(*[matrix.astype(np.float32) for matrix in model])
    totals = np.zeros_like(np.vstack(model))
    for encoded in rebatch_by_bytes(
        (batch["symbols"] for batch in batches), _SYMBOL_BYTES_PER_BATCH
    ):
        data, bounds = raw_bytes(encoded)
        totals += np.vstack(forward_backward(model_f32, data.view("<u2"), bounds // 2))
    rows = np.arange(len(totals) + 1)
    yield pa.record_batch(
        {
            "row": rows[:-1],
            "counts": to_list_array(totals.ravel(), rows * totals.shape[1]),
        }
    )


def forward_backward(model: Hmm, symbols: np.ndarray, bounds: np.ndarray) -> Hmm:
    """Compute exact expected counts over whole sequences with the forward-backward algorithm.

    To vectorise over long sequences, they are split into segments that are processed as a batch. Each segment is
    initialised with forward and backward vectors computed from the rest of its sequence.
    """
    n_segments = -(-np.diff(bounds) // _SEGMENT_TOKENS)
    segment_positions = concat_ranges(0, n_segments)
    starts = np.repeat(bounds[:-1], n_segments) + segment_positions * _SEGMENT_TOKENS
    n_remaining = np.repeat(bounds[1:], n_segments) - starts
    lengths = np.minimum(n_remaining, _SEGMENT_TOKENS)
    order = np.argsort(-n_remaining, kind="stable")
    priors, suffix_likelihoods = _segment_boundary_probabilities(
        model, symbols, starts, lengths, segment_positions
    )
    steps = list(_forward(model, symbols, starts[order], lengths[order], priors[order]))

    transition_sums = np.zeros(model.transitions.shape)
    next_likelihoods = suffix_likelihoods[
        order[n_remaining[order] > _SEGMENT_TOKENS] + 1
    ].T
    for _, emission_probs, alpha, scale in reversed(steps):
        beta = np.ones_like(alpha)
        beta[:, : next_likelihoods.shape[1]] = model.transitions @ next_likelihoods
        transition_sums += alpha[:, : next_likelihoods.shape[1]] @ next_likelihoods.T
        next_likelihoods = beta * emission_probs / scale
        alpha *= beta
    observations, _, posteriors, _ = zip(*steps)
    all_observations = np.concatenate(observations)
    emission_counts = [
        np.bincount(all_observations, state_posteriors, len(model.emissions))
        for state_posteriors in np.hstack(posteriors)
    ]
    initial_counts = (
        posteriors[0]
        .T[segment_positions[order] == 0]
        .sum(axis=0, keepdims=True, dtype=float)
    )
    return Hmm(
        initial_counts,
        transition_sums * model.transitions,
        np.transpose(emission_counts),
    )


def log_likelihoods(model: Hmm, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute each sequence's exact log10 likelihood by summing the logs of its forward scaling factors."""
    order = np.argsort(-np.diff(bounds), kind="stable")
    totals = np.zeros(len(order))
    for *_, scale in _forward(
        model, symbols, bounds[order], np.diff(bounds)[order], model.entries
    ):
        totals[: len(scale)] += np.log10(scale)
    return totals[np.argsort(order)]


def score(
    lexicon: Callable[[], Lexicon], model: Hmm, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    """Yield each text's partial scores, plus the ``unlisted`` words whose counts are missing from the lexicon."""
    log_counts = np.log10(np.append(lexicon().counts, 0) + 1.0)
    for batch in filter(len, batches):
        symbols, stats = zip(
            *[
                _compute_word_stats(lexicon(), log_counts, texts)
                for texts in rebatch_by_bytes([batch])
            ]
        )
        fields = {
            name: pa.concat_arrays([chunk.field(name) for chunk in stats])
            for name in stats[0].type.names
        }
        bounds = sizes_to_bounds(fields["n_tokens"].to_numpy())
        yield to_struct_array(
            **fields,
            log_symbols=log_likelihoods(model, np.concatenate(symbols), bounds),
        )


def _compute_word_stats(
    lexicon: Lexicon, log_counts: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    hashes, bounds = hash_tokens(texts)
    ranks, symbols = lexicon.look_up(hashes)
    token_log_counts = log_counts[ranks]
    is_rare = symbols == RARE_SYMBOL
    unlisted = np.flatnonzero(ranks == MISSING)
    return symbols, to_struct_array(
        n_tokens=np.diff(bounds),
        n_rare=reduce_segments(is_rare, bounds),
        log_counts=reduce_segments(token_log_counts, bounds),
        rare_log_counts=reduce_segments(token_log_counts * is_rare, bounds),
        unlisted=to_list_array(
            hashes[unlisted].view(np.int64), np.searchsorted(unlisted, bounds)
        ),
    )


def _segment_boundary_probabilities(
    model: Hmm,
    symbols: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    segment_positions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per segment and start state, the prior given earlier tokens and the scaled likelihood of the rest."""
    continuations = np.flatnonzero(segment_positions)
    linked_segments = np.union1d(continuations - 1, continuations)
    linked_segments = linked_segments[
        np.argsort(-lengths[linked_segments], kind="stable")
    ]
    transfers = _transfer_matrices(
        model, symbols, starts[linked_segments], lengths[linked_segments]
    )
    transfer_idx = np.zeros_like(segment_positions)
    transfer_idx[linked_segments] = np.arange(len(linked_segments))
    segments_by_position = np.split(
        continuations[np.argsort(segment_positions[continuations])],
        np.cumsum(np.bincount(segment_positions)[1:]),
    )

    priors = np.repeat(model.entries, len(starts), axis=0)
    for segments in segments_by_position:
        state_probs = np.einsum(
            "sij,si->sj", transfers[transfer_idx[segments - 1]], priors[segments - 1]
        )
        priors[segments] = state_probs / state_probs.sum(axis=1, keepdims=True)
    # A sequence's last segment is followed by the next sequence's first segment, whose row stays all ones.
    suffix_likelihoods = np.ones((len(starts) + 1, priors.shape[1]), priors.dtype)
    for segments in reversed(segments_by_position):
        likelihoods = np.einsum(
            "sij,sj->si",
            transfers[transfer_idx[segments]],
            suffix_likelihoods[segments + 1],
        )
        suffix_likelihoods[segments] = likelihoods / (
            likelihoods * priors[segments]
        ).sum(axis=1, keepdims=True)
    return priors, suffix_likelihoods


def _transfer_matrices(
    model: Hmm, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the scaled P(segment tokens, next state | start state), indexed by segment, start state and next state."""
    emissions_t = np.ascontiguousarray(model.emissions.T)
    n_states = len(model.transitions)
    active = np.repeat(
        np.eye(n_states, dtype=emissions_t.dtype)[..., None], len(starts), axis=2
    )
    finished = np.empty_like(active)
    for step, n_active in enumerate(
        np.searchsorted(-lengths, -1 - np.arange(lengths.max(initial=0)))
    ):
        emission_probs = emissions_t.take(
            symbols.take(starts[: active.shape[2]] + step).astype(np.intp), axis=1
        )
        emission_probs /= (active.sum(axis=1) * emission_probs).sum(axis=0)
        active = (
            model.transitions.T
            @ (active * emission_probs[:, None]).reshape(n_states, -1)
        ).reshape(active.shape)
        finished[..., n_active : active.shape[2]], active = (
            active[..., n_active:],
            active[..., :n_active],
        )
    return finished.T


def _forward(
    model: Hmm,
    symbols: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    initial_probs: np.ndarray,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each step's observed symbols, emission probabilities, scaled forward vectors and scaling factors."""
    emissions_t = np.ascontiguousarray(model.emissions.T)
    transitions_t = np.ascontiguousarray(model.transitions.T)
    priors = np.ascontiguousarray(initial_probs.T)
    for step, n_active in enumerate(np.searchsorted(-lengths, -np.arange(lengths[0]))):
        observations = symbols.take(starts[:n_active] + step).astype(np.intp)
        emission_probs = emissions_t.take(observations, axis=1)
        alpha = priors[:, :n_active] * emission_probs
        scale = alpha.sum(axis=0)
        alpha /= scale
        priors = transitions_t @ alpha
        yield observations, emission_probs, alpha, scale
