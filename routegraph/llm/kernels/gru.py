"""A bidirectional GRU (Cho et al., 2014) for byte-level sequence labelling.

Gates and candidates use the softsign activation x / (1 + |x|) (Bergstra et al., 2009), which avoids exponentials.
Each direction processes the whole text. To vectorise over long texts, the texts are concatenated and split into
windows that are processed as a batch, each initialised with the final hidden states of its two neighbours.
Array axes are ordered as time step, gate (update, reset, candidate), direction, window and unit.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from routegraph.llm.kernels.texts import (
    sizes_to_bounds,
    to_list_array,
    segment_ids,
    raw_bytes,
    rebatch_by_bytes,
    to_struct_array,
)

WINDOW = 2048
# Separator between texts. It is outside the byte range and resets the hidden state in both directions.
BREAK = 2 * 256
# Texts are aligned to blocks of this many bytes, so each block can be pooled without mixing texts.
_CELL = 32
_RUN_UP = 256
# Tolerance for float32 rounding error when comparing hidden states.
_ROUNDING = 1e-5
_SATURATED = 1e30
_SCORES_AT_ONCE = 1 << 22
_SLICE_BYTES = 1 << 22
_TRAINING_WINDOW = 64
_WINDOWS_PER_UPDATE = 96
_JUMP_CHANCE = 0.5
_LEARNING_RATE = 0.05
_MAX_GRADIENT_NORM = 1.0


class GruWeights(NamedTuple):
    """GRU parameters. ``inputs`` has one embedding per direction and byte value, with the gate bias included."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    output_bias: np.ndarray


class ByteStream(NamedTuple):
    """Concatenated text bytes, padded to a whole number of windows, with at least one ``BREAK`` after each text."""

    codes: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


def build_byte_stream(texts: pa.Array) -> ByteStream:
    """Concatenate texts into a padded byte stream, lowercasing ASCII letters."""
    data, bounds = raw_bytes(pc.ascii_lower(texts))
    sizes = np.diff(bounds)
    n_breaks = _CELL - sizes % _CELL
    is_byte = np.repeat(
        np.tile([True, False], len(sizes)), np.column_stack([sizes, n_breaks]).ravel()
    )
    codes = np.full(len(is_byte) + -len(is_byte) % WINDOW, BREAK, np.int16)
    codes[: len(is_byte)][is_byte] = data
    return ByteStream(codes, sizes_to_bounds(sizes + n_breaks)[:-1], sizes)


def init_weights(
    n_units: int, n_labels: int, random: np.random.Generator
) -> GruWeights:
    """Initialise small random weights, biasing the update gates towards keeping the previous state."""
    inputs = random.normal(0, 0.3, (3, 2 * 256, n_units))
    inputs[0] -= 0.8
    recurrent = random.normal(0, n_units**-0.5, (3, 2, n_units, n_units))
    outputs = random.normal(0, 0.1, (2, n_labels, n_units))
    return GruWeights(
        *[
            weights.astype(np.float32)
            for weights in (inputs, recurrent, outputs, np.zeros((n_labels, 1)))
        ]
    )


def train(
    texts: pa.Array,
    labels: np.ndarray,
    n_labels: int,
    n_units: int,
    n_updates: int,
    seed: int,
) -> GruWeights:
    """Train the GRU to predict a text's label at every byte, using Adam (Kingma and Ba, 2015) and learning rate decay.

    On each update, every sequence in the batch advances by one window or jumps to a random byte of a random text.
    Hidden states are carried over either way, so the network learns both to track a language and to detect a switch.
    """
    random = np.random.default_rng(seed)
    network = init_weights(n_units, n_labels, random)
    stream = build_byte_stream(texts)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    offsets = np.zeros(_WINDOWS_PER_UPDATE, np.int64)
    states = _zero_state(network, _WINDOWS_PER_UPDATE)
    for step in range(1, n_updates + 1):
        text_idx = random.integers(len(texts), size=len(offsets))
        should_jump = random.random(len(offsets)) < _JUMP_CHANCE
        random_offsets = (
            stream.starts[text_idx]
            + random.integers(stream.sizes[text_idx])
            - _TRAINING_WINDOW // 2
        )
        offsets = np.where(
            should_jump | (step == 1), random_offsets, offsets + _TRAINING_WINDOW
        )
        positions = (offsets[:, None] + np.arange(_TRAINING_WINDOW)) % len(stream.codes)
        targets = labels[np.searchsorted(stream.starts, positions, "right") - 1]
        _, grads, states = loss_and_gradient(
            network, stream.codes[positions], targets, states
        )
        clip_scale = _MAX_GRADIENT_NORM / max(
            _MAX_GRADIENT_NORM, np.sqrt(sum(np.square(grad).sum() for grad in grads))
        )
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / n_updates)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (clip_scale * grad - first_moment)
            second_moment += 0.01 * (np.square(clip_scale * grad) - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def loss_and_gradient(
    network: GruWeights,
    codes: np.ndarray,
    labels: np.ndarray,
    initial_states: np.ndarray,
) -> tuple[float, GruWeights, np.ndarray]:
    """Return the mean per-byte cross-entropy, its gradient by backpropagation through time, and the final states."""
    rows = _embedding_indices(codes)
    is_byte = codes.T != BREAK
    states, gates, hidden_proj, candidates = map(
        np.stack, zip(*_forward_steps(network, rows, initial_states))
    )
    prev_states = np.concatenate([initial_states[None], states[:-1]])
    probs = _softmax(network, network.outputs @ states.swapaxes(-1, -2))
    loss_weights = (is_byte / max(is_byte.sum(), 1)).astype(states.dtype)
    target_idx = np.arange(len(rows))[:, None], labels.T, np.arange(len(codes))
    loss = -(loss_weights * np.log(probs[target_idx] + 1e-30)).sum()

    probs[target_idx] -= 1
    d_logits = probs * loss_weights[:, None]
    d_direction_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
    d_states = d_direction_logits.swapaxes(-1, -2) @ network.outputs

    # Partial derivatives of each step's new state with respect to its three pre-activations.
    update, reset = gates[:, 0], gates[:, 1]
    wrt_candidate = update * (1 - np.abs(candidates)) ** 2
    gate_derivs = 2 * np.minimum(gates, 1 - gates) ** 2
    wrt_update = (candidates - prev_states) * gate_derivs[:, 0]
    wrt_reset = wrt_candidate * hidden_proj * gate_derivs[:, 1]
    d_preacts = np.stack([wrt_update, wrt_reset, wrt_candidate * reset], axis=1)
    recurrent_t = np.ascontiguousarray(network.recurrent.swapaxes(-1, -2))
    d_carry = 0
    for step in reversed(range(len(states))):
        d_states[step] += d_carry
        d_preacts[step] *= d_states[step]
        d_carry = d_states[step] * (1 - update[step]) + (
            d_preacts[step] @ recurrent_t
        ).sum(axis=0)
    d_recurrent = (prev_states[:, None].swapaxes(-1, -2) @ d_preacts).sum(axis=0)

    d_preacts[:, 2] = d_states * wrt_candidate
    n_units = network.inputs.shape[-1]
    flat_idx = (rows[..., None].astype(np.intp) * n_units + np.arange(n_units)).ravel()
    d_inputs = [
        np.bincount(flat_idx, d_preacts[:, gate].ravel(), (BREAK + 1) * n_units)[
            :-n_units
        ]
        for gate in range(3)
    ]
    d_outputs = (d_direction_logits @ states).sum(axis=0)
    d_bias = d_logits.sum(axis=(0, 2))[:, None]
    return (
        loss,
        GruWeights(
            np.reshape(d_inputs, network.inputs.shape), d_recurrent, d_outputs, d_bias
        ),
        states[-1],
    )


def mean_label_probabilities(network: GruWeights, texts: pa.Array) -> np.ndarray:
    """Return each text's label probabilities averaged over its bytes, or zeros for an empty text."""
    stream = build_byte_stream(texts)
    n_labels = len(network.output_bias)
    windows = stream.codes.reshape(-1, WINDOW)
    totals = np.empty((len(windows), WINDOW // _CELL, n_labels))
    for window_idx, probs in _iter_label_probabilities(network, windows):
        probs *= np.ascontiguousarray(windows[window_idx].T != BREAK)[:, None]
        totals[window_idx] = (
            probs.reshape(-1, _CELL, n_labels, len(window_idx))
            .sum(axis=1)
            .transpose(2, 0, 1)
        )
    return (
        np.add.reduceat(totals.reshape(-1, n_labels), stream.starts // _CELL)
        / stream.sizes.clip(1)[:, None]
    )


def pooled_labels(
    network: GruWeights, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    """Yield each text's top ``label`` by mean probability, with that mean as ``score``. Ties go to the first label."""
    for texts in rebatch_by_bytes(batches, _SLICE_BYTES):
        probs = mean_label_probabilities(network, texts)
        yield to_struct_array(
            label=probs.argmax(axis=1).astype(np.int32), score=probs.max(axis=1)
        )


def label_spans(network: GruWeights, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield, per text, ``start, end, label`` for each run of bytes with the same predicted label."""
    for texts in rebatch_by_bytes(batches, _SLICE_BYTES):
        stream = build_byte_stream(texts)
        windows = stream.codes.reshape(-1, WINDOW)
        predictions = np.empty(windows.shape, np.int32)
        for window_idx, probs in _iter_label_probabilities(network, windows):
            predictions[window_idx] = probs.argmax(axis=1).T
        labels = predictions[windows != BREAK]
        bounds = sizes_to_bounds(stream.sizes)
        span_bounds = np.union1d(np.flatnonzero(np.diff(labels)) + 1, bounds)
        list_offsets = np.searchsorted(span_bounds, bounds)
        text_starts = bounds[segment_ids(list_offsets)]
        yield to_list_array(
            to_struct_array(
                start=span_bounds[:-1] - text_starts,
                end=span_bounds[1:] - text_starts,
                label=labels[span_bounds[:-1]],
            ),
            list_offsets,
        )


def _iter_label_probabilities(
    network: GruWeights, windows: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of window indices and their probabilities, indexed by position, label and window.

    Each window's initial states are estimated with a warm-up pass over its neighbours. The window is recomputed until
    they match its neighbours' final states, so the output converges to that of a single sequential pass.
    A window may therefore be yielded more than once, and its last result supersedes earlier ones.
    """
    batch_size = max(_SCORES_AT_ONCE // (WINDOW * len(network.output_bias)), 2)
    warmup_rows = _embedding_indices(
        np.hstack([windows[:, :_RUN_UP], windows[:, -_RUN_UP:]])
    )[_RUN_UP:]
    [(final_states, *_)] = deque(
        _forward_steps(network, warmup_rows, _zero_state(network, len(windows))),
        maxlen=1,
    )
    initial_states = np.full_like(final_states, np.inf)
    boundary_states = np.zeros_like(final_states)
    while True:
        boundary_states[0, 1:], boundary_states[1, :-1] = (
            final_states[0, :-1],
            final_states[1, 1:],
        )
        stale = np.flatnonzero(
            np.abs(boundary_states - initial_states).max(axis=(0, 2)) > _ROUNDING
        )
        if not len(stale):
            return
        # Each pass finalises the first stale window in the forward direction and the last in the backward direction.
        window_idx = np.union1d(stale[: batch_size // 2], stale[-batch_size // 2 :])
        initial_states[:, window_idx] = boundary_states[:, window_idx]
        direction_logits = np.empty(
            (WINDOW, 2, len(network.output_bias), len(window_idx)), np.float32
        )
        for step_logits, (state, *_) in zip(
            direction_logits,
            _forward_steps(
                network,
                _embedding_indices(windows[window_idx]),
                initial_states.take(window_idx, axis=1),
            ),
        ):
            np.matmul(network.outputs, state.swapaxes(-1, -2), out=step_logits)
        final_states[:, window_idx] = state
        yield window_idx, _softmax(network, direction_logits)


def _zero_state(network: GruWeights, n_windows: int) -> np.ndarray:
    return np.zeros((2, n_windows, network.inputs.shape[-1]), network.inputs.dtype)


def _embedding_indices(codes: np.ndarray) -> np.ndarray:
    forward_codes = np.ascontiguousarray(codes.T)
    return np.stack(
        [forward_codes, np.minimum(forward_codes[::-1] + 256, BREAK)], axis=1
    )


def _forward_steps(
    network: GruWeights, rows: np.ndarray, state: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each step's new state, update and reset gates, hidden projection before reset gating, and candidate."""
    # BREAK saturates the update gate to 1 and the reset gate to 0, so a zero candidate replaces the state.
    inputs = np.pad(network.inputs, ((0, 0), (0, 1), (0, 0)))
    inputs[0, BREAK], inputs[1, BREAK] = _SATURATED, -_SATURATED
    for step_rows in rows:
        preacts = inputs.take(step_rows, axis=1)
        hidden_proj = state @ network.recurrent
        gates = preacts[:2]
        gates += hidden_proj[:2]
        _activate_in_place(gates, hidden_proj[:2])
        gates += 1
        gates *= 0.5
        candidate = gates[1] * hidden_proj[2]
        candidate += preacts[2]
        _activate_in_place(candidate, preacts[2])
        delta = candidate - state
        delta *= gates[0]
        state = np.add(state, delta, out=delta)
        yield state, gates, hidden_proj[2], candidate


def _activate_in_place(values: np.ndarray, scratch: np.ndarray) -> None:
    np.abs(values, out=scratch)
    scratch += 1
    values /= scratch


def _softmax(network: GruWeights, direction_logits: np.ndarray) -> np.ndarray:
    """Combine both directions' logits into probabilities. The backward logits arrive in reverse time order."""
    logits = direction_logits[:, 0] + direction_logits[::-1, 1]
    logits += network.output_bias
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits
