"""A bidirectional GRU that labels every byte in a window of text.

Windows are the columns of a (positions, windows) array of byte values. Short windows are
right-padded with ``PAD``, which leaves the hidden state unchanged. Both directions run in the same
array operations, with direction as the leading axis of each weight and state.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

PAD = 256


class Weights(NamedTuple):
    """The network's parameters. Gate rows are in the order update, reset, candidate."""

    inputs: np.ndarray  # (direction, gate row, byte value)
    recurrent: np.ndarray  # (direction, gate row, unit)
    outputs: np.ndarray  # (direction, label, unit)
    bias: np.ndarray  # (label, 1)


class _Step(NamedTuple):
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


def initial_weights(units: int, num_labels: int, rng: np.random.Generator) -> Weights:
    """Return small random weights, with update gates biased towards retaining the hidden state."""
    shapes = (
        (2, 3 * units, PAD + 1),
        (2, 3 * units, units),
        (2, num_labels, units),
        (num_labels, 1),
    )
    weights = Weights(
        *(rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes)
    )
    weights.inputs[:, :units] -= 1
    return weights


def predict_label_probabilities(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Return label probabilities of shape (positions, labels, windows), with zeros at padding."""
    return _forward(weights, windows, lambda step: None)


def compute_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean per-position cross-entropy by backpropagation through time."""
    steps: list[_Step] = []
    d_logits = _forward(weights, windows, steps.append)
    valid_mask = windows != PAD
    d_logits[:, labels, np.arange(len(labels))] -= valid_mask
    d_logits /= valid_mask.sum()

    d_outputs = _stack_bidirectional(d_logits)
    symbols = _stack_bidirectional(windows)
    states = np.stack([np.zeros_like(steps[0].state), *(step.state for step in steps)])
    d_state_from_outputs = weights.outputs.swapaxes(1, 2) @ d_outputs
    d_inputs, d_recurrent, d_state = [], [], 0
    for position in reversed(range(len(steps))):
        update, reset, recurrent_proj, candidate, _ = steps[position]
        d_state = d_state + d_state_from_outputs[position]
        d_candidate = d_state * update * _softsign_derivative(candidate)
        d_update = (
            d_state
            * (candidate - states[position])
            * _softsign_derivative(2 * update - 1)
            / 2
        )
        d_reset = d_candidate * recurrent_proj * _softsign_derivative(2 * reset - 1) / 2
        d_inputs.append(np.concatenate([d_update, d_reset, d_candidate], axis=1))
        d_recurrent.append(
            np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
        )
        d_state = (
            d_state * (1 - update) + weights.recurrent.swapaxes(1, 2) @ d_recurrent[-1]
        )

    row_offsets = np.arange(weights.inputs.size, step=PAD + 1).reshape(2, -1, 1)
    flat_idx = (row_offsets + symbols[:, :, None, :]).ravel()
    d_input_weights = np.bincount(
        flat_idx, np.ravel(d_inputs[::-1]), weights.inputs.size
    )
    return Weights(
        d_input_weights.reshape(weights.inputs.shape).astype(weights.inputs.dtype),
        (np.stack(d_recurrent[::-1]) @ states[:-1].swapaxes(2, 3)).sum(axis=0),
        (d_outputs @ states[1:].swapaxes(2, 3)).sum(axis=0),
        d_logits.sum(axis=(0, 2))[:, None],
    )


def fit(
    weights: Weights,
    sample_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
    num_steps: int,
    rate: float,
) -> None:
    """Train the weights in place with Adam on (windows, labels) batches from ``sample_batch``."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        step_size = rate * min(1, 2 * (1 - step / (num_steps + 1)))
        for param, grad, m, v in zip(
            weights,
            compute_gradients(weights, *sample_batch()),
            first_moments,
            second_moments,
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            param -= (
                step_size * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
            )


def _forward(
    weights: Weights, windows: np.ndarray, on_step: Callable[[_Step], None]
) -> np.ndarray:
    (seq_len, batch_size), units = windows.shape, weights.recurrent.shape[2]
    symbols = _stack_bidirectional(windows.astype(np.intp))
    valid_mask = (symbols != PAD).astype(weights.bias.dtype)[:, :, None, :]
    state = np.zeros((2, units, batch_size), weights.bias.dtype)
    scores = np.tile(weights.bias, (seq_len, 1, batch_size))
    for position in range(seq_len):
        input_proj = np.empty((2, 3 * units, batch_size), state.dtype)
        for table, byte_values, out in zip(
            weights.inputs, symbols[position], input_proj
        ):
            table.take(byte_values, axis=1, out=out, mode="clip")
        recurrent_proj = weights.recurrent @ state
        gates = input_proj[:, : 2 * units]
        candidate = input_proj[:, 2 * units :]
        gates += recurrent_proj[:, : 2 * units]
        _softsign_inplace(gates)
        gates += 1
        gates *= 0.5
        update, reset = gates[:, :units], gates[:, units:]
        update *= valid_mask[position]
        candidate += reset * recurrent_proj[:, 2 * units :]
        _softsign_inplace(candidate)
        state = state + update * (candidate - state)
        on_step(_Step(update, reset, recurrent_proj[:, 2 * units :], candidate, state))
        forward_logits, backward_logits = weights.outputs @ state
        scores[position] += forward_logits
        scores[-1 - position] += backward_logits

    scores -= scores.max(axis=1, keepdims=True, initial=-np.inf)
    np.exp(scores, out=scores)
    scores *= valid_mask[:, 0] / np.maximum(scores.sum(axis=1, keepdims=True), 1)
    return scores


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)


def _softsign_inplace(values: np.ndarray) -> None:
    """Apply softsign in place. It is similar in shape to tanh but much cheaper to compute."""
    scale = np.abs(values)
    scale += 1
    values /= scale


def _softsign_derivative(activation: np.ndarray) -> np.ndarray:
    """Compute the derivative of softsign from its output."""
    return np.square(1 - np.abs(activation))
