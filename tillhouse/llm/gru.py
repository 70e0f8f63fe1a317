"""A byte-level bidirectional GRU that classifies every position in a sequence, implemented in NumPy.

Input tokens have shape (time, batch), and each step advances the whole batch in both directions.
Gates and candidate states use the softsign activation x / (1 + |x|), as tanh is slow without wide vector units.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Token that pads the end of a sequence. It saturates the update gate, leaving the hidden state unchanged.
PADDING = 256

_VOCAB_SIZE = PADDING + 1
_RESET, _UPDATE, _CANDIDATE = range(3)


class Network(NamedTuple):
    """Network weights, or their gradients with the same shapes."""

    inputs: np.ndarray  # (gate, direction * vocab, hidden)
    recurrent: np.ndarray  # (gate, direction, hidden, hidden)
    outputs: np.ndarray  # (direction, class, hidden)
    bias: np.ndarray  # (class,)


def init_network(
    num_classes: int, hidden_size: int, rng: np.random.Generator
) -> Network:
    def normal(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    inputs = normal(0.2, 3, 2 * _VOCAB_SIZE, hidden_size)
    inputs[_UPDATE] += 0.7
    inputs[_UPDATE, PADDING::_VOCAB_SIZE] = 1e20
    scale = 0.5 / np.sqrt(hidden_size)
    return Network(
        inputs,
        normal(scale, 3, 2, hidden_size, hidden_size),
        normal(scale, 2, num_classes, hidden_size),
        normal(0, num_classes),
    )


def predict_probabilities(network: Network, tokens: np.ndarray) -> np.ndarray:
    """Return probabilities with shape (class, time, batch). Padded positions are 0."""
    states = np.empty(
        (2, *tokens.shape, network.recurrent.shape[-1]), network.inputs.dtype
    )
    for step, (*_, state) in enumerate(_forward_steps(network, _input_rows(tokens))):
        states[:, step] = state
    return _classify(network, states) * (tokens != PADDING)


def compute_gradient(
    network: Network, tokens: np.ndarray, labels: np.ndarray
) -> Network:
    """Backpropagate the mean cross-entropy loss through time, using each sequence's label at every position."""
    rows = _input_rows(tokens)
    activations = list(_forward_steps(network, rows))
    states = np.stack([state for *_, state in activations], axis=1)
    hidden_size = states.shape[-1]

    grad_logits = _classify(network, states)
    grad_logits[labels, :, np.arange(len(labels))] -= 1
    grad_logits *= (tokens != PADDING) / np.count_nonzero(tokens != PADDING)
    grad_by_direction = np.stack([grad_logits, grad_logits[:, ::-1]]).reshape(
        2, len(grad_logits), -1
    )
    grad_from_outputs = (grad_by_direction.swapaxes(1, 2) @ network.outputs).reshape(
        states.shape
    )

    grad_inputs = np.empty((3, *rows.shape, hidden_size), states.dtype)
    grad_recurrent = np.zeros_like(network.recurrent)
    grad_state = np.zeros_like(states[:, 0])
    for step in reversed(range(len(rows))):
        (reset, update, candidate), candidate_projection, _ = activations[step]
        prev_state = states[:, step - 1] if step else np.zeros_like(grad_state)
        grad_state += grad_from_outputs[:, step]
        grad_candidate = grad_state * (1 - update) * _softsign_derivative(candidate)
        grad_reset = (
            grad_candidate
            * candidate_projection
            * _softsign_derivative(2 * reset - 1)
            / 2
        )
        grad_update = (
            grad_state
            * (prev_state - candidate)
            * _softsign_derivative(2 * update - 1)
            / 2
        )
        grad_inputs[:, step] = grad_reset, grad_update, grad_candidate
        grad_projections = np.stack([grad_reset, grad_update, grad_candidate * reset])
        grad_recurrent += prev_state.swapaxes(1, 2) @ grad_projections
        grad_state = grad_state * update + (
            grad_projections @ network.recurrent.swapaxes(2, 3)
        ).sum(axis=0)

    flat_indices = (rows[..., None] * hidden_size + np.arange(hidden_size)).ravel()
    grad_by_token = [
        np.bincount(flat_indices, grad_gate.ravel(), network.inputs[0].size)
        for grad_gate in grad_inputs
    ]
    grad_outputs = grad_by_direction @ states.reshape(2, -1, hidden_size)
    return Network(
        np.reshape(grad_by_token, network.inputs.shape),
        grad_recurrent,
        grad_outputs,
        grad_logits.sum(axis=(1, 2)),
    )


def train(
    network: Network,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> None:
    """Update the weights in place with one Adam step per batch of tokens and labels."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, (lr, batch) in enumerate(zip(learning_rates, batches), start=1):
        for weights, grad, m, v in zip(
            network, compute_gradient(network, *batch), first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            weights -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)


def _input_rows(tokens: np.ndarray) -> np.ndarray:
    """Return row indices into the input weights, with shape (time, direction, batch)."""
    return np.stack([tokens, tokens[::-1] + _VOCAB_SIZE], axis=1).astype(np.intp)


def _forward_steps(
    network: Network, rows: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each step's three gate activations, recurrent projection for the candidate, and new hidden state."""
    state = np.zeros(
        (*rows.shape[1:], network.recurrent.shape[-1]), network.inputs.dtype
    )
    for row in rows:
        gates = network.inputs.take(row, axis=1)
        projections = state @ network.recurrent
        reset_update = gates[:_CANDIDATE]
        candidate = gates[_CANDIDATE]
        reset_update += projections[:_CANDIDATE]
        _apply_softsign(reset_update)
        reset_update += 1
        reset_update *= 0.5
        candidate += gates[_RESET] * projections[_CANDIDATE]
        _apply_softsign(candidate)
        state = state - candidate
        state *= gates[_UPDATE]
        state += candidate
        yield gates, projections[_CANDIDATE], state


def _apply_softsign(values: np.ndarray) -> None:
    divisors = np.abs(values)
    divisors += 1
    values /= divisors


def _softsign_derivative(activations: np.ndarray) -> np.ndarray:
    return np.square(1 - np.abs(activations))


def _classify(network: Network, states: np.ndarray) -> np.ndarray:
    _, seq_len, batch_size, hidden_size = states.shape
    forward, backward = (
        network.outputs @ states.reshape(2, -1, hidden_size).swapaxes(1, 2)
    ).reshape(2, -1, seq_len, batch_size)
    logits = forward + backward[:, ::-1] + network.bias[:, None, None]
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)
