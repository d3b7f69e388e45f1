"""A bidirectional LSTM for sequence labeling, implemented in NumPy.

Sequences are concatenated along the rows of one matrix. Time step ``t`` processes every sequence
longer than ``t``, so no padding or truncation is needed.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from playmart.llm import arrays

Weights = dict[str, np.ndarray]

_DIRECTIONS = ("forward", "backward")


def init_weights(input_size: int, hidden: int, rng: np.random.Generator) -> Weights:
    """Initialize a dense layer, an LSTM per direction on top, and an output layer over all three."""
    shapes = {"dense": (input_size, hidden), "output": (3 * hidden,)}
    shapes |= {direction: (2 * hidden + 1, 4 * hidden) for direction in _DIRECTIONS}
    return {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _iter_time_steps(offsets: np.ndarray, direction: str) -> Iterator[np.ndarray]:
    """Yield row indices per time step, longest sequence first so finished ones drop off the end."""
    order = np.argsort(-np.diff(offsets), kind="stable")
    starts, ends = offsets[order], offsets[order + 1]
    batch_sizes = len(order) - np.cumsum(np.bincount(ends - starts))[:-1]
    for step, count in enumerate(batch_sizes):
        yield (
            starts[:count] + step if direction == "forward" else ends[:count] - 1 - step
        )


def _lstm_forward(
    inputs: np.ndarray,
    steps: Iterator[np.ndarray],
    weights: np.ndarray,
    tape: list | None,
) -> np.ndarray:
    """Return each row's hidden state, saving activations for backpropagation to ``tape`` if set."""
    states = np.zeros_like(inputs)
    state = np.zeros_like(inputs)
    cell = np.zeros_like(inputs)
    for rows in steps:
        gate_inputs = np.hstack(
            [inputs[rows], state[: len(rows)], np.ones((len(rows), 1))]
        )
        gates = _sigmoid(gate_inputs @ weights)
        in_gate, forget_gate, out_gate, candidate = gates.reshape(
            len(rows), 4, -1
        ).swapaxes(0, 1)
        prev_cell = cell[: len(rows)]
        cell = forget_gate * prev_cell + in_gate * (2 * candidate - 1)
        tanh_cell = np.tanh(cell)
        states[rows] = state = out_gate * tanh_cell
        if tape is not None:
            tape.append((rows, gate_inputs, gates, prev_cell, tanh_cell))
    return states


def _lstm_backward(
    d_states: np.ndarray, weights: np.ndarray, tape: list
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate the hidden-state gradients and return the input and weight gradients."""
    hidden = d_states.shape[1]
    d_inputs = np.zeros_like(d_states)
    d_weights = np.zeros_like(weights)
    d_next_state = np.zeros_like(d_states)
    d_next_cell = np.zeros_like(d_states)
    for rows, gate_inputs, gates, prev_cell, tanh_cell in reversed(tape):
        count = len(rows)
        in_gate, forget_gate, out_gate, candidate = gates.reshape(
            count, 4, -1
        ).swapaxes(0, 1)
        d_state = d_states[rows] + d_next_state[:count]
        d_cell = d_state * out_gate * (1 - tanh_cell**2) + d_next_cell[:count]
        d_gates = [
            d_cell * (2 * candidate - 1),
            d_cell * prev_cell,
            d_state * tanh_cell,
        ]
        d_gate_logits = (
            np.hstack([*d_gates, 2 * d_cell * in_gate]) * gates * (1 - gates)
        )
        d_weights += gate_inputs.T @ d_gate_logits
        d_gate_inputs = d_gate_logits @ weights.T
        d_inputs[rows], d_next_state[:count] = (
            d_gate_inputs[:, :hidden],
            d_gate_inputs[:, hidden:-1],
        )
        d_next_cell[:count] = d_cell * forget_gate
    return d_inputs, d_weights


def _forward_layers(
    weights: Weights, features: np.ndarray, offsets: np.ndarray, tapes: dict
) -> np.ndarray:
    dense = np.tanh(features @ weights["dense"])
    states = [
        _lstm_forward(dense, _iter_time_steps(offsets, d), weights[d], tapes.get(d))
        for d in _DIRECTIONS
    ]
    return np.hstack([dense, *states])


def predict_proba(
    weights: Weights, features: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the probability that each row has label 1, given its whole sequence."""
    return _sigmoid(_forward_layers(weights, features, offsets, {}) @ weights["output"])


def compute_gradients(
    weights: Weights, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean cross-entropy loss by full backpropagation through time."""
    tapes = {direction: [] for direction in _DIRECTIONS}
    activations = _forward_layers(weights, features, offsets, tapes)
    d_logits = (_sigmoid(activations @ weights["output"]) - labels) / len(labels)
    grads = {"output": d_logits @ activations}
    d_dense, *d_states = np.hsplit(np.outer(d_logits, weights["output"]), 3)
    for direction, d_state in zip(_DIRECTIONS, d_states):
        d_inputs, grads[direction] = _lstm_backward(
            d_state, weights[direction], tapes[direction]
        )
        d_dense = d_dense + d_inputs
    return grads | {
        "dense": features.T @ (d_dense * (1 - np.hsplit(activations, 3)[0] ** 2))
    }


def fit(
    sequences: Sequence[tuple[np.ndarray, np.ndarray]],
    hidden: int = 16,
    updates: int = 400,
    batch_size: int = 24,
    seed: int = 0,
) -> Weights:
    """Train on non-empty ``(features, labels)`` sequences using Adam with weight decay."""
    rng = np.random.default_rng(seed)
    weights = init_weights(sequences[0][0].shape[1], hidden, rng)
    exp_avg = dict.fromkeys(weights, 0.0)
    exp_avg_sq = dict.fromkeys(weights, 0.0)
    for step in range(1, updates + 1):
        features, labels = zip(
            *[sequences[i] for i in rng.integers(len(sequences), size=batch_size)]
        )
        offsets = arrays.lengths_to_offsets([len(seq_labels) for seq_labels in labels])
        lr = 0.03 * (1 - (step - 1) / updates)
        for name, grad in compute_gradients(
            weights, np.vstack(features), offsets, np.hstack(labels)
        ).items():
            exp_avg[name] = 0.9 * exp_avg[name] + 0.1 * grad
            exp_avg_sq[name] = 0.99 * exp_avg_sq[name] + 0.01 * grad**2
            denom = np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-8
            weights[name] -= lr * (
                exp_avg[name] / (1 - 0.9**step) / denom + 0.1 * weights[name]
            )
    return weights
