"""A bidirectional LSTM in NumPy that predicts a probability for each time step of a sequence.

Sequences are packed by time step, longest first, so batches need no padding and a very long
sequence only uses memory for its own steps.
"""

from collections.abc import Iterable, Sequence
from itertools import pairwise

import numpy as np

from tillcast.llm.batches import sizes_to_offsets, ranges

_DIRECTIONS = ("forward", "backward")


class BiLstm:
    """One recurrent layer per direction, and a logistic output on both hidden states."""

    def __init__(self, n_inputs: int, n_hidden: int, rng: np.random.Generator):
        def init_weights(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) * 0.5 / np.sqrt(shape[0])).astype(
                np.float32
            )

        self.n_hidden = n_hidden
        self.weights = {"output_bias": np.zeros(1, np.float32)}
        for direction in _DIRECTIONS:
            self.weights[f"{direction}_input"] = init_weights(n_inputs, 4 * n_hidden)
            self.weights[f"{direction}_state"] = init_weights(n_hidden, 4 * n_hidden)
            self.weights[f"{direction}_bias"] = np.zeros(4 * n_hidden, np.float32)
            self.weights[f"{direction}_output"] = init_weights(n_hidden)

    def predict(self, inputs: np.ndarray, lengths: Sequence[int]) -> np.ndarray:
        """Return a probability for each row of ``inputs``, which holds concatenated sequences of the given lengths."""
        return self._forward(inputs, lengths)[0]

    def fit(
        self,
        batches: Iterable[tuple[np.ndarray, Sequence[int], np.ndarray]],
        learning_rates: Iterable[float],
    ) -> None:
        """Take one Adam step on the cross-entropy of each batch of inputs, lengths and labels."""
        first_moment = {
            name: np.zeros_like(weight) for name, weight in self.weights.items()
        }
        second_moment = {
            name: np.zeros_like(weight) for name, weight in self.weights.items()
        }
        for step, (learning_rate, batch) in enumerate(zip(learning_rates, batches), 1):
            for name, gradient in self.gradients(*batch).items():
                first_moment[name] += 0.1 * (gradient - first_moment[name])
                second_moment[name] += 0.01 * (gradient**2 - second_moment[name])
                denominator = np.sqrt(second_moment[name] / (1 - 0.99**step)) + 1e-6
                self.weights[name] -= (
                    float(learning_rate)
                    * first_moment[name]
                    / (1 - 0.9**step)
                    / denominator
                )

    def gradients(
        self, inputs: np.ndarray, lengths: Sequence[int], labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean cross-entropy using backpropagation through time."""
        probabilities, steps, cache = self._forward(inputs, lengths)
        d_logits = ((probabilities - labels) / len(labels)).astype(inputs.dtype)
        gradients = {"output_bias": d_logits.sum(keepdims=True)}
        for direction, (order, gates, cells, hidden) in cache.items():
            recurrent_weights = self.weights[f"{direction}_state"]
            d_hidden = np.outer(d_logits[order], self.weights[f"{direction}_output"])
            d_cells = np.zeros_like(cells)
            d_gates = np.zeros_like(gates)
            prev_hidden = np.zeros_like(hidden)
            prev_cells = np.zeros_like(cells)
            for curr, prev in steps[1:]:
                prev_hidden[curr], prev_cells[curr] = hidden[prev], cells[prev]
            input_gate, forget_gate, output_gate, candidate = np.hsplit(gates, 4)
            tanh_cells = np.tanh(cells)
            dh_dc = output_gate * (1 - tanh_cells**2)
            gate_derivatives = (
                np.hstack([candidate, prev_cells, tanh_cells, input_gate])
                * gates
                * (1 - gates)
            )
            gate_derivatives[:, 3 * self.n_hidden :] = input_gate * (1 - candidate**2)
            for curr, prev in reversed(steps):
                d_cell = d_cells[curr] + d_hidden[curr] * dh_dc[curr]
                d_gates[curr] = gate_derivatives[curr] * np.concatenate(
                    [d_cell, d_cell, d_hidden[curr], d_cell], axis=1
                )
                if prev:
                    d_hidden[prev] += d_gates[curr] @ recurrent_weights.T
                    d_cells[prev] = d_cell * forget_gate[curr]
            gradients[f"{direction}_input"] = inputs[order].T @ d_gates
            gradients[f"{direction}_state"] = prev_hidden.T @ d_gates
            gradients[f"{direction}_bias"] = d_gates.sum(axis=0)
            gradients[f"{direction}_output"] = d_logits[order] @ hidden
        return gradients

    def _forward(
        self, inputs: np.ndarray, lengths: Sequence[int]
    ) -> tuple[np.ndarray, list, dict]:
        orders, steps = _build_packed_indices(np.asarray(lengths, np.int64))
        logits = np.full(len(inputs), self.weights["output_bias"][0])
        cache = {}
        n = self.n_hidden
        for direction, order in zip(_DIRECTIONS, orders):
            recurrent_weights = self.weights[f"{direction}_state"]
            gates = (
                inputs[order] @ self.weights[f"{direction}_input"]
                + self.weights[f"{direction}_bias"]
            )
            cells, hidden = np.empty((2, len(order), n), gates.dtype)
            for curr, prev in steps:
                gate = gates[curr]
                if prev:
                    gate += hidden[prev] @ recurrent_weights
                gate[:, : 3 * n], gate[:, 3 * n :] = _sigmoid(
                    gate[:, : 3 * n]
                ), np.tanh(gate[:, 3 * n :])
                cells[curr] = gate[:, :n] * gate[:, 3 * n :] + (
                    gate[:, n : 2 * n] * cells[prev] if prev else 0
                )
                hidden[curr] = gate[:, 2 * n : 3 * n] * np.tanh(cells[curr])
            logits[order] += hidden @ self.weights[f"{direction}_output"]
            cache[direction] = order, gates, cells, hidden
        return _sigmoid(logits), steps, cache


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _build_packed_indices(
    lengths: np.ndarray,
) -> tuple[tuple[np.ndarray, np.ndarray], list[tuple[slice, slice | None]]]:
    """Return the packed row indices for each direction, and the current and previous row slices for each time step."""
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    sequence_ids = longest_first[ranges(np.zeros_like(batch_sizes), batch_sizes)]
    step = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    offsets = sizes_to_offsets(lengths)
    slices = [
        slice(*bounds) for bounds in pairwise(sizes_to_offsets(batch_sizes).tolist())
    ]
    prev_slices = [
        slice(prev.start, prev.start + curr.stop - curr.start)
        for prev, curr in pairwise(slices)
    ]
    return (offsets[sequence_ids] + step, offsets[sequence_ids + 1] - 1 - step), list(
        zip(slices, [None, *prev_slices])
    )
