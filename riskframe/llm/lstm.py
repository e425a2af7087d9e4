"""A NumPy bidirectional LSTM that outputs one logit per element for a batch of sequences.

Sequences are concatenated into one matrix and processed together, longest first. Each time step is
a single matrix multiplication over the active sequences, with no padding or truncation.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from riskframe.llm.optimiser import count_weights, named_views
from riskframe.llm.words import sizes_to_offsets

# Bound the forget gate so cell states cannot drift on sequences longer than those seen in training.
_MAX_FORGET_GATE = 0.9


class _Step(NamedTuple):
    """Activations for one time step in both directions, shaped [direction, sequence, ...]."""

    rows: np.ndarray
    read: np.ndarray
    gates: np.ndarray
    candidate: np.ndarray
    cell_before: np.ndarray
    squashed_cell: np.ndarray
    state: np.ndarray


class BidirectionalLstm:
    """LSTM weights with forward and backward passes. Keep one input constant to act as the bias."""

    def __init__(self, n_inputs: int, n_units: int = 16, seed: int = 0) -> None:
        self._n_units = n_units
        self._shapes = {
            "gates": (2, n_inputs + n_units, 4 * n_units),
            "output": (2, n_units, 1),
        }
        initial_weights = np.random.default_rng(seed).normal(
            0, 0.1, count_weights(self._shapes)
        )
        self.vector = initial_weights.astype(np.float32)

    def logits(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return one logit per row of ``inputs``, conditioned on the row's entire sequence."""
        return self._read_out(self._steps(inputs, lengths), len(inputs))

    def gradient(
        self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean logistic loss by backpropagation through time."""
        weights = named_views(self.vector, self._shapes)
        flat_grad = np.zeros_like(self.vector)
        grads = named_views(flat_grad, self._shapes)
        steps = list(self._steps(inputs, lengths))
        d_logits = (_sigmoid(self._read_out(steps, len(inputs))) - labels) / len(labels)
        recurrent_weights = weights["gates"][:, -self._n_units :].mT
        d_states, d_cells = np.zeros(
            (2, 2, len(lengths), self._n_units), flat_grad.dtype
        )
        for step in reversed(steps):
            active = slice(step.rows.shape[1])
            d_logit = d_logits[step.rows][..., None]
            grads["output"] += step.state.mT @ d_logit
            in_gate, forget_gate, out_gate = self._thirds(step.gates)
            d_state = d_states[:, active] + d_logit * weights["output"].mT
            d_cell = d_cells[:, active] + d_state * out_gate * (
                1 - step.squashed_cell**2
            )
            gate_grads = (
                d_cell * step.candidate,
                d_cell * step.cell_before,
                d_state * step.squashed_cell,
            )
            d_gates = np.concatenate(gate_grads, axis=2) * step.gates * (1 - step.gates)
            d_preacts = np.concatenate(
                [d_gates, d_cell * in_gate * (1 - step.candidate**2)], axis=2
            )
            grads["gates"] += step.read.mT @ d_preacts
            d_states[:, active] = d_preacts @ recurrent_weights
            d_cells[:, active] = _MAX_FORGET_GATE * d_cell * forget_gate
        return flat_grad

    def _steps(self, inputs: np.ndarray, lengths: np.ndarray) -> Iterator[_Step]:
        weights = named_views(self.vector, self._shapes)["gates"]
        n_units = self._n_units
        order = np.argsort(-lengths, kind="stable")
        offsets = sizes_to_offsets(lengths)
        rows = np.array([offsets[order], offsets[order + 1] - 1])
        stride = np.array([[1], [-1]])
        state = cell = np.zeros((2, len(lengths), n_units), weights.dtype)
        for n_active in len(lengths) - np.bincount(lengths).cumsum()[:-1]:
            rows = rows[:, :n_active]
            prev_cell = _MAX_FORGET_GATE * cell[:, :n_active]
            step_inputs = np.concatenate([inputs[rows], state[:, :n_active]], axis=2)
            preacts = step_inputs @ weights
            gates = _sigmoid(preacts[..., :-n_units])
            candidate = np.tanh(preacts[..., -n_units:])
            in_gate, forget_gate, out_gate = self._thirds(gates)
            cell = forget_gate * prev_cell + in_gate * candidate
            tanh_cell = np.tanh(cell)
            state = out_gate * tanh_cell
            yield _Step(
                rows, step_inputs, gates, candidate, prev_cell, tanh_cell, state
            )
            rows = rows + stride

    def _read_out(
        self, steps: Iterator[_Step] | list[_Step], n_rows: int
    ) -> np.ndarray:
        weights = named_views(self.vector, self._shapes)["output"]
        logits_by_direction = np.zeros((2, n_rows), weights.dtype)
        for step in steps:
            logits_by_direction[[[0], [1]], step.rows] = (step.state @ weights)[..., 0]
        return logits_by_direction.sum(axis=0)

    def _thirds(self, gates: np.ndarray) -> Iterator[np.ndarray]:
        return (
            gates[..., i * self._n_units : (i + 1) * self._n_units] for i in range(3)
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
