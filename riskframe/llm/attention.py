"""A single causal self-attention block in NumPy that predicts a class at each window position.

Input and position embeddings pass through masked attention with a residual connection, a ReLU
hidden layer and a softmax. The model is deliberately small because both training and inference run
on CPUs over every token of a corpus.
"""

import math
from typing import NamedTuple

import numpy as np

from riskframe.llm.optimiser import Shapes, count_weights, named_views

# Logits are base 2. They are clipped to this magnitude instead of subtracting the row maximum.
_MAX_SCORE = 40.0


class Architecture(NamedTuple):
    n_inputs: int = 1_024
    n_classes: int = 64
    window: int = 32
    width: int = 16
    hidden: int = 32

    @property
    def shapes(self) -> Shapes:
        return {
            "inputs": (self.n_inputs, self.width),
            "positions": (self.window, self.width),
            # With one head, the query/key and value/output projections each fuse into one matrix.
            "query_key": (self.width, self.width),
            "value": (self.width, self.width),
            "hidden": (self.width, self.hidden),
            "output": (self.hidden, self.n_classes),
        }

    def initial_weights(self, class_priors: np.ndarray, seed: int = 0) -> np.ndarray:
        """Return small random weights, with the output layer set to predict the class priors."""
        vector = (
            np.random.default_rng(seed)
            .normal(0, 0.25, count_weights(self.shapes))
            .astype("f4")
        )
        output = named_views(vector, self.shapes)["output"]
        output[:] = 0
        output[0] = np.log2(class_priors / class_priors.max() + 1e-8)
        return vector


class _Activations(NamedTuple):
    """Activations shaped [window, position, ...], except ``keys`` (``embedded`` transposed)."""

    embedded: np.ndarray
    keys: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    attention_scale: np.ndarray
    attended: np.ndarray
    mixed: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray
    total_odds: np.ndarray


class AttentionNetwork:
    """Attention network backed by a flat weight vector. Inputs and targets are [window, position].

    Matrices are multiplied per window, since BLAS has its fastest kernels for matrices that small.
    """

    def __init__(self, architecture: Architecture, vector: np.ndarray) -> None:
        window = architecture.window
        width = architecture.width
        self._weights = named_views(vector, architecture.shapes)
        self._gradient = np.empty_like(vector)
        self._gradients = named_views(self._gradient, architecture.shapes)
        self._visible = np.tri(window, dtype=vector.dtype)
        # A matmul with ones reduces a short axis much faster than ``sum``.
        self._window_ones = np.ones((window, width), vector.dtype)
        self._class_ones = np.ones(architecture.n_classes, vector.dtype)
        self._zeros = np.zeros((window, architecture.hidden), vector.dtype)
        # Scatter-add costs the same for complex numbers, so pack two weights into each element.
        self._scattered = vector.dtype if width % 2 else np.result_type(vector, 1j)
        packed_grads = self._gradients["inputs"].view(self._scattered)
        self._input_cells = np.arange(packed_grads.size).reshape(packed_grads.shape)

    def log_probabilities(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each target, given the inputs up to its position.

        If there are fewer targets than inputs, they align with the last positions of each window.
        """
        activations = self._forward(inputs, inputs.shape[1] - targets.shape[1])
        return np.log(
            activations.odds.take(self._cells_of(targets)) / activations.total_odds
        )

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood of targets selected by ``mask``.

        The returned buffer is overwritten by the next call.
        """
        activations = self._forward(inputs, 0)
        weights = self._weights
        grads = self._gradients
        n_chunks = math.gcd(inputs.size, 8)
        chunked_shape = n_chunks, inputs.size // n_chunks, -1

        def backward(name: str, x: np.ndarray, d_out: np.ndarray) -> np.ndarray:
            """Store a linear layer's weight gradient and return its input gradient."""
            np.add.reduce(
                x.reshape(chunked_shape).mT @ d_out.reshape(chunked_shape),
                out=grads[name],
            )
            return d_out @ weights[name].T.copy()

        loss_scale = math.log(2) / max(int(np.count_nonzero(mask)), 1)
        d_logits = activations.odds
        d_logits.ravel()[self._cells_of(targets)] -= activations.total_odds
        d_logits *= (loss_scale / activations.total_odds * mask)[..., None]
        d_hidden = backward("output", activations.hidden, d_logits)
        d_hidden *= activations.hidden > 0
        d_hidden[..., 0] = 0
        d_embedded = backward("hidden", activations.mixed, d_hidden)

        d_attended = backward("value", activations.attended, d_embedded)
        d_attended /= activations.attention_scale
        d_embedded += activations.attention.mT @ d_attended
        d_attended *= math.log(2)
        d_attn_scores = d_attended @ activations.keys
        d_attn_scores -= (
            d_attended * activations.attended
        ) @ self._window_ones.reshape(-1, inputs.shape[1])
        d_attn_scores *= activations.attention
        d_embedded += backward(
            "query_key", activations.embedded, d_attn_scores @ activations.embedded
        )
        d_embedded += d_attn_scores.mT @ activations.queries

        np.add.reduce(d_embedded, out=grads["positions"])
        grads["inputs"].fill(0)
        indices = self._input_cells.take(inputs, axis=0)
        sums, updates = (
            grad.ravel().view(self._scattered) for grad in (grads["inputs"], d_embedded)
        )
        np.add.at(sums, indices.ravel(), updates)
        return self._gradient

    def _forward(self, inputs: np.ndarray, start_pos: int) -> _Activations:
        """Run the forward pass from ``start_pos`` onward. Earlier positions are only attended to."""
        weights = self._weights
        embedded = weights["inputs"].take(inputs, axis=0)
        embedded += weights["positions"]
        keys = embedded.mT.copy()
        queries = embedded[:, start_pos:] @ weights["query_key"]
        attention = _exponentiate_scores(queries @ keys)
        attention *= self._visible[start_pos:]
        attended = attention @ embedded
        scale = attention @ self._window_ones
        attended /= scale
        mixed = attended @ weights["value"]
        mixed += embedded[:, start_pos:]
        hidden = mixed @ weights["hidden"]
        np.maximum(hidden, self._zeros[start_pos:], out=hidden)
        # The first hidden unit is constant, so its output weights act as the per-class bias.
        hidden[..., 0] = 1
        exp_logits = _exponentiate_scores(hidden @ weights["output"])
        attn_state = embedded, keys, queries, attention, scale, attended
        return _Activations(
            *attn_state, mixed, hidden, exp_logits, exp_logits @ self._class_ones
        )

    def _cells_of(self, targets: np.ndarray) -> np.ndarray:
        n_classes = len(self._class_ones)
        return (
            np.arange(0, targets.size * n_classes, n_classes).reshape(targets.shape)
            + targets
        )


def _exponentiate_scores(scores: np.ndarray) -> np.ndarray:
    if max(scores.max(), -scores.min()) > _MAX_SCORE:
        scores.clip(-_MAX_SCORE, _MAX_SCORE, out=scores)
    return np.exp2(scores, out=scores)
