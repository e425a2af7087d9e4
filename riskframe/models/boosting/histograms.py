"""Per-task aggregation of gradients by tree node, feature and bin for a single pass.

Each gradient and its hessian are packed into one complex number, so one scatter-add sums both.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import cache
from itertools import batched
from typing import NamedTuple

import numpy as np

from riskframe.models.boosting.trees import (
    Binning,
    Level,
    BoostingRound,
    log_softmax,
    route,
)

_DENSE_CELLS_PER_VALUE = 4
_ROWS_PER_PAIRED_CELL = 4


class Block(NamedTuple):
    """A batch of rows along the last axis. Validation rows have weight 0 and are not trained on."""

    bins: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    random_keys: np.ndarray
    margins: np.ndarray


class HistogramRequest(NamedTuple):
    """Specifies the gradient sums needed to grow the next level of a round's trees.

    Only the nodes in ``is_summed`` are aggregated, and numeric features are limited to each tree's
    ``numbers`` [tree, histogram]. A tree samples the rows whose random key, multiplied by its
    ``lottery`` value, is at most ``highest_ticket``, so the sample is deterministic across passes
    and task retries. Gradients are quantised to multiples of ``grain``.
    """

    binning: Binning
    levels: Sequence[Level]
    is_open: np.ndarray
    is_summed: np.ndarray
    numbers: np.ndarray
    lottery: np.ndarray
    highest_ticket: np.uint64
    grain: float


class Sums(NamedTuple):
    """Dense histograms [tree's numeric feature, aggregated node, bin] and sparse categorical sums.

    ``cells`` holds the flat index of each non-empty (aggregated node, categorical feature, bin).
    """

    histograms: np.ndarray
    cells: np.ndarray
    cell_sums: np.ndarray

    def merge(self, other: "Sums") -> "Sums":
        cells = np.r_[self.cells, other.cells]
        values = np.r_[self.cell_sums, other.cell_sums]
        return Sums(self.histograms + other.histograms, *sum_by_cell(cells, values))


class Outcome(NamedTuple):
    """A round's validation metrics: total log loss and flat confusion matrix [actual, predicted]."""

    loss: float
    confusion: np.ndarray

    def merge(self, other: "Outcome") -> "Outcome":
        return Outcome(self.loss + other.loss, self.confusion + other.confusion)


class BlockState:
    """Training state of a block. Caches gradients and node assignments between levels."""

    def __init__(self, block: Block) -> None:
        self.block = block
        self.n_valid = int(np.count_nonzero(block.weights == 0))
        self._trees = np.arange(len(block.margins))[:, None]
        self._start_round()

    def _start_round(self) -> None:
        self._gradients: np.ndarray | None = None
        self._is_drawn: np.ndarray | None = None
        self._depth, self._nodes = 0, self._trees

    def advance(self, finished_round: BoostingRound) -> Outcome:
        """Update the margins with a finished round and return the validation metrics."""
        leaves = route(
            finished_round.levels[self._depth :], self._nodes, self.block.bins
        )
        self.block = self.block._replace(
            margins=self.block.margins + finished_round.leaves.take(leaves)
        )
        self._start_round()
        return self.outcome()

    def outcome(self) -> Outcome:
        """Compute validation metrics from the current margins."""
        block, n_classes = self.block, len(self._trees)
        val_rows = np.flatnonzero(block.weights == 0)
        labels = block.labels[val_rows]
        log_probs = log_softmax(block.margins.take(val_rows, axis=1))
        confusion = np.bincount(
            labels * n_classes + log_probs.argmax(axis=0), minlength=n_classes**2
        )
        return Outcome(
            -float(log_probs[labels, np.arange(len(val_rows))].sum()), confusion
        )

    def sums(self, request: HistogramRequest) -> Sums:
        if self._is_drawn is None:
            row_hashes = request.lottery[:, None] * self.block.random_keys
            self._is_drawn = (row_hashes <= request.highest_ticket) & (
                self.block.weights != 0
            )
        return (
            self._sums_below(request)
            if request.levels
            else self._sums_at_roots(request)
        )

    def _sums_at_roots(self, request: HistogramRequest) -> Sums:
        """Aggregate whole columns without filtering, since every root contains all rows."""
        block = self.block
        binning = request.binning
        log_probs = log_softmax(self.block.margins)
        weights = self._is_drawn * block.weights
        self._gradients = _gradients(
            log_probs, block.labels == self._trees, weights, request.grain
        )
        category_bins = block.bins[len(binning.cuts) :]
        histograms = _build_histograms(
            request, block.bins, log_probs.size, self._add_to_roots
        )
        category_sums = np.zeros(
            (len(log_probs), len(category_bins), binning.n_category_bins), complex
        )
        for feature, column in enumerate(category_bins):
            self._add_to_roots(category_sums[:, feature], [column] * len(log_probs))
        nonzero = np.flatnonzero(category_sums != 0)
        return Sums(histograms, nonzero, category_sums.take(nonzero))

    def _add_to_roots(self, sums: np.ndarray, columns: Sequence[np.ndarray]) -> None:
        for tree, column in enumerate(columns):
            if tree == 0 or column is not columns[tree - 1]:
                cells = column.astype(np.intp)
            np.add.at(sums[tree], cells, self._gradients[tree])

    def _sums_below(self, request: HistogramRequest) -> Sums:
        bins, binning = self.block.bins, request.binning
        self._nodes = route(request.levels[self._depth :], self._nodes, bins)
        self._depth = len(request.levels)
        is_selected = request.is_summed.take(self._nodes) & self._is_drawn
        rows_by_tree = [row_mask.nonzero()[0] for row_mask in is_selected]

        def gather_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
            return np.concatenate(list(map(np.ndarray.take, columns, rows_by_tree)))

        if self._gradients is None:
            gradients = np.concatenate(
                [
                    self._of_rows(tree, rows, request.grain)
                    for tree, rows in enumerate(rows_by_tree)
                ]
            )
        else:
            gradients = gather_rows(self._gradients)
        positions = (request.is_summed.cumsum() - 1).take(gather_rows(self._nodes))
        get_offsets = cache(lambda cells_per_node: positions * cells_per_node)

        def add_to_nodes(sums: np.ndarray, columns: Sequence[np.ndarray]) -> None:
            np.add.at(
                sums.ravel(),
                get_offsets(sums.shape[1]) + gather_rows(columns),
                gradients,
            )

        histograms = _build_histograms(request, bins, len(positions), add_to_nodes)
        category_bins = bins[len(binning.cuts) :].take(
            np.concatenate(rows_by_tree), axis=1
        )
        node_feature_ids = (
            positions * len(category_bins) + np.arange(len(category_bins))[:, None]
        )
        cells = node_feature_ids * binning.n_category_bins + category_bins
        return Sums(
            histograms,
            *sum_by_cell(cells.ravel(), np.tile(gradients, len(category_bins)))
        )

    def _of_rows(self, tree: int, rows: np.ndarray, quant_step: float) -> np.ndarray:
        """Compute one tree's gradients for the given rows only."""
        block = self.block
        log_probs = log_softmax(block.margins.take(rows, axis=1))[tree]
        return _gradients(
            log_probs,
            block.labels.take(rows) == tree,
            block.weights.take(rows),
            quant_step,
        )


def _gradients(
    log_probs: np.ndarray, is_label: np.ndarray, weights: np.ndarray, quant_step: float
) -> np.ndarray:
    """Compute weighted log loss derivatives, bounding the full hessian by twice its diagonal."""
    probs = np.exp(log_probs)
    scaled_weights = weights / quant_step
    gradients = np.empty(log_probs.shape, complex)
    gradients.real = np.rint((probs - is_label) * scaled_weights) * quant_step
    gradients.imag = np.rint(2 * probs * (1 - probs) * scaled_weights) * quant_step
    return gradients


def _build_histograms(
    request: HistogramRequest,
    bins: np.ndarray,
    n_gradients: int,
    scatter_add: Callable[[np.ndarray, Sequence[np.ndarray]], None],
) -> np.ndarray:
    """Build histograms for each tree's numeric features.

    ``scatter_add`` accumulates gradients into sums [node, cell] at the given cells [tree, row].
    When nodes have enough rows to fill a joint histogram, two features share one scatter-add.
    """
    n_nodes = np.count_nonzero(request.is_summed)
    n_bins = request.binning.n_bins
    features = request.numbers.T.tolist()
    histograms = np.zeros((len(features), n_nodes, n_bins), complex)
    batch_size = 2 if n_gradients >= _ROWS_PER_PAIRED_CELL * n_nodes * n_bins**2 else 1
    columns = list(bins)
    for first, *second in batched(range(len(features)), batch_size):
        if second:
            pairs = list(zip(features[first], features[second[0]]))
            cells = {
                (a, b): columns[a] * np.uint16(n_bins) + columns[b]
                for a, b in set(pairs)
            }
            joint = np.zeros((n_nodes, n_bins, n_bins), complex)
            scatter_add(
                joint.reshape(n_nodes, n_bins**2), [cells[pair] for pair in pairs]
            )
            histograms[first], histograms[second[0]] = joint.sum(axis=2), joint.sum(
                axis=1
            )
        else:
            scatter_add(
                histograms[first], [columns[feature] for feature in features[first]]
            )
    return histograms


def sum_by_cell(cells: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct cells and their nonzero sums. Small index ranges avoid the sort."""
    if cells.max(initial=0) < _DENSE_CELLS_PER_VALUE * len(cells):
        distinct = np.arange(cells.max() + 1)
        inverse = cells
    else:
        distinct, inverse = np.unique(cells, return_inverse=True)
    sums = np.zeros(len(distinct), complex)
    np.add.at(sums, inverse, values)
    nonzero = np.flatnonzero(sums != 0)
    return distinct[nonzero], sums[nonzero]
