"""Split finding and leaf value computation from aggregated gradients."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from riskframe.models.boosting.histograms import HistogramRequest, Sums, sum_by_cell
from riskframe.models.boosting.trees import Binning, Level, BoostingRound

_MIN_GAIN = 1e-6
_MIN_HESSIAN = 1e-6


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for gradient-boosted trees, using the conventional names."""

    n_estimators: int = 300
    max_depth: int = 6
    learning_rate: float = 0.1
    subsample: float = 1.0
    colsample_bytree: float = 1.0
    colsample_bylevel: float = 1.0
    colsample_bynode: float = 1.0
    min_child_weight: float = 1
    gamma: float = 0.0
    reg_alpha: float = 0.0
    reg_lambda: float = 1.0
    max_delta_step: float = 0
    max_bins: int = 32
    seed: int = 42

    def __post_init__(self) -> None:
        if self.n_estimators < 1 or self.learning_rate <= 0:
            raise ValueError("n_estimators and learning_rate must be positive.")
        if not (1 <= self.max_depth <= 12 and 2 <= self.max_bins <= 255):
            raise ValueError(
                "max_depth must be from 1 to 12, and max_bins from 2 to 255."
            )
        colsample_rates = (
            self.colsample_bytree,
            self.colsample_bylevel,
            self.colsample_bynode,
        )
        if not all(0 < rate <= 1 for rate in (self.subsample, *colsample_rates)):
            raise ValueError(
                "The shares of rows and columns must be above 0 and at most 1."
            )


class Problem(NamedTuple):
    """Training set metadata needed to build trees."""

    binning: Binning
    n_classes: int
    n_rows: int

    @property
    def grain(self) -> float:
        """Gradient quantisation step. Keeps sums exact and order-independent up to 2**28 rows."""
        return 2.0 ** min(self.n_rows.bit_length() - 52, -24)


class _SplitCandidates(NamedTuple):
    """Candidate splits, with each node's position in the sums and its right child's totals."""

    place: np.ndarray
    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    right: np.ndarray
    gain: np.ndarray


class RoundBuilder:
    """Builds the trees of one boosting round, one level per pass."""

    def __init__(
        self, round_index: int, settings: TreeSettings, problem: Problem
    ) -> None:
        n_trees = problem.n_classes
        self._settings, self._problem = settings, problem
        self._random = np.random.default_rng([settings.seed, round_index])
        self._lottery = self._random.integers(
            2**64, size=n_trees, dtype=np.uint64
        ) | np.uint64(1)
        all_features = np.ones((n_trees, problem.binning.n_features), bool)
        self._tree_features = self._draw(all_features, settings.colsample_bytree)
        self._tree_numbers = _mask_to_padded_indices(
            self._tree_features[:, : len(problem.binning.cuts)]
        )
        self._cells_per_node = (
            len(problem.binning.category_sizes) * problem.binning.n_category_bins
        )
        self._lightest = max(settings.min_child_weight, _MIN_HESSIAN)
        self._levels: list[Level] = []
        self._is_open = self._is_summed = np.ones(n_trees, bool)
        self._totals = np.zeros(n_trees, complex)
        self._of_parents: Sums | None = None

    @property
    def are_growing(self) -> bool:
        return len(self._levels) < self._settings.max_depth and self._is_summed.any()

    def request(self) -> HistogramRequest:
        """Build the histogram request for the next pass."""
        sample_threshold = np.uint64(int(self._settings.subsample * 2**64) - 1)
        tree_state = tuple(self._levels), self._is_open, self._is_summed
        binning = self._problem.binning
        quant_step = self._problem.grain
        return HistogramRequest(
            binning,
            *tree_state,
            self._tree_numbers,
            self._lottery,
            sample_threshold,
            quant_step
        )

    def grow(self, sums: Sums) -> None:
        """Add the next level using the gradient sums computed for the last request."""
        (nodes,) = self._is_summed.nonzero()
        if self._of_parents is None:
            self._totals = sums.histograms[0].sum(axis=1)
        else:
            nodes = np.concatenate([nodes, nodes ^ 1])
            sums = self._with_siblings(sums, self._of_parents)
        # Prune categories below the minimum child weight, as they cannot reach it at deeper levels.
        has_min_weight = sums.cell_sums.imag >= self._lightest
        sums = Sums(
            sums.histograms, sums.cells[has_min_weight], sums.cell_sums[has_min_weight]
        )
        best = self._best_splits(nodes, sums)

        n_nodes = len(self._totals)
        split_nodes = nodes[best.place]
        level = np.zeros((3, n_nodes), np.int32)
        child_totals = np.zeros((n_nodes, 2), complex)
        level[:, split_nodes] = best.feature, best.low, best.high
        child_totals[split_nodes, 1] = best.right
        child_totals[:, 0] = self._totals - child_totals[:, 1]
        self._levels.append(Level(*level))
        self._totals, self._is_open = child_totals.ravel(), (
            self._levels[-1].high > 0
        ).repeat(2)
        if len(self._levels) < self._settings.max_depth:
            self._choose_summed(nodes, sums, best.place[split_nodes.argsort()])

    def finish(self) -> BoostingRound:
        """Return the finished trees. Leaf values reuse the totals from the last splits."""
        steps = -np.sign(self._totals.real) * self._steps_and_gains(self._totals)[0]
        leaves = (
            steps.reshape(self._problem.n_classes, -1) * self._settings.learning_rate
        )
        return BoostingRound(self._levels, leaves)

    def _choose_summed(
        self, nodes: np.ndarray, sums: Sums, positions: np.ndarray
    ) -> None:
        """Mark each split's lower-weight child for aggregation, unless neither child can split."""
        left_children = 2 * nodes[positions]
        hessians = self._totals.imag
        smaller_children = left_children + (
            hessians[left_children + 1] < hessians[left_children]
        )
        is_needed = self._can_split(smaller_children ^ 1)
        self._is_summed = np.zeros(len(hessians), bool)
        self._is_summed[smaller_children] = is_needed
        self._of_parents = self._of_nodes(sums, positions[is_needed])

    def _can_split(self, nodes: np.ndarray) -> np.ndarray:
        return self._totals.imag[nodes] >= 2 * self._settings.min_child_weight

    def _with_siblings(self, children: Sums, parents: Sums) -> Sums:
        """Append the siblings' sums, derived by histogram subtraction (parent minus child)."""
        n_pairs = children.histograms.shape[1]
        child_sums = np.zeros(len(parents.cells), complex)
        histograms = np.concatenate([children.histograms, parents.histograms], axis=1)
        histograms[:, n_pairs:] -= children.histograms
        if len(children.cells):
            positions = children.cells.searchsorted(parents.cells)
            is_matched = children.cells.take(positions, mode="clip") == parents.cells
            child_sums[is_matched] = children.cell_sums[positions[is_matched]]
        cells = np.concatenate(
            [parents.cells, parents.cells + n_pairs * self._cells_per_node]
        )
        return Sums(
            histograms,
            cells,
            np.concatenate([child_sums, parents.cell_sums - child_sums]),
        )

    def _of_nodes(self, sums: Sums, positions: np.ndarray) -> Sums:
        """Select the sums of the nodes at the given positions and reindex them from 0."""
        new_positions = np.full(sums.histograms.shape[1], -1)
        new_positions[positions] = np.arange(len(positions))
        nodes = sums.cells // self._cells_per_node
        cells = sums.cells + (new_positions[nodes] - nodes) * self._cells_per_node
        is_selected = cells >= 0
        return Sums(
            sums.histograms.take(positions, axis=1),
            cells[is_selected],
            sums.cell_sums[is_selected],
        )

    def _draw(self, feature_mask: np.ndarray, fraction: float) -> np.ndarray:
        """Sample a fraction of the enabled features in each mask row, keeping at least one."""
        if fraction == 1:
            return feature_mask
        sort_keys = self._random.random(feature_mask.shape) + ~feature_mask
        n_sampled = max(1, int(np.count_nonzero(feature_mask[0]) * fraction))
        return sort_keys <= np.sort(sort_keys)[:, n_sampled - 1, None]

    def _best_splits(self, nodes: np.ndarray, sums: Sums) -> _SplitCandidates:
        """Find each node's best split above the minimum gain. Ties go to the lowest feature and bin."""
        settings, depth, (open_nodes,) = (
            self._settings,
            len(self._levels),
            self._is_open.nonzero(),
        )
        level_features = self._draw(self._tree_features, settings.colsample_bylevel)
        node_features = self._draw(
            level_features[open_nodes >> depth], settings.colsample_bynode
        )
        feature_mask = (
            node_features[open_nodes.searchsorted(nodes)]
            & self._can_split(nodes)[:, None]
        )

        totals = self._totals[nodes]
        numeric_features = self._tree_numbers[nodes >> depth]
        numeric_splits = self._number_splits(
            totals, sums.histograms, numeric_features, feature_mask
        )
        categorical_splits = self._category_splits(totals, sums, feature_mask)
        splits = _SplitCandidates(
            *map(np.concatenate, zip(numeric_splits, categorical_splits))
        )
        max_gains = np.zeros(len(nodes))
        first_best = np.full(len(nodes), len(splits.gain))
        np.maximum.at(max_gains, splits.place, splits.gain)
        (tied,) = (splits.gain == max_gains[splits.place]).nonzero()
        np.minimum.at(first_best, splits.place[tied], tied)
        best = first_best[
            max_gains - self._steps_and_gains(totals)[1]
            > max(settings.gamma, _MIN_GAIN)
        ]
        return _SplitCandidates(*(field[best] for field in splits))

    def _number_splits(
        self,
        totals: np.ndarray,
        histograms: np.ndarray,
        features: np.ndarray,
        feature_mask: np.ndarray,
    ) -> _SplitCandidates:
        """Find the best split on each sampled numeric feature in ``features`` [node, histogram]."""
        positions, hist_indices = feature_mask[
            np.arange(len(feature_mask))[:, None], features
        ].nonzero()
        parent_sums = totals[positions, None]
        sums = histograms[hist_indices, positions]
        right_sums = np.subtract(parent_sums, sums.cumsum(axis=1), out=sums)
        gains = self._split_gains(parent_sums, right_sums)
        lows = gains.argmax(axis=1)
        highs = np.full(len(gains), sums.shape[1])
        best = np.arange(len(lows)), lows
        return _SplitCandidates(
            positions,
            features[positions, hist_indices],
            lows,
            highs,
            right_sums[best],
            gains[best],
        )

    def _category_splits(
        self, totals: np.ndarray, sums: Sums, feature_mask: np.ndarray
    ) -> _SplitCandidates:
        """Build one-vs-rest splits that send one category right. Unsampled features get gain 0."""
        binning = self._problem.binning
        positions, cells = np.divmod(sums.cells, self._cells_per_node)
        categorical_indices, bins = np.divmod(cells, binning.n_category_bins)
        features = categorical_indices + len(binning.cuts)
        gains = (
            self._split_gains(totals[positions], sums.cell_sums)
            * feature_mask[positions, features]
        )
        return _SplitCandidates(
            positions, features, bins - 1, bins, sums.cell_sums, gains
        )

    def _split_gains(self, parent: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the children's combined gain, or 0 if either is below the minimum child weight."""
        left = parent - right
        gains = self._steps_and_gains(left)[1] + self._steps_and_gains(right)[1]
        return gains * (np.minimum(left.imag, right.imag) >= self._lightest)

    def _steps_and_gains(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal regularised step size and its gain (twice the loss reduction)."""
        settings = self._settings
        reg_gradient = np.maximum(np.abs(sums.real) - settings.reg_alpha, 0)
        reg_hessian = np.maximum(sums.imag + settings.reg_lambda, _MIN_HESSIAN)
        if not settings.max_delta_step:
            steps = reg_gradient / reg_hessian
            return steps, steps * reg_gradient
        steps = np.minimum(reg_gradient / reg_hessian, settings.max_delta_step)
        return steps, steps * (2 * reg_gradient - reg_hessian * steps)


def _mask_to_padded_indices(mask: np.ndarray) -> np.ndarray:
    """Return each row's set indices in order, padded with unset ones to a common length >= 1."""
    return np.argsort(~mask, kind="stable")[:, : max(1, mask.sum(axis=1).max())]
