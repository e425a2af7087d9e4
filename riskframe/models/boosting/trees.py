"""Feature binning and trees stored as flat arrays for vectorised traversal."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Routing cost model, in units of one vectorised row comparison: the cost of looking up a row's
# split, and the fixed overhead of scanning a column.
_COMPARISONS_PER_LOOKUP = 40
_ROWS_PER_START = 25_000


class Binning(NamedTuple):
    """Bin edges [numeric feature, edge] and the cardinality of each categorical feature."""

    cuts: np.ndarray
    category_sizes: np.ndarray

    @property
    def n_features(self) -> int:
        return len(self.cuts) + len(self.category_sizes)

    @property
    def n_bins(self) -> int:
        return self.cuts.shape[1] + 1

    @property
    def n_category_bins(self) -> int:
        return int(self.category_sizes.max(initial=0)) + 1

    def bins(self, values: np.ndarray) -> np.ndarray:
        """Convert values [row, feature], numeric first and then categorical, to bins [feature, row].

        A numeric value's bin is the number of edges below it. Category index i maps to bin i + 1,
        so -1 maps to bin 0.
        """
        numeric_bins = [
            np.searchsorted(edges, column) for edges, column in zip(self.cuts, values.T)
        ]
        dtype = np.min_scalar_type(max(self.n_bins, self.n_category_bins))
        return np.vstack([*numeric_bins, values.T[len(numeric_bins) :] + 1]).astype(
            dtype, order="C"
        )


class Level(NamedTuple):
    """The splits of all trees at one depth. Node i has children 2i and 2i + 1 in the next level.

    A row goes right if ``low < bin <= high`` for the node's feature. A node without a split has
    both bounds set to 0, so all its rows go left.
    """

    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray


def route(levels: Sequence[Level], nodes: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Route rows from ``nodes`` through ``levels`` and return the nodes reached [tree, row]."""
    shape = len(nodes), bins.shape[1]
    for level in levels:
        n_comparisons = np.count_nonzero(level.high) * (shape[1] + _ROWS_PER_START)
        has_few_splits = n_comparisons < _COMPARISONS_PER_LOOKUP * shape[0] * shape[1]
        nodes = (_route_by_split if has_few_splits else _route_by_row)(
            level, nodes, bins
        )
    return nodes if nodes.shape == shape else np.broadcast_to(nodes, shape)


def _route_by_row(level: Level, nodes: np.ndarray, bins: np.ndarray) -> np.ndarray:
    nodes, n_rows = nodes.astype(np.intp, copy=False), bins.shape[1]
    values = bins.take(
        (level.feature * np.intp(n_rows)).take(nodes) + np.arange(n_rows)
    )
    low, high = (
        bound.astype(bins.dtype).take(nodes) for bound in (level.low, level.high)
    )
    return 2 * nodes + ((values > low) & (values <= high))


def _route_by_split(level: Level, nodes: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Route rows down one level using whole-column comparisons on narrow integer types."""
    nodes = nodes.astype(np.min_scalar_type(2 * len(level.high) - 1), copy=False)
    if nodes.shape[1] != bins.shape[1]:
        nodes = np.full((len(nodes), bins.shape[1]), nodes)
    goes_right = np.zeros(nodes.shape, bool)
    split_nodes = np.flatnonzero(level.high)
    nodes_per_tree = len(level.high) // len(nodes)
    tree_views = list(zip(nodes, goes_right))
    splits = (field[split_nodes].tolist() for field in level)
    for node, feature, low, high in zip(split_nodes.tolist(), *splits):
        tree_nodes, tree_goes_right = tree_views[node // nodes_per_tree]
        # Bins are unsigned, so those up to ``low`` wrap around to large values.
        in_range = bins[feature] - (low + 1) < high - low
        in_range &= tree_nodes == node
        tree_goes_right |= in_range
    return nodes + nodes + goes_right.view(np.uint8)


def log_softmax(margins: np.ndarray) -> np.ndarray:
    """Convert margins [class, row] to log probabilities."""
    shifted = margins - margins.max(axis=0)
    return shifted - np.log(np.exp(shifted).sum(axis=0))


@dataclass(frozen=True)
class BoostingRound:
    """The finished trees of one boosting round, one per class, with ``leaves`` [class, leaf]."""

    levels: Sequence[Level]
    leaves: np.ndarray

    def step(self, bins: np.ndarray) -> np.ndarray:
        """Return this round's contribution to the margins [class, row]."""
        return self.leaves.take(
            route(self.levels, np.arange(len(self.leaves))[:, None], bins)
        )


def margins(rounds: Sequence[BoostingRound], bins: np.ndarray) -> np.ndarray:
    """Sum the margin contributions of one or more rounds."""
    return sum(boosting_round.step(bins) for boosting_round in rounds)
