"""Random forest training (Breiman, 2001) from class histograms aggregated with Spark.

Each tree is fitted on a Poisson bootstrap sample. Each node samples sqrt(n) of the n numeric and
one-hot columns, and uses the split with the largest decrease in weighted Gini impurity.

All trees are grown together, one level per pass. Tasks count their rows by node, column, class and
bin; the counts are shuffled by tree, and the reduce task for each tree splits its nodes.
Counts are integers and sampling is seeded, so the trees do not depend on partitioning.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, Broadcast

from riskframe.models.boosting.histograms import Block
from riskframe.models.boosting.trees import Binning, Level
from riskframe.models.memory import reuse_freed_memory

_MIN_GAIN = 1e-12
_TINY = np.finfo(float).tiny
_BYTES_PER_COUNT = 8
_FILTER_SLOTS_PER_KEY = 16

# One bit-packed split costs as much as this many row lookups. A row's path must fit in a byte.
_LOOKUPS_PER_PACKED_SPLIT = 600
_MAX_PACKED_LEVELS = 7
_MAX_CACHED_SPLITS = 768

# Lookup table of Poisson bootstrap counts, indexed by the high bits of a row's hashed random key.
_POISSON_TABLE_BITS = 16
_POISSON_TABLE = np.searchsorted(
    np.cumsum([1 / (math.e * math.factorial(k)) for k in range(12)]),
    (np.arange(2**_POISSON_TABLE_BITS) + 0.5) / 2**_POISSON_TABLE_BITS,
).astype(np.uint8)


class Tree(NamedTuple):
    """Tree nodes in level order, with weighted class proportions in ``shares`` [node, class].

    A row goes to node ``left + 1`` if its feature bin is in the interval ``(low, high]``, and to
    ``left`` otherwise. For a leaf, both bounds are 0 and ``left`` points to the leaf itself.
    """

    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    left: np.ndarray
    shares: np.ndarray

    def route(
        self,
        bins: np.ndarray,
        rows: np.ndarray,
        depth: int,
        nodes: np.ndarray | None = None,
    ) -> np.ndarray:
        """Route ``rows`` of bins [feature, row] down ``depth`` levels from the root or ``nodes``."""
        offsets = self.feature * np.intp(bins.shape[1])
        left = self.left.astype(np.intp)
        nodes = np.zeros(len(rows), np.intp) if nodes is None else nodes
        for _ in range(depth):
            values = bins.take(offsets.take(nodes) + rows)
            goes_right = (values > self.low.take(nodes)) & (
                values <= self.high.take(nodes)
            )
            nodes = left.take(nodes) + goes_right
        return nodes


class TreeRouter:
    """Routes the rows of bins [feature, row] through multiple trees.

    In the top levels, where there are few nodes, node membership is stored as a bitmask. Split
    bitmasks are cached and reused across trees.
    """

    def __init__(self, bins: np.ndarray) -> None:
        self._bins = bins
        self._everyone = np.packbits(np.ones(bins.shape[1], bool))
        self._right_side = lru_cache(_MAX_CACHED_SPLITS)(partial(_right_side, bins))

    def route(self, tree: Tree, rows: np.ndarray, depth: int) -> np.ndarray:
        """Return the node that each row reaches within ``depth`` levels."""
        break_even_depth = (len(rows) // _LOOKUPS_PER_PACKED_SPLIT).bit_length()
        packed_depth = min(depth, break_even_depth, _MAX_PACKED_LEVELS)
        fields = tree.feature, tree.low, tree.high, tree.left
        splits = list(zip(*(field[: 2**packed_depth].tolist() for field in fields)))
        paths, frontier = np.zeros(self._bins.shape[1], np.uint8), {
            0: (0, self._everyone)
        }
        for _ in range(packed_depth):
            went_right = np.zeros_like(self._everyone)
            next_frontier = {}
            for path, (node, row_mask) in frontier.items():
                feature, low, high, left = splits[node]
                if high:
                    right_mask = row_mask & self._right_side(feature, low, high)
                    went_right |= right_mask
                    next_frontier[2 * path + 1], row_mask = (
                        left + 1,
                        right_mask,
                    ), row_mask ^ right_mask
                next_frontier[2 * path] = left, row_mask
            paths, frontier = (
                paths + paths + np.unpackbits(went_right, count=len(paths)),
                next_frontier,
            )
        node_by_path = np.zeros(2**packed_depth, np.intp)
        node_by_path[list(frontier)] = [node for node, _ in frontier.values()]
        return tree.route(
            self._bins, rows, depth - packed_depth, node_by_path.take(paths.take(rows))
        )


def _right_side(bins: np.ndarray, feature: int, low: int, high: int) -> np.ndarray:
    return np.packbits((bins[feature] > low) & (bins[feature] <= high))


def average_leaf_probabilities(
    trees: Sequence[Tree], depth: int, bins: np.ndarray
) -> np.ndarray:
    """Return class probabilities [row, class], averaged over the leaves that each row reaches."""
    rows = np.arange(bins.shape[1])
    total = np.zeros((bins.shape[1], trees[0].shares.shape[1]))
    router = TreeRouter(bins)
    for tree in trees:
        total += tree.shares.take(router.route(tree, rows, depth), axis=0)
    return total / len(trees)


class _PartialTree(NamedTuple):
    tree: Tree
    open_nodes: np.ndarray


class _Counts(NamedTuple):
    """Histogram counts in a sparse encoding for the shuffle, since most of them are zero."""

    is_filled: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> "_Counts":
        is_nonzero = counts.ravel() > 0
        values = counts.take(np.flatnonzero(is_nonzero))
        return cls(
            np.packbits(is_nonzero),
            values.astype(np.min_scalar_type(values.max(initial=0))),
        )

    def add_to(self, total: np.ndarray) -> None:
        cells = np.flatnonzero(np.unpackbits(self.is_filled).view(bool))
        np.add.at(total.ravel(), cells, self.values.astype(total.dtype))


class _SplitCandidates:
    """The columns sampled for a tree's open nodes, and the layout of their histogram.

    Each class has one cell per node, then one per sampled one-hot column, then one per bin of each
    sampled numeric column. A row is looked up once per categorical feature, regardless of how many
    of its one-hot columns were sampled.
    """

    def __init__(self, columns: np.ndarray, binning: Binning) -> None:
        """``columns`` is [open node, sampled column], ascending, so numeric columns come first."""
        self.n_nodes = len(columns)
        self._n_numbers = len(binning.cuts)
        self._n_bins = binning.n_bins
        self._columns, self._is_number = columns, columns < self._n_numbers
        self._block_starts = np.r_[self._n_numbers, binning.category_sizes].cumsum()
        self._hot_nodes = np.nonzero(~self._is_number)[0]
        self._hot_keys = (
            self._hot_nodes * self._block_starts[-1] + columns[~self._is_number]
        )
        self._n_unbinned = self.n_nodes + len(self._hot_keys)
        numeric_indices = self._is_number.cumsum().reshape(columns.shape) - 1
        self._first_cells = self._n_unbinned + numeric_indices * self._n_bins
        self.n_cells = (
            self._n_unbinned + np.count_nonzero(self._is_number) * self._n_bins
        )

    def cells(
        self, bins: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield indices into ``rows`` and the histogram cells they add to, excluding node totals."""
        indices = np.arange(len(rows))
        active_nodes = nodes
        for i in range(self._is_number.sum(axis=1).max()):
            selected = np.flatnonzero(self._is_number[:, i].take(active_nodes))
            indices = indices.take(selected)
            active_nodes = active_nodes.take(selected)
            offsets = (self._columns[:, i] * bins.shape[1]).take(active_nodes)
            values = bins.take(offsets + rows.take(indices))
            yield indices, self._first_cells[:, i].take(active_nodes) + values

        # Prefilter on the low bits of the sampled keys so that most rows skip the binary search.
        key_filter = np.zeros(
            2 ** (_FILTER_SLOTS_PER_KEY * len(self._hot_keys)).bit_length(), bool
        )
        key_filter[self._hot_keys & (len(key_filter) - 1)] = True
        key_offsets = nodes * self._block_starts[-1]
        for start, column in zip(self._block_starts, bins[self._n_numbers :]):
            values = column.take(rows)
            keys = key_offsets + values + (start - 1)
            indices = np.flatnonzero(
                key_filter.take(keys & (len(key_filter) - 1)) & (values > 0)
            )
            key_indices = np.searchsorted(self._hot_keys, keys.take(indices))
            is_sampled = self._hot_keys.take(key_indices, mode="clip") == keys.take(
                indices
            )
            yield indices[is_sampled], self.n_nodes + key_indices[is_sampled]

    def splits(self, counts: np.ndarray) -> tuple[np.ndarray, Level, np.ndarray]:
        """Return the node, rule and right-child counts [class, split] of every candidate split."""
        _, one_hot_counts, bin_counts = np.split(
            counts, [self.n_nodes, self._n_unbinned], axis=1
        )
        cum_counts = bin_counts.reshape(len(counts), -1, self._n_bins).cumsum(axis=2)
        right_counts = np.hstack(
            [
                (cum_counts[..., -1:] - cum_counts).reshape(len(counts), -1),
                one_hot_counts,
            ]
        )
        numeric_cols = self._columns[self._is_number]
        one_hot_cols = self._columns[~self._is_number]
        blocks = np.searchsorted(self._block_starts, one_hot_cols, side="right") - 1
        slots = one_hot_cols - self._block_starts[blocks]
        rules = Level(
            np.r_[numeric_cols.repeat(self._n_bins), self._n_numbers + blocks],
            np.r_[np.tile(np.arange(self._n_bins), len(numeric_cols)), slots],
            np.r_[np.full(bin_counts.shape[1], self._n_bins), slots + 1],
        )
        nodes = np.r_[
            np.nonzero(self._is_number)[0].repeat(self._n_bins), self._hot_nodes
        ]
        return nodes, rules, right_counts


@dataclass(frozen=True)
class ForestBuilder:
    """Grows trees on binned, class-weighted rows."""

    binning: Binning
    class_weights: np.ndarray
    seed: int

    def grow(
        self, blocks: RDD, n_trees: int, max_depth: int, bytes_per_task: int
    ) -> list[Tree]:
        """Run one Spark job per level, until ``max_depth`` or until no node is left to split."""
        partial_trees = dict.fromkeys(range(n_trees), self._seedling())
        for depth in range(max_depth):
            active_trees = {
                idx: tree for idx, tree in partial_trees.items() if len(tree.open_nodes)
            }
            if not active_trees:
                break
            n_bytes = self._bytes_per_node * sum(
                len(tree.open_nodes) for tree in active_trees.values()
            )
            n_tasks = max(
                blocks.getNumPartitions(), math.ceil(n_bytes / bytes_per_task)
            )
            broadcast_trees = blocks.context.broadcast(active_trees)
            counts_rdd = blocks.mapPartitions(
                partial(self._count_all, broadcast_trees, depth)
            )
            grouped_rdd = counts_rdd.groupByKey(min(n_tasks, len(active_trees)))
            trees_rdd = grouped_rdd.map(
                partial(self._add_level, broadcast_trees, depth)
            )
            partial_trees.update(trees_rdd.collect())
            trees_rdd.cleanShuffleDependencies()
            broadcast_trees.destroy()
        return [partial_tree.tree for partial_tree in partial_trees.values()]

    @property
    def _n_columns(self) -> int:
        return len(self.binning.cuts) + int(self.binning.category_sizes.sum())

    @property
    def _n_drawn(self) -> int:
        return math.ceil(math.sqrt(self._n_columns))

    @property
    def _bytes_per_node(self) -> float:
        """The mean size of a node's histogram in bytes."""
        cells_per_column = 1 + self.binning.cuts.size / self._n_columns
        return (
            _BYTES_PER_COUNT
            * len(self.class_weights)
            * (1 + self._n_drawn * cells_per_column)
        )

    def _seedling(self) -> _PartialTree:
        """Create a root-only tree. Classes are balanced, so they start with equal proportions."""
        max_bin = max(self.binning.n_bins, self.binning.n_category_bins)
        root = np.zeros(1, np.int32)
        bound = np.zeros(1, np.min_scalar_type(max_bin))
        return _PartialTree(
            Tree(
                root,
                bound,
                bound,
                root,
                _normalize_weights(self.class_weights[None] > 0),
            ),
            root,
        )

    def _draw(
        self, tree_idx: int, depth: int, partial_tree: _PartialTree
    ) -> _SplitCandidates:
        """Sample distinct columns per open node with Floyd's algorithm, identically in every task."""
        rng = np.random.default_rng([self.seed % 2**64, tree_idx, depth + 1])
        columns = np.zeros((self._n_drawn, len(partial_tree.open_nodes)), np.intp)
        for i, max_column in enumerate(
            range(self._n_columns - self._n_drawn, self._n_columns)
        ):
            sampled = rng.integers(max_column + 1, size=columns.shape[1])
            columns[i] = np.where(
                (columns[:i] == sampled).any(axis=0), max_column, sampled
            )
        return _SplitCandidates(np.sort(columns.T), self.binning)

    def _count_all(
        self, broadcast_trees: Broadcast, depth: int, blocks: Iterable[Block]
    ) -> Iterator[tuple[int, _Counts]]:
        reuse_freed_memory()
        blocks_with_routers = [(block, TreeRouter(block.bins)) for block in blocks]
        for tree_idx, partial_tree in broadcast_trees.value.items():
            yield tree_idx, _Counts.of(
                self._count(tree_idx, depth, partial_tree, blocks_with_routers)
            )

    def _count(
        self,
        tree_idx: int,
        depth: int,
        partial_tree: _PartialTree,
        blocks: Sequence[tuple[Block, TreeRouter]],
    ) -> np.ndarray:
        candidates = self._draw(tree_idx, depth, partial_tree)
        counts = np.zeros(len(self.class_weights) * candidates.n_cells, np.int32)
        open_node_indices = np.full(len(partial_tree.tree.left), -1)
        open_node_indices[partial_tree.open_nodes] = np.arange(candidates.n_nodes)
        for block, router in blocks:
            bootstrap_counts = compute_bootstrap_counts(
                block.random_keys, self.seed, tree_idx
            )
            rows = np.flatnonzero(bootstrap_counts > 0)
            nodes = open_node_indices.take(router.route(partial_tree.tree, rows, depth))
            is_open = nodes >= 0
            rows, nodes = rows[is_open], nodes[is_open]
            bootstrap_counts = bootstrap_counts.take(rows).astype(np.int32)
            class_offsets = block.labels.take(rows) * np.intp(candidates.n_cells)
            np.add.at(counts, class_offsets + nodes, bootstrap_counts)
            for indices, cells in candidates.cells(block.bins, rows, nodes):
                np.add.at(
                    counts,
                    class_offsets.take(indices) + cells,
                    bootstrap_counts.take(indices),
                )
        return counts

    def _add_level(
        self,
        broadcast_trees: Broadcast,
        depth: int,
        group: tuple[int, Iterable[_Counts]],
    ) -> tuple[int, _PartialTree]:
        tree_idx, partition_counts = group
        old_tree, open_nodes = partial_tree = broadcast_trees.value[tree_idx]
        candidates = self._draw(tree_idx, depth, partial_tree)
        counts = np.zeros((len(self.class_weights), candidates.n_cells))
        for sparse_counts in partition_counts:
            sparse_counts.add_to(counts)
        node_counts = counts[:, : candidates.n_nodes]
        nodes, rules, right_counts = candidates.splits(counts)
        left_counts = node_counts.take(nodes, axis=1) - right_counts
        gains = (
            self._purity(left_counts)
            + self._purity(right_counts)
            - self._purity(node_counts).take(nodes)
        )
        best_gains = _MIN_GAIN * (self.class_weights @ node_counts) + _TINY
        np.maximum.at(best_gains, nodes, gains)
        tied_splits = np.flatnonzero(gains == best_gains.take(nodes))
        split_nodes, first_indices = np.unique(nodes[tied_splits], return_index=True)
        best_splits = tied_splits[first_indices]
        parents = open_nodes[split_nodes]

        child_counts = np.vstack(
            [left_counts[:, best_splits], right_counts[:, best_splits]]
        ).T.reshape(-1, len(counts))
        child_nodes = len(old_tree.left) + np.arange(len(child_counts), dtype=np.int32)
        split_fields = [
            np.pad(field, (0, len(child_nodes)))
            for field in (old_tree.feature, old_tree.low, old_tree.high)
        ]
        for field, rule in zip(split_fields, rules):
            field[parents] = rule[best_splits]
        left = np.r_[old_tree.left, child_nodes]
        left[parents] = child_nodes[::2]
        tree = Tree(
            *split_fields,
            left,
            np.vstack(
                [old_tree.shares, _normalize_weights(child_counts * self.class_weights)]
            )
        )
        return tree_idx, _PartialTree(
            tree, child_nodes[(child_counts > 0).sum(axis=1) > 1]
        )

    def _purity(self, counts: np.ndarray) -> np.ndarray:
        """Compute total weight * (1 - Gini impurity) per group from counts [class, group]."""
        weights = counts * self.class_weights[:, None]
        return (weights**2).sum(axis=0) / np.maximum(weights.sum(axis=0), _TINY)


def compute_bootstrap_counts(
    random_keys: np.ndarray, seed: int, tree_idx: int
) -> np.ndarray:
    """Return each row's bootstrap count for a tree, deterministic across passes and retries."""
    rng = np.random.default_rng([seed % 2**64, tree_idx])
    hash_multiplier = rng.integers(2**64, dtype=np.uint64) | np.uint64(1)
    return _POISSON_TABLE.take(
        (random_keys * hash_multiplier >> np.uint64(64 - _POISSON_TABLE_BITS)).view(
            np.int64
        )
    )


def _normalize_weights(weights: np.ndarray) -> np.ndarray:
    return (weights / weights.sum(axis=1, keepdims=True)).astype(np.float32)
