"""Test the random forest against a brute-force split search on synthetic data."""

from dataclasses import replace

import numpy as np
import pytest

from riskframe.models.boosting.histograms import Block
from riskframe.models.classifiers import Forest
from riskframe.models.forest import (
    ForestBuilder,
    _PartialTree,
    average_leaf_probabilities,
    compute_bootstrap_counts,
)
from tests.binned_rows import made_up_block, make_synthetic_training_set
from tests.support import collect_rows

CLASS_WEIGHTS = np.array([0.5, 1.0, 2.5])


def reference_splits(bins, binning):
    """Return the right-child row mask of every candidate split, per numeric and one-hot column."""
    n_numeric = len(binning.cuts)
    splits = [
        [column > threshold for threshold in range(binning.n_bins)]
        for column in bins[:n_numeric]
    ]
    for column, size in zip(bins[n_numeric:], binning.category_sizes):
        splits += [[column == slot + 1] for slot in range(size)]
    return splits


@pytest.mark.parametrize("category_sizes", [(), (3, 0, 2), (4, 300)])
def test_each_node_uses_best_split_among_sampled_features(spark, category_sizes):
    def class_totals(mask):
        return np.bincount(block.labels, weights * mask, 3)

    def impurity(*masks):
        return sum(
            w.sum() - (w**2).sum() / w.sum()
            for w in map(class_totals, masks)
            if w.any()
        )

    binning, block = made_up_block(2_000, category_sizes)
    blocks = [Block(*(field[..., i::3].copy() for field in block)) for i in range(3)]
    builder = ForestBuilder(binning, CLASS_WEIGHTS, 42)
    splits = reference_splits(block.bins, binning)
    trees = builder.grow(spark.sparkContext.parallelize(blocks, 4), 4, 5, 2**20)
    row_indices = np.arange(2_000)
    expected = np.zeros((2_000, 3))
    for tree_index, tree in enumerate(trees):
        weights = (
            compute_bootstrap_counts(block.random_keys, 42, tree_index)
            * CLASS_WEIGHTS[block.labels]
        )
        level = [0]
        for depth in range(5):
            nodes, next_nodes = (
                tree.route(block.bins, row_indices, n) for n in (depth, depth + 1)
            )
            level = [
                node
                for node in level
                if np.count_nonzero(class_totals(nodes == node)) > 1
            ]
            sampled_columns = builder._draw(
                tree_index, depth, _PartialTree(tree, level)
            )._columns
            for node, columns in zip(level, sampled_columns):
                in_node, in_left = nodes == node, next_nodes == tree.left[node]
                assert len(set(columns)) == np.ceil(np.sqrt(len(splits)))
                min_impurity = min(
                    impurity(in_node & x, in_node & ~x)
                    for i in columns
                    for x in splits[i]
                )
                assert impurity(in_node & in_left, in_node & ~in_left) == pytest.approx(
                    min_impurity
                )
            level = sorted(set(next_nodes) - set(nodes))
        for leaf in set(next_nodes):
            expected[next_nodes == leaf] += (
                class_totals(next_nodes == leaf)
                / class_totals(next_nodes == leaf).sum()
                / 4
            )
    assert max(len(tree.left) for tree in trees) > 15
    assert average_leaf_probabilities(trees, 5, block.bins) == pytest.approx(
        expected, abs=1e-6
    )


def test_bootstrap_counts_are_poisson_and_independent_across_trees():
    keys = made_up_block(100_000)[1].random_keys
    counts = np.array(
        [compute_bootstrap_counts(keys, 42, tree_index) for tree_index in range(5)]
    )
    assert counts.mean(axis=1) == pytest.approx(1, abs=0.02)
    assert (counts == 0).mean(axis=1) == pytest.approx(np.exp(-1), abs=0.01)
    assert np.cov(counts) == pytest.approx(np.eye(5), abs=0.03)


def test_forest_is_independent_of_partitioning_and_memory_limit(spark):
    def fit_and_predict(forest, train_df):
        return collect_rows(
            forest.fit(replace(data, rows=train_df)).predict(data.rows, data.encoder)
        )

    data = make_synthetic_training_set(spark)
    forest = Forest(n_estimators=5, max_depth=4)
    repartitioned_predictions = fit_and_predict(
        replace(forest, max_memory_mb=1), data.rows.repartition(7)
    )
    assert repartitioned_predictions == fit_and_predict(forest, data.rows)
