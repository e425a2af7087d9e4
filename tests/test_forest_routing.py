"""Test routing of synthetic rows through randomly generated forest trees."""

import numpy as np
import pytest

from riskframe.models.forest import TreeRouter, Tree
from tests.binned_rows import made_up_block


def make_random_tree(seed, n_features):
    """Build a random tree with leaves at varying depths. Some seeds produce only a root node."""
    rng = np.random.default_rng(seed)
    nodes = []
    n_nodes = 1
    while len(nodes) < n_nodes:
        if n_nodes < 600 and rng.random() < 0.85:
            feature, low, width = rng.integers([n_features, 6, 8])
            nodes.append((feature, low, low + width + 1, n_nodes))
            n_nodes += 2
        else:
            nodes.append((0, 0, 0, len(nodes)))
    return Tree(*np.array(nodes).T, rng.random((n_nodes, 3)))


@pytest.mark.parametrize("n_rows", [0, 1, 5_003, 70_001])
@pytest.mark.parametrize("category_sizes", [(4,), (4, 300)])
def test_packed_routing_matches_per_row_traversal(n_rows, category_sizes):
    bins = made_up_block(n_rows, category_sizes)[1].bins
    router = TreeRouter(bins)
    row_indices = np.flatnonzero(np.arange(n_rows) % 3 < 2)
    for tree in (make_random_tree(seed, len(bins)) for seed in range(6)):
        expected = np.zeros_like(row_indices)
        for depth in range(11):
            assert np.array_equal(router.route(tree, row_indices, depth), expected)
            values = bins[tree.feature[expected], row_indices]
            goes_right = (values > tree.low[expected]) & (values <= tree.high[expected])
            expected = tree.left[expected] + goes_right
