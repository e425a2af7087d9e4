"""Test routing of synthetic rows through synthetic boosted trees."""

import numpy as np
import pytest

from riskframe.models.boosting.trees import Level, route
from tests.binned_rows import made_up_block


@pytest.mark.parametrize("n_rows", [0, 1, 50, 30_000])
@pytest.mark.parametrize("category_sizes", [(4,), (4, 300)])
def test_routing_matches_reference_for_any_batch_size(n_rows, category_sizes):
    bins = made_up_block(n_rows, category_sizes)[1].bins
    rng = np.random.default_rng(1)
    roots = expected = np.arange(3)[:, None]
    levels = []
    for depth, split_probability in enumerate([1, 1, 0.5, 1, 0, 1, 0.02, 0.02]):
        feature, low, width = rng.integers(
            [[len(bins)], [6], [8]], size=(3, 3 * 2**depth)
        )
        is_split = rng.random(len(low)) < split_probability
        levels.append(
            level := Level(feature, low * is_split, (low + width + 1) * is_split)
        )
        values = bins[feature[expected], np.arange(n_rows)]
        goes_right = (values > level.low[expected]) & (values <= level.high[expected])
        expected = 2 * expected + goes_right
        assert np.array_equal(route(levels, roots, bins), expected)


def test_large_batch_uses_one_byte_node_indices_at_shallow_depth():
    stumps = Level(np.arange(3), np.full(3, 2), np.full(3, 8))
    assert (
        route([stumps], np.arange(3)[:, None], made_up_block(10_000)[1].bins).itemsize
        == 1
    )
