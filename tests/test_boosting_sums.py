"""Test a boosting pass's gradient histograms against per-node sums on synthetic data."""

import numpy as np
import pytest

from riskframe.models.boosting.growth import Problem, RoundBuilder, TreeSettings
from riskframe.models.boosting.histograms import BlockState
from riskframe.models.boosting.trees import log_softmax, route
from tests.binned_rows import made_up_block


@pytest.mark.parametrize("n_rows", [300, 3_000])
@pytest.mark.parametrize("category_sizes", [(), (4, 300)])
def test_pass_aggregates_only_roots_and_lower_weight_siblings(n_rows, category_sizes):
    binning, block = made_up_block(n_rows, category_sizes)
    builder = RoundBuilder(0, TreeSettings(max_depth=4), Problem(binning, 3, n_rows))
    p = np.exp(log_softmax(block.margins))
    reused_state = BlockState(block)
    gradients = p - (block.labels == [[0], [1], [2]]) + 2j * p * (1 - p)
    while builder.are_growing:
        request = builder.request()
        nodes = route(request.levels, np.arange(3)[:, None], block.bins)
        summed_nodes = np.flatnonzero(request.is_summed)
        n_category_bins = binning.n_category_bins
        expected = np.zeros(
            (len(summed_nodes), binning.n_features, max(8, n_category_bins)), complex
        )
        for node_histograms, node in zip(expected, summed_nodes):
            trees, rows = np.nonzero(nodes == node)
            for histogram, column in zip(node_histograms, block.bins):
                np.add.at(histogram, column[rows], gradients[trees, rows])
        sums = BlockState(block).sums(request)
        expected_categorical = expected[:, 5:, :n_category_bins]
        assert sums.histograms == pytest.approx(
            expected[:, :5, :8].swapaxes(0, 1), abs=1e-8
        )
        assert sums.cells.tolist() == np.flatnonzero(expected_categorical).tolist()
        assert sums.cell_sums == pytest.approx(
            expected_categorical.take(sums.cells), abs=1e-8
        )
        assert all(map(np.array_equal, sums, reused_state.sums(request)))
        builder.grow(sums)
