"""Test the computational cost of growing one level of boosted trees on synthetic data."""

from unittest.mock import Mock

import numpy as np
import pytest

from riskframe.models.boosting import histograms
from riskframe.models.boosting.growth import Problem, RoundBuilder, TreeSettings
from riskframe.models.boosting.histograms import BlockState
from riskframe.models.boosting.trees import log_softmax, route
from tests.binned_rows import made_up_block


def test_numeric_features_are_aggregated_in_pairs_below_root_level(monkeypatch):
    binning, block = made_up_block(20_000, ())
    builder = RoundBuilder(0, TreeSettings(), Problem(binning, 3, 20_000))
    builder.grow(BlockState(block).sums(builder.request()))
    monkeypatch.setattr(np, "add", add_spy := Mock(wraps=np.add))
    paired_sums = BlockState(block).sums(builder.request())
    assert sum(len(call.args[1]) > 0 for call in add_spy.at.call_args_list) == 3
    monkeypatch.setattr(histograms, "_ROWS_PER_PAIRED_CELL", np.inf)
    assert all(
        map(np.array_equal, paired_sums, BlockState(block).sums(builder.request()))
    )


def test_split_search_skips_nodes_below_twice_min_child_weight(monkeypatch):
    binning, block = made_up_block(1_000, ())
    problem = Problem(binning, 3, 1_000)
    sums = BlockState(block).sums(RoundBuilder(0, TreeSettings(), problem).request())
    max_root_hessian = sums.histograms[0].sum(axis=1).imag.max()
    builder = RoundBuilder(
        0, TreeSettings(min_child_weight=max_root_hessian / 2), problem
    )
    monkeypatch.setattr(
        builder, "_split_gains", split_gains_spy := Mock(wraps=builder._split_gains)
    )
    builder.grow(sums)
    assert (
        sum(call.args[1].size for call in split_gains_spy.call_args_list)
        == 5 * binning.n_bins
    )


@pytest.mark.parametrize("n_rows", [300, 20_000])
def test_tree_aggregates_only_sampled_numeric_features(n_rows):
    binning, block = made_up_block(n_rows, ())
    settings = TreeSettings(max_depth=3, colsample_bytree=0.6)
    builder = RoundBuilder(0, settings, Problem(binning, 3, n_rows))
    p = np.exp(log_softmax(block.margins))
    gradients = p - (block.labels == [[0], [1], [2]]) + 2j * p * (1 - p)
    assert builder._tree_features.any(axis=0).sum() > 3
    for depth in range(3):
        request = builder.request()
        sums = BlockState(block).sums(request)
        nodes = route(request.levels, np.c_[:3], block.bins)
        assert len(sums.histograms) == 3
        for index, node in enumerate(np.flatnonzero(request.is_summed)):
            tree = node >> depth
            expected = np.zeros((3, binning.n_bins), complex)
            for histogram, column in zip(
                expected, block.bins[builder._tree_features[tree]]
            ):
                np.add.at(histogram, column, gradients[tree] * (nodes[tree] == node))
            assert sums.histograms[:, index] == pytest.approx(expected, abs=1e-8)
        builder.grow(sums)


def test_skips_next_pass_when_child_weights_are_too_low_to_split():
    binning, block = made_up_block(1_000, ())
    block = block._replace(margins=np.zeros((3, 1_000)))
    problem = Problem(binning, 3, 1_000)
    # Each root's hessian sum is 444: enough for two leaves at min_child_weight=150, but not three.
    builder = RoundBuilder(0, TreeSettings(min_child_weight=150), problem)
    builder.grow(BlockState(block).sums(builder.request()))
    assert (builder.finish().levels[0].high > 0).all()
    assert not builder.are_growing


def test_categories_below_min_child_weight_are_pruned():
    binning, block = made_up_block(3_000)
    builder = RoundBuilder(
        0, TreeSettings(min_child_weight=10), Problem(binning, 3, 3_000)
    )
    builder.grow(sums := BlockState(block).sums(builder.request()))
    eligible_cells = sums.cells[sums.cell_sums.imag >= 10]
    assert 0 < len(eligible_cells) < len(sums.cells)
    assert np.array_equal(builder._of_parents.cells, eligible_cells)
