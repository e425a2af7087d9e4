"""Test per-task histogram computation during forest training on synthetic data."""

from types import SimpleNamespace
from unittest.mock import Mock

import numpy as np

from riskframe.models import forest
from riskframe.models.boosting.histograms import Block
from tests.binned_rows import made_up_block


def test_large_block_reuses_split_masks_and_matches_small_block_counts(monkeypatch):
    binning, block = made_up_block(6_000)
    small_blocks = [
        Block(*(field[..., i::20].copy() for field in block)) for i in range(20)
    ]
    builder = forest.ForestBuilder(binning, np.ones(3), 42)
    right_side_spy = Mock(wraps=forest._right_side)
    monkeypatch.setattr(forest, "_right_side", right_side_spy)
    broadcast = SimpleNamespace(value=dict.fromkeys(range(10), builder._seedling()))
    for depth in range(4):
        right_side_spy.reset_mock()
        counts = list(builder._count_all(broadcast, depth, [block]))
        splits = [call.args[1:] for call in right_side_spy.call_args_list]
        assert len(splits) == len(set(splits)) >= depth
        for (_, actual), (_, expected) in zip(
            counts, builder._count_all(broadcast, depth, small_blocks)
        ):
            assert all(map(np.array_equal, actual, expected))
        broadcast.value = dict(
            builder._add_level(broadcast, depth, (i, [tree_counts]))
            for i, tree_counts in counts
        )
