"""Test the state of cached blocks between boosting passes on synthetic data."""

from contextlib import closing

import numpy as np

from riskframe.models.boosting.growth import Problem, RoundBuilder, TreeSettings
from riskframe.models.boosting.passes import PassRunner, PassesInTask
from riskframe.session import ship_package
from tests.binned_rows import made_up_block


def test_cached_margins_include_completed_rounds(spark):
    ship_package(spark)
    binning, block = made_up_block(1_000)
    block.weights[::5] = 0
    rounds = []
    expected_margins = block.margins
    single_task_runner = PassesInTask([block])
    with closing(PassRunner(spark.sparkContext.parallelize([block], 2))) as runner:
        for round_no in range(4):
            builder = RoundBuilder(
                round_no, TreeSettings(max_depth=2), Problem(binning, 3, 800)
            )
            while builder.are_growing:
                sums = runner.run(rounds, builder.request())
                assert all(
                    map(
                        np.array_equal,
                        sums,
                        single_task_runner.run(rounds, builder.request()),
                    )
                )
                builder.grow(sums)
            (cached_block,) = runner._blocks.collect()
            assert np.array_equal(cached_block.margins, expected_margins)
            rounds.append(builder.finish())
            expected_margins = expected_margins + rounds[-1].step(block.bins)
    assert (runner.n_valid, len(runner.outcomes)) == (200, 3)
    assert [outcome.loss for outcome in runner.outcomes] == [
        outcome.loss for outcome in single_task_runner.outcomes
    ]
