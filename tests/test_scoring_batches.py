"""Test batching of synthetic rows for tree model scoring."""

import numpy as np

from riskframe.models.blocks import fit_binning, probabilities_from_bins
from riskframe.session import ship_package
from tests.binned_rows import make_synthetic_training_set


def test_small_batches_are_merged_and_results_stay_aligned_with_rows(spark):
    def get_slot_and_batch_size(bins):
        return np.column_stack([bins[-1] - 1.0, np.full(bins.shape[1], bins.shape[1])])

    ship_package(spark)
    data = make_synthetic_training_set(spark)
    df = data.rows.selectExpr("*", "explode(sequence(1, 101))").coalesce(1)
    output_col = probabilities_from_bins(
        data.encoder, fit_binning(data, 4), get_slot_and_batch_size
    )
    result_df = df.withColumn("seen", output_col).selectExpr(
        "seen[0] = occupation_slot AS is_own", "seen[1] AS batch_size"
    )
    counts = result_df.groupBy("is_own", "batch_size").count().collect()
    assert sorted(map(tuple, counts)) == [
        (True, 10_600, 10_600),
        (True, 50_000, 50_000),
    ]
