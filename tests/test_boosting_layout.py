"""Test how a large synthetic table is partitioned for boosting passes."""

from contextlib import closing
from dataclasses import replace

from pyspark import SparkContext

from riskframe.models.boosting.classifier import BinnedRows, Boosted
from riskframe.session import MAX_GROUP_ROWS
from tests.binned_rows import make_synthetic_training_set
from tests.support import session_settings


def test_pass_covers_all_rows_with_one_partition_and_block_per_core(spark, monkeypatch):
    data = make_synthetic_training_set(spark)
    repartitioned = replace(data, rows=data.rows.repartition(20))
    monkeypatch.setattr(SparkContext, "defaultParallelism", 3)
    with (
        session_settings(spark, {MAX_GROUP_ROWS: "599"}),
        closing(BinnedRows(repartitioned, Boosted(patience=1))) as binned_rows,
    ):
        partitions = binned_rows._blocks.glom().collect()
    assert list(map(len, partitions)) == [1, 1, 1]
    assert len({key for (block,) in partitions for key in block.random_keys}) == 600
    assert sum((block.weights > 0).sum() for (block,) in partitions) == 500
