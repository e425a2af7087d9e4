"""Test how hyperparameter search fits share cores on a large synthetic dataset."""

import threading
from dataclasses import replace

from pyspark import SparkContext

from riskframe.models.boosting.classifier import Boosted
from riskframe.models.search import SEARCH_SPACE, ParameterRange, SearchSettings, search
from riskframe.session import MAX_GROUP_ROWS, checkpoint
from tests.binned_rows import make_synthetic_training_set
from tests.support import session_settings


def test_all_folds_train_concurrently_with_few_partitions(spark, tmp_path, monkeypatch):
    def validate_with_barrier(classifier, fold_data):
        partition_counts.append(fold_data._blocks.getNumPartitions())
        barrier.wait(timeout=60)
        return original_validate(classifier, fold_data)

    monkeypatch.setitem(SEARCH_SPACE, "n_estimators", ParameterRange(2, 2, step=1))
    monkeypatch.setitem(SEARCH_SPACE, "max_depth", ParameterRange(2, 2, step=1))
    data = make_synthetic_training_set(spark)
    settings = SearchSettings(n_trials=1)
    (baseline_trial,) = search(Boosted(), [data], settings, str(tmp_path / "alone"))

    partition_counts = []
    barrier = threading.Barrier(5)
    original_validate = Boosted.validate
    folds = [replace(data, rows=checkpoint(data.rows.repartition(10)))] * 5
    monkeypatch.setattr(SparkContext, "defaultParallelism", 6)
    monkeypatch.setattr(Boosted, "validate", validate_with_barrier)
    with session_settings(spark, {MAX_GROUP_ROWS: "599"}):
        (concurrent_trial,) = search(
            Boosted(), folds, settings, str(tmp_path / "together")
        )
    assert partition_counts == [3] * 5
    assert concurrent_trial.validation.folds == baseline_trial.validation.folds * 5
