"""Test the Spark jobs that logistic regression runs on synthetic data with many partitions."""

from dataclasses import replace

from riskframe.models.classifiers import Logistic
from riskframe.session import checkpoint
from tests.binned_rows import make_synthetic_training_set


def test_each_iteration_on_100k_rows_uses_one_shuffle(spark):
    data = make_synthetic_training_set(spark)
    sc = spark.sparkContext
    train_df = checkpoint(
        data.rows.crossJoin(spark.range(200)).drop("id").repartition(10)
    )
    sc.setLocalProperty("spark.jobGroup.id", "logistic steps")
    try:
        fitted = Logistic(max_iter=3).fit(
            replace(data, rows=train_df, n_fit=200 * data.n_fit)
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert fitted.model.summary.predictions.count() == 100_000
    tracker = sc.statusTracker()
    jobs = [
        tracker.getJobInfo(job_id)
        for job_id in tracker.getJobIdsForGroup("logistic steps")
    ]
    assert len(jobs) > 3
    assert {len(job.stageIds) for job in jobs} == {2}
