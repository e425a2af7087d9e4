"""Jobs that evaluate logged runs using their predicted probabilities on the holdout set.

Scores are deduplicated, and included only if all three probabilities are finite. Jobs that need
ground truth also require the record to have a valid label.
"""

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import holdout, metrics
from riskframe.sources.tables import read_labels, read_table


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores")


def _load_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout.compute_run_confusion_counts(
        _read_scores(spark, data_dir), read_labels(spark, data_dir)
    )


def decode_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw class probabilities into a predicted class, class code and confidence.

    Returns one row per run and record. Ties are broken in the order Good, Poor, Standard.
    """
    return holdout.decode_scores(_read_scores(spark, data_dir))


def ranked_class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each prediction's classes by descending probability.

    Returns three rows per run and record, ranked before the probabilities are rounded.
    """
    return holdout.rank_classes(_read_scores(spark, data_dir))


def run_test_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy and its macro precision, recall and F1.

    Macro metrics weight all classes equally, which penalises poor performance on the minority
    class. They average over the classes present in a run's labels or predictions.
    """
    return holdout.compute_run_metrics(
        _read_scores(spark, data_dir), read_labels(spark, data_dir)
    )


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each run.

    Returns one row per run and class present in its labels or predictions.
    """
    return metrics.confusion_matrix(_load_confusion_counts(spark, data_dir), ["run_id"])


def classification_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's per-class and average precision, recall, F1 and support.

    Each run has 'macro avg' and 'weighted avg' rows in addition to its per-class rows.
    """
    return metrics.classification_report(
        _load_confusion_counts(spark, data_dir), ["run_id"]
    )


def best_example_per_run_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the highest-confidence correct prediction for each run and class.

    Confidences are compared after rounding, and ties are broken by the lowest row ID.
    """
    pairs_df = holdout.join_labels(
        _read_scores(spark, data_dir), read_labels(spark, data_dir)
    )
    return holdout.select_top_correct_predictions(pairs_df, ["run_id"])


def zero_recall_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classes that each run never predicts correctly.

    These are the classes for which ``best_example_per_run_class`` has no row.
    """
    return metrics.find_zero_recall_classes(
        _load_confusion_counts(spark, data_dir), ["run_id"]
    )
