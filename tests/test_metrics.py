"""Test classification metrics against hand-computed values."""

import pytest

from riskframe.operators import metrics
from riskframe.sources.local import create_local_table
from tests.support import collect_rows

# The Standard class never occurs, so it must be excluded from all averages.
LABEL_PREDICTION_PAIRS = [
    ("Good", "Good"),
    ("Good", "Good"),
    ("Good", "Poor"),
    ("Poor", "Poor"),
    ("good", "Poor"),
]


@pytest.fixture
def counts(spark):
    rows = [
        {"credit_score": label, "predicted_class": prediction}
        for label, prediction in LABEL_PREDICTION_PAIRS
    ]
    scored_df = create_local_table(
        spark, rows, "credit_score string, predicted_class string"
    )
    return metrics.confusion_counts(metrics.add_class_codes(scored_df))


def test_macro_metrics_exclude_absent_classes(counts):
    assert collect_rows(metrics.compute_rounded_metrics(counts)) == [
        {
            "n_rows": 4,
            "accuracy": 0.75,
            "macro_f1": 0.7333,
            "macro_precision": 0.75,
            "macro_recall": 0.8333,
        }
    ]


def test_weighted_recall_equals_accuracy(counts):
    report = {
        row.line_name: row for row in metrics.classification_report(counts).collect()
    }
    assert list(report) == ["Good", "Poor", "macro avg", "weighted avg"]
    assert report["weighted avg"].recall_score == 0.75


def test_absent_class_has_zero_recall(counts):
    assert metrics.confusion_matrix(counts).collect() == [
        ("Good", 2, 1, 0),
        ("Poor", 0, 1, 0),
    ]
    assert metrics.find_zero_recall_classes(counts).collect() == [("Standard", 0, 0)]
