"""Pure-Python assertions that apply to the predictions of any trained model."""

import statistics

from riskframe.schema import PROBABILITIES
from tests.support import read_rows

# Required macro-F1 improvement over a baseline that predicts from the credit mix alone.
_MIN_F1_IMPROVEMENT = 0.05
_CLASS_BY_MIX = {"Good": "Good", "Bad": "Poor"}


def get_label_prediction_pairs(rows):
    return [(row["credit_score"], row["predicted_class"]) for row in rows]


def macro_f1(pairs):
    labels = [label for pair in pairs for label in pair]
    return statistics.fmean(
        2 * pairs.count((label, label)) / labels.count(label) for label in {*labels}
    )


def assert_valid_predictions(rows):
    assert rows
    for row in rows:
        probabilities = [row[name] for name in PROBABILITIES]
        assert all(0 <= p <= 1 and p == round(p, 4) for p in probabilities)
        assert abs(sum(probabilities) - 1) <= 2e-4
        assert (
            row["confidence"]
            == max(probabilities)
            == row[f"p_{row['predicted_class'].lower()}"]
        )


def assert_beats_credit_mix_baseline(score, rows, data_dir):
    row_ids = {row["row_id"] for row in rows}
    baseline_pairs = [
        (
            row["credit_score"],
            _CLASS_BY_MIX.get((row["credit_mix"] or "").strip(), "Standard"),
        )
        for row in read_rows(data_dir, "credit_records")
        if row["row_id"] in row_ids
    ]
    assert score >= macro_f1(baseline_pairs) + _MIN_F1_IMPROVEMENT
