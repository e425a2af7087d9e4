"""Test scoring with a saved model. All records and model terms are synthetic."""

import json
from pathlib import Path

import pytest

from riskframe.models import examples
from riskframe.models.deployed import DeployedModel
from riskframe.models.trained import load_model
from riskframe.plans.scoring import extract_class_examples, score_applications
from riskframe.schema import CLASSES, INPUT_HEADERS, NUMERIC_STRING_FIELDS, PREDICTION
from riskframe.sources.local import create_local_table
from riskframe.sources.tables import read_table
from tests.support import collect_column, append_rows, collect_rows, make_table


def make_deployed_model(spark, **weights):
    scaling = {"fill_value": 0.0, "centre": 0.0, "spread": 1e-3}
    terms = [
        {
            "term_name": name,
            **scaling,
            "w_good": good,
            "w_poor": poor,
            "w_standard": standard,
        }
        for name, (good, poor, standard) in weights.items()
    ]
    stats_df = make_table(spark, "model_stats", [])
    return DeployedModel.from_tables(stats_df, make_table(spark, "model_terms", terms))


def test_tied_and_extreme_scores_produce_valid_probabilities(spark):
    model = make_deployed_model(
        spark, annual_income=(-1, 1, 1), monthly_balance=(-1, -1, 1)
    )
    records = [
        {},
        {"annual_income": "1e308"},
        dict.fromkeys(NUMERIC_STRING_FIELDS, "1e308"),
    ]
    assert model.score(
        make_table(spark, "applications", records), keep=[]
    ).collect() == [
        ("Good", 0.3333, 0.3333, 0.3333, 0.3333),
        ("Poor", 0.5, 0.0, 0.5, 0.5),
        ("Standard", 1.0, 0.0, 0.0, 1.0),
    ]


def test_batch_and_single_record_predictions_match(spark, deployed):
    record = {"Age": "_23_", "Interest_Rate": 31, "my.note": " keep "}
    df = create_local_table(
        spark, [record], "Age string, Interest_Rate int, `my.note` string"
    )
    (row,) = collect_rows(deployed.score(df))
    assert list(row) == [*record, *PREDICTION] and record.items() <= row.items()
    assert deployed.score_one(spark, record) == {
        "predicted_class": row["predicted_class"],
        "confidence": row["confidence"],
        "probabilities": {name: row[f"p_{name.lower()}"] for name in CLASSES},
    }
    with pytest.raises(TypeError):
        deployed.score_one(spark, [record])


def test_score_one_treats_nan_as_missing(spark, deployed):
    nan_record = dict.fromkeys(INPUT_HEADERS, float("nan"))
    assert deployed.score_one(spark, nan_record) == deployed.score_one(spark, {})


def test_rescoring_does_not_duplicate_applications(spark, tiny_dir, tmp_path):
    for _ in range(2):
        score_applications(spark, tiny_dir, str(tmp_path))
    input_df = read_table(spark, tiny_dir, "applications")
    output_df = read_table(spark, str(tmp_path), "scored_applications")
    assert output_df.columns == [*input_df.columns, *PREDICTION]
    assert (
        output_df.count() == input_df.count()
        and output_df.drop(*PREDICTION).exceptAll(input_df).isEmpty()
    )


def test_load_model_error_names_missing_table(spark, tmp_path):
    append_rows(tmp_path, "model_stats", [])
    with pytest.raises(FileNotFoundError, match="model_terms"):
        load_model(spark, str(tmp_path))


def test_class_without_correct_predictions_has_no_example(spark, tmp_path, caplog):
    rows = [
        {"row_id": i, "age": "3_0", "credit_score": label}
        for i, label in enumerate(CLASSES * 2)
    ]
    always_poor_model = make_deployed_model(spark, intercept=(0, 1, 0))
    examples_df = examples.find_examples(
        make_table(spark, "credit_records", rows), always_poor_model
    )
    assert collect_column(examples_df, "row_id") == [1]
    assert "Good" in caplog.text and "Standard" in caplog.text
    assert json.loads(
        Path(examples.save_examples(examples_df, str(tmp_path))).read_text()
    ) == {
        "source": "real_data",
        "cases": {"Poor": {**dict.fromkeys(INPUT_HEADERS), "Age": 30}},
    }


def test_illustrative_fallback_examples_score_as_expected(spark, deployed, tmp_path):
    missing_path = str(tmp_path / "absent")
    output_path = examples.export_examples(
        spark, missing_path, "unused", str(tmp_path / "examples")
    )
    assert json.loads(Path(output_path).read_text()) == examples.ILLUSTRATIVE_EXAMPLES
    cases = examples.read_examples(spark, missing_path)
    replayed_df = examples.replay(cases, deployed).select(
        "case_name", "source_tag", "as_expected"
    )
    assert sorted(replayed_df.collect()) == [
        (name, "illustrative", True) for name in CLASSES
    ]


def test_example_job_falls_back_when_export_is_missing(spark, tmp_path):
    examples_df = extract_class_examples(spark, str(tmp_path), str(tmp_path))
    assert examples_df.isEmpty() and len(examples_df.columns) == 3 + len(INPUT_HEADERS)
    (output_path,) = tmp_path.glob(f"examples/*/{examples.EXAMPLE_FILE}")
    assert json.loads(output_path.read_text()) == examples.ILLUSTRATIVE_EXAMPLES
