"""End-to-end tests for the training jobs. Ensembles are small because size only affects runtime."""

import inspect
import math
import shutil
import statistics
import tomllib
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from riskframe.models.boosting.classifier import Boosted
from riskframe.models.classifiers import Forest, Logistic, NotTrainedError
from riskframe.models.search import SearchSettings
from riskframe.models.settings import TrainingSettings
from riskframe.operators.splitting import stratified_split
from riskframe.sources.tables import read_table

FAST_TRAINING_SETTINGS = TrainingSettings(
    n_folds=2,
    logistic=Logistic(max_iter=30),
    forest=Forest(n_estimators=20, max_depth=7),
    boosted=Boosted(n_estimators=25, max_depth=4, learning_rate=0.2),
    search=SearchSettings(n_trials=3, n_random_trials=2, patience=2),
)


def compute_term_values(features, term):
    feature, is_category, category = term["term_name"].partition("=")
    if feature == "intercept":
        return np.ones(len(features))
    column = features[feature]
    values = np.where(
        column.isna(), term["fill_value"], column == category if is_category else column
    )
    return (values - term["centre"]) / term["spread"]


def test_predict_raises_for_untrained_classifier(spark):
    for classifier in FAST_TRAINING_SETTINGS.classifiers:
        with pytest.raises(NotTrainedError, match=classifier.name):
            classifier.predict(spark.range(1), None)


def test_example_config_matches_defaults():
    config_text = (Path(__file__).parent.parent / "conf" / "training.toml").read_text()
    settings = TrainingSettings.from_mapping(tomllib.loads(config_text))
    assert settings == TrainingSettings()


@pytest.mark.parametrize(
    "values",
    [
        {"folds": 3},
        {"forest": {"trees": 5}},
        {"baselines": ["svm"]},
        {"number_features": ["ssn"]},
        {"number_features": ["occupation"]},
        {"number_features": ["age", "Age"]},
        {"label": "band", "category_features": ["Band"]},
        {"recipe": {"fenced": ["occupation"]}},
        {"search": {"n_folds": 1}},
        {"test_share": 1.0},
        {"boosted": {"subsample": 0}},
        {"boosted": {"patience": 30}},
    ],
)
def test_rejects_invalid_settings(values):
    with pytest.raises(ValueError):
        TrainingSettings.from_mapping(values)
