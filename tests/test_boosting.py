"""Test boosted trees against a naive reference implementation on synthetic data."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import col

from riskframe.models.boosting.classifier import Boosted, BoostedTrees
from riskframe.models.boosting.growth import RoundBuilder
from riskframe.models.boosting.trees import margins
from riskframe.models.classifiers import Forest
from riskframe.models.preprocessing import Preprocessor
from riskframe.models.training_set import TrainingSet, repartition_for_training
from riskframe.operators.cleaning import clean
from riskframe.operators.splitting import count_by_class
from riskframe.schema import CLASSES
from riskframe.session import MAX_GROUP_ROWS
from tests.support import collect_rows, session_settings, make_table


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(0)
    records = []
    for row_id in range(900):
        age = rng.integers(18, 80)
        rate = rng.random() * 30
        occupation = rng.choice(list("abc"))
        risk = (age - 50) * (rate - 15) / 200 + (occupation == "b") + rng.normal(0, 0.7)
        fields = {"age": str(age), "interest_rate": str(rate), "occupation": occupation}
        label = CLASSES[np.searchsorted([-0.8, 0.3], risk)]
        records.append(
            {"row_id": row_id, **(fields if row_id % 50 else {}), "credit_score": label}
        )
    return make_training_set(spark, records, n_fit=600)


@pytest.fixture
def in_many_tasks(spark):
    with session_settings(spark, {MAX_GROUP_ROWS: "599"}):
        yield


def make_training_set(spark, records, n_fit):
    df = clean(
        repartition_for_training(
            make_table(spark, "credit_records", records), len(records)
        )
    )
    is_fit = col("row_id") < n_fit
    fitted_preprocessor = Preprocessor(["age", "interest_rate"], ["occupation"]).fit(
        df.where(is_fit)
    )
    return TrainingSet.encode(
        fitted_preprocessor, df, is_fit, count_by_class(df.where(is_fit))
    )


class ReferenceBoosting:
    """Fit trees sequentially by exhaustive split search over numeric and one-hot features."""

    def __init__(self, data, settings, binning):
        pdf = data.rows.toPandas()
        self.settings = settings
        self.bins = binning.bins(pdf[data.encoder.columns].to_numpy(float))
        self.columns = [
            *self.bins[:2],
            *(pdf.occupation_slot.to_numpy() == [[0], [1], [2]]),
        ]
        self.labels = pdf.label_code.to_numpy()
        self.weights = pdf.sample_weight.fillna(0).to_numpy()

    def margins(self):
        margins = np.zeros((3, len(self.labels)))
        for _ in range(self.settings.n_estimators):
            probabilities = np.exp(margins) / np.exp(margins).sum(axis=0)
            for class_idx, p in enumerate(probabilities):
                derivatives = self.weights * [
                    p - (self.labels == class_idx),
                    2 * p * (1 - p),
                ]
                margins[class_idx] += self.tree(derivatives, np.full(len(p), True), 0)
        return margins

    def tree(self, derivatives, row_mask, depth):
        leaf_value, parent_gain = self.leaf(derivatives[:, row_mask])
        best_gain, best_masks = max(self.settings.gamma, 1e-6), None
        for column in self.columns if depth < self.settings.max_depth else ():
            for threshold in np.unique(column[row_mask & (self.weights > 0)]):
                child_masks = row_mask & (column <= threshold), row_mask & (
                    column > threshold
                )
                min_hessian = min(derivatives[1, mask].sum() for mask in child_masks)
                gain = (
                    sum(self.leaf(derivatives[:, mask])[1] for mask in child_masks)
                    - parent_gain
                )
                if min_hessian >= self.settings.min_child_weight and gain > best_gain:
                    best_gain, best_masks = gain, child_masks
        if best_masks is None:
            return row_mask * leaf_value * self.settings.learning_rate
        return sum(self.tree(derivatives, mask, depth + 1) for mask in best_masks)

    def leaf(self, derivatives):
        alpha = self.settings.reg_alpha
        max_step = self.settings.max_delta_step or np.inf
        gradient, hessian = derivatives.sum(axis=1) + [0, self.settings.reg_lambda]
        leaf_value = np.clip(
            (np.clip(gradient, -alpha, alpha) - gradient) / hessian, -max_step, max_step
        )
        return leaf_value, -2 * (
            gradient * leaf_value
            + hessian * leaf_value**2 / 2
            + alpha * abs(leaf_value)
        )

    def held_out_loss(self, margins):
        probabilities = np.exp(margins) / np.exp(margins).sum(axis=0)
        return -np.log(self.labels.choose(probabilities))[self.weights == 0].mean()


@pytest.mark.parametrize(
    "penalties",
    [
        {},
        {"reg_alpha": 2, "reg_lambda": 5, "gamma": 1, "min_child_weight": 9},
        {"max_delta_step": 1},
    ],
)
def test_single_round_matches_exhaustive_search(data, penalties):
    settings = Boosted(n_estimators=1, max_depth=3, **penalties)
    model = settings.fit(data)
    reference = ReferenceBoosting(data, settings, model.binning)
    assert margins(model.rounds, reference.bins) == pytest.approx(
        reference.margins(), abs=1e-12
    )


@pytest.mark.parametrize("learning_rate", [0.1, 0.005])
def test_fifty_rounds_match_reference(data, learning_rate):
    settings = Boosted(
        n_estimators=50, max_depth=3, learning_rate=learning_rate, max_bins=8
    )
    model = settings.fit(data)
    reference = ReferenceBoosting(data, settings, model.binning)
    assert len(model.rounds) == 50
    assert margins(model.rounds, reference.bins) == pytest.approx(
        reference.margins(), abs=1e-10
    )


def test_early_stopping_keeps_best_round(data, at_both_sizes):
    settings = Boosted(max_depth=4, learning_rate=0.5, patience=5)
    model = settings.fit(data)
    reference = ReferenceBoosting(data, settings, model.binning)
    best_round = len(model.rounds)
    assert (model.n_valid, len(model.valid_losses)) == (300, best_round + 5)
    assert np.argmin(model.valid_losses) + 1 == best_round
    margins_by_round = (
        margins(model.rounds[:n], reference.bins) for n in range(1, best_round + 1)
    )
    assert model.valid_losses[:best_round] == pytest.approx(
        list(map(reference.held_out_loss, margins_by_round))
    )
    assert len(replace(settings, n_estimators=3).fit(data).valid_losses) == 3


def test_tree_uses_only_sampled_features(data):
    rounds = Boosted(n_estimators=4, max_depth=2, colsample_bytree=0.4).fit(data).rounds
    for roots, children in (boost_round.levels for boost_round in rounds):
        assert (children.feature == roots.feature.repeat(2))[children.high > 0].all()
    assert (
        len(
            {
                feature
                for boost_round in rounds
                for feature in boost_round.levels[0].feature
            }
        )
        > 1
    )


def get_leaf_values(model):
    return np.concatenate([boost_round.leaves.ravel() for boost_round in model.rounds])


def test_cache_eviction_does_not_affect_model(spark, data, in_many_tasks, monkeypatch):
    settings = Boosted(n_estimators=50, max_depth=1, subsample=0.7)
    baseline_model = settings.fit(data)
    original_init = RoundBuilder.__init__

    def evict_cache_and_init(self, round_no, *args):
        if round_no in (10, 47):
            for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                cached_rdd.unpersist(True)
        original_init(self, round_no, *args)

    monkeypatch.setattr(RoundBuilder, "__init__", evict_cache_and_init)
    assert (
        get_leaf_values(settings.fit(data)) == get_leaf_values(baseline_model)
    ).all()


def test_distributed_training_matches_single_task(data, request):
    settings = Boosted(n_estimators=4, max_depth=3, subsample=0.8, colsample_bynode=0.7)
    single_task_leaves = get_leaf_values(settings.fit(data))
    request.getfixturevalue("in_many_tasks")
    repartitioned = replace(data, rows=data.rows.repartition(20))
    assert get_leaf_values(settings.fit(repartitioned)) == pytest.approx(
        single_task_leaves, abs=1e-12
    )


@pytest.mark.parametrize(
    "classifier",
    [Boosted(n_estimators=10, max_depth=2), Forest(n_estimators=100, max_depth=4)],
    ids=lambda classifier: classifier.name,
)
def test_distinguishes_rare_category_from_adjacent_and_unseen_categories(
    spark, classifier
):
    def make_record(row_id, occupation):
        label = (
            "Poor"
            if occupation == "job 101"
            else ("Good", "Standard")[row_id // 200 % 2]
        )
        return {"row_id": row_id, "occupation": occupation, "credit_score": label}

    occupations = [f"job {i % 200:03d}" for i in range(2_000)] + [
        "job 100",
        "job 101",
        "job 102",
        "new",
    ]
    training_set = make_training_set(
        spark, [make_record(*pair) for pair in enumerate(occupations)], n_fit=2_000
    )
    predictions_df = (
        classifier.fit(training_set)
        .predict(training_set.held_out_rows, training_set.encoder)
        .orderBy("row_id")
    )
    p_previous, p_rare, p_next, p_unseen = (
        row.p_poor for row in predictions_df.collect()
    )
    assert p_rare > max(p_previous, p_next, p_unseen) + 0.03


def test_forest_is_independent_of_core_count(data, monkeypatch):
    def fit_and_predict(n_cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        repartitioned = replace(data, rows=repartition_for_training(data.rows, 20_000))
        return collect_rows(
            Forest(n_estimators=3).fit(repartitioned).predict(data.rows, data.encoder)
        )

    assert fit_and_predict(2) == fit_and_predict(64)


def test_save_and_load_preserves_predictions(spark, data, tmp_path):
    fitted_model = Boosted(n_estimators=2, max_depth=11).fit(data)
    fitted_model.save(spark, str(tmp_path))
    loaded_model = BoostedTrees.load(spark, str(tmp_path))
    before, after = (
        collect_rows(model.predict(data.rows, data.encoder))
        for model in (fitted_model, loaded_model)
    )
    assert before == after
