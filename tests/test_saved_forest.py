"""Test saving and loading random forests trained on synthetic data."""

import pytest
from pyspark.ml.classification import RandomForestClassifier

from riskframe.models.classifiers import PROBABILITY, Forest, SparkMlClassifier
from riskframe.models.trained import TrainedModel
from riskframe.models.training_set import LABEL_CODE
from tests.binned_rows import make_synthetic_records, make_synthetic_training_set
from tests.support import collect_rows


@pytest.fixture(scope="module")
def data(spark):
    return make_synthetic_training_set(spark)


def save_and_reload(spark, data, classifier, model_dir):
    model = TrainedModel("forest", data.preprocessor, classifier, data.classes)
    loaded = TrainedModel.load(spark, model.save(spark, model_dir))
    records_df = make_synthetic_records(spark)
    assert collect_rows(loaded.score(records_df)) == collect_rows(
        model.score(records_df)
    )
    return loaded.classifier


def test_forest_is_saved_as_single_compact_file(spark, data, tmp_path):
    loaded = save_and_reload(
        spark, data, Forest(n_estimators=50, max_depth=6).fit(data), str(tmp_path)
    )
    (forest_path,) = tmp_path.rglob("forest.npz")
    assert forest_path.stat().st_size < 16 * sum(
        len(tree.left) for tree in loaded.trees
    )
    with pytest.raises(FileNotFoundError, match="forest.npz"):
        loaded.load(spark, str(tmp_path))


def test_saved_spark_ml_forest_still_loads(spark, data, tmp_path):
    estimator = RandomForestClassifier(
        labelCol=LABEL_CODE, probabilityCol=PROBABILITY, numTrees=2
    )
    fitted = SparkMlClassifier(estimator.fit(data.encoder.with_vector(data.fit_rows)))
    assert save_and_reload(spark, data, fitted, str(tmp_path)).model.getNumTrees == 2
