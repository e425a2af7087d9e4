"""Classifier interfaces, with logistic regression and random forest implementations."""

import io
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, NoReturn

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    ProbabilisticClassificationModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from riskframe.catalog import SCHEMAS
from riskframe.functions.classes import add_prediction_columns
from riskframe.functions.sql import quoted, sql_text
from riskframe.models.blocks import (
    build_cached_blocks,
    fit_binning,
    probabilities_from_bins,
)
from riskframe.models.boosting.trees import Binning
from riskframe.models.deployed import INTERCEPT, WEIGHT_COLUMNS
from riskframe.models.forest import ForestBuilder, Tree, average_leaf_probabilities
from riskframe.models.training_set import LABEL_CODE, WEIGHT, TrainingSet
from riskframe.operators.encoding import FEATURES_COL, Encoder, ScalingParams
from riskframe.schema import CLASSES, prediction_columns
from riskframe.session import ship_package
from riskframe.sources import files
from riskframe.sources.local import create_local_table

PROBABILITY = "_probability"

_COLUMN_PARAMS = {
    "featuresCol": FEATURES_COL,
    "labelCol": LABEL_CODE,
    "weightCol": WEIGHT,
    "probabilityCol": PROBABILITY,
}

# With fewer rows, a logistic regression task takes longer to start than to run. More than five
# tasks also need a second shuffle to aggregate gradients, in each of hundreds of iterations.
_MIN_LOGISTIC_TASK_ROWS = 100_000

_FOREST_FILE = "forest.npz"


class NotTrainedError(RuntimeError):
    """Raised when ``predict`` is called on an untrained classifier."""


class FittedClassifier(ABC):
    """A trained classifier that scores encoded records in a batch or streaming DataFrame."""

    @abstractmethod
    def with_probabilities(self, encoded_df: DataFrame, encoder: Encoder) -> DataFrame:
        """Add the class probabilities as one array column."""

    @abstractmethod
    def save(self, spark: SparkSession, path: str) -> None:
        """Write the classifier to a new directory."""

    @classmethod
    @abstractmethod
    def load(cls, spark: SparkSession, path: str) -> "FittedClassifier":
        """Load a classifier written by ``save``."""

    def predict(
        self, encoded_df: DataFrame, encoder: Encoder, classes: Sequence[str] = CLASSES
    ) -> DataFrame:
        """Add the predicted class, the confidence and the rounded class probabilities."""
        scored_df = self.with_probabilities(encoded_df, encoder)
        predictions_df = add_prediction_columns(scored_df, PROBABILITY, classes=classes)
        return predictions_df.selectExpr(
            *map(quoted, encoded_df.columns), *prediction_columns(classes)
        )


class Classifier(ABC):
    """An untrained classifier's hyperparameters. All classifiers train on class-balanced rows."""

    name: ClassVar[str]

    @abstractmethod
    def fit(self, data: TrainingSet) -> FittedClassifier:
        """Fit the classifier on the weighted rows of a training set."""

    def fit_among(self, data: TrainingSet, n_fits: int) -> FittedClassifier:
        """Fit the same model as ``fit``, as one of ``n_fits`` concurrent fits sharing the cores."""
        return self.fit(data)

    def fits_at_once(self, data: TrainingSet) -> int:
        """Return how many fits to run concurrently on training sets of this size."""
        return data.fits_at_once

    def predict(self, encoded_df: DataFrame, encoder: Encoder) -> NoReturn:
        raise NotTrainedError(
            f"'{self.name}' is not trained. Predict with what fit() returns."
        )


@dataclass(frozen=True)
class SparkMlClassifier(FittedClassifier):
    """A Spark ML model trained on numeric and one-hot encoded features."""

    model: ProbabilisticClassificationModel

    def with_probabilities(self, encoded_df: DataFrame, encoder: Encoder) -> DataFrame:
        predictions_df = self.model.transform(encoder.with_vector(encoded_df))
        return predictions_df.withColumn(PROBABILITY, vector_to_array(PROBABILITY))

    def save(self, spark: SparkSession, path: str) -> None:
        PipelineModel([self.model]).write().session(spark).save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SparkMlClassifier":
        return cls(PipelineModel.load(path).stages[0])


@dataclass(frozen=True)
class Logistic(Classifier):
    """Multinomial logistic regression with L2 regularisation.

    The loss is the weighted sum of the rows' log losses, plus ``penalty`` times half the sum of the
    squared coefficients. Intercepts are not penalised.
    """

    name: ClassVar[str] = "logistic"
    max_iter: int = 1000
    penalty: float = 1.0

    def fit(self, data: TrainingSet) -> SparkMlClassifier:
        # Spark minimises the mean loss, and balanced weights sum to the row count.
        estimator = LogisticRegression(
            **_COLUMN_PARAMS,
            family="multinomial",
            maxIter=self.max_iter,
            regParam=self.penalty / data.n_fit,
            standardization=False,
        )
        n_tasks = max(2, data.n_fit // _MIN_LOGISTIC_TASK_ROWS)
        train_df = (
            data.fit_rows.coalesce(n_tasks)
            if n_tasks < data.n_partitions
            else data.fit_rows
        )
        return SparkMlClassifier(estimator.fit(data.encoder.with_vector(train_df)))


@dataclass(frozen=True)
class ForestTrees(FittedClassifier):
    """A trained random forest and its feature binning. No tree is deeper than ``depth``."""

    binning: Binning
    trees: Sequence[Tree]
    depth: int

    def with_probabilities(self, encoded_df: DataFrame, encoder: Encoder) -> DataFrame:
        ship_package(encoded_df.sparkSession)
        broadcast_trees = encoded_df.sparkSession.sparkContext.broadcast(self.trees)
        depth = self.depth
        probabilities = probabilities_from_bins(
            encoder,
            self.binning,
            lambda bins: average_leaf_probabilities(broadcast_trees.value, depth, bins),
        )
        return encoded_df.withColumn(PROBABILITY, probabilities)

    def save(self, spark: SparkSession, path: str) -> None:
        buffer = io.BytesIO()
        tree_sizes = [len(tree.left) for tree in self.trees]
        node_arrays = dict(zip(Tree._fields, map(np.concatenate, zip(*self.trees))))
        arrays = node_arrays | self.binning._asdict()
        np.savez_compressed(buffer, depth=self.depth, sizes=tree_sizes, **arrays)
        files.write_bytes(spark, f"{path}/{_FOREST_FILE}", buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ForestTrees":
        files.require_exists(spark, f"{path}/{_FOREST_FILE}", "the saved trees")
        arrays = np.load(io.BytesIO(files.read_bytes(spark, f"{path}/{_FOREST_FILE}")))
        fields = (
            np.split(arrays[name], arrays["sizes"].cumsum()[:-1])
            for name in Tree._fields
        )
        binning = Binning(*(arrays[name] for name in Binning._fields))
        return cls(binning, list(map(Tree, *fields)), int(arrays["depth"]))


@dataclass(frozen=True)
class Forest(Classifier):
    """A random forest that averages class probabilities over its trees.

    ``max_memory_mb`` is the per-task memory budget for one pass's aggregates. A lower budget
    results in more tasks.
    """

    name: ClassVar[str] = "forest"
    n_estimators: int = 200
    max_depth: int = 12
    max_bins: int = 32
    max_memory_mb: int = 256
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.n_estimators, self.max_memory_mb) < 1:
            raise ValueError("n_estimators and max_memory_mb must be positive.")
        if self.max_depth < 0 or self.max_bins < 2:
            raise ValueError("max_depth must be at least 0, and max_bins at least 2.")

    def fit(self, data: TrainingSet) -> ForestTrees:
        binning = fit_binning(data, self.max_bins)
        train_df = data.fit_rows
        weight_by_class = dict(train_df.groupBy(LABEL_CODE).max(WEIGHT).collect())
        weights = np.array(
            [weight_by_class.get(code, 0.0) for code in range(len(data.classes))]
        )
        blocks = build_cached_blocks(
            train_df, data.encoder, binning, self.seed, data.tasks_per_pass()
        )
        try:
            trees = ForestBuilder(binning, weights, self.seed).grow(
                blocks, self.n_estimators, self.max_depth, self.max_memory_mb * 2**20
            )
        finally:
            blocks.unpersist()
        return ForestTrees(binning, trees, self.max_depth)


def export_logistic_terms(
    model: LogisticRegressionModel, encoder: Encoder
) -> DataFrame:
    """Export a logistic model and its encoding as the deployed model's ``model_terms`` table."""
    categories_df = encoder.vocabulary.to_table()
    spark = categories_df.sparkSession
    coefficients = model.coefficientMatrix.toArray()
    scales = {INTERCEPT: ScalingParams(1.0, 0.0, 1.0), **encoder.scales}
    weights = [model.interceptVector.toArray(), *coefficients.T[: len(encoder.scales)]]
    numeric_terms = [
        {
            "term_name": name,
            **scale._asdict(),
            **dict(zip(WEIGHT_COLUMNS, term_weights)),
        }
        for (name, scale), term_weights in zip(scales.items(), weights)
        if scale.fill_value is not None
    ]
    weights_table = pa.table(
        [np.arange(encoder.vector_size), *coefficients], ["place", *WEIGHT_COLUMNS]
    )
    offsets_sql = ", ".join(
        f"{sql_text(name)}, {offset}" for name, offset in encoder.block_starts.items()
    )
    indexed_df = categories_df.selectExpr(
        "*", f"map({offsets_sql})[feature_name] + slot_no AS place"
    )
    joined_df = indexed_df.join(spark.createDataFrame(weights_table), "place")
    categorical_terms_df = joined_df.selectExpr(
        "concat(feature_name, '=', category)",
        "double(is_fill)",
        "0D",
        "1D",
        *WEIGHT_COLUMNS,
    )
    return create_local_table(spark, numeric_terms, SCHEMAS["model_terms"]).union(
        categorical_terms_df
    )
