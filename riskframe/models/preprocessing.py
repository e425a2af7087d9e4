"""Spark ML preprocessing stages that can be fitted, saved and loaded as part of any ``Pipeline``.

``Pipeline(stages=[Cleaner(), Preprocessor()])`` transforms raw records into a ``features`` vector.
"""

from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from riskframe.functions.sql import quoted
from riskframe.operators.cleaning import align_inputs, clean, extra_feature_exprs
from riskframe.operators.encoding import (
    OneHotBlock,
    Encoder,
    ScalingParams,
    Vocabulary,
    compute_scaling_params,
)
from riskframe.operators.features import build_features
from riskframe.operators.learning import StatisticsLearner
from riskframe.operators.lookup import Lookup
from riskframe.operators.statistics import Recipe, Statistics
from riskframe.schema import (
    CATEGORICAL_FEATURES,
    INPUT_FIELDS,
    NUMERIC_FEATURES,
    extra_types,
    field_name,
    require_features,
)
from riskframe.session import run_concurrently
from riskframe.sources import files

_STATISTICS = "statistics.parquet"
_CATEGORIES = "categories.parquet"


class Cleaner(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Cleans raw records. Missing input columns are treated as null."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        passthrough_cols = [
            quoted(name) for name in dataset.columns if name.lower() not in INPUT_FIELDS
        ]
        return clean(align_inputs(dataset, passthrough_cols))


class PreprocessorModel(Model, MLReadable, MLWritable):
    """Transforms cleaned records into encoded columns and a ``features`` vector."""

    def __init__(self, statistics: Statistics, encoder: Encoder) -> None:
        super().__init__()
        self.statistics = statistics
        self.encoder = encoder
        self.extra_types = extra_types(
            list(encoder.scales), list(encoder.vocabulary.blocks)
        )

    def encode(self, records_df: DataFrame) -> DataFrame:
        """Standardise and index the features of cleaned records, without assembling the vector."""
        features_df = build_features(
            _parse_extra_features(records_df, self.extra_types), self.statistics
        )
        return self.encoder.encode(features_df)

    def write(self) -> MLWriter:
        return _PreprocessorModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _PreprocessorModelReader()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.encoder.with_vector(self.encode(dataset))


class Preprocessor(Estimator):
    """Fits the statistics and encoding for the given features on cleaned records.

    Any feature that is not built into the library must be a column of the input DataFrame.
    """

    def __init__(
        self,
        numeric_features: Sequence[str] = NUMERIC_FEATURES,
        categorical_features: Sequence[str] = CATEGORICAL_FEATURES,
        approximate: bool = False,
        recipe: Recipe = Recipe(),
    ) -> None:
        super().__init__()
        self.numbers = list(map(field_name, numeric_features))
        self.categories = list(map(field_name, categorical_features))
        self.approximate = approximate
        self.recipe = recipe
        self.extra_types = extra_types(self.numbers, self.categories)

    def _fit(self, dataset: DataFrame) -> PreprocessorModel:
        dataset = _parse_extra_features(
            require_features(dataset, self.extra_types), self.extra_types
        )
        learner = StatisticsLearner(dataset, self.approximate, self.recipe)
        (statistics, scales), vocabulary = run_concurrently(
            dataset.sparkSession,
            partial(self._learn_numbers, dataset, learner),
            partial(Vocabulary.learn, dataset, self.categories),
        )
        return PreprocessorModel(statistics, Encoder(scales, vocabulary))

    def _learn_numbers(
        self, records_df: DataFrame, learner: StatisticsLearner
    ) -> tuple[Statistics, dict[str, ScalingParams]]:
        statistics = learner.learn()
        features_df = build_features(records_df, statistics)
        rows = compute_scaling_params(
            features_df, learner.quantiles, self.numbers
        ).collect()
        scales = {
            row.feature_name: ScalingParams(row.fill_value, row.centre, row.spread)
            for row in rows
        }
        return statistics, {name: scales[name] for name in self.numbers}


def _parse_extra_features(df: DataFrame, column_types: dict[str, str]) -> DataFrame:
    passthrough_cols = (
        quoted(name) for name in df.columns if field_name(name) not in column_types
    )
    return (
        df.selectExpr(*passthrough_cols, *extra_feature_exprs(df, column_types))
        if column_types
        else df
    )


class _PreprocessorModelWriter(MLWriter):
    def __init__(self, model: PreprocessorModel) -> None:
        super().__init__()
        self._model = model

    def saveImpl(self, path: str) -> None:
        spark = self.sparkSession
        encoder = self._model.encoder
        blocks = encoder.vocabulary.blocks
        metadata = {
            "recipe": asdict(self._model.statistics.recipe),
            "scales": {name: scale._asdict() for name, scale in encoder.scales.items()},
            "blocks": {name: block._asdict() for name, block in blocks.items()},
        }
        DefaultParamsWriter.saveMetadata(self._model, path, spark, metadata)
        self._model.statistics.to_table(spark).write.parquet(f"{path}/{_STATISTICS}")
        encoder.vocabulary.slots.table.write.parquet(f"{path}/{_CATEGORIES}")


class _PreprocessorModelReader(MLReader):
    def load(self, path: str) -> PreprocessorModel:
        spark = self.sparkSession
        for artifact in ("metadata", _STATISTICS, _CATEGORIES):
            files.require_exists(
                spark, f"{path}/{artifact}", f"the saved preprocessing's {artifact}"
            )
        metadata = DefaultParamsReader.loadMetadata(path, spark)
        scales = {
            name: ScalingParams(**scale) for name, scale in metadata["scales"].items()
        }
        blocks = {
            name: OneHotBlock(**block) for name, block in metadata["blocks"].items()
        }
        category_lookup = Lookup.pin(spark.read.parquet(f"{path}/{_CATEGORIES}"))
        feature_config = Recipe(**metadata["recipe"])
        statistics = Statistics.from_table(
            spark.read.parquet(f"{path}/{_STATISTICS}"), feature_config
        )
        return PreprocessorModel(
            statistics, Encoder(scales, Vocabulary(category_lookup, blocks))
        )
