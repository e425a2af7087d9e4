"""A trained model bundled with its preprocessor, with save and load support."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from riskframe.models.boosting.classifier import BoostedTrees
from riskframe.models.classifiers import (
    FittedClassifier,
    ForestTrees,
    SparkMlClassifier,
)
from riskframe.models.deployed import DeployedModel
from riskframe.models.preprocessing import PreprocessorModel
from riskframe.models.scorer import Scorer
from riskframe.sources import files, versions

_ARTIFACTS = _METADATA, _PREPROCESSOR, _CLASSIFIER = (
    "metadata.json",
    "preprocessor",
    "classifier",
)
_CLASSIFIER_TYPES = {
    cls.__name__: cls for cls in (SparkMlClassifier, ForestTrees, BoostedTrees)
}


@dataclass(frozen=True)
class TrainedModel(Scorer):
    """A fitted preprocessor and classifier for scoring raw records.

    ``results`` maps model names to test metrics, for this model and those it was compared with.
    """

    name: str
    preprocessor: PreprocessorModel
    classifier: FittedClassifier
    classes: tuple[str, ...]
    results: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    input_examples: tuple[Mapping[str, object], ...] = ()

    @property
    def info(self) -> dict:
        macro_f1 = self.results.get(self.name, {}).get("macro_f1")
        return {"name": self.name, "macro_f1": macro_f1, "classes": list(self.classes)}

    @property
    def extra_types(self) -> Mapping[str, str]:
        return self.preprocessor.extra_types

    def predict(self, clean_df: DataFrame) -> DataFrame:
        encoded_df = self.preprocessor.encode(clean_df)
        return self.classifier.predict(
            encoded_df, self.preprocessor.encoder, self.classes
        )

    def save(self, spark: SparkSession, path: str) -> str:
        """Save as the current version under ``path`` and return its permanent version directory."""
        version_dir = versions.next_version_folder(spark, path)
        encoder = self.preprocessor.encoder
        self.preprocessor.write().session(spark).save(f"{version_dir}/{_PREPROCESSOR}")
        self.classifier.save(spark, f"{version_dir}/{_CLASSIFIER}")
        metadata = {
            **self.info,
            "classifier_type": type(self.classifier).__name__,
            "results": self.results,
            "number_features": list(encoder.scales),
            "category_features": list(encoder.vocabulary.blocks),
            "input_examples": self.input_examples,
        }
        files.write_json(spark, f"{version_dir}/{_METADATA}", metadata)
        versions.mark_complete(spark, version_dir)
        return version_dir

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TrainedModel":
        """Load a model using only its saved artifacts. Raise an error if any are missing."""
        version_dir = versions.resolve_current_folder(spark, path)
        for artifact in _ARTIFACTS:
            files.require_exists(
                spark, f"{version_dir}/{artifact}", f"the saved model's {artifact}"
            )
        metadata = files.read_json(spark, f"{version_dir}/{_METADATA}")
        return cls(
            metadata["name"],
            PreprocessorModel.read()
            .session(spark)
            .load(f"{version_dir}/{_PREPROCESSOR}"),
            _CLASSIFIER_TYPES[metadata["classifier_type"]].load(
                spark, f"{version_dir}/{_CLASSIFIER}"
            ),
            tuple(metadata["classes"]),
            metadata["results"],
            tuple(metadata["input_examples"]),
        )


def load_model(spark: SparkSession, path: str) -> Scorer:
    """Load a ``TrainedModel`` or a two-table ``DeployedModel``, whichever is stored at ``path``."""
    files.require_exists(spark, path, "a model")
    version_dir = versions.resolve_current_folder(spark, path)
    if any(files.exists(spark, f"{version_dir}/{artifact}") for artifact in _ARTIFACTS):
        return TrainedModel.load(spark, version_dir)
    return DeployedModel.load(spark, version_dir)
