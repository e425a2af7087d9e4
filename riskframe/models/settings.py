"""Configuration for the training job."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields
from typing import Any

from riskframe.models.boosting.classifier import Boosted
from riskframe.models.classifiers import Classifier, Forest, Logistic
from riskframe.models.preprocessing import Preprocessor
from riskframe.models.search import SearchSettings
from riskframe.operators.splitting import N_FOLDS, SEED, TEST_FRACTION
from riskframe.operators.statistics import Recipe
from riskframe.schema import (
    CATEGORICAL_FEATURES,
    FEATURES,
    LABEL,
    METRICS,
    NUMERIC_FEATURES,
    RECORD_TYPES,
    field_name,
)
from riskframe.tracking.registry import CHAMPION

_CLASSIFIERS = {
    classifier_cls.name: classifier_cls
    for classifier_cls in (Logistic, Forest, Boosted)
}
_SECTIONS = {**_CLASSIFIERS, "search": SearchSettings, "recipe": Recipe}


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for training, evaluation, experiment tracking and model registration.

    The feature lists may contain built-in features and any extra columns of the input data.
    If ``classes`` is unset, it defaults to Good, Poor and Standard for the credit_score label, and
    to the distinct label values for any other label.
    """

    experiment_name: str = "retail_monthly"
    model_name: str | None = None
    alias: str = CHAMPION

    label: str = LABEL
    classes: Sequence[str] = ()

    test_share: float = TEST_FRACTION
    n_folds: int = N_FOLDS
    cv_metric: str = "macro_f1"
    seed: int = SEED

    number_features: Sequence[str] = NUMERIC_FEATURES
    category_features: Sequence[str] = CATEGORICAL_FEATURES
    approximate_statistics: bool = False
    recipe: Recipe = Recipe()

    baselines: Sequence[str] = tuple(_CLASSIFIERS)
    logistic: Logistic = Logistic()
    forest: Forest = Forest()
    boosted: Boosted = Boosted()

    tune: bool = False
    search: SearchSettings = SearchSettings()

    def __post_init__(self) -> None:
        self._check_features()
        _validate_choices("baselines", self.baselines, tuple(_CLASSIFIERS))
        _validate_choices("cv_metric", [self.cv_metric], METRICS)
        if not 0 < self.test_share < 1 or self.n_folds < 2:
            raise ValueError(
                "test_share must lie between 0 and 1, and n_folds be at least 2."
            )
        if not self.number_features or not (self.baselines or self.tune):
            raise ValueError(
                "Training needs at least one number feature and one model."
            )
        if self.boosted.patience:
            raise ValueError(
                "Early stopping would watch the test rows. Set patience under search."
            )

    def _check_features(self) -> None:
        numeric_cols = self.preprocessor.numbers
        categorical_cols = self.preprocessor.categories
        if len({*numeric_cols, *categorical_cols}) < len(numeric_cols) + len(
            categorical_cols
        ):
            raise ValueError("A feature may be listed only once.")
        for configured, allowed in (
            (numeric_cols, NUMERIC_FEATURES),
            (categorical_cols, CATEGORICAL_FEATURES),
        ):
            disallowed = {*RECORD_TYPES, *FEATURES} - {*allowed} | {
                field_name(self.label)
            }
            if invalid := [name for name in configured if name in disallowed]:
                raise ValueError(
                    f"Instead of {invalid}, list own columns or any of {list(allowed)}."
                )

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> "TrainingSettings":
        """Build settings from a parsed configuration file. Unknown keys raise ``ValueError``."""
        sections = {
            name: _build_section(section_cls, config.get(name, {}))
            for name, section_cls in _SECTIONS.items()
        }
        return _build_section(cls, {**config, **sections})

    @property
    def registered_name(self) -> str:
        """The name under which the best model is registered."""
        return self.model_name or self.experiment_name

    @property
    def preprocessor(self) -> Preprocessor:
        """The unfitted preprocessor used for every classifier."""
        return Preprocessor(
            self.number_features,
            self.category_features,
            self.approximate_statistics,
            self.recipe,
        )

    @property
    def classifiers(self) -> list[Classifier]:
        """The baseline classifiers in training order."""
        return [getattr(self, name) for name in self.baselines]


def _build_section(section_cls: type, config: Mapping[str, Any]) -> Any:
    _validate_choices(
        section_cls.__name__,
        list(config),
        [field.name for field in fields(section_cls)],
    )
    return section_cls(
        **{name: tuple(x) if isinstance(x, list) else x for name, x in config.items()}
    )


def _validate_choices(
    setting: str, values: Sequence[str], choices: Sequence[str]
) -> None:
    if unknown := [name for name in values if name not in choices]:
        raise ValueError(
            f"{setting} has the unknown {unknown}. Choose from {list(choices)}."
        )
