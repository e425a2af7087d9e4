"""Gradient-boosted tree training and scoring on Spark."""

import io
from collections.abc import Callable, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from typing import ClassVar

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from riskframe.models.blocks import (
    build_cached_blocks,
    fit_binning,
    probabilities_from_bins,
)
from riskframe.models.boosting.growth import Problem, RoundBuilder, TreeSettings
from riskframe.models.boosting.passes import PassRunner, PassesInTask
from riskframe.models.boosting.trees import (
    Binning,
    Level,
    BoostingRound,
    log_softmax,
    margins,
)
from riskframe.models.classifiers import PROBABILITY, Classifier, FittedClassifier
from riskframe.models.training_set import TrainingSet
from riskframe.operators.encoding import Encoder
from riskframe.session import max_group_rows, ship_package
from riskframe.sources import files

_TREES_FILE = "rounds.npz"

# With all features, caching this many rows takes about 130 MB.
_CACHED_ROWS_PER_CORE = 400_000


@dataclass(frozen=True)
class BoostedTrees(FittedClassifier):
    """A fitted model: the boosting rounds and the binning that their trees split on.

    With early stopping, it also holds the validation loss of every round that was run and the
    validation confusion matrix (actual by predicted) at the best round.
    """

    binning: Binning
    rounds: Sequence[BoostingRound]
    valid_losses: Sequence[float] = ()
    n_valid: int = 0
    valid_confusion: Sequence[int] = ()

    def with_probabilities(self, encoded_df: DataFrame, encoder: Encoder) -> DataFrame:
        ship_package(encoded_df.sparkSession)
        # The hyperparameters bound the broadcast size, at 20 bytes per possible leaf.
        rounds = encoded_df.sparkSession.sparkContext.broadcast(self.rounds)

        def predict_proba(bins: np.ndarray) -> np.ndarray:
            return np.exp(log_softmax(margins(rounds.value, bins))).T

        probabilities = probabilities_from_bins(encoder, self.binning, predict_proba)
        return encoded_df.withColumn(PROBABILITY, probabilities)

    def save(self, spark: SparkSession, path: str) -> None:
        buffer = io.BytesIO()
        arrays = self.binning._asdict()
        for round_no, round_ in enumerate(self.rounds):
            arrays[f"splits_{round_no}"] = np.hstack(round_.levels)
            arrays[f"leaves_{round_no}"] = round_.leaves
        np.savez_compressed(
            buffer, depths=[len(round_.levels) for round_ in self.rounds], **arrays
        )
        files.write_bytes(spark, f"{path}/{_TREES_FILE}", buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedTrees":
        files.require_exists(spark, f"{path}/{_TREES_FILE}", "the saved trees")
        arrays = np.load(io.BytesIO(files.read_bytes(spark, f"{path}/{_TREES_FILE}")))
        rounds = []
        for round_no, depth in enumerate(arrays["depths"]):
            leaves = arrays[f"leaves_{round_no}"]
            level_starts = len(leaves) * (2 ** np.arange(1, depth) - 1)
            levels = np.hsplit(arrays[f"splits_{round_no}"], level_starts)
            rounds.append(BoostingRound([Level(*level) for level in levels], leaves))
        return cls(Binning(*(arrays[name] for name in Binning._fields)), rounds)


@dataclass(frozen=True)
class Boosted(TreeSettings, Classifier):
    """Gradient-boosted tree classifier.

    Setting ``patience`` enables early stopping on the training set's held-out rows. Training stops
    after that many rounds without a lower validation log loss, and the best model is kept.
    """

    name: ClassVar[str] = "boosted"
    patience: int | None = None

    def fit(self, data: TrainingSet) -> BoostedTrees:
        return self.fit_among(data, 1)

    def fit_among(self, data: TrainingSet, n_fits: int) -> BoostedTrees:
        with closing(BinnedRows(data, self, n_fits)) as binned_rows:
            return binned_rows.run(self._boost)

    def fits_at_once(self, data: TrainingSet) -> int:
        """Allow as many concurrent fits as the cache holds, as each mostly waits on job startup."""
        return max(
            data.fits_at_once, _CACHED_ROWS_PER_CORE * data.n_cores // data.n_fit
        )

    def validate(self, binned_rows: "BinnedRows") -> BoostedTrees:
        """Train only to compute validation metrics. The result has no trees."""
        return binned_rows.run(
            lambda runner, problem: replace(self._boost(runner, problem), rounds=())
        )

    def _boost(
        self, runner: PassRunner | PassesInTask, problem: Problem
    ) -> BoostedTrees:
        rounds: list[BoostingRound] = []
        while True:
            # The root-level pass also computes the previous round's validation loss.
            builder = RoundBuilder(len(rounds), self, problem)
            builder.grow(runner.run(rounds, builder.request()))
            losses = [
                outcome.loss / runner.n_valid
                for outcome in runner.outcomes
                if runner.n_valid
            ]
            n_best = losses.index(min(losses)) + 1 if losses else len(rounds)
            if (
                len(rounds) == self.n_estimators
                or 0 < len(rounds) - n_best == self.patience
            ):
                break
            while builder.are_growing:
                builder.grow(runner.run(rounds, builder.request()))
            rounds.append(builder.finish())
        confusion = runner.outcomes[n_best - 1].confusion.tolist()
        return BoostedTrees(
            problem.binning, rounds[:n_best], losses, runner.n_valid, confusion
        )


class BinnedRows:
    """A training set that is binned and cached once for reuse across fits.

    All fits must agree on ``max_bins``, ``seed`` and whether to validate. ``n_fits`` is the number
    of concurrent fits sharing the cores, on this or other data. More fits mean fewer tasks per pass.
    """

    def __init__(self, data: TrainingSet, settings: Boosted, n_fits: int = 1) -> None:
        spark = data.rows.sparkSession
        df = data.rows if settings.patience else data.fit_rows
        binning = fit_binning(data, settings.max_bins)
        n_classes = len(data.classes)
        self._problem = Problem(binning, n_classes, data.n_fit)
        self._is_small = df.count() <= max_group_rows(spark)
        n_tasks = 1 if self._is_small else data.tasks_per_pass(n_fits)
        self._blocks = build_cached_blocks(
            df, data.encoder, binning, settings.seed, n_tasks, n_classes
        )

    def run(
        self, train: Callable[[PassRunner | PassesInTask, Problem], BoostedTrees]
    ) -> BoostedTrees:
        """Train with one Spark job per pass, or inside a single task for small datasets."""
        problem = self._problem
        if self._is_small:
            model_rdd = self._blocks.mapPartitions(
                lambda blocks: [train(PassesInTask(blocks), problem)]
            )
            return model_rdd.collect()[0]
        with closing(PassRunner(self._blocks)) as runner:
            return train(runner, problem)

    def close(self) -> None:
        self._blocks.unpersist()
