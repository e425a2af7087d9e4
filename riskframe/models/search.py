"""Hyperparameter search for boosted trees that maximises cross-validated macro-F1.

The first trials are sampled at random. Later ones are proposed by a tree-structured Parzen
estimator (Bergstra, Bardenet, Bengio and Kégl, 2011), which favours regions with many good trials
and few poor ones. One trial can need forty times as many passes over the data as another, so
expected improvement is weighed against expected cost, following Snoek, Larochelle and Adams (2012).
Trials are never pruned.
"""

import hashlib
import logging
import math
import threading
from collections import deque
from collections.abc import Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import closing
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.sql.functions import bit_xor, col, xxhash64

from riskframe.models.boosting.classifier import BinnedRows, Boosted, BoostedTrees
from riskframe.models.evaluation import CrossValidation, Evaluation, evaluations_of
from riskframe.models.training_set import TrainingSet
from riskframe.session import map_concurrently
from riskframe.sources import files, versions

logger = logging.getLogger(__name__)

_GOOD_TRIAL_FRACTION = 0.25
_CANDIDATES_PER_PROPOSAL = 24
_COST_PENALTY = 0.1


@dataclass(frozen=True)
class ParameterRange:
    """A hyperparameter range: integer steps, or continuous on a linear or log scale."""

    low: float
    high: float
    step: int | None = None
    log: bool = False

    def at(self, position: float) -> float:
        """Map a position in [0, 1] to a value in the range."""
        if self.step:
            n_steps = (self.high - self.low) // self.step
            return self.low + self.step * min(int(position * (n_steps + 1)), n_steps)
        if self.log:
            return min(self.low * (self.high / self.low) ** position, self.high)
        return min(self.low + (self.high - self.low) * position, self.high)


# Search ranges for the twelve tree hyperparameters.
SEARCH_SPACE = {
    "n_estimators": ParameterRange(300, 1500, step=50),
    "max_depth": ParameterRange(3, 10, step=1),
    "learning_rate": ParameterRange(0.005, 0.2, log=True),
    "subsample": ParameterRange(0.6, 1.0),
    "colsample_bytree": ParameterRange(0.4, 1.0),
    "colsample_bylevel": ParameterRange(0.5, 1.0),
    "colsample_bynode": ParameterRange(0.5, 1.0),
    "min_child_weight": ParameterRange(1, 20, step=1),
    "gamma": ParameterRange(0.0, 2.0),
    "reg_alpha": ParameterRange(1e-8, 10.0, log=True),
    "reg_lambda": ParameterRange(1e-8, 10.0, log=True),
    "max_delta_step": ParameterRange(0, 10, step=1),
}


@dataclass(frozen=True)
class SearchSettings:
    """Search budget and options. Proposals use all earlier trials except those possibly running.

    With ``weigh_cost``, proposals favour parameters expected to do as well in fewer passes.
    If ``n_folds`` and ``fold_seed`` are unset, trials use the same folds as the baselines.
    """

    n_trials: int = 150
    n_random_trials: int = 10
    trials_at_once: int = 4
    weigh_cost: bool = True
    patience: int = 30
    seed: int = 42
    n_folds: int | None = None
    fold_seed: int | None = None

    def __post_init__(self) -> None:
        if (
            min(self.n_trials, self.trials_at_once, self.patience) < 1
            or self.n_random_trials < 2
        ):
            raise ValueError(
                "A search needs positive counts, and at least two random trials."
            )
        if self.n_folds is not None and self.n_folds < 2:
            raise ValueError("A search needs at least two folds.")


@dataclass(frozen=True)
class Trial:
    """One set of hyperparameters and its cross-validation scores.

    ``position`` is its point in the unit hypercube. ``cost`` is the total number of boosting rounds
    across folds multiplied by the maximum tree depth.
    """

    trial_no: int
    position: np.ndarray
    n_informing: int
    validation: CrossValidation
    cost: int
    finished_at: datetime

    @property
    def params(self) -> dict[str, float]:
        return decode_parameters(self.position)


def decode_parameters(position: np.ndarray) -> dict[str, float]:
    """Map a point in the unit hypercube to hyperparameter values."""
    return {
        name: param_range.at(x)
        for (name, param_range), x in zip(SEARCH_SPACE.items(), position.tolist())
    }


def propose_position(
    positions: np.ndarray,
    scores: np.ndarray,
    rng: np.random.Generator,
    costs: np.ndarray | None = None,
) -> np.ndarray:
    """Sample points near the best trials and return the one with the highest expected improvement.

    If ``costs`` is given, maximise expected improvement per unit of expected cost instead.
    """
    ranked = positions[np.argsort(-scores, kind="stable")]
    good, poor = np.split(ranked, [math.ceil(_GOOD_TRIAL_FRACTION * len(ranked))])
    centres = good[rng.integers(len(good), size=_CANDIDATES_PER_PROPOSAL)]
    # Reflect out-of-bounds samples back into the unit hypercube.
    candidates = 1 - np.abs(rng.normal(centres, _bandwidth(good)) % 2 - 1)
    density_ratio = np.exp(
        _log_density(candidates, poor) - _log_density(candidates, good)
    )
    improvement = 1 / (
        _GOOD_TRIAL_FRACTION + (1 - _GOOD_TRIAL_FRACTION) * density_ratio
    )
    if costs is not None:
        improvement /= _estimate_relative_costs(candidates, positions, costs)
    return candidates[np.argmax(improvement)]


def _estimate_relative_costs(
    candidates: np.ndarray, positions: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Estimate costs up to a constant factor, using ridge regression on the trials' log costs."""
    centred = positions - positions.mean(axis=0)
    hessian = centred.T @ centred + _COST_PENALTY * np.eye(positions.shape[1])
    return np.exp(candidates @ np.linalg.solve(hessian, centred.T @ np.log(costs)))


def _bandwidth(positions: np.ndarray) -> float:
    return 0.25 * len(positions) ** -0.2


def _log_density(candidates: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Sum the per-parameter log kernel densities, with a uniform prior weighted as one trial."""
    bandwidth = _bandwidth(positions)
    distances = (candidates[:, None, :] - positions) / bandwidth
    kernels = np.exp(-0.5 * distances**2) / (bandwidth * math.sqrt(2 * math.pi))
    return np.log((kernels.sum(axis=1) + 1) / (len(positions) + 1)).sum(axis=1)


class _TrialRunner:
    """Runs trials on folds that are binned once, and checkpoints each completed trial.

    Checkpoints are keyed by the hyperparameters and a checksum of the folds.
    """

    def __init__(
        self,
        base_classifier: Boosted,
        folds: Sequence[TrainingSet],
        checkpoint_dir: str,
    ) -> None:
        self.spark = folds[0].rows.sparkSession
        self._base = base_classifier
        self._folds = folds
        self._folder = f"{checkpoint_dir}/{_digest(map_concurrently(self.spark, _checksum, folds))}"
        max_concurrent_fits = base_classifier.fits_at_once(folds[0])
        n_fits = min(max_concurrent_fits, len(folds))
        self._binned = map_concurrently(
            self.spark, lambda fold: BinnedRows(fold, base_classifier, n_fits), folds
        )
        self._room = threading.Semaphore(max_concurrent_fits)

    def run(self, trial_no: int, position: np.ndarray, n_observations: int) -> Trial:
        """Evaluate and checkpoint a trial, or load its result if a checkpoint already exists."""
        classifier = replace(self._base, **decode_parameters(position))
        path = f"{self._folder}/{_digest(classifier)}"
        if not any(versions.iter_complete_versions(self.spark, path)):
            result, version_dir = self._scored(
                classifier
            ), versions.next_version_folder(self.spark, path)
            files.write_json(self.spark, f"{version_dir}/trial.json", result)
            versions.mark_complete(self.spark, version_dir)
        version_dir = versions.resolve_current_folder(self.spark, path)
        result = files.read_json(self.spark, f"{version_dir}/trial.json")
        validation = CrossValidation([Evaluation(**fold) for fold in result["folds"]])
        logger.info(
            "Trial %d scored %.4f and cost %d",
            trial_no,
            validation.mean,
            result["cost"],
        )
        return Trial(
            trial_no,
            position,
            n_observations,
            validation,
            result["cost"],
            datetime.now(UTC),
        )

    def close(self) -> None:
        for binned_rows in self._binned:
            binned_rows.close()

    def _scored(self, classifier: Boosted) -> dict[str, object]:
        def validate_fold(binned_rows: BinnedRows) -> BoostedTrees:
            with self._room:
                return classifier.validate(binned_rows)

        models = map_concurrently(self.spark, validate_fold, self._binned)
        evaluations = evaluations_of(
            [model.valid_confusion for model in models], self._folds
        )
        cost = classifier.max_depth * sum(len(model.valid_losses) for model in models)
        return {
            "params": asdict(classifier),
            "folds": list(map(asdict, evaluations)),
            "cost": cost,
        }


def _checksum(fold: TrainingSet) -> int:
    """Checksum a fold, casting doubles to float as their low bits depend on summation order."""
    columns = [
        col(name).cast("float" if dtype == "double" else dtype)
        for name, dtype in fold.rows.dtypes
    ]
    return fold.rows.agg(bit_xor(xxhash64(*columns))).first()[0]


def _digest(value: object) -> str:
    return hashlib.sha256(repr(value).encode()).hexdigest()[:16]


def search(
    base_classifier: Boosted,
    folds: Sequence[TrainingSet],
    settings: SearchSettings,
    out_dir: str,
) -> list[Trial]:
    """Run a hyperparameter search, preparing the folds once for all trials.

    Completed trials are checkpointed under ``search_journal``. Proposals are seeded, so an
    interrupted search reloads its earlier trials and resumes from the first missing one.
    """
    base_classifier = replace(base_classifier, patience=settings.patience)
    with closing(
        _TrialRunner(base_classifier, folds, f"{out_dir}/search_journal")
    ) as runner:
        trials = _run_trials(runner, settings)
    best = get_best_trial(trials)
    logger.info(
        "Trial %d is best with %.4f: %s",
        best.trial_no,
        best.validation.mean,
        best.params,
    )
    return trials


def _run_trials(runner: _TrialRunner, settings: SearchSettings) -> list[Trial]:
    """Run trials concurrently, awaiting them in order so that proposals do not depend on timing."""
    rng = np.random.default_rng(settings.seed)
    finished = []
    running: deque[Future[Trial]] = deque()
    with ThreadPoolExecutor(settings.trials_at_once) as pool:
        for trial_no in range(settings.n_trials):
            is_first_proposal = trial_no == settings.n_random_trials
            while len(running) >= (1 if is_first_proposal else settings.trials_at_once):
                finished.append(running.popleft().result())
            history = finished if trial_no >= settings.n_random_trials else []
            position = _suggest_next_position(history, rng, settings.weigh_cost)
            run_trial = inheritable_thread_target(runner.spark)(runner.run)
            running.append(pool.submit(run_trial, trial_no, position, len(history)))
    return finished + [future.result() for future in running]


def _suggest_next_position(
    history: Sequence[Trial], rng: np.random.Generator, cost_aware: bool
) -> np.ndarray:
    if not history:
        return rng.random(len(SEARCH_SPACE))
    observations = (
        (trial.position, trial.validation.mean, trial.cost) for trial in history
    )
    positions, scores, costs = map(np.array, zip(*observations))
    return propose_position(positions, scores, rng, costs if cost_aware else None)


def get_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest mean score, or the earliest such trial on ties."""
    return max(trials, key=lambda trial: trial.validation.mean)


def trials_to_rows(run_id: int, trials: Sequence[Trial]) -> list[Mapping[str, object]]:
    """Convert trials to rows of the ``tuning_trials`` table, one per trial and fold."""
    return [
        {
            "run_id": run_id,
            "trial_no": trial.trial_no,
            "fold_no": fold_no,
            "finished_at": trial.finished_at,
            "params": trial.params,
            "fold_f1": score,
        }
        for trial in trials
        for fold_no, score in enumerate(trial.validation.scores)
    ]
