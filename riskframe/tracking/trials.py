"""Summaries of hyperparameter search logs, which have one row per trial and fold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    count,
    first,
    greatest,
    lit,
    min_by,
    size,
    sqrt,
    struct,
    when,
)

from riskframe.functions.numbers import finite, round_for_report
from riskframe.operators.ordering import with_preceding_max
from riskframe.operators.splitting import N_FOLDS

# Round means to this many decimals when ranking, so floating-point noise does not break ties.
_TIE_DECIMALS = 10


def summarise_trials(fold_scores_df: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Return one row per trial with its parameters and CV score mean and standard deviation.

    The mean and standard deviation are null unless every fold has a score. Each fold is aggregated
    into its own array element, so no separate deduplication pass is needed.
    """
    score = finite(col("fold_f1"))
    fold_no = col("fold_no")
    scores = array(*(F.max(when(fold_no == fold, score)) for fold in range(n_folds)))
    trials_df = fold_scores_df.groupBy("run_id", "trial_no").agg(
        scores.alias("scores"),
        first(when(fold_no == 0, col("params")), ignorenulls=True).alias("params"),
    )
    score_sum = aggregate("scores", lit(0.0), lambda acc, x: acc + x)
    squared_deviation_sum = aggregate(
        "scores", lit(0.0), lambda acc, x: acc + (x - col("cv_mean")) ** 2
    )
    return trials_df.withColumn("cv_mean", score_sum / n_folds).select(
        "run_id",
        "trial_no",
        size(array_compact("scores")).alias("n_folds"),
        "cv_mean",
        sqrt(squared_deviation_sum / n_folds).alias("cv_std"),
        "params",
    )


def with_running_best_score(trials_df: DataFrame) -> DataFrame:
    """Add ``best_so_far``, the running maximum of ``cv_mean`` per search, and drop ``params``."""
    scores_df = trials_df.drop("params")
    preceding_max_df = with_preceding_max(
        scores_df, "best_so_far", ["run_id"], ["trial_no"], "cv_mean"
    )
    return preceding_max_df.withColumn(
        "best_so_far", greatest("best_so_far", "cv_mean")
    )


def select_best_trials(trials_df: DataFrame) -> DataFrame:
    """Return each search's best complete trial, with its parameters flattened into columns.

    Ties go to the earliest trial.
    """
    sort_key = struct(-F.round("cv_mean", _TIE_DECIMALS), "trial_no")
    best_trial = min_by(
        struct("trial_no", "cv_mean", "params"),
        when(col("cv_mean").isNotNull(), sort_key),
    )
    searches_df = trials_df.groupBy("run_id").agg(
        count("*").alias("n_trials"),
        count("cv_mean").alias("n_complete"),
        best_trial.alias("best"),
    )
    return searches_df.filter("n_complete > 0").select(
        "run_id",
        "best.trial_no",
        "n_trials",
        "n_complete",
        round_for_report(col("best.cv_mean")).alias("best_cv_macro_f1"),
        "best.params.*",
    )
