"""Decode each run's raw holdout probabilities and evaluate them against ground-truth labels."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct

from riskframe.functions import classes
from riskframe.functions.numbers import finite, round_for_report
from riskframe.operators.metrics import confusion_counts, compute_rounded_metrics
from riskframe.operators.splitting import filter_valid_labels
from riskframe.schema import CLASSES, PREDICTION, PROBABILITIES, ROW_ID

_KEYS = ("run_id", ROW_ID)
_PROBABILITY_ARRAY = f"array({', '.join(PROBABILITIES)})"


def _probabilities() -> list[Column]:
    return [col(name) for name in PROBABILITIES]


def filter_valid_scores(scores_df: DataFrame) -> DataFrame:
    """Keep scores with three finite probabilities, deduplicating redeliveries by run and row ID."""
    is_complete = reduce(and_, (finite(prob).isNotNull() for prob in _probabilities()))
    return scores_df.filter(is_complete).dropDuplicates(list(_KEYS))


def decode_scores(scores_df: DataFrame) -> DataFrame:
    """Return each score's predicted class, label code, confidence and rounded probabilities."""
    valid_df = filter_valid_scores(scores_df).selectExpr(
        *_KEYS, f"{_PROBABILITY_ARRAY} AS given"
    )
    decoded_df = classes.add_prediction_columns(valid_df, "given")
    label_code = classes.encode_label("predicted_class")
    return decoded_df.select(*_KEYS, label_code.alias("label_code"), *PREDICTION)


def rank_classes(scores_df: DataFrame) -> DataFrame:
    """Return one row per score and class, ranked by descending probability within each score."""
    probs = _probabilities()

    def build_rank_struct(label_code: int) -> Column:
        ranks_higher = [prob >= probs[label_code] for prob in probs[:label_code]]
        ranks_higher += [prob > probs[label_code] for prob in probs[label_code + 1 :]]
        return struct(
            lit(CLASSES[label_code]).alias("class_name"),
            round_for_report(probs[label_code]).alias("probability"),
            sum((flag.cast("int") for flag in ranks_higher), lit(1)).alias(
                "class_rank"
            ),
        )

    rank_structs = array(*map(build_rank_struct, range(len(CLASSES))))
    return filter_valid_scores(scores_df).select(*_KEYS, inline(rank_structs))


def join_labels(scores_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Join valid scores to valid labels, returning ``truth`` and ``predicted`` label codes."""
    max_prob = f"greatest({', '.join(PROBABILITIES)})"
    predictions_df = filter_valid_scores(scores_df).select(
        *_KEYS,
        expr(f"array_position({_PROBABILITY_ARRAY}, {max_prob}) - 1").alias(
            "predicted"
        ),
        round_for_report(expr(max_prob)).alias("confidence"),
    )
    labels_df = filter_valid_labels(records_df).select(
        ROW_ID, classes.encode_label().alias("truth")
    )
    return predictions_df.join(labels_df, ROW_ID)


def compute_run_confusion_counts(
    scores_df: DataFrame, records_df: DataFrame
) -> DataFrame:
    """Compute confusion matrix counts per run. The scores may be a streaming DataFrame."""
    return confusion_counts(join_labels(scores_df, records_df), ["run_id"])


def compute_run_metrics(scores_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Compute the number of labelled predictions and the four test metrics per run.

    The scores may be a streaming DataFrame.
    """
    return compute_rounded_metrics(compute_run_confusion_counts(scores_df, records_df))


def select_top_correct_predictions(
    predictions_df: DataFrame,
    group_keys: Sequence[str] = (),
    names: Sequence[str] = CLASSES,
) -> DataFrame:
    """Select the most confident correct prediction per group and class. Lowest row ID wins ties."""
    correct_df = predictions_df.filter(col("truth") == col("predicted"))
    best = F.min(struct((-col("confidence")).alias("doubt"), ROW_ID))
    top_df = correct_df.groupBy(*group_keys, "truth").agg(
        best.alias("best"), count("*").alias("n_correct")
    )
    return top_df.select(
        *group_keys,
        classes.class_name("truth", names).alias("class_name"),
        f"best.{ROW_ID}",
        (-col("best.doubt")).alias("confidence"),
        "n_correct",
    )
