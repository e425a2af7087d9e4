"""Classification metrics.

Pairs of ``truth`` and ``predicted`` class codes are aggregated before any shuffle into one
``confusion`` array per group: a flattened confusion matrix with true classes as rows and predicted
classes as columns. Every metric is an expression on that array.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    expr,
    inline,
    lit,
    struct,
    transform,
)

from riskframe.functions.classes import encode_label
from riskframe.functions.numbers import round_for_report, share
from riskframe.functions.sql import sql_string_array
from riskframe.schema import CLASSES, LABEL, METRICS

_SCORES = ("precision_score", "recall_score", "f1_score")


def add_class_codes(
    scored_df: DataFrame, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Add the class codes ``truth`` and ``predicted`` to labelled and scored records."""
    source_cols = {"truth": LABEL, "predicted": "predicted_class"}
    return scored_df.withColumns(
        {dst: encode_label(src, classes) for dst, src in source_cols.items()}
    )


def confusion_counts(pairs_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows`` and ``confusion`` for each group with a valid pair. Supports streaming."""
    cells_df = pairs_df.withColumn(
        "cell", col("truth") * len(CLASSES) + col("predicted")
    )
    counts_sql = ", ".join(
        f"count_if(cell = {cell})" for cell in range(len(CLASSES) ** 2)
    )
    aggs = count("cell").alias("n_rows"), expr(f"array({counts_sql})").alias(
        "confusion"
    )
    return cells_df.groupBy(*keys).agg(*aggs).filter(col("n_rows") > 0)


def _with_class_counts(
    counts_df: DataFrame, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Add ``lines``, an array of per-class counts that includes classes absent from the data."""
    k = len(classes)

    def sum_cells_sql(index_sql: str) -> str:
        return f"aggregate(sequence(0, {k - 1}), 0L, (n, other) -> n + confusion[{index_sql}])"

    class_counts_sql = f"""transform({sql_string_array(classes)}, (class_name, code) -> struct(
        class_name AS class_name,
        confusion[code * {k} + code] AS n_hits,
        {sum_cells_sql(f"code * {k} + other")} AS n_true,
        {sum_cells_sql(f"other * {k} + code")} AS n_predicted,
        slice(confusion, code * {k} + 1, {k}) AS by_prediction))"""
    return counts_df.withColumn("lines", expr(class_counts_sql))


def _is_class_present(line: Column) -> Column:
    return line["n_true"] + line["n_predicted"] > 0


def _scored(line: Column) -> Column:
    return struct(
        line["class_name"].alias("line_name"),
        share(line["n_hits"], line["n_predicted"]).alias("precision_score"),
        share(line["n_hits"], line["n_true"]).alias("recall_score"),
        share(2 * line["n_hits"], line["n_predicted"] + line["n_true"]).alias(
            "f1_score"
        ),
        line["n_true"].alias("support"),
    )


def _with_class_scores(counts_df: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Add ``scores``: precision, recall and F1 for each class in the labels or predictions."""
    scores = transform(F.filter("lines", _is_class_present), _scored)
    return _with_class_counts(counts_df, classes).withColumn("scores", scores)


def _macro_average(score: str) -> Column:
    return expr(
        f"aggregate(scores, 0D, (total, line) -> total + line.{score}) / size(scores)"
    )


def _weighted_average(score: str) -> Column:
    merge_sql = f"(total, line) -> total + line.{score} * line.support"
    return expr(f"aggregate(scores, 0D, {merge_sql}) / n_rows")


def with_metrics(counts_df: DataFrame, classes: Sequence[str] = CLASSES) -> DataFrame:
    """Add unrounded accuracy and macro F1, precision and recall to confusion counts."""
    n_correct = expr("aggregate(lines, 0L, (total, line) -> total + line.n_hits)")
    return _with_class_scores(counts_df, classes).select(
        *counts_df.columns,
        (n_correct / col("n_rows")).alias("accuracy"),
        _macro_average("f1_score").alias("macro_f1"),
        _macro_average("precision_score").alias("macro_precision"),
        _macro_average("recall_score").alias("macro_recall"),
    )


def compute_rounded_metrics(counts_df: DataFrame) -> DataFrame:
    """Replace confusion counts with the four metrics, rounded for reporting."""
    rounded_cols = {name: round_for_report(col(name)) for name in METRICS}
    return with_metrics(counts_df).withColumns(rounded_cols).drop("confusion")


def classification_report(
    counts_df: DataFrame, keys: Sequence[str] = (), classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Return one row of metrics per observed class, plus macro and weighted averages."""
    averages = (
        struct(
            lit(name).alias("line_name"),
            *(avg_fn(score).alias(score) for score in _SCORES),
            col("n_rows").alias("support"),
        )
        for name, avg_fn in (
            ("macro avg", _macro_average),
            ("weighted avg", _weighted_average),
        )
    )
    report_rows = concat("scores", array(*averages))
    return _with_class_scores(counts_df, classes).select(*keys, inline(report_rows))


def confusion_matrix(counts_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the confusion matrix: one row per observed class, one column per predicted class."""
    per_class_df = _with_class_counts(counts_df).select(
        *keys, inline(F.filter("lines", _is_class_present))
    )
    prediction_cols = (
        col("by_prediction")[code].alias(f"n_{name.lower()}")
        for code, name in enumerate(CLASSES)
    )
    return per_class_df.select(
        *keys, col("class_name").alias("true_class"), *prediction_cols
    )


def find_zero_recall_classes(
    counts_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the classes with no true positives, including classes absent from the data."""
    per_class_df = _with_class_counts(counts_df).select(*keys, inline("lines"))
    return per_class_df.filter(col("n_hits") == 0).select(
        *keys, "class_name", "n_true", "n_predicted"
    )
