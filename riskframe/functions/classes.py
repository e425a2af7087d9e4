"""Label encoding and decoding, and predictions derived from per-class arrays."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskframe.functions.numbers import REPORTED_DECIMALS
from riskframe.functions.sql import sql_text, sql_string_array
from riskframe.schema import CLASSES, LABEL, probability_columns


def has_valid_label(classes: Collection[str] = CLASSES) -> Column:
    """Return whether the label exactly matches one of the classes."""
    return col(LABEL).isin(*classes)


def encode_label(label_col: str = LABEL, classes: Collection[str] = CLASSES) -> Column:
    """Map a label column to its class index, or null for unknown labels."""
    when_clauses = " ".join(
        f"WHEN {sql_text(name)} THEN {idx}" for idx, name in enumerate(classes)
    )
    return F.expr(f"CASE {label_col} {when_clauses} END")


def class_name(index_col: str, classes: Sequence[str] = CLASSES) -> Column:
    """Map a class index column to its class name."""
    return F.expr(f"{sql_string_array(classes)}[{index_col}]")


def softmax(score_cols: Collection[str]) -> Column:
    """Compute class probabilities from finite score columns. Stable for arbitrarily large scores."""
    scores_sql = ", ".join(score_cols)
    denominator = " + ".join(f"exp({name} - own)" for name in score_cols)
    return F.expr(f"transform(array({scores_sql}), own -> 1 / ({denominator}))")


def add_prediction_columns(
    df: DataFrame,
    probabilities: str,
    ranking: str | None = None,
    classes: Sequence[str] = CLASSES,
) -> DataFrame:
    """Add the predicted class, confidence and rounded class probabilities.

    Classes are ranked by unrounded probability unless a more precise ``ranking`` is given. Ties are
    broken by the lowest class index.
    """
    ranking = ranking or probabilities
    argmax = f"array_position({ranking}, array_max({ranking})) - 1"
    columns = probability_columns(classes)
    prob_exprs = {name: f"{probabilities}[{idx}]" for idx, name in enumerate(columns)}
    rounded = ", ".join(
        f"round({expr}, {REPORTED_DECIMALS}) AS {name}"
        for name, expr in {
            "confidence": f"array_max({probabilities})",
            **prob_exprs,
        }.items()
    )
    prediction = (
        f"struct({sql_string_array(classes)}[{argmax}] AS predicted_class, {rounded})"
    )
    # Catalyst's predicate pushdown inlines column expressions into the filter, which here would
    # duplicate the whole model many times. Filters on generator output are not pushed down.
    return df.selectExpr("*", f"inline(array({prediction}))")
