"""The deployed model: a multinomial logistic regression stored as two tables.

Scoring uses plain SQL. The intercept and numeric terms (at most 31) are inlined as literals.
Categorical terms are unbounded in number, so a lookup fetches only those matching each record.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col, expr, first, struct

from riskframe.functions import classes
from riskframe.functions.sql import (
    sql_double,
    sql_double_array,
    sql_string_array,
    with_sql_columns,
)
from riskframe.models.scorer import Scorer
from riskframe.operators.encoding import ScalingParams
from riskframe.operators.features import build_features
from riskframe.operators.lookup import Lookup
from riskframe.operators.statistics import Statistics
from riskframe.schema import CATEGORICAL_FEATURES, CLASSES, NUMERIC_FEATURES
from riskframe.session import run_concurrently
from riskframe.sources.tables import read_table

INTERCEPT = "intercept"
WEIGHT_COLUMNS = tuple(f"w_{name.lower()}" for name in CLASSES)

_NUMERIC_TERMS = (INTERCEPT, *NUMERIC_FEATURES)


@dataclass(frozen=True)
class DeployedModel(Scorer):
    """A scorer backed by feature statistics and model terms that are loaded once."""

    statistics: Statistics
    feature_terms: Mapping[str, Row]
    category_bonuses: Lookup

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "DeployedModel":
        """Load the ``model_stats`` and ``model_terms`` tables, raising if either is missing."""
        stats_df, terms_df = (
            read_table(spark, model_dir, name)
            for name in ("model_stats", "model_terms")
        )
        return cls.from_tables(stats_df, terms_df)

    @classmethod
    def from_tables(cls, stats_df: DataFrame, terms_df: DataFrame) -> "DeployedModel":
        valid_terms_df = _parse_valid_terms(terms_df)
        category_weights_df = valid_terms_df.filter("category IS NOT NULL").selectExpr(
            "feature", "category", _per_class_array_sql("{w} / spread") + " AS bonus"
        )
        summary_df = valid_terms_df.groupBy("feature").agg(
            first(struct(*ScalingParams._fields)).alias("scale"),
            first(array(*WEIGHT_COLUMNS)).alias("weights"),
            expr(_per_class_array_sql("sum({w} * -centre / spread)")).alias(
                "if_unmatched"
            ),
            expr(
                _per_class_array_sql("sum({w} * (fill_value - centre) / spread)")
            ).alias("if_null"),
        )
        statistics, rows, category_lookup = run_concurrently(
            terms_df.sparkSession,
            partial(Statistics.from_table, stats_df),
            summary_df.collect,
            partial(Lookup.pin, category_weights_df),
        )
        return cls(statistics, {row.feature: row for row in rows}, category_lookup)

    @property
    def info(self) -> dict:
        return {"name": "deployed logistic", "macro_f1": None, "classes": list(CLASSES)}

    def predict(self, clean_df: DataFrame) -> DataFrame:
        features_df = build_features(clean_df, self.statistics)
        for feature in self._present(CATEGORICAL_FEATURES):
            feature_lookup = self.category_bonuses.part(
                col("feature") == feature,
                col("category").alias(feature),
                col("bonus").alias(f"_bonus_{feature}"),
            )
            features_df = feature_lookup.attach(features_df, [feature])
        inputs_df = with_sql_columns(
            features_df, self._number_values() | {"_offsets": self._category_offsets()}
        )
        score_exprs = {
            f"_score_{code}": self._class_score(code) for code in range(len(CLASSES))
        }
        scored_df = with_sql_columns(inputs_df, score_exprs).withColumn(
            "_probabilities", classes.softmax(score_exprs)
        )
        return classes.add_prediction_columns(
            scored_df, "_probabilities", f"array({', '.join(score_exprs)})"
        )

    def _present(self, features: Sequence[str]) -> dict[str, Row]:
        return {
            name: self.feature_terms[name]
            for name in features
            if name in self.feature_terms
        }

    def _number_values(self) -> dict[str, str]:
        """Build SQL for the standardised value of the intercept and of each numeric term."""
        return {
            f"_x_{name}": ScalingParams(*term.scale).standardised(
                "1D" if name == INTERCEPT else name
            )
            for name, term in self._present(_NUMERIC_TERMS).items()
        }

    def _category_offsets(self) -> str:
        """Build SQL for the total contribution of the categorical terms to each class score."""
        total_sql = sql_double_array([0] * len(CLASSES))
        for name, terms in self._present(CATEGORICAL_FEATURES).items():
            unmatched_sql = sql_double_array(terms.if_unmatched)
            non_null_sql = f"nvl({_add_arrays_sql(unmatched_sql, f'_bonus_{name}')}, {unmatched_sql})"
            total_sql = _add_arrays_sql(
                total_sql,
                f"if({name} IS NULL, {sql_double_array(terms.if_null)}, {non_null_sql})",
            )
        return total_sql

    def _class_score(self, code: int) -> str:
        products = (
            f"{sql_double(term.weights[code])} * _x_{name}"
            for name, term in self._present(_NUMERIC_TERMS).items()
        )
        return " + ".join([*products, f"_offsets[{code}]"])


def _add_arrays_sql(left: str, right: str) -> str:
    return f"zip_with({left}, {right}, (a, b) -> a + b)"


def _per_class_array_sql(template: str) -> str:
    """Build a SQL array with one element per class, replacing ``{w}`` with its weight column."""
    return f"array({', '.join(template.format(w=weight_col) for weight_col in WEIGHT_COLUMNS)})"


def _parse_valid_terms(terms_df: DataFrame) -> DataFrame:
    """Parse term names into ``feature`` and ``category``, dropping unknown or non-finite terms."""
    is_finite = " AND ".join(
        f"abs({name}) < double('inf')"
        for name in ScalingParams._fields + WEIGHT_COLUMNS
    )
    parsed_df = terms_df.filter(is_finite).selectExpr(
        "substring_index(term_name, '=', 1) AS feature",
        "get(split(term_name, '=', 2), 1) AS category",
        "fill_value",
        "centre",
        "if(spread = 0, 1D, spread) AS spread",
        *WEIGHT_COLUMNS,
    )
    known_features_sql = f"if(category IS NULL, {sql_string_array(_NUMERIC_TERMS)}, {sql_string_array(CATEGORICAL_FEATURES)})"
    return parsed_df.filter(f"array_contains({known_features_sql}, feature)")
