"""Fit the caps, medians, quartiles and mode used in feature engineering."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    when,
)

from riskframe.functions.numbers import fill_null
from riskframe.operators import features
from riskframe.operators.lookup import Lookup
from riskframe.operators.quantiles import (
    VALUE,
    column_quantiles,
    select_quantile_method,
)
from riskframe.operators.statistics import (
    BRACKET_BALANCE_PREFIX,
    CAP_PREFIX,
    CAPPED_FEATURES,
    DEFAULT_BALANCE,
    DEFAULT_MIX_ORDINAL,
    INCOME_BRACKETS,
    INCOME_QUARTILES,
    MEDIAN_PREFIX,
    MEDIAN_INPUTS,
    MIX_MODE,
    Recipe,
    Statistics,
)
from riskframe.session import run_concurrently

_PERCENTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75, "p99": 0.99}
_SUMMARISED_INPUTS = (*MEDIAN_INPUTS, "annual_income")


class StatisticsLearner:
    """Fits statistics on cleaned records. The input is scanned repeatedly and should be cached.

    Methods named after a statistic return it as a DataFrame. The ``learn`` methods collect these
    into ``Statistics``, skipping any statistic whose column is missing.
    """

    def __init__(
        self, clean_df: DataFrame, approximate: bool = False, recipe: Recipe = Recipe()
    ) -> None:
        self.quantiles = select_quantile_method(clean_df, approximate)
        self._clean = clean_df
        self._approximate = approximate
        self._recipe = recipe
        self._spark = clean_df.sparkSession

    def outlier_caps(self) -> DataFrame:
        """Return the cap for each outlier-prone input and the percentiles it is derived from."""
        profile_df = self._profile(self._recipe.capped_inputs)
        return profile_df.select("feature_name", "n_values", "q1", "q3", "p99", "cap")

    def fallback_values(self) -> DataFrame:
        """Return the medians and the credit mix mode used to impute missing values."""
        medians_df = self._profile(MEDIAN_INPUTS).select(
            "feature_name", "n_values", "fill_value"
        )
        return medians_df.unionByName(self._mix_mode())

    def occupation_balances(self) -> DataFrame:
        """Return the median balance per occupation."""
        return self._balance_medians("occupation", col("occupation"))

    def bracket_balances(self, stats: Statistics) -> DataFrame:
        """Return the bounds and median balance of each non-empty income bracket."""
        medians_df = self._balance_medians(
            "income_bracket", features.income_bracket(stats)
        )
        edges = lit(list(stats.income_quartiles)).cast("array<double>")
        bracket_no = array_position(lit(list(INCOME_BRACKETS)), col("income_bracket"))
        return medians_df.select(
            "income_bracket",
            get(edges, bracket_no - 2).alias("lower_edge"),
            get(edges, bracket_no - 1).alias("upper_edge"),
            "n_rows",
            "median_balance",
        )

    def feature_caps(
        self, stats: Statistics, names: Sequence[str] = CAPPED_FEATURES
    ) -> DataFrame:
        """Return the caps for derived features, computed from capped and imputed inputs."""
        derived_df = features.derive_features(self._clean, stats, names)
        caps_df = column_quantiles(
            derived_df, names, {"cap": _PERCENTILES["p99"]}, self.quantiles
        )
        return caps_df.select("feature_name", "n_values", "cap")

    def learn_inputs(self) -> Statistics:
        """Fit the statistics with no dependencies: input caps, medians, quartiles and the mode."""
        percentiles, mode = run_concurrently(
            self._spark, self._input_percentiles, self._input_mode
        )
        return Statistics(_drop_none_values(percentiles | mode), recipe=self._recipe)

    def learn(self, capped_features: Sequence[str] = CAPPED_FEATURES) -> Statistics:
        """Fit the input statistics, the balance medians and the caps for the given features."""
        if set(self._recipe.capped_inputs) & set(_SUMMARISED_INPUTS):
            return self._learn_after_capping(capped_features)
        scalars, occupation_lookup = run_concurrently(
            self._spark,
            partial(self._scalars, capped_features),
            self._occupation_lookup,
        )
        return Statistics(scalars, occupation_lookup, self._recipe)

    def _learn_after_capping(self, capped_features: Sequence[str]) -> Statistics:
        """Fit and apply input caps first, for when medians or quartiles depend on capped inputs."""
        caps = _drop_none_values(
            {
                CAP_PREFIX + row.feature_name: row.cap
                for row in self.outlier_caps().collect()
            }
        )
        capped_df = features.apply_caps(
            self._clean, Statistics(caps, recipe=self._recipe)
        )
        no_caps_config = replace(self._recipe, fenced=(), percentile_capped=())
        stats = StatisticsLearner(capped_df, self._approximate, no_caps_config).learn(
            capped_features
        )
        return Statistics(
            {**caps, **stats.scalars}, stats.occupation_balances, self._recipe
        )

    def _profile(self, columns: Sequence[str]) -> DataFrame:
        name = col("feature_name")
        q1 = col("q1")
        q3 = col("q3")
        iqr_cap = when(
            name.isin(*self._recipe.fenced), q3 + self._recipe.fence_width * (q3 - q1)
        )
        default = when(name == "monthly_balance", DEFAULT_BALANCE)
        return column_quantiles(
            self._clean, columns, _PERCENTILES, self.quantiles
        ).withColumns(
            {
                "cap": iqr_cap.otherwise(col("p99")),
                "fill_value": coalesce("median", default),
            }
        )

    def _mix_mode(self) -> DataFrame:
        ordinals_df = self._clean.select(
            expr(features.credit_mix_ordinal_sql(self._recipe)).alias(VALUE)
        )
        return ordinals_df.agg(
            lit("credit_mix_ordinal").alias("feature_name"),
            count(VALUE).alias("n_values"),
            fill_null(F.mode(VALUE, deterministic=True), DEFAULT_MIX_ORDINAL).alias(
                "fill_value"
            ),
        )

    def _balance_medians(self, key: str, key_expr: Column) -> DataFrame:
        balances_df = self._clean.select(
            key_expr.alias(key), col("monthly_balance").alias(VALUE)
        )
        medians_df = self.quantiles(
            balances_df.dropna(subset=key), key, {"median_balance": 0.5}
        )
        return medians_df.withColumnRenamed("n_values", "n_balances")

    def _input_percentiles(self) -> dict[str, float | None]:
        profiled_cols = {*self._recipe.capped_inputs, *_SUMMARISED_INPUTS}
        columns = [name for name in self._clean.columns if name in profiled_cols]
        scalars = {}
        for row in self._profile(columns).collect() if columns else ():
            if row.feature_name in self._recipe.capped_inputs:
                scalars[CAP_PREFIX + row.feature_name] = row.cap
            if row.feature_name in MEDIAN_INPUTS:
                scalars[MEDIAN_PREFIX + row.feature_name] = row.fill_value
            if row.feature_name == "annual_income":
                scalars.update(zip(INCOME_QUARTILES, (row.q1, row.median, row.q3)))
        return scalars

    def _input_mode(self) -> dict[str, float]:
        if "credit_mix" not in self._clean.columns:
            return {}
        return {MIX_MODE: self._mix_mode().first().fill_value}

    def _scalars(self, capped_features: Sequence[str]) -> dict[str, float]:
        stats = self.learn_inputs()

        def collect_caps() -> dict[str, float | None]:
            rows = (
                self.feature_caps(stats, capped_features).collect()
                if capped_features
                else ()
            )
            return {CAP_PREFIX + row.feature_name: row.cap for row in rows}

        def collect_medians() -> dict[str, float | None]:
            has_inputs = (
                stats.income_quartiles and "monthly_balance" in self._clean.columns
            )
            rows = self.bracket_balances(stats).collect() if has_inputs else ()
            return {
                BRACKET_BALANCE_PREFIX + row.income_bracket: row.median_balance
                for row in rows
            }

        feature_caps, bracket_medians = run_concurrently(
            self._spark, collect_caps, collect_medians
        )
        return _drop_none_values({**stats.scalars, **feature_caps, **bracket_medians})

    def _occupation_lookup(self) -> Lookup | None:
        if not {"occupation", "monthly_balance"} <= set(self._clean.columns):
            return None
        balance = col("median_balance").alias("occupation_balance")
        return Lookup.pin(
            self.occupation_balances().select("occupation", balance).dropna()
        )


def _drop_none_values(scalars: Mapping[str, float | None]) -> dict[str, float]:
    return {name: value for name, value in scalars.items() if value is not None}
