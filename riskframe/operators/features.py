"""Feature engineering: apply fitted statistics to cleaned records.

All steps support streaming. They are projections, except for the occupation balance lookup join.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, inline, lit, try_divide

from riskframe.functions.sql import quoted, sql_double, sql_text, with_sql_columns
from riskframe.operators.statistics import INCOME_BRACKETS, Recipe, Statistics
from riskframe.schema import CLEAN_FIELDS, DERIVED_FEATURES, FEATURES

_MIX = "nvl({credit_mix}, {usual_mix})"
_PAYS_ONLY_MINIMUM = r"payment_of_min_amount RLIKE r'(?i)\Ayes\z'"

# SQL template for each derived feature, before capping. Placeholders come from the feature config
# or are fitted imputation values.
FORMULAS = {
    "debt_to_income_ratio": "try_divide(outstanding_debt, annual_income + {offset})",
    "emi_to_income_ratio": "try_divide(total_emi_per_month, monthly_inhand_salary + {offset})",
    "invest_to_income_ratio": """try_divide(
        amount_invested_monthly, monthly_inhand_salary + {offset})""",
    "financial_stress_index": "nvl(delay_from_due_date, 0) * nvl(num_of_delayed_payment, 0)",
    "credit_hunger_score": """try_divide(
        nvl(num_credit_card, 0) + nvl(num_credit_inquiries, 0),
        nvl(credit_history_age_months, {usual_history}) + {offset})""",
    "struggling_flag": f"if({_PAYS_ONLY_MINIMUM} AND num_of_delayed_payment > {{delays}}, 1, 0)",
    "high_risk_utilization": "if(credit_utilization_ratio > {utilization}, 1, 0)",
    "credit_start_age": """if(
        age < credit_history_age_months / 12, 0, age - credit_history_age_months / 12)""",
    "credit_mix_ordinal": _MIX,
    "creditmix_x_payment": f"if({_PAYS_ONLY_MINIMUM}, {_MIX}, 0)",
    "creditmix_x_debt": _MIX + " * nvl(outstanding_debt, {usual_debt})",
    "creditmix_x_interest": _MIX + " * nvl(interest_rate, {usual_interest})",
}


def get_required_inputs(names: Sequence[str]) -> list[str]:
    """Return the cleaned fields that the given derived features depend on."""
    tokens = {token for name in names for token in re.findall(r"\w+", FORMULAS[name])}
    return [field for field in CLEAN_FIELDS if field in tokens]


def credit_mix_ordinal_sql(config: Recipe) -> str:
    """Build SQL that ordinal-encodes the credit mix. Missing or unknown values become null."""
    cases = (
        f"WHEN {sql_text(mix)} THEN {sql_double(n)}"
        for mix, n in config.mix_ordinals.items()
    )
    return f"CASE credit_mix {' '.join(cases)} END"


def apply_caps(
    df: DataFrame, statistics: Statistics, columns: Sequence[str] | None = None
) -> DataFrame:
    """Clip columns to their fitted caps, if any, preserving nulls.

    Defaults to the capped inputs listed in the feature config.
    """
    columns = statistics.recipe.capped_inputs if columns is None else columns
    caps = {
        name: sql_double(cap)
        for name in columns
        if (cap := statistics.cap(name)) is not None
    }
    clip_exprs = {
        name: f"if({name} > {cap}, {cap}, {name})" for name, cap in caps.items()
    }
    return with_sql_columns(df, clip_exprs)


def _by_income_bracket(statistics: Statistics, choices: Sequence[str]) -> str:
    """Build SQL that selects one of four values by income bracket, or null if there is no bracket.

    Upper bounds are inclusive, and the first and last brackets are open-ended.
    """
    if not statistics.income_quartiles:
        return "NULL"
    when_clauses = " ".join(
        f"WHEN annual_income <= {sql_double(edge)} THEN {choice}"
        for edge, choice in zip(statistics.income_quartiles, choices)
    )
    return f"CASE {when_clauses} WHEN annual_income IS NOT NULL THEN {choices[-1]} END"


def income_bracket(statistics: Statistics) -> Column:
    """Return a column with the name of each record's income bracket."""
    names = [f"'{bracket}'" for bracket in INCOME_BRACKETS]
    return expr(f"string({_by_income_bracket(statistics, names)})")


def impute_balance(clean_df: DataFrame, statistics: Statistics) -> DataFrame:
    """Impute ``monthly_balance`` with the most specific median available.

    The ``balance_source`` column records where each value came from.
    """
    clean_df = apply_caps(clean_df, statistics, ("annual_income", "monthly_balance"))
    medians = statistics.occupation_balances
    is_missing = col("monthly_balance").isNull()
    if medians is None:
        joined_df = clean_df.withColumn("occupation_balance", lit(None))
    elif medians.is_small:
        joined_df = medians.attach(clean_df, ["occupation"])
    else:
        # This join requires a shuffle, so limit it to the few records with a missing balance.
        missing_df = medians.attach(clean_df.filter(is_missing), ["occupation"])
        joined_df = missing_df.unionByName(
            clean_df.filter(~is_missing), allowMissingColumns=True
        )
    bracket_medians = [
        sql_double(statistics.bracket_balance(name)) for name in INCOME_BRACKETS
    ]
    sources = {
        "own": "monthly_balance",
        "occupation": "occupation_balance",
        "bracket": _by_income_bracket(statistics, bracket_medians),
        "global": sql_double(statistics.overall_balance),
    }
    cases = " ".join(
        f"WHEN {value} IS NOT NULL THEN '{name}'" for name, value in sources.items()
    )
    imputation_exprs = {
        "monthly_balance": f"coalesce({', '.join(sources.values())})",
        "balance_source": f"CASE {cases} END",
    }
    return with_sql_columns(joined_df, imputation_exprs).drop("occupation_balance")


def derive_features(
    clean_df: DataFrame, statistics: Statistics, names: Sequence[str] = DERIVED_FEATURES
) -> DataFrame:
    """Cap input outliers, then add the given derived features and apply their caps."""
    config = statistics.recipe
    params = {
        "offset": sql_double(config.divisor_offset),
        "delays": sql_double(config.tolerated_delays),
        "utilization": sql_double(config.high_utilization),
        "credit_mix": credit_mix_ordinal_sql(config),
        "usual_mix": sql_double(statistics.mix_mode),
        "usual_history": sql_double(statistics.median("credit_history_age_months")),
        "usual_debt": sql_double(statistics.median("outstanding_debt")),
        "usual_interest": sql_double(statistics.median("interest_rate")),
    }
    exprs = {name: FORMULAS[name].format(**params) for name in names}
    return apply_caps(
        with_sql_columns(apply_caps(clean_df, statistics), exprs), statistics, names
    )


def build_features(clean_df: DataFrame, statistics: Statistics) -> DataFrame:
    """Build the 34 features from the cleaned fields. Other columns pass through and come first."""
    passthrough_cols = [
        quoted(name)
        for name in clean_df.columns
        if name not in (*FEATURES, "credit_mix")
    ]
    features_df = derive_features(impute_balance(clean_df, statistics), statistics)
    return features_df.selectExpr(*passthrough_cols, *FEATURES)


def count_missing_values(features_df: DataFrame) -> DataFrame:
    """Count the remaining nulls in each feature in a single pass."""
    counts = ", ".join(
        f"struct('{name}' AS feature_name, count(*) AS n_rows, count(*) - count({name}) AS n_null)"
        for name in FEATURES
    )
    profile_df = features_df.selectExpr(f"array({counts}) AS features").select(
        inline("features")
    )
    return profile_df.withColumns(
        {"null_share": try_divide("n_null", "n_rows"), "has_nulls": col("n_null") > 0}
    )
