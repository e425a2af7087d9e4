"""DuckDB SQL equivalents of the feature engineering jobs."""

from riskframe.plans.cleaning_sql import clean_sql
from riskframe.plans.statistics_sql import (
    WITH_LEARNED,
    build_features_sql,
    union_over_columns,
)
from riskframe.schema import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES

_FEATURES = ", ".join(FEATURES)
_WITH_APPLICATION_FEATURES = f"{WITH_LEARNED}, applied AS {build_features_sql(clean_sql('applications'), 'learned')}"

CLIPPED_INPUTS = f"""{_WITH_APPLICATION_FEATURES}
    SELECT application_id, num_bank_accounts, num_credit_card, num_credit_inquiries,
        total_emi_per_month
    FROM applied"""

IMPUTED_BALANCES = f"""{_WITH_APPLICATION_FEATURES}
    SELECT application_id, income_bracket, monthly_balance, balance_source FROM applied"""

INCOME_RATIOS = f"""{_WITH_APPLICATION_FEATURES}
    SELECT application_id, debt_to_income_ratio, emi_to_income_ratio, invest_to_income_ratio
    FROM applied"""

STRESS_AND_HUNGER = f"""{_WITH_APPLICATION_FEATURES}
    SELECT application_id, financial_stress_index, credit_hunger_score FROM applied"""

CREDIT_MIX_INTERACTIONS = f"""{_WITH_APPLICATION_FEATURES}
    SELECT application_id, credit_mix_ordinal, creditmix_x_payment, creditmix_x_debt,
        creditmix_x_interest
    FROM applied"""

RISK_FLAGS = f"""{WITH_LEARNED}
    SELECT row_id, struggling_flag, high_risk_utilization, credit_start_age FROM export_features"""

EXPORT_FEATURES = (
    f"{WITH_LEARNED} SELECT row_id, credit_score, {_FEATURES} FROM export_features"
)

FEATURES_BY_STORED_STATISTICS = f"""
    SELECT application_id, {_FEATURES} FROM {build_features_sql(clean_sql("applications"), "model_stats")}"""

_STANDARDISED = ", ".join(
    f"""coalesce((coalesce({name}, scale['{name}'].fill_value) - scale['{name}'].centre)
        / scale['{name}'].spread, 0) AS {name}""" for name in NUMERIC_FEATURES
)
_SLOTS = ", ".join(
    f"""(SELECT slot_no FROM categories
        WHERE feature_name = '{name}' AND coalesce(category = {name}, is_fill)) AS {name}_slot"""
    for name in CATEGORICAL_FEATURES
)
ENCODED_APPLICATIONS = f"""{_WITH_APPLICATION_FEATURES}
    SELECT application_id, {_STANDARDISED}, {_SLOTS},
        (SELECT 31 + count(*) FROM categories)::INTEGER AS vector_size
    FROM (
        SELECT *, (SELECT map(list(feature_name), list(scales)) FROM scales) AS scale
        FROM applied)"""

_NULL_COUNTS = """
    SELECT '{0}' AS feature_name, count(*) AS n_rows, count(*) FILTER ({0} IS NULL) AS n_null,
        n_null / nullif(n_rows, 0) AS null_share, n_null > 0 AS has_nulls
    FROM export_features"""
MISSING_VALUES = f"{WITH_LEARNED} {union_over_columns(FEATURES, _NULL_COUNTS)}"

_UNSEEN = """
    SELECT '{0}' AS feature_name, {0} AS category, count(*) AS n_applications,
        count(*) / (SELECT count(*) FROM applications) AS application_share
    FROM applied ANTI JOIN export USING ({0}) WHERE {0} IS NOT NULL GROUP BY {0}"""
UNSEEN_CATEGORIES = (
    f"{_WITH_APPLICATION_FEATURES} {union_over_columns(CATEGORICAL_FEATURES, _UNSEEN)}"
)

CLASS_PROFILE = f"""{WITH_LEARNED}
    SELECT credit_score, coalesce(income_bracket, 'Unknown') AS income_bracket, count(*) AS n_rows,
        avg(monthly_balance) AS mean_balance, avg(struggling_flag) AS struggling_share
    FROM export_features WHERE credit_score IN ('Good', 'Poor', 'Standard') GROUP BY ALL"""
