"""DuckDB SQL for the learned statistics and the features derived from them."""

from riskframe.plans.cleaning_sql import CLEAN_EXPORT
from riskframe.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES

_COUNTS = ("num_bank_accounts", "num_credit_card", "num_credit_inquiries")
_CAPPED_FEATURES = (
    "debt_to_income_ratio",
    "emi_to_income_ratio",
    "invest_to_income_ratio",
    "financial_stress_index",
    "credit_hunger_score",
    "creditmix_x_debt",
    "creditmix_x_interest",
)


def union_over_columns(columns: tuple[str, ...], query_template: str) -> str:
    """Substitute each column name for ``{0}`` in the template and UNION ALL the queries."""
    return " UNION ALL ".join(query_template.format(name) for name in columns)


def _apply_caps_sql(columns: tuple[str, ...]) -> str:
    return ", ".join(
        f"CASE WHEN {name} > stat['cap:{name}'] THEN stat['cap:{name}'] ELSE {name} END AS {name}"
        for name in columns
    )


def build_features_sql(clean_table: str, stats_table: str) -> str:
    """Build a subquery that adds features to a cleaned table using a statistics table.

    Intermediate columns are kept in the result.
    """
    return f"""(
        WITH usable AS (SELECT * FROM {stats_table} WHERE isfinite(stat_value)),
        informed AS (
            SELECT *, (
                SELECT map(list(stat_name), list(stat_value)) FROM usable
                WHERE NOT starts_with(stat_name, 'occupation_balance:')) AS stat
            FROM {clean_table}),
        clipped AS (
            SELECT informed.* REPLACE ({_apply_caps_sql((*_COUNTS, "total_emi_per_month"))}),
                CASE WHEN annual_income + stat['income_quartile:1'] + stat['income_quartile:2']
                        + stat['income_quartile:3'] IS NULL THEN NULL
                    WHEN annual_income <= stat['income_quartile:1'] THEN 'Low'
                    WHEN annual_income <= stat['income_quartile:2'] THEN 'Medium'
                    WHEN annual_income <= stat['income_quartile:3'] THEN 'High'
                    ELSE 'Very High' END AS income_bracket,
                stat['bracket_balance:' || income_bracket] AS by_bracket,
                usable.stat_value AS by_occupation,
                coalesce(lower(payment_of_min_amount) = 'yes', false) AS pays_minimum,
                CASE credit_mix WHEN 'Bad' THEN 0 WHEN 'Standard' THEN 1 WHEN 'Good' THEN 2
                    ELSE coalesce(stat['mode:credit_mix_ordinal'], 1) END AS credit_mix_ordinal
            FROM informed LEFT JOIN usable ON stat_name = 'occupation_balance:' || occupation),
        derived AS (
            SELECT * REPLACE (
                    coalesce(monthly_balance, by_occupation, by_bracket,
                        stat['median:monthly_balance'], 0) AS monthly_balance),
                CASE WHEN monthly_balance IS NOT NULL THEN 'own'
                    WHEN by_occupation IS NOT NULL THEN 'occupation'
                    WHEN by_bracket IS NOT NULL THEN 'bracket' ELSE 'global' END AS balance_source,
                outstanding_debt / nullif(annual_income + 1, 0) AS debt_to_income_ratio,
                total_emi_per_month / nullif(monthly_inhand_salary + 1, 0) AS emi_to_income_ratio,
                amount_invested_monthly / nullif(monthly_inhand_salary + 1, 0)
                    AS invest_to_income_ratio,
                coalesce(delay_from_due_date * num_of_delayed_payment, 0) AS financial_stress_index,
                (coalesce(num_credit_card, 0) + num_credit_inquiries) / nullif(
                    coalesce(credit_history_age_months, stat['median:credit_history_age_months'])
                    + 1, 0) AS credit_hunger_score,
                coalesce(pays_minimum AND num_of_delayed_payment > 2, false)::INTEGER
                    AS struggling_flag,
                coalesce(credit_utilization_ratio > 35, false)::INTEGER AS high_risk_utilization,
                CASE WHEN age < credit_history_age_months / 12 THEN 0
                    ELSE age - credit_history_age_months / 12 END AS credit_start_age,
                credit_mix_ordinal * pays_minimum::INTEGER AS creditmix_x_payment,
                credit_mix_ordinal * coalesce(outstanding_debt, stat['median:outstanding_debt'])
                    AS creditmix_x_debt,
                credit_mix_ordinal * coalesce(interest_rate, stat['median:interest_rate'])
                    AS creditmix_x_interest
            FROM clipped)
        SELECT * EXCLUDE (stat) REPLACE ({_apply_caps_sql(_CAPPED_FEATURES)}) FROM derived)"""


_IQR_CAP = """
    SELECT '{0}' AS feature_name, count({0}) AS n_values, quantile_cont({0}, 0.25) AS q1,
        quantile_cont({0}, 0.75) AS q3, q3 + 1.5 * (q3 - q1) AS cap
    FROM export"""
_MEDIAN = "SELECT '{0}', count({0}), median({0}) FROM export"
_PERCENTILE = """
    SELECT '{0}' AS feature_name, count({0}) AS n_values, quantile_cont({0}, 0.99) AS cap
    FROM uncapped"""
_SCALE = """
    SELECT '{0}' AS feature_name, count(*) - count(given) AS n_filled, median(given) AS fill_value,
        avg(filled) AS centre,
        CASE WHEN min(filled) = max(filled) THEN 1 ELSE stddev_pop(filled) END AS spread
    FROM (
        SELECT {0}::DOUBLE AS given,
            coalesce(given, (SELECT median({0}) FROM export_features)) AS filled
        FROM export_features)"""
_CATEGORIES = """
    SELECT '{0}' AS feature_name, {0} AS category,
        (row_number() OVER (ORDER BY {0}) - 1)::INTEGER AS slot_no, count(*) AS n_rows,
        row_number() OVER (ORDER BY count(*) DESC, {0}) = 1 AS is_fill
    FROM export WHERE {0} IS NOT NULL GROUP BY {0}"""

# WITH clause that defines a CTE for each set of statistics learned from the export.
WITH_LEARNED = f"""
    WITH export AS MATERIALIZED {CLEAN_EXPORT},
    outlier_caps AS (
        {union_over_columns(_COUNTS, _IQR_CAP)}
        UNION ALL
        SELECT 'total_emi_per_month', count(total_emi_per_month), NULL, NULL,
            quantile_cont(total_emi_per_month, 0.99)
        FROM export),
    ordinals AS (
        SELECT list_position(['Bad', 'Standard', 'Good'], credit_mix) - 1 AS ordinal, count(*) AS n
        FROM export WHERE credit_mix IN ('Bad', 'Standard', 'Good') GROUP BY ALL),
    fallbacks AS (
        SELECT 'monthly_balance' AS feature_name, count(monthly_balance) AS n_values,
            coalesce(median(monthly_balance), 0) AS fill_value
        FROM export
        UNION ALL
        {union_over_columns(("credit_history_age_months", "outstanding_debt", "interest_rate"), _MEDIAN)}
        UNION ALL
        SELECT 'credit_mix_ordinal', coalesce(sum(n), 0)::BIGINT,
            coalesce(first(ordinal ORDER BY n DESC, ordinal), 1)
        FROM ordinals),
    occupation_medians AS (
        SELECT occupation, count(*) AS n_rows, count(monthly_balance) AS n_balances,
            median(monthly_balance) AS median_balance
        FROM export WHERE occupation IS NOT NULL GROUP BY occupation),
    quartiles AS (SELECT quantile_cont(annual_income, [0.25, 0.5, 0.75]) AS edges FROM export),
    input_stats AS MATERIALIZED (
        SELECT 'cap:' || feature_name AS stat_name, cap AS stat_value FROM outlier_caps
        UNION ALL
        SELECT if(feature_name = 'credit_mix_ordinal', 'mode:', 'median:') || feature_name,
            fill_value
        FROM fallbacks
        UNION ALL
        SELECT 'income_quartile:' || unnest([1, 2, 3]), unnest(edges) FROM quartiles),
    uncapped AS MATERIALIZED {build_features_sql("export", "input_stats")},
    bracket_medians AS (
        SELECT income_bracket,
            (SELECT edges FROM quartiles)[
                list_position(['Medium', 'High', 'Very High'], income_bracket)] AS lower_edge,
            (SELECT edges FROM quartiles)[
                list_position(['Low', 'Medium', 'High'], income_bracket)] AS upper_edge,
            count(*) AS n_rows,
            median(monthly_balance) FILTER (balance_source = 'own') AS median_balance
        FROM uncapped WHERE income_bracket IS NOT NULL GROUP BY income_bracket),
    feature_caps AS ({union_over_columns(_CAPPED_FEATURES, _PERCENTILE)}),
    learned AS MATERIALIZED (
        SELECT * FROM (
            SELECT * FROM input_stats
            UNION ALL SELECT 'cap:' || feature_name, cap FROM feature_caps
            UNION ALL
            SELECT 'bracket_balance:' || income_bracket, median_balance FROM bracket_medians
            UNION ALL
            SELECT 'occupation_balance:' || occupation, median_balance FROM occupation_medians)
        WHERE stat_value IS NOT NULL),
    export_features AS MATERIALIZED {build_features_sql("export", "learned")},
    scales AS ({union_over_columns(NUMERIC_FEATURES, _SCALE)}),
    categories AS ({union_over_columns(CATEGORICAL_FEATURES, _CATEGORIES)})"""

OUTLIER_CAPS = f"{WITH_LEARNED} SELECT * FROM outlier_caps"
FALLBACK_VALUES = f"{WITH_LEARNED} SELECT * FROM fallbacks"
OCCUPATION_BALANCES = f"{WITH_LEARNED} SELECT * FROM occupation_medians"
BRACKET_BALANCES = f"{WITH_LEARNED} SELECT * FROM bracket_medians"
FEATURE_CAPS = f"{WITH_LEARNED} SELECT * FROM feature_caps"
SCALING_PARAMS = f"{WITH_LEARNED} SELECT * FROM scales"
CATEGORY_SLOTS = f"{WITH_LEARNED} SELECT * FROM categories"
LEARNED_STATISTICS = f"{WITH_LEARNED} SELECT * FROM learned"

STATISTICS_DRIFT = f"""{WITH_LEARNED}
    SELECT stat_name, kept.stat_value AS stored_value, learned.stat_value AS fresh_value,
        CASE WHEN stored_value IS NULL THEN 'fresh_only'
            WHEN fresh_value IS NULL THEN 'stored_only' ELSE 'both' END AS presence,
        fresh_value / nullif(stored_value, 0) AS fresh_to_stored
    FROM (SELECT * FROM model_stats WHERE isfinite(stat_value)) kept
    FULL JOIN learned USING (stat_name)"""
