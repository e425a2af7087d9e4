"""DuckDB reference queries for the cleaning jobs, written independently of the Spark code."""

from riskframe.schema import (
    CATEGORICAL_FIELDS,
    CLEAN_FIELDS,
    INPUT_FIELDS,
    NUMERIC_FIELDS,
    NUMERIC_STRING_FIELDS,
)

SPACE = r"[\t-\r\x{85}\pZ]"
INPUTS = ", ".join(INPUT_FIELDS)

_JUNK = "('', '_', '_______', '!@9#%8', 'NM', 'nan')"
_HISTORY = (
    f"([0-9]+){SPACE}+(?i:year)[sS]?{SPACE}+(?i:and){SPACE}+([0-9]+){SPACE}+(?i:month)"
)


def finite(expr: str) -> str:
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def strip_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def number(expr: str) -> str:
    stripped = strip_whitespace(f"replace(CAST({expr} AS VARCHAR), '_', '')")
    pattern = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    return finite(f"TRY_CAST(regexp_extract({stripped}, '{pattern}') AS DOUBLE)")


def _history_part(group: int) -> str:
    return finite(
        f"TRY_CAST(regexp_extract(credit_history_age, '{_HISTORY}', {group}) AS DOUBLE)"
    )


def _parse_numbers(source: str) -> str:
    numeric_exprs = ", ".join(f"{number(name)} AS {name}" for name in NUMERIC_FIELDS)
    return f"(SELECT * REPLACE ({numeric_exprs}) FROM {source})"


def _enforce_ranges(source: str) -> str:
    return f"""(
        SELECT * REPLACE (
            CASE WHEN age > 0 AND age <= 100 THEN age END AS age,
            CASE WHEN num_of_loan BETWEEN 0 AND 20 THEN num_of_loan END AS num_of_loan,
            CASE WHEN num_of_delayed_payment >= 0 THEN num_of_delayed_payment END
                AS num_of_delayed_payment,
            CASE WHEN num_bank_accounts >= 0 THEN num_bank_accounts END AS num_bank_accounts,
            CASE WHEN interest_rate > 100 THEN 100 ELSE interest_rate END AS interest_rate,
            CASE WHEN delay_from_due_date < 0 THEN 0 ELSE delay_from_due_date END
                AS delay_from_due_date)
        FROM {_parse_numbers(source)})"""


def clean_sql(source: str) -> str:
    """Build a subquery that cleans the 22 input columns and passes other columns through."""
    categorical_exprs = ", ".join(
        f"CASE WHEN {strip_whitespace(name)} NOT IN {_JUNK} THEN {strip_whitespace(name)} END AS {name}"
        for name in CATEGORICAL_FIELDS
    )
    return f"""(
        SELECT * EXCLUDE (type_of_loan, credit_history_age) REPLACE (
                {categorical_exprs},
                coalesce(monthly_inhand_salary, annual_income / 12) AS monthly_inhand_salary,
                coalesce(num_credit_inquiries, 0) AS num_credit_inquiries,
                coalesce(amount_invested_monthly, 0) AS amount_invested_monthly,
                coalesce(num_of_delayed_payment, CASE WHEN delay_from_due_date <= 0 THEN 0 END)
                    AS num_of_delayed_payment),
            12 * {_history_part(1)} + {_history_part(2)} AS credit_history_age_months,
            CASE WHEN {strip_whitespace("type_of_loan")} != '' THEN len(string_split(type_of_loan, ','))
                ELSE 0 END::INTEGER AS count_loan_types,
            coalesce(contains(lower(type_of_loan), 'payday loan'), false)::INTEGER
                AS has_payday_loan
        FROM {_enforce_ranges(source)})"""


def clean_for_display_sql(source: str) -> str:
    """Build a subquery that cleans the 22 input columns for display."""
    categorical_exprs = ", ".join(
        f"CASE WHEN {name} NOT IN {_JUNK} THEN {name} END AS {name}"
        for name in CATEGORICAL_FIELDS
    )
    return f"(SELECT * REPLACE ({categorical_exprs}) FROM {_parse_numbers(source)})"


def _audit_field_sql(name: str) -> str:
    is_nan = "false" if name in NUMERIC_STRING_FIELDS else f"isnan(raw.{name})"
    return f"""
        SELECT '{name}' AS field_name,
            count(*) FILTER (raw.{name} IS NULL OR {is_nan}) AS n_missing,
            count(raw.{name}) FILTER (NOT {is_nan} AND parsed.{name} IS NULL) AS n_unreadable,
            count(parsed.{name}) FILTER (ranged.{name} IS NULL) AS n_out_of_range,
            count(*) FILTER (parsed.{name} != ranged.{name}) AS n_clamped,
            count(clean.{name}) FILTER (ranged.{name} IS NULL) AS n_filled,
            count(*) FILTER (clean.{name} IS NULL) AS n_null_after
        FROM credit_records raw
        JOIN parsed USING (row_id) JOIN ranged USING (row_id) JOIN clean USING (row_id)"""


CLEAN_EXPORT = clean_sql("credit_records")

CLEAN_RECORDS = (
    f"SELECT row_id, {', '.join(CLEAN_FIELDS)}, credit_score FROM {CLEAN_EXPORT}"
)

PARSED_NUMBERS = f"SELECT row_id, {', '.join(NUMERIC_STRING_FIELDS)} FROM {_parse_numbers('credit_records')}"

CLEAN_CATEGORIES = f"SELECT row_id, {', '.join(CATEGORICAL_FIELDS)} FROM {CLEAN_EXPORT}"

HISTORY_MONTHS = f"""
    SELECT row_id, {_history_part(1)} AS history_years, {_history_part(2)} AS history_months,
        12 * history_years + history_months AS credit_history_age_months
    FROM credit_records"""

LOAN_FEATURES = f"SELECT row_id, count_loan_types, has_payday_loan FROM {CLEAN_EXPORT}"

NUMBERS_WITHIN_RANGES = f"""
    SELECT row_id, age, num_of_loan, num_of_delayed_payment, num_bank_accounts, interest_rate,
        delay_from_due_date
    FROM {_enforce_ranges("credit_records")}"""

IMPUTED_FIELDS = f"""
    SELECT row_id, c.monthly_inhand_salary, c.num_credit_inquiries, c.amount_invested_monthly,
        c.num_of_delayed_payment,
        (c.monthly_inhand_salary IS DISTINCT FROM r.monthly_inhand_salary)::INTEGER
        + (c.num_credit_inquiries IS DISTINCT FROM r.num_credit_inquiries)::INTEGER
        + (c.amount_invested_monthly IS DISTINCT FROM r.amount_invested_monthly)::INTEGER
        + (c.num_of_delayed_payment IS DISTINCT FROM r.num_of_delayed_payment)::INTEGER AS n_filled
    FROM {CLEAN_EXPORT} c JOIN {_enforce_ranges("credit_records")} r USING (row_id)"""

CLEANING_AUDIT = f"""
    WITH parsed AS MATERIALIZED {_parse_numbers("credit_records")},
    ranged AS MATERIALIZED {_enforce_ranges("credit_records")},
    clean AS MATERIALIZED {CLEAN_EXPORT}
    {" UNION ALL ".join(map(_audit_field_sql, NUMERIC_FIELDS))}"""

DISPLAY_RECORDS = (
    f"SELECT row_id, {INPUTS} FROM {clean_for_display_sql('credit_records')}"
)
