"""Stateless cleaning rules that convert raw records to typed records.

Every step is a projection, supports streaming, and skips rules whose columns are missing.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, inline, when

from riskframe.functions import text
from riskframe.functions.numbers import (
    clip_lower,
    clip_upper,
    finite,
    to_indicator,
    fill_null,
)
from riskframe.functions.sql import quoted
from riskframe.schema import (
    CATEGORICAL_FIELDS,
    CLEAN_FIELDS,
    IDENTIFIERS,
    INPUT_FIELDS,
    INPUT_TYPES,
    LABEL,
    NUMERIC_FIELDS,
    ROW_ID,
    field_name,
)

Rule = Callable[[Column], Column]

# Valid range for each field. Out-of-range values are data entry errors and are set to null.
VALID_RANGE_RULES: Mapping[str, Rule] = {
    "age": lambda age: when((age > 0) & (age <= 100), age),
    "num_of_loan": lambda count: when(count.between(0, 20), count),
    "num_of_delayed_payment": lambda count: when(count >= 0, count),
    "num_bank_accounts": lambda count: when(count >= 0, count),
}

# Values beyond these limits are valid but carry no extra information, so they are clamped.
CLAMP_RULES: Mapping[str, Rule] = {
    "interest_rate": lambda percent: clip_upper(percent, 100.0),
    "delay_from_due_date": lambda days: clip_lower(days, 0.0),
}

# How to impute nulls in each field, followed by the source field each rule depends on, if any.
IMPUTATION_RULES: Mapping[str, Rule] = {
    "monthly_inhand_salary": lambda salary: coalesce(salary, col("annual_income") / 12),
    "num_credit_inquiries": lambda count: fill_null(count, 0.0),
    "amount_invested_monthly": lambda amount: fill_null(amount, 0.0),
    "num_of_delayed_payment": lambda count: coalesce(
        count, when(col("delay_from_due_date") <= 0, 0.0)
    ),
}
_IMPUTATION_SOURCES = {
    "monthly_inhand_salary": "annual_income",
    "num_of_delayed_payment": "delay_from_due_date",
}


@lru_cache(maxsize=256)
def _get_cached_expression(context: SparkContext, rule: Rule, field: str) -> Column:
    """Build a rule's expression once per SparkContext, since building it takes many JVM calls."""
    return rule(col(field))


def _derive_columns(
    records: DataFrame, source_col: str, rules: Mapping[str, Rule]
) -> DataFrame:
    """Replace the source column, if present, with the columns that the rules derive from it."""
    if source_col not in records.columns:
        return records
    context = records.sparkSession.sparkContext
    exprs = {
        name: _get_cached_expression(context, rule, source_col)
        for name, rule in rules.items()
    }
    return records.withColumns(exprs).drop(source_col)


def _apply_rules(records: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Apply each rule to its column, skipping missing columns."""
    context = records.sparkSession.sparkContext
    columns = [name for name in records.columns if name in rules]
    return records.withColumns(
        {name: _get_cached_expression(context, rules[name], name) for name in columns}
    )


def _to_finite_double(number: Column) -> Column:
    return finite(number.cast("double"))


def _nullify_junk_tokens(category: Column) -> Column:
    return text.null_if_in(category, text.JUNK_TOKENS)


def _payday_flag(loans: Column) -> Column:
    return to_indicator(text.contains_ignore_case(loans, "payday loan"))


def align_inputs(records: DataFrame, extra_exprs: Iterable[str] = ()) -> DataFrame:
    """Select any extra SQL expressions, then the 22 input fields, with null for missing ones.

    Columns are matched case-insensitively, so both table names and input headers are accepted.
    """
    source_cols = {name.lower(): quoted(name) for name in records.columns}
    input_exprs = (
        f"{source_cols.get(field, f'CAST(NULL AS {INPUT_TYPES[field]})')} AS {field}"
        for field in INPUT_FIELDS
    )
    return records.selectExpr(*extra_exprs, *input_exprs)


def extra_feature_exprs(records: DataFrame, dtypes: Mapping[str, str]) -> list[str]:
    """Build SQL expressions for user-supplied feature columns, which bypass cleaning.

    Strings are unchanged. Missing columns and unparseable or non-finite numbers become null.
    """
    source_cols = {field_name(name): quoted(name) for name in reversed(records.columns)}

    def build_cast_expr(name: str, dtype: str) -> str:
        value = f"try_cast({source_cols.get(name, 'NULL')} AS {dtype})"
        return (
            value
            if dtype == "string"
            else f"if(abs({value}) < double('inf'), {value}, NULL)"
        )

    return [
        f"{build_cast_expr(name, dtype)} AS {name}" for name, dtype in dtypes.items()
    ]


def read_numbers(
    records: DataFrame, fields: Sequence[str] = NUMERIC_FIELDS
) -> DataFrame:
    """Convert numeric fields, stored as strings or numbers, to finite doubles or null."""
    parsers = {
        name: text.dirty_number if dtype == "string" else _to_finite_double
        for name, dtype in records.dtypes
        if name in fields
    }
    return _apply_rules(records, parsers)


def clean_categories(records: DataFrame) -> DataFrame:
    """Trim the categorical fields and replace junk tokens with null."""
    trimmed_df = _apply_rules(records, dict.fromkeys(CATEGORICAL_FIELDS, text.strip))
    return _apply_rules(
        trimmed_df, dict.fromkeys(CATEGORICAL_FIELDS, _nullify_junk_tokens)
    )


def read_credit_history(records: DataFrame) -> DataFrame:
    """Replace the credit history string with its duration in months."""
    rules = {"credit_history_age_months": text.duration_months}
    return _apply_rules(
        _derive_columns(records, "credit_history_age", rules),
        dict.fromkeys(rules, finite),
    )


def summarise_loans(records: DataFrame) -> DataFrame:
    """Replace the loan list with its length and a payday loan flag."""
    rules = {"count_loan_types": text.list_length, "has_payday_loan": _payday_flag}
    return _derive_columns(records, "type_of_loan", rules)


def enforce_ranges(numbers: DataFrame) -> DataFrame:
    """Set out-of-range values to null, and clamp the interest rate and payment delay."""
    return _apply_rules(numbers, {**VALID_RANGE_RULES, **CLAMP_RULES})


def fill_known_gaps(numbers: DataFrame) -> DataFrame:
    """Impute nulls using fixed rules that need no fitted statistics."""
    columns = set(numbers.columns)
    imputable = [
        field
        for field in IMPUTATION_RULES
        if _IMPUTATION_SOURCES.get(field, field) in columns
    ]
    return _apply_rules(
        numbers, {field: IMPUTATION_RULES[field] for field in imputable}
    )


def clean(records: DataFrame) -> DataFrame:
    """Run all cleaning steps. Identifiers are dropped, and unknown columns pass through.

    Range checks run before imputation, so out-of-range values are treated as missing.
    """
    return (
        records.drop(*IDENTIFIERS)
        .transform(read_numbers)
        .transform(clean_categories)
        .transform(read_credit_history)
        .transform(summarise_loans)
        .transform(enforce_ranges)
        .transform(fill_known_gaps)
    )


def clean_export(records: DataFrame) -> DataFrame:
    """Clean a labelled export, keeping only the row ID, cleaned fields and label."""
    clean_df = clean(records)
    columns = set(clean_df.columns)
    return clean_df.selectExpr(
        *(name for name in (ROW_ID, *CLEAN_FIELDS, LABEL) if name in columns)
    )


def clean_for_display(records: DataFrame) -> DataFrame:
    """Parse numbers and nullify junk tokens, without trimming, range checks or imputation."""
    return _apply_rules(
        read_numbers(records), dict.fromkeys(CATEGORICAL_FIELDS, _nullify_junk_tokens)
    )


def audit_numeric_fields(records: DataFrame) -> DataFrame:
    """Count the values that each cleaning step nullifies or changes, per numeric field."""

    def snapshot_columns(df: DataFrame, stage: str) -> DataFrame:
        return df.selectExpr(
            "*", *(f"{field} AS {stage}_{field}" for field in NUMERIC_FIELDS)
        )

    raw_df = align_inputs(records)
    dtypes = dict(raw_df.dtypes)
    parsed_df = read_numbers(snapshot_columns(raw_df, "raw"))
    validated_df = enforce_ranges(snapshot_columns(parsed_df, "read"))
    imputed_df = fill_known_gaps(snapshot_columns(validated_df, "ranged"))

    def build_counts_expr(field: str) -> str:
        is_nan = "false" if dtypes[field] == "string" else f"isnan(raw_{field})"
        is_missing = f"(raw_{field} IS NULL OR {is_nan})"
        return f"""struct(
            '{field}' AS field_name,
            count_if({is_missing}) AS n_missing,
            count_if(NOT {is_missing} AND read_{field} IS NULL) AS n_unreadable,
            count(read_{field}) - count(ranged_{field}) AS n_out_of_range,
            count_if(read_{field} != ranged_{field}) AS n_clamped,
            count({field}) - count(ranged_{field}) AS n_filled,
            count(*) - count({field}) AS n_null_after)"""

    totals_df = imputed_df.selectExpr(
        f"array({', '.join(map(build_counts_expr, NUMERIC_FIELDS))}) AS fields"
    )
    return totals_df.select(inline("fields"))
