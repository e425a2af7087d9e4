"""Test the static cleaning rules. All records are synthetic."""

from riskframe.operators import cleaning
from riskframe.schema import INPUT_FIELDS
from riskframe.sources.local import create_local_table
from riskframe.sources.tables import read_table
from tests.support import collect_column, collect_rows, make_table


def get_cleaned_values(spark, field, *records):
    return collect_column(
        cleaning.clean(make_table(spark, "credit_records", records)), field
    )


def test_range_checks_respect_inclusive_and_exclusive_bounds(spark):
    ages = [{"age": text} for text in ("0", "0.5", "100", "100.5")]
    loans = [{"num_of_loan": text} for text in ("-1", "0", "20", "21")]
    assert get_cleaned_values(spark, "age", *ages) == [None, 0.5, 100.0, None]
    assert get_cleaned_values(spark, "num_of_loan", *loans) == [None, 0.0, 20.0, None]


def test_clamping_preserves_nulls(spark):
    assert get_cleaned_values(
        spark, "interest_rate", {"interest_rate": "5789"}, {}
    ) == [100.0, None]


def test_invalid_count_is_imputed_like_missing_value(spark):
    records = [
        {"num_of_delayed_payment": "-2", "delay_from_due_date": days}
        for days in (-3.0, 1.0, None)
    ]
    assert get_cleaned_values(spark, "num_of_delayed_payment", *records) == [
        0.0,
        None,
        None,
    ]


def test_salary_is_imputed_from_income_only_when_missing(spark):
    records = [
        {"annual_income": "24", "monthly_inhand_salary": text} for text in (None, "0")
    ]
    assert get_cleaned_values(spark, "monthly_inhand_salary", *records, {}) == [
        2.0,
        0.0,
        None,
    ]


def test_rules_for_missing_columns_are_skipped(spark):
    schema = "ssn string, age string, monthly_inhand_salary string, `a.note` string"
    input_df = create_local_table(spark, [{"age": "3_0", "a.note": " _ "}], schema)
    assert collect_rows(cleaning.clean(input_df)) == [
        {"age": 30.0, "monthly_inhand_salary": None, "a.note": " _ "}
    ]


def test_alignment_adds_drops_and_orders_columns(spark):
    row = {"Remark": "x", "Monthly_Balance": "9", "Age": 30}
    input_df = create_local_table(
        spark, [row], "Remark string, Monthly_Balance string, Age int"
    )
    aligned_df = cleaning.align_inputs(input_df)
    assert aligned_df.columns == list(INPUT_FIELDS)
    assert collect_rows(aligned_df) == [
        {**dict.fromkeys(INPUT_FIELDS), "age": 30, "monthly_balance": "9"}
    ]
