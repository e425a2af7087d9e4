"""Tests for parsing values from dirty text. All malformed inputs are synthetic."""

import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array

from riskframe.functions import text
from tests.support import apply_column_function

VALID_NUMBERS = {
    "_41.5_": 41.5,
    "52_000": 52000.0,
    "\t7\n": 7.0,
    "\xa0_ -3 \u2003": -3.0,
    "+5": 5.0,
    ".5": 0.5,
    "5.": 5.0,
    "2E+03": 2000.0,
    "0" * 5000 + "1": 1.0,
    "1e-999": 0.0,
}
INVALID_NUMBERS = (
    None,
    "",
    "_",
    ".",
    "nan",
    "inf",
    "0x1A",
    "8d",
    "1,0",
    "1e999",
    "\u0663",
    "\x001",
)


def test_dirty_number_ignores_underscores_and_padding(spark):
    assert apply_column_function(spark, text.dirty_number, VALID_NUMBERS) == list(
        VALID_NUMBERS.values()
    )


def test_dirty_number_returns_null_for_invalid_or_non_finite_input(spark):
    assert set(apply_column_function(spark, text.dirty_number, INVALID_NUMBERS)) == {
        None
    }


def read_in_python(value):
    cleaned = value.replace("_", "").strip()
    try:
        number = float(cleaned)
    except ValueError:
        return None
    return (
        number
        if math.isfinite(number) and re.fullmatch(r"[-+.0-9eE]+", cleaned)
        else None
    )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("0119.e+-_ \t\xa0df,", max_size=7), min_size=50, max_size=100))
def test_dirty_number_matches_python_reference(spark, values):
    assert apply_column_function(spark, text.dirty_number, values) == list(
        map(read_in_python, values)
    )


def test_strip_removes_exactly_unicode_whitespace(spark):
    characters = [chr(code) for code in range(0x3100)]
    stripped = apply_column_function(
        spark, text.strip, [f"{char}a b{char}" for char in characters]
    )
    # Exclude the four control characters that Python treats as whitespace but Unicode does not.
    expected = [
        char for char in characters if char.isspace() and char not in "\x1c\x1d\x1e\x1f"
    ]
    assert [
        char for char, result in zip(characters, stripped) if result == "a b"
    ] == expected


def test_duration_months_parses_first_match_at_any_position(spark):
    expected_months = {
        "22 Years and 1 Months": 265.0,
        "since 1 YEAR\xa0and\n14 monthly bills": 26.0,
        "2.5 Years and 1 Months": 61.0,
        "1 Years and 1 Months, 9 Years and 9 Months": 13.0,
        "x" * 100_000 + " 0 Years and 2 Months": 2.0,
        "1" * 100_000: None,
        "3 Years 2 Months": None,
        None: None,
    }
    assert apply_column_function(spark, text.duration_months, expected_months) == list(
        expected_months.values()
    )


def test_formatted_duration_round_trips(spark):
    def round_trip(months):
        formatted = text.format_duration((months / 12).cast("int"), months % 12)
        years, remaining_months = text.parse_exact_duration(formatted)
        return array(years * 12 + remaining_months, text.duration_months(formatted))

    assert apply_column_function(spark, round_trip, range(200), "int") == [
        [n, n] for n in range(200)
    ]


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (text.list_length, [0, 0, 2, 4]),
        (
            lambda items: text.extract_known_items(items, ["a", "b"]),
            [[], [], ["a"], ["b", "b"]],
        ),
    ],
    ids=["length", "known items"],
)
def test_parses_comma_separated_lists(spark, function, expected):
    assert (
        apply_column_function(spark, function, [None, " \xa0", "a,", "b, and a,\tb ,A"])
        == expected
    )
