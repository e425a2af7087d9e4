"""Test quantiles against NumPy on distributions that are edge cases for histogram binning."""

import math

import numpy as np
import pytest

from riskframe.operators.quantiles import (
    column_quantiles,
    estimated_quantiles,
    select_quantile_method,
)
from riskframe.sources.local import create_local_table
from tests.support import collect_rows

QUANTILE_LEVELS = {
    "lowest": 0.0,
    "q1": 0.25,
    "median": 0.5,
    "p99": 0.99,
    "highest": 1.0,
}

_random = np.random.default_rng(1)
GROUPS = {
    "a third of all rows": _random.lognormal(8, 2, 5_000),
    "both signs": _random.normal(0, 1, 2_001),
    "nearly equal": 1e9 + _random.random(3_000) * 1e-3,
    "neighbouring doubles": 1 + _random.integers(0, 50, 2_000) * 2.0**-52,
    "mostly tied": np.r_[np.zeros(1_500), _random.random(500)],
    "every magnitude": np.r_[
        5e-324, -5e-324, 10.0 ** np.arange(-300, 300), -1.7e308, 1.7e308
    ],
    "far apart": np.array([-1e6, 1e6]),
    "single": np.array([3.5]),
}


@pytest.fixture(scope="module")
def values(spark):
    rows = [
        {"key": key, "value": x}
        for key, group in GROUPS.items()
        for x in [*group, None]
    ]
    rows.append({"key": "only null"})
    return (
        create_local_table(spark, rows, "key string, value double")
        .repartition(3)
        .checkpoint()
    )


def test_exact_quantiles_match_numpy(values, at_both_sizes):
    actual = {
        row["key"]: row
        for row in collect_rows(
            select_quantile_method(values)(values, "key", QUANTILE_LEVELS)
        )
    }
    for key, group in GROUPS.items():
        assert (actual[key]["n_rows"], actual[key]["n_values"]) == (
            len(group) + 1,
            len(group),
        )
        expected = np.quantile(group, list(QUANTILE_LEVELS.values()))
        assert [actual[key][name] for name in QUANTILE_LEVELS] == pytest.approx(
            expected, rel=1e-15, abs=0
        )
    assert actual["only null"] == {
        "key": "only null",
        "n_rows": 1,
        "n_values": 0,
        **dict.fromkeys(QUANTILE_LEVELS),
    }


def test_quantiles_include_moments_when_requested(values, at_both_sizes):
    rows = collect_rows(
        select_quantile_method(values)(values, "key", {"median": 0.5}, moments=True)
    )
    actual = {
        row["key"]: (row["mean"], row["variance"], row["is_constant"]) for row in rows
    }
    for key in (
        "a third of all rows",
        "both signs",
        "mostly tied",
        "far apart",
        "single",
    ):
        assert actual[key] == pytest.approx(
            (GROUPS[key].mean(), GROUPS[key].var(), key == "single")
        )
    assert actual["only null"] == (None, None, None)


def test_approximate_quantiles_are_within_rank_error_bound(values):
    actual = {
        row["key"]: row
        for row in collect_rows(estimated_quantiles(values, "key", QUANTILE_LEVELS))
    }
    for key, group in GROUPS.items():
        for name, level in QUANTILE_LEVELS.items():
            assert (group < actual[key][name]).sum() <= (level + 0.001) * len(group) + 1
            assert (group <= actual[key][name]).sum() >= (level - 0.001) * len(
                group
            ) - 1


def test_infinity_and_nan_sort_last(spark, at_both_sizes):
    numbers = [1.0, 2.0, 3.0, 4.0, 5.0, *[math.inf] * 2, *[math.nan] * 2]
    df = create_local_table(spark, [{"x": x} for x in numbers], "x double")
    assert (
        column_quantiles(df, ["x"], QUANTILE_LEVELS, select_quantile_method(df))
        .first()
        .median
        == 5.0
    )


@pytest.mark.parametrize("approximate", [False, True])
def test_empty_input_returns_one_row_per_column(spark, approximate):
    df = create_local_table(spark, [], "a double, b int")
    result_df = column_quantiles(
        df, ["a", "b"], {"m": 0.5}, select_quantile_method(df, approximate)
    )
    assert sorted(map(tuple, result_df.collect())) == [
        ("a", 0, 0, None),
        ("b", 0, 0, None),
    ]
