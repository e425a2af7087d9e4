"""Test that ordering and lookup operators return complete results on skewed keys."""

import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col, repeat, spark_partition_id

from riskframe.operators.lookup import Lookup
from riskframe.operators.ordering import with_preceding_max, with_row_number
from riskframe.session import MAX_BROADCAST_BYTES
from riskframe.sources.local import create_local_table
from tests.support import get_query_plan, session_settings

_random = random.Random(3)
ROWS = [
    {
        "key": _random.choice(["hot", "hot", None, f"rare {_random.randrange(40)}"]),
        "turn": turn,
        "score": _random.choice([None, _random.random()]),
    }
    for turn in _random.sample(range(600), 600)
]
LOOKUP_ROWS = [
    {"key": "hot", "name": "H"},
    {"key": "rare 1", "name": "R"},
    {"key": "x", "name": "X"},
]


@pytest.fixture
def table(spark):
    return create_local_table(
        spark, ROWS, "key string, turn int, score double"
    ).repartition(8)


@pytest.fixture
def names(spark):
    return create_local_table(spark, LOOKUP_ROWS, "key string, name string")


def get_sorted_groups():
    sorted_rows = sorted(ROWS, key=lambda row: (str(row["key"]), row["turn"]))
    return [
        list(group) for _, group in groupby(sorted_rows, key=lambda row: row["key"])
    ]


def max_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_row_numbers_are_consecutive_within_groups(table, at_both_sizes):
    expected = {
        row["turn"]: i
        for group in get_sorted_groups()
        for i, row in enumerate(group, 1)
    }
    numbered_df = with_row_number(table, "no", ["key"], ["turn"])
    assert dict(numbered_df.select("turn", "no").collect()) == expected


def test_row_numbers_without_partition_keys(table, at_both_sizes):
    numbered_df = with_row_number(table, "no", [], ["turn"], start=0)
    assert dict(numbered_df.select("turn", "no").collect()) == {
        turn: turn for turn in range(600)
    }


def test_preceding_max_excludes_current_row(table, at_both_sizes):
    expected = {
        row["turn"]: max(
            (x["score"] for x in group[:i] if x["score"] is not None), default=None
        )
        for group in get_sorted_groups()
        for i, row in enumerate(group)
    }
    result_df = with_preceding_max(table, "best", ["key"], ["turn"], "score")
    assert dict(result_df.select("turn", "best").collect()) == expected


def test_lookup_returns_each_row_exactly_once(table, names, at_both_sizes):
    names_by_key = {row["key"]: row["name"] for row in LOOKUP_ROWS}
    expected = sorted((row["turn"], names_by_key.get(row["key"])) for row in ROWS)
    joined_df = Lookup.pin(names).attach(table, ["key"])
    assert sorted(joined_df.select("turn", "name").collect()) == expected


def test_large_lookup_spreads_hot_key_across_partitions(table, names, as_if_large):
    hot_key_df = table.filter("key = 'hot'")
    assert max_partition_fraction(Lookup.pin(names).attach(hot_key_df, ["key"])) < 0.7


def test_lookup_is_broadcast_only_within_size_limit(spark, table, names):
    with session_settings(spark, {MAX_BROADCAST_BYTES: "2000"}):
        full_lookup = Lookup.pin(names.withColumn("name", repeat("name", 1_000)))
        filtered_lookup = full_lookup.part(col("key") == "hot", "*")
    assert "SortMergeJoin" in get_query_plan(full_lookup.attach(table, ["key"]))
    assert "SortMergeJoin" not in get_query_plan(filtered_lookup.attach(table, ["key"]))
