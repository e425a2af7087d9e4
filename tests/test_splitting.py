"""Test splits, folds and class weights against expected sizes and a sort-based reference."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from riskframe.operators import splitting
from riskframe.schema import CLASSES
from riskframe.sources.local import create_local_table

CLASS_SIZES = [(1701, 3002, 5204), (1, 1, 1), (0, 7, 3), (0, 0, 0)]


def make_records(spark, class_sizes):
    labels = [name for name, size in zip(CLASSES, class_sizes) for _ in range(size)] + [
        None,
        "good",
    ]
    rows = [{"row_id": i, "credit_score": label} for i, label in enumerate(labels)]
    return create_local_table(spark, rows, "row_id bigint, credit_score string")


def places(df, assignment_col):
    return sorted(
        splitting.filter_valid_labels(df)
        .select("row_id", "credit_score", assignment_col)
        .collect()
    )


@pytest.mark.parametrize("sizes", CLASS_SIZES)
def test_stratified_split_holds_out_20_percent_of_each_class(spark, sizes):
    df = make_records(spark, sizes)
    split = splitting.stratified_split(df)
    counts = Counter((label, subset) for _, label, subset in places(df, split.side))
    assert split.n_test == math.ceil(sum(sizes) / 5)
    for name, size in zip(CLASSES, sizes):
        assert counts[name, "test"] == split.test_sizes[name]
        assert (
            counts[name, "train"]
            == split.train_sizes[name]
            == size - counts[name, "test"]
        )
        assert abs(counts[name, "test"] - size / 5) < 1


@pytest.mark.parametrize("sizes", CLASS_SIZES)
def test_per_class_fold_sizes_differ_by_at_most_one(spark, sizes):
    df = make_records(spark, sizes)
    folds = splitting.stratified_folds(df)
    counts = Counter(
        (label, fold_no) for _, label, fold_no in places(df, folds.fold_no)
    )
    for name, size in zip(CLASSES, sizes):
        fold_sizes = [counts[name, fold_no] for fold_no in range(5)]
        assert fold_sizes == [fold[name] for fold in folds.sizes]
        assert sum(fold_sizes) == size and max(fold_sizes) - min(fold_sizes) <= 1


def test_split_depends_on_seed_but_not_on_partitioning(spark):
    df = make_records(spark, CLASS_SIZES[0])
    shuffled_df = df.orderBy(desc("row_id")).repartition(5)
    assignments = places(df, splitting.stratified_split(df).side)
    assert assignments == places(
        shuffled_df, splitting.stratified_split(shuffled_df).side
    )
    assert assignments != places(df, splitting.stratified_split(df, seed=7).side)


def test_split_is_exact_with_skewed_shuffle_keys(spark):
    key = splitting.shuffle_key("split", splitting.SEED)
    df = make_records(spark, (0, 0, 4000)).filter(key > 2**62)
    split_col = splitting.stratified_split(df).side
    assignments = [
        row[0]
        for row in splitting.filter_valid_labels(df)
        .orderBy(key)
        .select(split_col)
        .collect()
    ]
    n_test = math.ceil(len(assignments) / 5)
    assert assignments == ["test"] * n_test + ["train"] * (len(assignments) - n_test)


def test_split_is_unbiased_across_row_id_ranges(spark):
    df = make_records(spark, CLASS_SIZES[0])
    for split_col in (
        splitting.assign_hash_split(),
        splitting.stratified_split(df).side,
    ):
        assignments = [row[2] for row in places(df, split_col)]
        for segment in (
            assignments,
            assignments[:1000],
            assignments[:5000],
            assignments[5000:],
        ):
            assert (
                abs(segment.count("test") - len(segment) / 5)
                <= 1.6 * len(segment) ** 0.5 + 1
            )


def test_balanced_weights_equalize_class_totals(spark):
    df = make_records(spark, (0, 7, 3))
    weight = splitting.balanced_weight(splitting.count_by_class(df))
    totals = dict(df.groupBy("credit_score").agg(F.sum(weight)).collect())
    assert totals == pytest.approx({"Poor": 5, "Standard": 5, "good": None, None: None})


def test_missing_label_column_raises_descriptive_error(spark):
    with pytest.raises(ValueError, match="credit_score.*Columns found: id"):
        splitting.stratified_split(spark.range(3))
