"""Deterministic train/test splits, cross-validation folds and class weights.

Records are ordered pseudo-randomly by a seeded 64-bit hash of their row ID, which is unique for
every ID. A split or fold is a contiguous range of each class in that order, so it is fully defined
by its boundary hashes. Finding these takes two scans of two columns. Assignment is then a plain
column expression: the records are never sorted or shuffled, and may even come from a stream.
"""

import logging
import math
from collections import Counter
from collections.abc import Mapping, Sequence, Set
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    get,
    inline,
    lit,
    when,
    xxhash64,
)

from riskframe.functions.classes import encode_label, has_valid_label
from riskframe.functions.numbers import to_indicator
from riskframe.functions.sql import sql_double, sql_text
from riskframe.operators.ordering import with_row_number
from riskframe.schema import CLASSES, LABEL, ROW_ID, require_label
from riskframe.session import checkpoint

logger = logging.getLogger(__name__)

SEED = 42
TEST_FRACTION = 0.2
N_FOLDS = 5
TRAIN, TEST = "train", "test"

# A column with more distinct values than this is rejected as a label column.
MAX_CLASSES = 1_000

# Keys are uniform, so the key at a given rank lies within _SEARCH_RADIUS * sqrt(class size) ranks
# of its expected position (six standard deviations). Only keys in that range are sorted.
_SEARCH_RADIUS = 3
_LOWEST_KEY, _HIGHEST_KEY = -(2**63), 2**63 - 1

ClassSizes = Mapping[str, int]


@dataclass(frozen=True)
class Split:
    """A train/test assignment column (null for invalid labels) and the class sizes of each set."""

    side: Column
    train_sizes: ClassSizes
    test_sizes: ClassSizes

    @property
    def n_train(self) -> int:
        return sum(self.train_sizes.values())

    @property
    def n_test(self) -> int:
        return sum(self.test_sizes.values())


@dataclass(frozen=True)
class Folds:
    """A fold assignment column and the class sizes of each fold."""

    fold_no: Column
    sizes: Sequence[ClassSizes]

    def sizes_without(self, fold_no: int) -> ClassSizes:
        """Return the class sizes summed over all folds except ``fold_no``."""
        held_out = self.sizes[fold_no]
        return {
            name: sum(fold[name] for fold in self.sizes) - held_out[name]
            for name in held_out
        }


def learn_classes(df: DataFrame) -> tuple[str, ...]:
    """Return the distinct non-null labels, sorted by code point."""
    labels_df = require_label(df).select(LABEL).dropna().distinct()
    classes = sorted(label for (label,) in labels_df.limit(MAX_CLASSES + 1).collect())
    if not classes:
        raise ValueError("There are no labelled records to learn from.")
    if len(classes) > MAX_CLASSES:
        raise ValueError(
            f"The label column has more than {MAX_CLASSES} distinct values."
        )
    return tuple(classes)


def filter_valid_labels(df: DataFrame, classes: Sequence[str] = CLASSES) -> DataFrame:
    """Return the records whose label exactly matches one of ``classes``."""
    return require_label(df).filter(has_valid_label(classes))


def find_invalid_labels(df: DataFrame, classes: Sequence[str] = CLASSES) -> DataFrame:
    """Return the row IDs and labels of the records that ``filter_valid_labels`` drops."""
    return (
        require_label(df)
        .filter(encode_label(LABEL, classes).isNull())
        .select(ROW_ID, LABEL)
    )


def count_by_class(df: DataFrame, classes: Sequence[str] = CLASSES) -> ClassSizes:
    """Count the records in each class and log how many have no valid label."""
    counts = dict(
        require_label(df).groupBy(encode_label(LABEL, classes)).count().collect()
    )
    if None in counts:
        logger.info("Set aside %d records without a valid label", counts[None])
    return {name: counts.get(code, 0) for code, name in enumerate(classes)}


def balanced_weight(sizes: ClassSizes) -> Column:
    """Return a sample weight that gives every class the same total: n / (k * class size)."""
    nonzero_sizes = {name: size for name, size in sizes.items() if size}
    total = sum(nonzero_sizes.values())
    k = len(nonzero_sizes)
    weights = {
        name: sql_double(total / (k * size)) for name, size in nonzero_sizes.items()
    }
    return _by_class(weights).cast("double")


def summarise_labels(df: DataFrame) -> DataFrame:
    """Return the code, count and balanced weight of each non-null label, including invalid ones."""
    labelled_df = require_label(df).dropna(subset=LABEL)
    counts_df = checkpoint(labelled_df.groupBy(LABEL).agg(count("*").alias("n_rows")))
    mean_size = counts_df.agg(avg("n_rows")).first()[0]
    return with_row_number(counts_df, "label_code", [], [LABEL], start=0).select(
        LABEL,
        col("label_code").cast("int"),
        "n_rows",
        (lit(mean_size).cast("double") / col("n_rows")).alias("class_weight"),
        has_valid_label().alias("is_known"),
    )


def assign_hash_split(test_fraction: float = TEST_FRACTION, seed: int = SEED) -> Column:
    """Assign train or test by row ID hash alone, so assignments stay stable as data is added."""
    return when(
        shuffle_key("split", seed) < _key_at_fraction(test_fraction), TEST
    ).otherwise(TRAIN)


def stratified_split(
    df: DataFrame,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
    classes: Sequence[str] = CLASSES,
) -> Split:
    """Hold out ``test_fraction`` of the labelled records, rounded up and stratified by class."""
    sizes = count_by_class(df, classes)
    quotas = {name: size * Fraction(str(test_fraction)) for name, size in sizes.items()}
    test_sizes = {name: math.floor(quota) for name, quota in quotas.items()}
    n_remaining = math.ceil(sum(quotas.values())) - sum(test_sizes.values())
    for name in sorted(classes, key=lambda name: quotas[name] % 1, reverse=True)[
        :n_remaining
    ]:
        test_sizes[name] += 1
    train_sizes = {name: sizes[name] - test_sizes[name] for name in classes}
    bucket_no = _assign_bucket(
        df, shuffle_key("split", seed), [test_sizes, train_sizes]
    )
    split = Split(get(lit([TEST, TRAIN]), bucket_no), train_sizes, test_sizes)
    logger.info(
        "Split into %d training and %d test records", split.n_train, split.n_test
    )
    return split


def stratified_folds(
    df: DataFrame,
    n_folds: int = N_FOLDS,
    seed: int = SEED,
    classes: Sequence[str] = CLASSES,
) -> Folds:
    """Assign labelled records to folds whose sizes differ by at most one, per class and overall."""
    fold_sizes: list[dict[str, int]] = [{} for _ in range(n_folds)]
    n_assigned = 0
    for name, size in count_by_class(df, classes).items():
        for fold_no, fold in enumerate(fold_sizes):
            fold[name] = len(range((fold_no - n_assigned) % n_folds, size, n_folds))
        n_assigned += size
    return Folds(_assign_bucket(df, shuffle_key("folds", seed), fold_sizes), fold_sizes)


def shuffle_key(salt: str, seed: int) -> Column:
    """Hash the row ID into a pseudo-random key that is independent across salts and seeds."""
    return xxhash64(lit(f"{salt}:{seed}"), col(ROW_ID).cast("bigint"))


def _key_at_fraction(fraction: float) -> int:
    """Return the key below which ``fraction`` of the key space lies."""
    return min(max(_LOWEST_KEY + int(fraction * 2**64), _LOWEST_KEY), _HIGHEST_KEY)


def _by_class(values: Mapping[str, str]) -> Column:
    """Build a CASE expression mapping each class to its SQL value; null for unmapped classes."""
    when_clauses = " ".join(
        f"WHEN {sql_text(name)} THEN {value}" for name, value in values.items()
    )
    return expr(f"CASE {LABEL} {when_clauses} END" if values else "NULL")


def _assign_bucket(
    df: DataFrame, key: Column, bucket_sizes: Sequence[ClassSizes]
) -> Column:
    """Return each record's bucket index, splitting every class in key order by ``bucket_sizes``."""
    *starts, sizes = accumulate(map(Counter, bucket_sizes))
    split_points = {
        (name, start[name])
        for start in starts
        for name in sizes
        if start[name] < sizes[name]
    }
    boundary_keys: dict[tuple[str, int], int] = {}
    radius = _SEARCH_RADIUS
    while missing := split_points - boundary_keys.keys():
        boundary_keys |= _keys_at_ranks(df, key, missing, sizes, radius)
        if radius**2 > max(sizes.values()) and split_points - boundary_keys.keys():
            raise RuntimeError("The records changed while they were being split.")
        radius *= 4
    bucket_no = when(has_valid_label(bucket_sizes[0]), 0)
    for start in starts:
        bounds = {
            name: f"{boundary_keys[name, rank]}L"
            for name, rank in split_points
            if rank == start[name]
        }
        bucket_no += to_indicator(key >= _by_class(bounds))
    return bucket_no


def _keys_at_ranks(
    df: DataFrame,
    key: Column,
    split_points: Set[tuple[str, int]],
    sizes: ClassSizes,
    radius: float,
) -> dict[tuple[str, int], int]:
    """Find the key at each (class, zero-based rank) in one pass, if within the search radius."""

    def search_range_sql(name: str, rank: int) -> str:
        margin = radius * math.sqrt(sizes[name])
        min_key, max_key = (
            _key_at_fraction((rank + offset) / sizes[name])
            for offset in (-margin, margin)
        )
        return f"struct({rank}L AS rank, {min_key}L AS lowest, {max_key}L AS highest)"

    ranges = {
        name: f"array({', '.join(search_range_sql(*point) for point in split_points if point[0] == name)})"
        for name, _ in split_points
    }
    candidates_df = df.select(LABEL, key.alias("key"), inline(_by_class(ranges)))
    # Map keys below the range to null so that partial aggregation collapses them before the shuffle.
    masked_key = expr("if(key >= lowest, key, NULL) AS key")
    counts_df = (
        candidates_df.filter("key <= highest")
        .groupBy(LABEL, "rank", masked_key)
        .count()
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(LABEL, "rank").orderBy("key")
    )
    matched_df = counts_df.withColumn("n_through", cumulative_count).filter(
        "key IS NOT NULL AND rank BETWEEN n_through - count AND n_through - 1"
    )
    return {
        (name, rank): key
        for name, rank, key in matched_df.select(LABEL, "rank", "key").collect()
    }
