"""Joins against lookup tables whose size depends on the data."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from riskframe.session import checkpoint, max_broadcast_bytes, max_group_rows

_SALT = "_salt"
_N_SALTS = "_n_salts"
_KEY_HASH = "_key_hash"

# Only the most frequent keys are salted. Any other key holds at most 1/100,000 of the rows.
_MAX_SALTED_KEYS = 100_000

# Streaming rows cannot be counted in advance, so every key gets this many salt buckets.
_STREAMING_SALT_BUCKETS = 32


@dataclass(frozen=True)
class Lookup:
    """A materialised, size-checked lookup table with one or a few rows per join key.

    Small tables are broadcast. Larger ones use a shuffle join in which skewed keys, including
    null, are salted to spread each across as many tasks as it needs.
    """

    table: DataFrame
    is_small: bool

    @classmethod
    def pin(cls, df: DataFrame) -> "Lookup":
        """Checkpoint a DataFrame and check its size. Later source changes do not affect it."""
        checkpointed_df = checkpoint(df)
        return cls(checkpointed_df, _can_be_broadcast(checkpointed_df))

    def part(self, condition: Column, *columns: Column | str) -> "Lookup":
        """Filter and project the lookup, rechecking its size only if the full table is large."""
        subset_df = self.table.filter(condition).select(*columns)
        return Lookup(subset_df, self.is_small or _can_be_broadcast(subset_df))

    def attach(
        self, df: DataFrame, join_keys: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join the lookup's non-key columns onto a batch or streaming DataFrame."""
        if self.is_small:
            return df.join(broadcast(self.table), list(join_keys), how)
        add_salt_count = _build_salt_counter(df, join_keys)
        row_salt = spark_partition_id() % col(_N_SALTS)
        all_salts = explode(sequence(lit(0), col(_N_SALTS) - 1))
        salted_df = add_salt_count(df).withColumn(_SALT, row_salt).drop(_N_SALTS)
        replicated_df = (
            add_salt_count(self.table).withColumn(_SALT, all_salts).drop(_N_SALTS)
        )
        return salted_df.join(
            replicated_df.hint("merge"), [*join_keys, _SALT], how
        ).drop(_SALT)


def _can_be_broadcast(df: DataFrame) -> bool:
    n_bytes = df.agg(F.sum(octet_length(struct("*").cast("string")))).first()[0]
    return (n_bytes or 0) <= max_broadcast_bytes(df.sparkSession)


def _build_salt_counter(
    df: DataFrame, join_keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds the salt count for each key in ``df`` to either join side."""
    if df.isStreaming:
        return lambda side_df: side_df.withColumn(
            _N_SALTS, lit(_STREAMING_SALT_BUCKETS)
        )
    key_hash = xxhash64(*join_keys).alias(_KEY_HASH)
    n_salts = ceil(count("*") / max_group_rows(df.sparkSession)).alias(_N_SALTS)
    skewed_keys_df = df.groupBy(key_hash).agg(n_salts).filter(col(_N_SALTS) > 1)
    top_keys_df = broadcast(
        checkpoint(skewed_keys_df.orderBy(desc(_N_SALTS)).limit(_MAX_SALTED_KEYS))
    )

    def add_salt_count(side_df: DataFrame) -> DataFrame:
        joined_df = side_df.select("*", key_hash).join(top_keys_df, _KEY_HASH, "left")
        return joined_df.fillna(1, _N_SALTS).drop(_KEY_HASH)

    return add_salt_count
