"""Helpers to batch texts and row groups for Python tasks, and to checkpoint between passes."""

from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, concat, lit, md5, unhex

from riskframe.session import checkpoint, ship_package

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Small enough that the arrays built from one block of text fit in the CPU cache.
BLOCK_BYTES = 2**18


def prepare_session(spark: SparkSession) -> None:
    """Ship the package to executors and cap the Arrow batch size, unless a limit is already set."""
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def pin(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory and let Spark clean up its shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return checkpoint(df.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def bytes_of(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating nulls as empty."""
    return text_or_empty(column).cast("binary")


def row_key() -> Column:
    """Return a 128-bit key for each (id, text) pair, even when ids are null or duplicated."""
    id_and_text = concat(text_or_empty("doc_id"), lit(":"), text_or_empty())
    return unhex(md5(id_and_text)).alias("row_key")


def blocks(
    texts: Iterable[bytes], max_bytes: int = BLOCK_BYTES
) -> Iterator[list[bytes]]:
    """Batch consecutive whole texts, yielding each block once it reaches ``max_bytes``."""
    _raise_mmap_threshold()
    block, n_bytes = [], 0
    for text in texts:
        block.append(text)
        n_bytes += len(text)
        if n_bytes >= max_bytes:
            yield block
            block, n_bytes = [], 0
    if block:
        yield block


@cache
def _raise_mmap_threshold() -> None:
    """Allocate and free a large array so glibc reuses memory for smaller ones instead of mmap."""
    np.empty(16 * 2**20, np.uint8)


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[list[bytes]], pa.Array],
    return_type: str,
    column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF. It takes a block of texts and returns one value per text."""
    prepare_session(spark)

    @arrow_udf(return_type)
    def apply_to_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(map(func, blocks(texts.to_pylist(), block_bytes))))

    # Mark the UDF nondeterministic, or predicate pushdown on its result would evaluate it twice.
    return apply_to_blocks.asNondeterministic()(bytes_of(column))


def iter_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[bytes]:
    """Yield the values in the first column of each record batch."""
    for batch in batches:
        yield from batch.column(0).to_pylist()


def per_group(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Repartition by a bigint key and apply ``func`` to batches of complete groups.

    ``func`` receives the rows and the group boundary offsets. With millions of tiny groups this is
    far cheaper than one call per group. The caller must ensure that group sizes are bounded.
    """
    prepare_session(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for incoming in batches:
            batch = pa.concat_batches([*pending, incoming])
            keys = batch[key].to_numpy()
            offsets = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            if offsets[-1]:
                yield func(batch.slice(0, offsets[-1]), offsets)
            pending = [batch.slice(offsets[-1])]
        for last_group in pending:
            yield func(last_group, np.array([0, len(last_group)]))

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )
