"""Batch and streaming access to the named Parquet tables in a data folder."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from riskframe.catalog import TABLE_KEYS, SCHEMAS
from riskframe.schema import LABEL, ROW_ID, require_label
from riskframe.session import max_bytes_per_batch, output_folder, stream_interval
from riskframe.sources import files, versions
from riskframe.sources.keyed_table import KeyedTable

# Each row group is read by one task, and files below this size may contain only one row group.
_BYTES_PER_ROW_GROUP = 128 * 2**20
_MIN_BYTES_PER_TASK = 512 * 2**10


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path: a Parquet file, a folder of part files, or a folder of versions."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _resolve_table_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    path = table_path(data_dir, name)
    files.require_exists(spark, path, f"the table {name}")
    return versions.resolve_current_folder(spark, path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared."""
    folder = _resolve_table_folder(spark, data_dir, name)
    if name in TABLE_KEYS and folder != table_path(data_dir, name):
        return open_keyed_table(spark, data_dir, name).read()
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(folder)


def open_keyed_table(spark: SparkSession, folder: str, name: str) -> KeyedTable:
    """Open a table for row-level upserts and deletes. The table does not have to exist yet."""
    return KeyedTable(spark, table_path(folder, name), SCHEMAS[name], TABLE_KEYS[name])


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw text table with an inferred schema, repartitioning it for parsing if needed."""
    folder = _resolve_table_folder(spark, data_dir, name)
    return repartition_for_parsing(spark.read.parquet(folder), folder)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the row IDs and labels of the export."""
    export = spark.read.parquet(
        _resolve_table_folder(spark, data_dir, "credit_records")
    )
    return require_label(export).select(ROW_ID, LABEL)


def repartition_for_parsing(df: DataFrame, path: str) -> DataFrame:
    """Repartition a DataFrame if its source path has too few files to use the available cores."""
    spark = df.sparkSession
    n_bytes = files.size_in_bytes(spark, path)
    n_partitions = min(
        spark.sparkContext.defaultParallelism, n_bytes // _MIN_BYTES_PER_TASK
    )
    n_row_groups = max(files.count_parts(spark, path), n_bytes // _BYTES_PER_ROW_GROUP)
    return df.repartition(n_partitions) if 2 * n_row_groups <= n_partitions else df


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table's files with its declared schema, in micro-batches of bounded size."""
    folder = _resolve_table_folder(spark, data_dir, name)
    # The file source accepts only folders and globs; this glob also matches a single file.
    pattern = f"{folder[:-1]}[{folder[-1]}]"
    reader = spark.readStream.option("maxBytesPerTrigger", max_bytes_per_batch(spark))
    return reader.schema(SCHEMAS[name]).parquet(pattern)


def read_raw_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream raw text, repartitioning for parsing as needed unless a trigger interval is set."""
    stream = read_stream(spark, data_dir, name)
    if stream_interval(spark):
        return stream
    return repartition_for_parsing(stream, _resolve_table_folder(spark, data_dir, name))


def write_table(table: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Replace a named table with a new version and return the written data."""
    return versions.publish(table, table_path(out_dir, name))


@contextmanager
def bucketed(table: DataFrame, key: str) -> Iterator[DataFrame]:
    """Yield a bucketed copy, stored in the shared folder, that needs no shuffle to join on ``key``.

    Bucketing requires a session catalog entry, which is dropped when the context exits.
    """
    spark = table.sparkSession
    name = f"bucketed_{uuid.uuid4().hex}"
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = (
        table.repartition(n_buckets, key).write.bucketBy(n_buckets, key).sortBy(key)
    )
    writer.saveAsTable(
        name, "parquet", path=files.qualify_path(spark, output_folder(spark))
    )
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")
