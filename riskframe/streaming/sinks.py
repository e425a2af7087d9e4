"""Streaming sinks that write to output tables with exactly-once semantics across restarts.

By default a query processes all available input and stops, so it can run on a schedule. Set
``spark.riskframe.streamInterval`` on the session, for example to '10 seconds', to keep it running.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from riskframe.session import stream_interval
from riskframe.sources.tables import open_keyed_table, table_path

# Arbitrarily late rows are accepted, so no watermark can evict state. Use RocksDB to keep it on disk.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def append_to_log(
    stream: DataFrame, out_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append a stream's rows to a table and return the full table."""
    spark = stream.sparkSession
    path = table_path(out_dir, name)
    writer = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    _run_query(spark, writer, out_dir, name)
    return spark.read.schema(stream.schema).parquet(path).select(*stream.columns)


def upsert_into(aggregates: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Upsert a streaming aggregation into a keyed table and return the full table."""
    table = open_keyed_table(aggregates.sparkSession, out_dir, name)
    writer = aggregates.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: table.commit(batch_df, number=batch_id)
    )
    _run_query(aggregates.sparkSession, writer, out_dir, name)
    return table.read()


def for_each_batch(
    stream: DataFrame, out_dir: str, name: str, func: Callable[[DataFrame, int], None]
) -> None:
    """Call ``func`` with each micro-batch and its ID. A batch may be replayed after a restart."""
    _run_query(
        stream.sparkSession, stream.writeStream.foreachBatch(func), out_dir, name
    )


def _run_query(
    spark: SparkSession, writer: DataStreamWriter, out_dir: str, name: str
) -> None:
    interval = stream_interval(spark)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", f"{out_dir}/progress/{name}"
    )
    # A query copies the session config at startup, so these defaults can be unset afterwards.
    unset_keys = [
        key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
    try:
        query = writer.start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
    query.awaitTermination()
