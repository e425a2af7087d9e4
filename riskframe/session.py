"""Spark session setup, shared storage, and the size thresholds that operators use to pick plans."""

import io
import operator
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from riskframe.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_FOLDER = "spark.checkpoint.dir"
MAX_GROUP_ROWS = "spark.riskframe.maxGroupRows"
MAX_BROADCAST_BYTES = "spark.riskframe.maxBroadcastBytes"
MAX_BYTES_PER_BATCH = "spark.riskframe.maxBytesPerBatch"
STREAM_INTERVAL = "spark.riskframe.streamInterval"

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Local mode only: JVM options and socket paths vary by cluster, so admins configure them there.
_LOCAL_DEFAULTS = {
    # The encoder's generated code exceeds the 8,000-byte JIT limit and would run interpreted.
    "spark.driver.defaultJavaOptions": "-XX:-DontCompileHugeMethods",
    # Halves Python task latency, which adds up over hundreds of boosting passes.
    "spark.python.unix.domain.socket.enabled": "true",
}

_ship_package_lock = threading.Lock()
_applications_with_package: set[str] = set()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Jobs also work with sessions created elsewhere."""
    builder = SparkSession.builder.appName("riskframe")
    if master:
        builder = builder.master(master)
    if master and master.startswith("local"):
        builder = builder.config(map=_LOCAL_DEFAULTS)
    return builder.config(map={**_SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per group that one task may sort. Larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "100000"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for lookup tables. Larger tables use a shuffle join."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(32 * 2**20)))


def max_bytes_per_batch(spark: SparkSession) -> int:
    """Return the maximum input size of a micro-batch. Defaults to 1 GiB per core."""
    default = spark.sparkContext.defaultParallelism * 2**30
    return int(spark.conf.get(MAX_BYTES_PER_BATCH, str(default)))


def stream_interval(spark: SparkSession) -> str | None:
    """Return the trigger interval. If unset, streams process the available input and stop."""
    return spark.conf.get(STREAM_INTERVAL, None)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="riskframe-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def output_folder(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return ``out_dir`` if given, otherwise a unique path under the shared folder."""
    return out_dir or f"{shared_folder(spark)}/output-{uuid.uuid4().hex}"


def checkpoint(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    shared_folder(table.sparkSession)
    return table.checkpoint()


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Lost blocks are recomputed from lineage."""
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Sequence[Item],
    max_workers: int | None = None,
) -> list[Result]:
    """Map ``func`` over items in threads to overlap their Spark jobs. Results keep input order."""
    with ThreadPoolExecutor(max_workers or max(1, len(items))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Any], max_workers: int | None = None
) -> list[Any]:
    """Run independent steps concurrently and return their results in order."""
    return map_concurrently(spark, operator.call, steps, max_workers)


def ship_package(spark: SparkSession) -> None:
    """Ship this package to executors, unless it was loaded from an archive (e.g. --py-files)."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _ship_package_lock:
        if sc.applicationId in _applications_with_package or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        zip_path = f"{shared_folder(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
        files.write_bytes(spark, zip_path, buffer.getvalue())
        sc.addPyFile(zip_path)
        _applications_with_package.add(sc.applicationId)
