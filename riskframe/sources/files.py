"""File utilities for any file system supported by Spark's Hadoop client."""

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_children(spark: SparkSession, folder: str, pattern: str) -> Sequence[Any]:
    escaped = "".join(f"\\{char}" if char in "*?[]{}" else char for char in folder)
    fs, hadoop_path = _get_fs_and_path(spark, f"{escaped}/{pattern}")
    return fs.globStatus(hadoop_path) or ()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str, description: str) -> None:
    """Raise FileNotFoundError, with ``description`` in the message, if the path does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Cannot find {description} at '{path}'.")


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names in a folder that match a glob pattern. Empty if the folder does not exist."""
    return [
        status.getPath().getName() for status in _glob_children(spark, folder, pattern)
    ]


def count_parts(spark: SparkSession, path: str) -> int:
    """Count a folder's entries, excluding markers and checksums. Returns 1 for a single file."""
    return max(1, len(_glob_children(spark, path, "[^_.]*")))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file. Fails if the file already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Write a small JSON document to a new file."""
    write_bytes(
        spark, path, json.dumps(document, indent=2, ensure_ascii=False).encode()
    )


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a small JSON document."""
    return json.loads(read_bytes(spark, path))
