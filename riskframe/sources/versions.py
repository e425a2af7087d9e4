"""Versioned outputs that are replaced atomically, without deleting or overwriting files.

An output is a folder of numbered versions such as ``v000002-5f3a9c1e``. Each write creates a new
version, and readers use the latest one with a success marker. A failed job therefore leaves the
previous version active, and a job can safely read the table that it is replacing.
"""

import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from riskframe.sources import files

_SUCCESS_MARKER = "_SUCCESS"
_VERSION_NAME_PATTERN = re.compile(r"v(\d+)-[0-9a-f]{8}(?:-(\w+))?")


class Version(NamedTuple):
    number: int
    tag: str
    folder: str


def list_versions(spark: SparkSession, path: str) -> list[Version]:
    """List all versions of an output, including incomplete ones, newest first."""
    matches = filter(
        None, map(_VERSION_NAME_PATTERN.fullmatch, files.list_names(spark, path, "v*"))
    )
    versions = (
        Version(int(match[1]), match[2] or "", f"{path}/{match[0]}")
        for match in matches
    )
    return sorted(versions, reverse=True)


def is_complete(spark: SparkSession, version: Version) -> bool:
    """Return whether a version has a success marker."""
    return files.exists(spark, f"{version.folder}/{_SUCCESS_MARKER}")


def iter_complete_versions(spark: SparkSession, path: str) -> Iterator[Version]:
    """Iterate over the complete versions of an output, newest first."""
    return (
        version for version in list_versions(spark, path) if is_complete(spark, version)
    )


def resolve_current_folder(spark: SparkSession, path: str) -> str:
    """Return the folder of the latest complete version, or ``path`` if there is none."""
    return next(
        (version.folder for version in iter_complete_versions(spark, path)), path
    )


def new_version_folder(path: str, number: int, tag: str = "") -> str:
    """Return a unique folder path for one attempt at writing version ``number``."""
    name = f"v{number:06d}-{uuid.uuid4().hex[:8]}"
    return f"{path}/{name}-{tag}" if tag else f"{path}/{name}"


def next_version_folder(spark: SparkSession, path: str) -> str:
    """Return a unique folder path for the next version of an output."""
    number = next(
        (version.number + 1 for version in iter_complete_versions(spark, path)), 0
    )
    return new_version_folder(path, number)


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates a success marker even if the cluster has disabled markers."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Add the success marker to commit a version that was written in multiple steps."""
    files.write_bytes(spark, f"{folder}/{_SUCCESS_MARKER}", b"")


def publish(df: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet table at a path with a new version and return the written data."""
    spark = df.sparkSession
    folder = next_version_folder(spark, path)
    writer_with_success_marker(df).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
