"""Readers for the raw input tables used by most jobs."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.cleaning import align_inputs, clean
from riskframe.schema import CLEAN_FIELDS
from riskframe.session import cached, checkpoint
from riskframe.sources.tables import read_raw, read_table
from riskframe.sources.uploads import find_headers


def read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw labelled export."""
    return read_raw(spark, data_dir, "credit_records")


def read_raw_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw applications to be scored."""
    return read_raw(spark, data_dir, "applications")


def read_uploaded_files(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the lines of all uploads and the header of each upload."""
    headers = checkpoint(find_headers(read_table(spark, data_dir, "upload_lines")))
    return read_raw(spark, data_dir, "upload_lines"), headers


def clean_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's ID and cleaned fields. Missing input columns default to null."""
    return clean(
        align_inputs(read_raw_applications(spark, data_dir), ["application_id"])
    )


@contextmanager
def cached_clean_records(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = CLEAN_FIELDS
) -> Iterator[DataFrame]:
    """Yield the given columns of the cleaned export, cached so multi-pass fitting parses once."""
    with cached(
        clean(read_raw_records(spark, data_dir)).selectExpr(*columns)
    ) as records:
        yield records
