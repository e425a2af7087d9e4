"""Readers and writers for raw record exports in CSV or Parquet format."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_csv,
    lit,
    lower,
    monotonically_increasing_id,
    transform,
)
from pyspark.sql.types import StringType, StructField, StructType

from riskframe.functions.numbers import finite
from riskframe.functions.sql import quoted
from riskframe.functions.text import MISSING_TOKENS, null_if_in
from riskframe.schema import LABEL, RECORD_TYPES, ROW_ID, require_label
from riskframe.session import output_folder
from riskframe.sources import csv_records, files, versions
from riskframe.sources.tables import repartition_for_parsing, write_table

logger = logging.getLogger(__name__)

# Maps the lowercase identifier headers of an export to their target column names.
# The row ID is the first column and has a blank header.
IDENTIFIER_HEADERS = {
    "unnamed: 0": ROW_ID,
    "id": "record_code",
    "month": "month_name",
    "name": "customer_name",
}

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read CSV files with a header as string columns, converting missing-value tokens to null.

    Large files are split across tasks. If no value contains a line break, disable ``multi_line`` to
    skip the detection pass. Reading falls back to one task per file only when the data has both
    line breaks and stray quotes. Mismatched headers raise an error, unless a name is duplicated.
    """
    files.require_exists(spark, path, "the CSV export")
    folder = versions.resolve_current_folder(spark, path)
    header_row = (
        spark.read.options(**_DIALECT).csv(folder, header=False, multiLine=True).first()
    )
    if header_row is None:
        raise ValueError(f"The CSV export at '{path}' has no header.")
    header = [name or "" for name in header_row]
    names = _deduplicate_column_names(header)
    lines = csv_records.read_lines(spark, folder)
    multi_line = multi_line and not csv_records.has_only_single_line_records(lines)
    if multi_line and (records := csv_records.merge_multiline_records(lines)):
        df = _parse_records(records, header)
    else:
        has_duplicates = len({name.lower() for name in header}) < len(header)
        fields = [
            StructField(name, StringType())
            for name in (names if has_duplicates else header)
        ]
        reader = spark.read.options(
            **_DIALECT, multiLine=multi_line, enforceSchema=has_duplicates
        )
        df = reader.schema(StructType(fields)).csv(folder)
    columns = (
        null_if_in(col(quoted(name)), MISSING_TOKENS).alias(name) for name in names
    )
    return df.toDF(*names).select(*columns)


def _parse_records(records: DataFrame, header: Sequence[str]) -> DataFrame:
    """Validate that all header rows match ``header`` and parse data rows into string columns."""
    schema = ", ".join(f"cell_{position} string" for position in range(len(header)))
    options = {"escape": _DIALECT["escape"], "multiLine": "true", "lineSep": "\n"}
    parsed = records.select(
        "is_header", from_csv("record", schema, options).alias("cells")
    )
    actual = transform(array("cells.*"), lambda name: lower(coalesce(name, lit(""))))
    expected = array(*(lower(lit(name)) for name in header))
    if invalid := parsed.filter("is_header").filter(actual != expected).first():
        raise ValueError(
            f"A CSV header does not conform to {list(header)}: {list(invalid.cells)}."
        )
    return parsed.filter("NOT is_header").select("cells.*")


def is_parquet(path: str) -> bool:
    """Return whether a path has a Parquet extension. All other paths are treated as CSV."""
    return path.rstrip("/").endswith(".parquet")


def read_records(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read Parquet or CSV records, keeping the source column names."""
    if not is_parquet(path):
        return read_csv(spark, path, multi_line)
    files.require_exists(spark, path, "the records")
    folder = versions.resolve_current_folder(spark, path)
    return repartition_for_parsing(spark.read.parquet(folder), folder)


def write_records(df: DataFrame, path: str) -> str:
    """Write a new version of the Parquet or CSV output at a path and return its folder."""
    folder = versions.next_version_folder(df.sparkSession, path)
    writer = versions.writer_with_success_marker(df)
    if is_parquet(path):
        writer.parquet(folder)
    else:
        writer.options(**_DIALECT).csv(folder)
    return folder


def read_export(
    spark: SparkSession, path: str, label: str = LABEL, multi_line: bool = True
) -> DataFrame:
    """Read labelled records and cast them to the declared schema without cleaning the values.

    The label is renamed to ``credit_score`` and extra columns pass through unchanged. Missing
    columns are null, and records without a row ID get a negative one. If CSV parsing or ID
    generation is needed, the result is materialized in the shared folder so that it runs only once.
    """
    export = require_label(read_records(spark, path, multi_line), label)
    headers = {
        IDENTIFIER_HEADERS.get(name.lower(), name.lower()): name
        for name in export.columns
    }
    headers[LABEL] = label
    extra_cols = (
        quoted(header) for name, header in headers.items() if name not in RECORD_TYPES
    )
    declared_cols = (
        _cast_to_declared_type(name, headers.get(name)) for name in RECORD_TYPES
    )
    records = export.select(*declared_cols, *extra_cols)
    if ROW_ID not in headers or not is_parquet(path):
        row_id = coalesce(ROW_ID, -1 - monotonically_increasing_id())
        records = write_table(
            records.withColumn(ROW_ID, row_id), output_folder(spark), "export"
        )
    logger.info(
        "Read %d rows and %d columns from %s",
        records.count(),
        len(export.columns),
        path,
    )
    return records


def _deduplicate_column_names(header: Sequence[str]) -> list[str]:
    """Rename blank and duplicate columns by position. The first occurrence keeps its name."""
    names: dict[str, str] = {}
    for position, raw_name in enumerate(header):
        name = raw_name or f"Unnamed: {position}"
        while name.lower() in names:
            name += f".{position}"
        names[name.lower()] = name
    return list(names.values())


def _cast_to_declared_type(name: str, header: str | None) -> Column:
    data_type = RECORD_TYPES[name]
    value = (lit(None) if header is None else col(quoted(header))).try_cast(data_type)
    return (finite(value) if data_type == "double" else value).alias(name)
