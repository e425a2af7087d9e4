"""Uploaded CSV files, stored as one row per line. Each file has its own header.

Parsing never collects a file into a single task. Each header is reduced to the positions of the 22
input columns, which are joined to the lines so that every line can be parsed independently.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_repeat,
    asc_nulls_first,
    col,
    concat,
    count_if,
    expr,
    format_string,
    lit,
    min_by,
    regexp_replace,
    size,
    transform,
    when,
)

from riskframe.functions.csv_lines import has_unclosed_quote, join_cells, split_cells
from riskframe.functions.sql import sql_string_array
from riskframe.functions.text import MISSING_TOKENS, null_if_in
from riskframe.operators.lookup import Lookup
from riskframe.operators.ordering import with_row_number
from riskframe.schema import INPUT_HEADERS, LABEL_HEADER, OK, REJECTED
from riskframe.sources import versions

# Longer uploads are written in multiple parts, so that no task has to sort an entire upload.
LINES_PER_FILE = 1_000_000

# Lines are already quoted. Using Unicode noncharacters as the separator and quote makes Spark's CSV
# writer output them unchanged.
_RAW_TEXT_CSV_OPTIONS = {
    "sep": "\ufffe\uffff\ufffe",
    "quote": "\uffff",
    "escapeQuotes": False,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_KNOWN_HEADERS = (*INPUT_HEADERS, LABEL_HEADER)
_PREDICTION_COLUMNS = ("predicted_class", "confidence")


def drop_empty_lines(lines: DataFrame) -> DataFrame:
    """Drop empty lines, regardless of their position in the file."""
    return lines.filter(col("line_text") != "")


def find_headers(lines: DataFrame) -> DataFrame:
    """Return each upload's first non-empty line as ``header_line_no`` and ``header_text``."""
    header_line_no = F.min("line_no").alias("header_line_no")
    header_text = min_by("line_text", "line_no").alias("header_text")
    return drop_empty_lines(lines).groupBy("upload_id").agg(header_line_no, header_text)


def _with_column_names(headers: DataFrame) -> DataFrame:
    header_text = regexp_replace("header_text", _BYTE_ORDER_MARK, "")
    return headers.withColumn("names", split_cells(header_text))


def parse_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse the data lines of the uploads present in ``headers``.

    Each line gets a ``status``, its ``cells`` padded to the header's length, the 22 inputs and the
    label. Lines with an unclosed quote or more cells than their header are rejected.
    """
    positions = ", ".join(
        f"array_position(names, '{header}') - 1" for header in _KNOWN_HEADERS
    )
    layouts = _with_column_names(headers).selectExpr(
        "upload_id",
        "header_line_no",
        "size(names) AS n_columns",
        f"array({positions}) AS places",
    )
    tokenized = (
        Lookup.pin(layouts)
        .attach(drop_empty_lines(lines), ["upload_id"], "inner")
        .filter("line_no > header_line_no")
        .withColumn("pieces", split_cells(col("line_text")))
    )
    n_missing = col("n_columns") - size("pieces")
    is_valid = ~has_unclosed_quote(col("line_text")) & (n_missing >= 0)
    cells = concat(
        transform("pieces", lambda cell: null_if_in(cell, MISSING_TOKENS)),
        array_repeat(lit(None).cast("string"), n_missing),
    )
    validated = tokenized.withColumns(
        {
            "status": when(is_valid, OK).otherwise(REJECTED),
            "cells": when(is_valid, cells),
        }
    )
    fields = (
        f"get(cells, places[{index}]) AS {header.lower()}"
        for index, header in enumerate(_KNOWN_HEADERS)
    )
    return validated.selectExpr(
        "upload_id", "line_no", "line_text", "status", "cells", *fields
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return rejected lines with their upload ID and line number, for the uploader to correct."""
    return parsed.filter(col("status") == REJECTED).select(
        "upload_id", "line_no", "line_text"
    )


def describe_uploads(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Summarize each upload: missing input columns, extra columns, a label flag and line counts."""
    counts = (
        parse_lines(lines, headers)
        .groupBy("upload_id")
        .agg(
            *(
                count_if(col("status") == name).alias(f"n_{name}")
                for name in (OK, REJECTED)
            )
        )
    )
    column_summary = _with_column_names(headers).select(
        "upload_id",
        size("names").alias("n_columns"),
        array_except(expr(sql_string_array(INPUT_HEADERS)), "names").alias(
            "missing_columns"
        ),
        F.filter("names", lambda name: ~name.isin(*INPUT_HEADERS)).alias(
            "other_columns"
        ),
        array_contains("names", LABEL_HEADER).alias("has_label"),
    )
    return column_summary.join(counts, "upload_id", "left").fillna(
        0, ["n_ok", "n_rejected"]
    )


def write_scored_uploads(
    scored: DataFrame,
    headers: DataFrame,
    path: str,
    lines_per_file: int = LINES_PER_FILE,
) -> str:
    """Write each upload as CSV in line order, appending the predicted class and confidence.

    Returns the output folder, with each file under ``upload_id=ID/part=000000``. Longer uploads
    span multiple parts, which form one CSV with a single header when concatenated in name order.
    """
    preds = array(*(col(name).cast("string") for name in _PREDICTION_COLUMNS))
    body = scored.select(
        "upload_id", "line_no", join_cells(concat("cells", preds)).alias("line")
    )
    numbered = with_row_number(body, "position", ["upload_id"], ["line_no"], start=0)
    header_lines = _with_column_names(headers).select(
        "upload_id",
        join_cells(concat("names", lit(list(_PREDICTION_COLUMNS)))).alias("line"),
        lit(0).alias("position"),
    )
    spark = scored.sparkSession
    # An explicit partition count stops Spark from coalescing all the small files into one task.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        numbered.unionByName(header_lines, allowMissingColumns=True)
        .withColumn(
            "part", format_string("%06d", expr(f"position DIV {lines_per_file}"))
        )
        .repartition(n_partitions, "upload_id", "part")
        .sortWithinPartitions("upload_id", "part", asc_nulls_first("line_no"))
        .drop("line_no", "position")
    )
    folder = versions.next_version_folder(spark, path)
    writer = versions.writer_with_success_marker(ordered).partitionBy(
        "upload_id", "part"
    )
    writer.options(**_RAW_TEXT_CSV_OPTIONS).csv(folder)
    return folder
