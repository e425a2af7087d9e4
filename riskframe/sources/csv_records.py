"""Parallel reading of CSV files with line breaks inside quoted values.

Spark reads each multiline file in one task, because a split may start inside a quoted value. This
module reads the files as splittable text instead. A line starts inside a quoted value if an odd
number of quotes precedes it, which each split derives from a running count over the preceding
splits. Only the lines of multiline records are then grouped and reassembled.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    instr,
    last,
    length,
    monotonically_increasing_id,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from riskframe.functions.csv_lines import has_unclosed_quote
from riskframe.functions.numbers import fill_null
from riskframe.operators.lookup import Lookup
from riskframe.session import checkpoint

_SPLIT = ["file", "split"]

# Every quote must open a value, close one, or be escaped by doubling. The last value may stay open.
_QUOTED = r'"(?:[^"]++|"")*+'
_WELL_FORMED_LINE = rf'\A(?:(?:{_QUOTED}"|[^",\r]*+),)*+(?:{_QUOTED}"?|[^",\r]*+)\r?\z'


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its file path, split offset and an ID that increases within the split."""
    return spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line_no"),
        col("value").alias("line"),
        has_unclosed_quote(col("value")).alias("is_odd"),
    )


def has_only_single_line_records(lines: DataFrame) -> bool:
    """Return whether every line is a complete record, as Spark's splittable reader requires."""
    has_embedded_cr = instr("line", "\r").between(1, length("line") - 1)
    return lines.filter(col("is_odd") | has_embedded_cr).isEmpty()


def merge_multiline_records(lines: DataFrame) -> DataFrame | None:
    """Reassemble lines into non-blank records, with columns ``record`` and ``is_header``.

    Returns None if an unquoted value contains a quote, since that makes quote counting unreliable.
    """
    prior_splits = _preceding_rows(Window.partitionBy("file").orderBy("split"))
    split_window = Window.partitionBy(*_SPLIT).orderBy("line_no")
    counts = lines.groupBy(*_SPLIT).agg(count_if("is_odd").alias("n_odd"))
    prior_counts = counts.withColumn(
        "n_odd", fill_null(F.sum("n_odd").over(prior_splits), 0)
    )
    in_quotes = (
        col("n_odd") + count_if("is_odd").over(_preceding_rows(split_window))
    ) % 2 == 1
    is_first = (
        count_if(col("line").rlike(r"\S")).over(_preceding_rows(split_window)) == 0
    )
    flagged = checkpoint(
        Lookup.pin(prior_counts)
        .attach(lines, _SPLIT)
        .withColumns(
            {"is_inside": in_quotes, "is_header": is_first & (col("split") == 0)}
        )
        .withColumn(
            "opened_at", F.max(expr("if(is_inside, NULL, line_no)")).over(split_window)
        )
    )
    requoted_line = concat(when(col("is_inside"), '"').otherwise(""), "line")
    if flagged.filter(~requoted_line.rlike(_WELL_FORMED_LINE)).count():
        return None

    last_starts = flagged.groupBy(*_SPLIT).agg(F.max("opened_at").alias("carried"))
    prior_starts = last_starts.withColumn(
        "carried", last("carried", True).over(prior_splits)
    )
    is_fragment = col("is_inside") | col("is_odd")
    fragments = Lookup.pin(prior_starts).attach(flagged.filter(is_fragment), _SPLIT)
    sorted_lines = sort_array(collect_list(struct("split", "line_no", "line")))
    merged = fragments.groupBy("file", coalesce("opened_at", "carried")).agg(
        array_join(sorted_lines["line"], "\n").alias("line"),
        F.max("is_header").alias("is_header"),
    )
    records = flagged.filter(~is_fragment).unionByName(merged, allowMissingColumns=True)
    record = regexp_replace("line", r"\r\z", "").alias("record")
    return records.filter(col("line").rlike(r"\S")).select(record, "is_header")


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
