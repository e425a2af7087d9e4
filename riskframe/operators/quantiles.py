"""Exact and approximate quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task. Here a task sorts a group
only after a count confirms that it is small. Larger groups use iterative histogram refinement to
avoid shuffling the values: one pass bins them, and the next refines only the bins that contain a
target rank. Two passes are usually enough for millions of values, and three for a trillion.

All functions read a column named ``value`` and ignore nulls. They return one row per key with
``n_rows``, ``n_values``, and one column per named quantile level in ``shares``. With ``moments``,
the same passes also compute ``mean``, ``variance`` and ``is_constant``.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    first,
    lit,
    rint,
    sort_array,
    struct,
    try_divide,
    var_pop,
    when,
)

from riskframe.functions.sql import (
    quoted,
    sql_double,
    sql_double_array,
    sql_string_array,
)
from riskframe.operators.lookup import Lookup
from riskframe.session import max_group_rows

VALUE = "value"

# The relative rank error of an approximate quantile is at most 1/_SKETCH_ACCURACY.
_SKETCH_ACCURACY = 2_000

# Initial bins are log-scaled, each under 1% wide. No double has a logarithm below -745.
_INITIAL_BIN = f"rint(128 * signum({VALUE}) * nvl(ln(abs({VALUE})) + 746, 0))"
_SPLITS_PER_BIN = 4_096

_MOMENTS = ("mean", "variance", "is_constant")

QuantileLevels = Mapping[str, float]
QuantileMethod = Callable[..., DataFrame]


def select_quantile_method(df: DataFrame, approximate: bool = False) -> QuantileMethod:
    """Return the quantile function for values derived from ``df``, one per row and key."""
    return (
        estimated_quantiles
        if approximate
        else partial(exact_quantiles, n_rows=df.count())
    )


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    shares: QuantileLevels,
    method: QuantileMethod,
    moments: bool = False,
) -> DataFrame:
    """Compute per-column quantiles, keyed by ``feature_name``. Every column gets a row."""
    casts_sql = ", ".join(f"double({quoted(name)})" for name in columns)
    values = df.selectExpr(f"posexplode(array({casts_sql})) AS (column_no, {VALUE})")
    # Pad with one null per column so that it still gets a result row when the input is empty.
    padding_df = df.sparkSession.range(0, len(columns), numPartitions=1).selectExpr(
        "int(id)", "NULL"
    )
    return method(values.union(padding_df), "column_no", shares, moments).selectExpr(
        f"{sql_string_array(columns)}[column_no] AS feature_name",
        "n_rows - 1 AS n_rows",
        "* EXCEPT (column_no, n_rows)",
    )


def estimated_quantiles(
    values: DataFrame, key: str, shares: QuantileLevels, moments: bool = False
) -> DataFrame:
    """Compute approximate quantiles in one pass, with a relative rank error of at most 1/2000."""
    levels_sql = sql_double_array(shares.values())
    estimates = expr(
        f"percentile_approx({VALUE}, {levels_sql}, {_SKETCH_ACCURACY}) AS found"
    )
    quantile_exprs = (f"found[{index}] AS {name}" for index, name in enumerate(shares))
    summary_df = values.groupBy(key).agg(*_summary_aggs(moments), estimates)
    return summary_df.selectExpr("* EXCEPT (found)", *quantile_exprs)


def exact_quantiles(
    values: DataFrame,
    key: str,
    shares: QuantileLevels,
    moments: bool = False,
    *,
    n_rows: int,
) -> DataFrame:
    """Compute quantiles interpolated at (n - 1) * level. No group may exceed ``n_rows`` values."""
    if n_rows <= max_group_rows(values.sparkSession):
        sorted_values = sort_array(collect_list(VALUE)).alias("found")
        summary_df = values.groupBy(key).agg(*_summary_aggs(moments), sorted_values)
        value_template = "get(found, {rank})"
    else:
        bins = collect_list(struct("n_below", "lower")).alias("found")
        grouped_bins = _find_ranks(values, key, shares, moments).groupBy(
            key, "n_rows", "n_values"
        )
        summary_df = grouped_bins.agg(
            *(first(name).alias(name) for name in _MOMENTS if moments), bins
        )
        value_template = (
            "array_max(filter(found, cell -> cell.n_below <= {rank})).lower"
        )
    quantile_exprs = (
        f"{_interpolation_sql(level, value_template)} AS {name}"
        for name, level in shares.items()
    )
    return summary_df.selectExpr("* EXCEPT (found)", *quantile_exprs)


def _summary_aggs(moments: bool) -> list[Column]:
    counts = [count("*").alias("n_rows"), count(VALUE).alias("n_values")]
    return counts + _moment_aggs() if moments else counts


def _moment_aggs() -> list[Column]:
    aggs = avg(VALUE), var_pop(VALUE), F.min(VALUE) == F.max(VALUE)
    return [column.alias(name) for column, name in zip(aggs, _MOMENTS)]


def _with_pooled_moments(bins_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each bin's moments with the pooled moments of its group."""

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * try_divide("n_inside", "n_values")).over(window)

    delta = col("mean") - col("pooled_mean")
    is_constant = F.min("lower").over(window) == F.max("upper").over(window)
    group_moments = (
        col("pooled_mean"),
        weighted_mean(col("variance") + delta * delta),
        is_constant,
    )
    with_mean_df = bins_df.withColumn("pooled_mean", weighted_mean(col("mean")))
    return with_mean_df.withColumns(dict(zip(_MOMENTS, group_moments))).drop(
        "pooled_mean"
    )


def _quantile_position_sql(level: float) -> str:
    return f"(n_values - 1) * {sql_double(level)}"


def _interpolation_sql(level: float, value_template: str) -> str:
    position = _quantile_position_sql(level)
    low, high = (
        value_template.format(rank=f"{round_fn}({position})")
        for round_fn in ("floor", "ceil")
    )
    weight = f"({position} - floor({position}))"
    return f"if({low} = {high}, {low}, {low} * (1 - {weight}) + {high} * {weight})"


def _find_ranks(
    values: DataFrame, key: str, shares: QuantileLevels, moments: bool
) -> DataFrame:
    """Refine the bins around the target ranks until each contains one distinct value.

    A bin contains the ``n_inside`` values from ``lower`` to ``upper``, preceded by ``n_below``
    values in the same group. Each group retains at most two bins per quantile level. Values are
    joined to their bins on ``first_cell``, the initial bin that each was split from.
    """
    window = Window.partitionBy(key)
    totals = {
        "n_rows": F.sum("n_rows").over(window),
        "n_values": F.sum("n_inside").over(window),
    }
    values = values.withColumn("first_cell", expr(_INITIAL_BIN))
    aggs = (
        count("*").alias("n_rows"),
        *_bin_aggs(),
        *(_moment_aggs() if moments else ()),
    )
    histogram_df = values.groupBy(key, "first_cell").agg(*aggs).withColumns(totals)
    if moments:
        histogram_df = _with_pooled_moments(histogram_df, window)
    bins_df = _select_target_bins(
        histogram_df.withColumn("n_below", lit(0)), key, shares
    )
    parent_cols = [
        name for name in bins_df.columns if name not in ("n_inside", "lower", "upper")
    ]
    is_unresolved = col("lower") < col("upper")
    is_oversized = col("n_inside") > max_group_rows(values.sparkSession)
    position = (col(VALUE) - col("lower")) / (col("upper") - col("lower"))
    sub_bin = when(is_oversized, rint(position * _SPLITS_PER_BIN)).otherwise(col(VALUE))
    while True:
        bin_lookup = Lookup.pin(bins_df)
        candidates_df = bin_lookup.part(is_unresolved, "*").attach(
            values, [key, "first_cell"], "inner"
        )
        in_range_df = candidates_df.filter(
            col(VALUE).between(col("lower"), col("upper"))
        )
        histogram_df = (
            in_range_df.groupBy(*parent_cols, sub_bin.alias("part"))
            .agg(*_bin_aggs())
            .drop("part")
        )
        resolved_df = bin_lookup.table.filter(col("lower").eqNullSafe(col("upper")))
        bins_df = resolved_df.unionByName(
            _select_target_bins(histogram_df, key, shares)
        )
        if bin_lookup.table.filter(is_unresolved & is_oversized).isEmpty():
            return bins_df


def _bin_aggs() -> list[Column]:
    lower = F.min(VALUE).alias("lower")
    upper = F.max(VALUE).alias("upper")
    return [count(VALUE).alias("n_inside"), lower, upper]


def _select_target_bins(
    histogram_df: DataFrame, key: str, shares: QuantileLevels
) -> DataFrame:
    """Compute each sub-bin's starting rank and keep those adjacent to a quantile position."""
    window = Window.partitionBy(key, "n_below").orderBy("lower")
    n_below = col("n_below") + F.sum("n_inside").over(window) - col("n_inside")
    is_near_target = " OR ".join(
        f"({_quantile_position_sql(level)} > n_below - 1 AND {_quantile_position_sql(level)} < n_below + n_inside)"
        for level in shares.values()
    )
    ranked_df = histogram_df.withColumn("n_below", n_below)
    return ranked_df.filter(f"n_values = 0 OR (n_inside > 0 AND ({is_near_target}))")
