"""Row numbers and running maxima within groups of any size.

A plain window sorts each group in one task, so it is used only after a count confirms that all
groups are small. Otherwise the data is range-partitioned evenly, the window runs within each
partition, and the result is combined with the aggregate of the group's preceding partitions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, struct

from riskframe.functions.numbers import fill_null
from riskframe.operators.lookup import Lookup
from riskframe.session import checkpoint, max_group_rows

_GROUP = "_group"
_SLICE = "_slice"
_CARRY = "_carry"


def with_row_number(
    df: DataFrame,
    output_col: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    start: int = 1,
) -> DataFrame:
    """Add consecutive row numbers per group, ascending by ``order_by``, which must have no ties."""
    counted_df = _with_preceding_aggregate(
        df, output_col, keys, order_by, lit(1), F.sum, _null_safe_add
    )
    return counted_df.withColumn(output_col, fill_null(output_col, 0) + start)


def with_preceding_max(
    df: DataFrame,
    output_col: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Add the maximum of ``value_col`` over the group's preceding rows; null if there is none."""
    return _with_preceding_aggregate(
        df, output_col, keys, order_by, col(value_col), F.max, greatest
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return fill_null(left, 0) + fill_null(right, 0)


def _with_preceding_aggregate(
    df: DataFrame,
    output_col: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    agg_fn: Callable[[Column], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    def agg_preceding(
        column: Column, group_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*group_cols).orderBy(*sort_cols)
        return agg_fn(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

    group_sizes_df = df.groupBy(*keys).count()
    if group_sizes_df.filter(col("count") > max_group_rows(df.sparkSession)).isEmpty():
        return df.withColumn(output_col, agg_preceding(value, keys, order_by))

    # Range bounds are sampled, so the partitions must be checkpointed before they are read twice.
    ranged_df = df.repartitionByRange(*keys, *order_by).withColumn(
        _SLICE, spark_partition_id()
    )
    # A struct join key matches even when the grouping keys are null or there are none.
    partitioned_df = checkpoint(ranged_df).withColumn(_GROUP, struct(lit(0), *keys))
    prefix_aggs_df = (
        partitioned_df.groupBy(_GROUP, _SLICE)
        .agg(agg_fn(value).alias(_CARRY))
        .withColumn(_CARRY, agg_preceding(col(_CARRY), [_GROUP], [_SLICE]))
        .filter(col(_CARRY).isNotNull())
    )
    joined_df = Lookup.pin(prefix_aggs_df).attach(partitioned_df, [_GROUP, _SLICE])
    local_agg = agg_preceding(value, [_GROUP, _SLICE], order_by)
    return joined_df.select(
        *df.columns, combine_fn(local_agg, col(_CARRY)).alias(output_col)
    )
