"""Null-aware numeric helpers. Missing values are always represented as null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

REPORTED_DECIMALS = 4


def finite(number: Column) -> Column:
    """Replace NaN and infinities with null. Spark orders NaN above infinity, so one check suffices."""
    return when(F.abs(number) < math.inf, number)


def clip_upper(number: Column, limit: float) -> Column:
    """Clip a number to an upper bound. Unlike ``least``, this preserves nulls."""
    return when(number > limit, limit).otherwise(number)


def clip_lower(number: Column, limit: float) -> Column:
    """Clip a number to a lower bound. Unlike ``greatest``, this preserves nulls."""
    return when(number < limit, limit).otherwise(number)


def fill_null(value: Column | str, default: object) -> Column:
    """Replace nulls with a constant default."""
    return coalesce(value, lit(default))


def to_indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def share(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either operand is null."""
    return fill_null(try_divide(numerator, denominator), 0.0)


def round_for_report(number: Column) -> Column:
    """Round a probability or metric to the reporting precision."""
    return F.round(number, REPORTED_DECIMALS)
