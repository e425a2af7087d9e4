"""Building blocks for operators that are written in built-in functions only."""

import operator
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    get,
    lit,
    log2,
    sequence,
    size,
    split,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute a value once for an expression that uses it often, even inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def index_range(n: Column) -> Column:
    """The numbers from 0 to n - 1; none if n is not positive."""
    return when(n > 0, sequence(lit(0), n - 1)).otherwise(array().cast("array<int>"))


def prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Running sums or maxima of counts. Doubling the reach in each step takes n log n in all."""

    def widen(totals: Column, step: Column) -> Column:
        reach = F.pow(2, step).cast("int")
        return transform(
            totals, lambda own, at: combine(own, element_or_zero(totals, at - reach))
        )

    def widened(bound: Column) -> Column:
        return aggregate(index_range(ceil(log2(size(bound))).cast("int")), bound, widen)

    return let(numbers, widened)


def element_or_zero(numbers: Column, index: Column) -> Column:
    """An element of an array, counted from 0, or 0 outside the array."""
    return coalesce(get(numbers, index), lit(0))


def array_literal(numbers: Iterable[float], kind: str) -> Column:
    """A long array literal, sent to the JVM as one text and folded there."""
    return split(lit(",".join(map(str, numbers))), ",").cast(f"array<{kind}>")
