"""Parse and format individual CSV lines with an unknown number of cells."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Matches a comma followed by a quoted or unquoted cell.
_CELL_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'


def has_unclosed_quote(line: Column) -> Column:
    """Return whether the line has an odd number of double quotes, e.g. when truncated mid-cell."""
    return (octet_length(line) - octet_length(replace(line, lit('"')))) % 2 == 1


def split_cells(line: Column) -> Column:
    """Split a line into unquoted cells. Quotes are escaped by doubling; backslashes are literal."""
    cells = regexp_extract_all(concat(lit(","), line), lit(_CELL_PATTERN), 1)
    return when(line.contains('"'), transform(cells, _unquote)).otherwise(
        split(line, ",")
    )


def join_cells(cells: Column) -> Column:
    """Join cells into a CSV line, the inverse of ``split_cells``. Nulls become empty cells."""
    return array_join(transform(cells, _quote), ",", "")


def _unquote(cell: Column) -> Column:
    inner = cell.substr(lit(2), length(cell) - 2)
    is_quoted = cell.startswith('"') & cell.endswith('"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(cell)


def _quote(cell: Column) -> Column:
    quoted = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
    return when(cell.rlike('[",\r\n]'), quoted).otherwise(cell)
