"""SQL string helpers for wide projections.

A SQL expression takes a few JVM calls per column to build, whereas the equivalent ``Column``
expression takes hundreds.
"""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Safe for names with dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_double(number: float | None) -> str:
    """Format a number as a SQL double without losing precision."""
    return "double(NULL)" if number is None else f"double('{float(number)!r}')"


def sql_double_array(numbers: Iterable[float]) -> str:
    """Format numbers as a SQL array of doubles."""
    return f"array({', '.join(map(sql_double, numbers))})"


def sql_text(text: str) -> str:
    """Format a string as SQL. Strings with special characters are hex-encoded to avoid escaping."""
    return (
        f"'{text}'"
        if re.fullmatch(r"[\w ]*", text)
        else f"string(X'{text.encode().hex()}')"
    )


def sql_string_array(values: Iterable[str]) -> str:
    """Format values as a SQL array of strings."""
    return f"array({', '.join(map(sql_text, values))})"


def with_sql_columns(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from a mapping of column names to SQL expressions."""
    return df.withColumns({name: F.expr(expr) for name, expr in exprs.items()})
