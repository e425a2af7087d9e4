"""Parse numbers, categories, durations and lists from dirty text.

The regexes use possessive quantifiers so matching runs in linear time on values of any length.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    btrim,
    coalesce,
    concat,
    expr,
    get,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from riskframe.functions.numbers import finite
from riskframe.functions.sql import sql_string_array

# Placeholders that the source systems use for missing categorical values.
JUNK_TOKENS = ("", "_", "_______", "!@9#%8", "NM", "nan")

# Null markers that may appear in CSV files.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# All Unicode whitespace characters.
_WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_PADDED_DECIMAL_PATTERN = (
    rf"\A{_WHITESPACE_PATTERN}*+({_DECIMAL_PATTERN}){_WHITESPACE_PATTERN}*+\z"
)
_PLAIN_DECIMAL_PATTERN = r"\A[0-9]{1,30}+\.?[0-9]*+\z"
_DURATION_SEARCH_PATTERN = rf"(?i)(?<![0-9])([0-9]++){_WHITESPACE_PATTERN}++Years?{_WHITESPACE_PATTERN}++and{_WHITESPACE_PATTERN}++([0-9]++){_WHITESPACE_PATTERN}++Month"
_DURATION_EXACT_PATTERN = r"\A([0-9]{1,9}) Years and ([0-9]{1,9}) Months\z"


def _regexp_extract_number(text: Column, pattern: str, group: int) -> Column:
    """Extract a group of the first match as a finite double, using the expensive regex only once."""
    numbers = regexp_extract_all(text, lit(pattern), group).cast("array<double>")
    return get(transform(numbers, finite), 0)


def strip(text: Column) -> Column:
    """Trim all Unicode whitespace. By default Spark trims only the ASCII space."""
    return btrim(text, lit(_WHITESPACE_CHARS))


def null_if_in(text: Column, tokens: Sequence[str]) -> Column:
    """Replace the text with null if it exactly matches one of the tokens."""
    return when(~array_contains(expr(sql_string_array(tokens)), text), text)


def dirty_number(text: Column) -> Column:
    """Parse a finite decimal, ignoring underscores and surrounding whitespace; null if invalid.

    The patterns reject values that a plain cast would accept, such as ``8d`` or ``inf``.
    """
    cleaned = _regexp_extract_number(
        replace(text, lit("_")), _PADDED_DECIMAL_PATTERN, 1
    )
    return when(text.rlike(_PLAIN_DECIMAL_PATTERN), text.cast("double")).otherwise(
        cleaned
    )


def extract_duration(text: Column) -> tuple[Column, Column]:
    """Extract years and months from the first 'Y Years and M Months', in any case and spacing."""
    years, months = (
        _regexp_extract_number(text, _DURATION_SEARCH_PATTERN, group)
        for group in (1, 2)
    )
    return years, months


def duration_months(text: Column) -> Column:
    """Convert the duration found by ``extract_duration`` to total months."""
    years, months = extract_duration(text)
    return years * 12 + months


def format_duration(years: Column, months: Column) -> Column:
    """Format a duration as 'Y Years and M Months', or null if either part is null."""
    return concat(
        years.cast("string"), lit(" Years and "), months.cast("string"), lit(" Months")
    )


def parse_exact_duration(text: Column) -> tuple[Column, Column]:
    """Parse years and months from text in the exact format produced by ``format_duration``."""
    years, months = (
        _regexp_extract_number(text, _DURATION_EXACT_PATTERN, group) for group in (1, 2)
    )
    return years.cast("int"), months.cast("int")


def list_length(text: Column) -> Column:
    """Count comma-separated items, including empty ones. Return 0 for null or blank text."""
    n_items = octet_length(text) - octet_length(replace(text, lit(","))) + 1
    return when(text.rlike(f"[^{_WHITESPACE_PATTERN}]"), n_items).otherwise(0)


def extract_known_items(text: Column, vocabulary: Sequence[str]) -> Column:
    """Return the trimmed comma-separated items in the vocabulary, keeping order and duplicates."""
    items = transform(split(coalesce(text, lit("")), ","), strip)
    return F.filter(items, lambda item: item.isin(*vocabulary))


def contains_ignore_case(text: Column, phrase: str) -> Column:
    """Return whether the text contains the phrase, ignoring ASCII case."""
    return text.rlike(rf"(?i)\Q{phrase}\E")
