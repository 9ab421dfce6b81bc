"""String comparison that matches the billing system: case and trailing spaces are ignored."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, lpad, nullif, rtrim, upper, when

from outfall.functions.columns import ColumnOrName, as_column


def normalize_code(text: ColumnOrName) -> Column:
    """Upper-case and right-trim a code for comparison. Leading spaces, tabs and accents are preserved."""
    return upper(rtrim(text))


def starts_with_any(text: ColumnOrName, prefixes: Iterable[str]) -> Column:
    """Check whether the upper-cased text starts with any of the upper-case prefixes; null for null input."""
    return upper(text).rlike(f"^{_any_of(prefixes)}")


def contains_any(text: ColumnOrName, substrings: Iterable[str]) -> Column:
    """Check whether the upper-cased text contains any of the upper-case substrings; null for null input."""
    return upper(text).rlike(_any_of(substrings))


def null_if_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def zero_pad(number: ColumnOrName, width: int) -> Column:
    """Left-pad a number with zeros; null if it exceeds ``width``, since truncation would change its value."""
    digits = as_column(number).cast("string")
    return when(length(digits) <= width, lpad(digits, width, "0"))


def _any_of(literals: Iterable[str]) -> str:
    return f"(?:{'|'.join([*map(re.escape, literals)] or ['(?!)'])})"
