"""Column expressions for text processing that run entirely in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    transform,
    when,
    xxhash64,
)

WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column | str, pattern: str = WORD) -> Column:
    """Tokenize a text into an array of words; a null text gives an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    The optimizer may otherwise inline a column's expression into a lambda, where it would run once per element.
    """
    return transform(array(value), lambda x: body(x))[0]


def indexes(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1; empty unless ``count`` is positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def hash_fraction(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)
