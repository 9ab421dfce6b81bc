"""Small statistical expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expm1,
    get,
    greatest,
    least,
    lit,
    log1p,
    shiftright,
    when,
)

from outfall.functions.columns import ColumnOrName, as_column

# Upper bound on log usage, above anything a usage column can represent.
_MAX_LOG_USE = 60.0


def median_of_sorted(values: ColumnOrName) -> Column:
    """Return the exact median of a sorted array without nulls; null if it is empty."""
    size = F.size(values)
    return (get(values, shiftright(size - 1, 1)) + get(values, shiftright(size, 1))) / 2


def log_use(usage: ColumnOrName) -> Column:
    """Transform water usage with ``log1p`` for modelling. Negative values map to zero; null stays null."""
    usage = as_column(usage).cast("double")
    return when(usage < 0, 0.0).otherwise(log1p(usage))


def use_from_log(log_usage: Column) -> Column:
    """Invert :func:`log_use`, clamping the input so that the result is finite and non-negative."""
    return expm1(least(greatest(log_usage, lit(0.0)), lit(_MAX_LOG_USE)))
