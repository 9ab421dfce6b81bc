"""Helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so that Spark does not inline it into downstream filters."""
    return explode(array(expr))
