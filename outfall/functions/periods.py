"""Calendar arithmetic on billing months."""

from calendar import monthrange
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    floor,
    lit,
    pmod,
    regexp_replace,
    substring_index,
    when,
)

from outfall.functions.columns import ColumnOrName, as_column


def month_index(
    year: ColumnOrName = "reading_year", period: ColumnOrName = "reading_period"
) -> Column:
    """Return a sequential billing month index that is continuous across year boundaries."""
    return as_column(year).cast("bigint") * 12 + as_column(period) - 1


def year_of_index(index: ColumnOrName) -> Column:
    """Extract the year from a :func:`month_index`."""
    return floor(as_column(index) / 12).cast("int")


def period_of_index(index: ColumnOrName) -> Column:
    """Extract the period (1 to 12) from a :func:`month_index`."""
    return (pmod(index, 12) + 1).cast("int")


def month_label(timestamp: ColumnOrName) -> Column:
    """Format a date or timestamp as yyyy-MM."""
    return substring_index(as_column(timestamp).cast("date").cast("string"), "-", 2)


def winter_year(
    year: ColumnOrName = "reading_year", period: ColumnOrName = "reading_period"
) -> Column:
    """Return the winter season's year for a winter month; December counts towards the next year."""
    return as_column(year) + (as_column(period) == 12).cast("int")


def in_year(date_col: ColumnOrName, year: int) -> Column:
    """Check whether a date is in a year, using a range predicate that is pushed down to the Parquet scan."""
    return _between(date_col, date(year, 1, 1), date(year, 12, 31))


def in_month(date_col: ColumnOrName, year: int, month: int) -> Column:
    """Check whether a date is in a calendar month, using a range predicate like :func:`in_year`."""
    return _between(date_col, date(year, month, 1), month_end(date(year, month, 1)))


def in_date_range(timestamp: ColumnOrName, first: date, last: date) -> Column:
    """Check whether a timestamp's date is in ``[first, last]``, using a range predicate like :func:`in_year`."""
    start, end = (
        day.cast("timestamp_ntz")
        for day in (date_literal(first), date_add(date_literal(last), 1))
    )
    return (as_column(timestamp) >= start) & (as_column(timestamp) < end)


def month_end(day: date) -> date:
    """Return the last day of a date's month."""
    return day.replace(day=monthrange(day.year, day.month)[1])


def typed_date(text: ColumnOrName) -> Column:
    """Read a date typed as month/day/year; null if it is not a real date."""
    pattern = r"^([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"
    iso = regexp_replace(text, pattern, "$3-$1-$2")
    return when(as_column(text).rlike(pattern), iso.try_cast("date"))


def date_literal(day: date) -> Column:
    """Build a date literal without any time zone conversion."""
    return lit(day.isoformat()).cast("date")


def _between(date_col: ColumnOrName, first: date, last: date) -> Column:
    return as_column(date_col).between(date_literal(first), date_literal(last))
