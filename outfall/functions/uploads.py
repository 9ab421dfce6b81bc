"""Parse and validate meter read files. Each line holds the seven meter history fields, separated by commas."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    isnull,
    lit,
    lower,
    size,
    substring,
    trim,
    try_make_timestamp_ntz,
    when,
)

from outfall.functions.columns import ColumnOrName, as_column
from outfall.sources.schemas import READ_COLUMNS, SCHEMAS

_KEY = "[0-9]{1,18}"

# Validation regex for each numeric field.
_NUMBER_PATTERNS = {
    "cust_no": _KEY,
    "cust_sequence": _KEY,
    "consumption": r"-?[0-9]{1,14}(?:\.[0-9]{1,4})?",
    "reading_period": "(?:0?[1-9]|1[0-2])",
    "reading_year": "[0-9]{4}",
    "ub_meter_con_id": _KEY,
}
_VALID_NUMBERS_PATTERN = ",".join(
    f" *+{_NUMBER_PATTERNS[name]} *+" if name != "read_dt" else "[^,]*+"
    for name in READ_COLUMNS
)
_READ_TIME_PATTERN = r"^[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}(?: [0-9]{2}:[0-9]{2})?\z"
# Start position (1-based) and length of each timestamp component.
_TIME_PARTS = {
    "year": (7, 4),
    "month": (1, 2),
    "day": (4, 2),
    "hour": (12, 2),
    "minute": (15, 2),
}


def parse_fields(fields: ColumnOrName) -> dict[str, Column]:
    """Parse a line's split fields into typed meter history columns; unparseable values become null."""
    raw_values = {
        name: trim(get(fields, index)) for index, name in enumerate(READ_COLUMNS)
    }
    schema = SCHEMAS["meter_reads"]
    return {
        name: (
            parse_read_time(text) if name == "read_dt" else text.try_cast(schema[name])
        )
        for name, text in raw_values.items()
    }


def parse_read_time(text: Column) -> Column:
    """Parse ``MM/dd/yyyy`` with an optional ``HH:mm``; null if it is not a valid timestamp."""
    padded = concat(text, lit(" 00:00"))
    parts = (
        substring(padded, start, length).try_cast("int")
        for start, length in _TIME_PARTS.values()
    )
    return when(text.rlike(_READ_TIME_PATTERN), try_make_timestamp_ntz(*parts, lit(0)))


def first_format_error(
    line: ColumnOrName, fields: ColumnOrName, read_dt: ColumnOrName
) -> Column:
    """Return a line's first validation error code, given its split fields and parsed timestamp; null if valid."""
    line = as_column(line)
    return (
        when(line.isNull() | (trim(line) == ""), "BLANK")
        .when(lower(trim(get(fields, 0))) == READ_COLUMNS[0], "HEADER")
        .when(size(fields) != len(READ_COLUMNS), "FIELD_COUNT")
        .when(~line.rlike(rf"^{_VALID_NUMBERS_PATTERN}\z"), "BAD_NUMBER")
        .when(isnull(read_dt), "BAD_DATE")
    )
