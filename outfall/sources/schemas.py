"""Schema definitions and validation for the input tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DecimalType

ACCOUNT = ["cust_no", "cust_sequence"]
METER = "ub_meter_con_id"

_ACCOUNT_COLUMNS = dict.fromkeys(ACCOUNT, "bigint")
_AMOUNT_TYPE = DecimalType(18, 4)

SCHEMAS = {
    "accounts": {
        **_ACCOUNT_COLUMNS,
        "lot_no": "bigint",
        "billing_cycle": "int",
        "acct_status": "string",
    },
    "service_rates": {
        **_ACCOUNT_COLUMNS,
        "service_code": "string",
        "rate_final_date": "date",
    },
    "lots": {
        "lot_no": "bigint",
        "street_number": "string",
        "street_directional": "string",
        "street_name": "string",
        "city": "string",
        "state": "string",
        "zip": "string",
        "misc_2": "string",
        "misc_16": "string",
    },
    "winter_averages": {
        **_ACCOUNT_COLUMNS,
        "winter_average": "decimal(18,4)",
        "effective_date": "date",
    },
    "meter_reads": {
        **_ACCOUNT_COLUMNS,
        "consumption": "decimal(18,4)",
        "reading_period": "int",
        "reading_year": "int",
        "read_dt": "timestamp_ntz",
        "ub_meter_con_id": "bigint",
    },
    "read_uploads": {
        "line_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "raw_line": "string",
    },
    "account_changes": {
        "change_id": "bigint",
        "change_type": "string",
        "changed_at": "timestamp_ntz",
        **_ACCOUNT_COLUMNS,
        "lot_no": "bigint",
        "billing_cycle": "int",
        "acct_status": "string",
    },
    "address_reviews": {
        "review_id": "bigint",
        "lot_no_a": "bigint",
        "lot_no_b": "bigint",
        "same_premises": "boolean",
        "reviewed_on": "date",
    },
    "billing_runs": {"run_id": "bigint", "run_date": "string", "cycles": "array<int>"},
    "address_words": {"spelling": "string", "standard_word": "string"},
}

READ_COLUMNS = list(SCHEMAS["meter_reads"])

# Source types that can be losslessly upcast to each declared type.
_NARROWER_TYPES = {
    "bigint": ("int", "smallint", "tinyint"),
    "int": ("smallint", "tinyint"),
    "decimal(18,4)": ("int", "smallint", "tinyint"),
    "timestamp_ntz": ("date",),
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input table or has an incompatible type."""


def get_schema_ddl(table: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in SCHEMAS[table].items())


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the declared columns, or raise ``SchemaError`` listing every missing or incompatible one.

    Forcing a schema on a Parquet read would fill a missing column with nulls, producing
    an empty or incomplete report instead of failing.
    """
    if df.dtypes == list(SCHEMAS[table].items()):
        return df
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for name, dtype in SCHEMAS[table].items():
        if name not in actual_types:
            errors.append(f"column {name} is missing")
        elif not _can_upcast(actual_types[name], dtype):
            errors.append(
                f"column {name} is {actual_types[name].simpleString()}, expected {dtype}"
            )
    if errors:
        raise SchemaError(f"table {table}: {'; '.join(errors)}")
    return df.selectExpr(
        *(
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in SCHEMAS[table].items()
        )
    )


def _can_upcast(actual: DataType, expected: str) -> bool:
    if isinstance(actual, DecimalType) and expected == _AMOUNT_TYPE.simpleString():
        return (
            actual.scale <= _AMOUNT_TYPE.scale
            and actual.precision - actual.scale
            <= _AMOUNT_TYPE.precision - _AMOUNT_TYPE.scale
        )
    return actual.simpleString() in (expected, *_NARROWER_TYPES.get(expected, ()))
