"""Helpers for building inputs and comparing results."""

from collections import Counter
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from outfall.plain_sql import build_plain_sql
from outfall.sources.files import Location
from outfall.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,4)": pa.decimal128(18, 4),
    "array<int>": pa.list_(pa.int32()),
}
SPARK_TYPES = {
    "INTEGER": "int",
    "HUGEINT": "bigint",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
}


def write_file(path, table_name, rows):
    columns = {}
    for index, (name, dtype) in enumerate(SCHEMAS[table_name].items()):
        values = [row[index] for row in rows]
        if dtype.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        columns[name] = pa.array(values, ARROW_TYPES[dtype])
    pq.write_table(pa.table(columns), path)


def write_tables(folder, **tables):
    for table_name in SCHEMAS:
        write_file(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return folder


def table_rows(folder, table_name):
    return [
        tuple(row.values())
        for row in pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()
    ]


def lot(
    lot_no,
    street_number="1",
    name="Alder St",
    directional="",
    city="Northtown",
    zip_code="01000",
    category="COMMERCIAL",
):
    return (
        lot_no,
        street_number,
        directional,
        name,
        city,
        "ZZ",
        zip_code,
        category,
        "",
    )


def collect_records(df):
    return df.toArrow().to_pylist()


def to_multiset(rows):
    """Convert rows or a DataFrame to a multiset, rounding floats to 12 significant digits."""
    if hasattr(rows, "toArrow"):
        rows = (row.values() for row in collect_records(rows))
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def run_plain_sql(folder, job):
    """Run a job's plain SQL in DuckDB and return its ``(column, Spark type)`` pairs and a multiset of rows."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{folder}/{table_name}.parquet'"
            )
        result = connection.sql(build_plain_sql(job))
        dtypes = [
            SPARK_TYPES.get(dtype, dtype.lower()) for dtype in map(str, result.types)
        ]
        return list(zip(result.columns, dtypes)), to_multiset(result.fetchall())


def get_sql_rows(folder, job):
    return run_plain_sql(folder, job)[1]


def list_data_files(folder):
    """Return the sorted Parquet files of a stored table that are visible to a standard reader."""
    return sorted(
        path for path in Path(folder).rglob("*.parquet") if "_writes" not in path.parts
    )


def capture_write_plans(monkeypatch):
    """Return a list that collects the final physical plan of each DataFrame subsequently written to Parquet."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_final_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def get_final_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def stopping_at(monkeypatch, fragment):
    """Simulate a job failure just before it commits the write whose path contains ``fragment``."""
    original_write_text = Location.write_text

    def write_or_fail(location, text):
        if fragment in location.path:
            raise InterruptedError("stopped by the test")
        original_write_text(location, text)

    with monkeypatch.context() as patch:
        patch.setattr(Location, "write_text", write_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
