"""Input table readers with schema validation."""

from collections.abc import Mapping
from functools import lru_cache
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from outfall.config import DEFAULT_RULES, BillingRules
from outfall.sources.files import Location
from outfall.sources.schemas import conform_to_schema

Source = str | PathLike | Mapping[str, DataFrame | str]
"""A directory of ``<table>.parquet`` files or directories, or a mapping of tables to DataFrames or catalog names."""


def read_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read an input table and conform it to its declared schema."""
    return conform_to_schema(read_raw_table(spark, source, table), table)


def read_raw_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read an input table without schema validation or casting."""
    if not isinstance(source, Mapping):
        return read_parquet(spark, table_path(source, table))
    if table not in source:
        raise FileNotFoundError(f"no input is given for the table {table}")
    if not isinstance(source[table], str):
        return source[table]
    if not spark.catalog.tableExists(source[table]):
        raise FileNotFoundError(
            f"the catalog has no table or view {source[table]}, which was given for {table}"
        )
    return spark.table(source[table])


def table_path(input_dir: str | PathLike, table: str) -> str:
    """Return a table's Parquet path within an input directory."""
    return f"{input_dir}/{table}.parquet"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with its stored schema, caching a single file's schema until the file changes."""
    location = Location(spark, path)
    if fingerprint := location.stamp():
        return spark.read.schema(_read_file_schema(spark, path, fingerprint)).parquet(
            path
        )
    if not location.matches():
        raise FileNotFoundError(f"there is no table at {path}")
    return spark.read.parquet(path)


@lru_cache(maxsize=64)
def _read_file_schema(
    spark: SparkSession, path: str, _stamp: tuple[int, int]
) -> StructType:
    return spark.read.parquet(path).schema


class Tables:
    """The input tables, keyed by name, and the billing ``rules`` that apply to them.

    Tables are loaded lazily, so a job requires only those it reads.
    """

    def __init__(
        self, spark: SparkSession, source: Source, rules: BillingRules = DEFAULT_RULES
    ):
        self.spark, self.rules = spark, rules
        self._source = source
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        self.require(table)
        return self._opened[table]

    def require(self, *tables: str) -> "Tables":
        """Load and validate tables up front, so the job fails fast if one is missing or invalid."""
        for table in tables:
            if table not in self._opened:
                self._opened[table] = read_table(self.spark, self._source, table)
        return self

    def replacing(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the named tables replaced by the given DataFrames."""
        updated = Tables(self.spark, self._source, self.rules)
        updated._opened = self._opened | {
            name: conform_to_schema(df, name) for name, df in overrides.items()
        }
        return updated
