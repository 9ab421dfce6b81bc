"""Output tables stored as plain Parquet, with a commit protocol that prevents duplicates after an interrupted job.

Each write is staged under the table's ``_writes`` directory, which readers ignore, and is committed once its commit
record exists. Superseded files or partitions are then archived and the staged ones moved in. If the job stops between
these moves, ``_SUCCESS`` is missing and the next run completes them. Data from earlier runs is never deleted.
"""

import json
import logging
from collections.abc import Iterable
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from outfall.sources.files import Location, ManagedDirectory, ManagedPath
from outfall.sources.scratch import get_checkpoint_dir

logger = logging.getLogger(__name__)

Output = str | PathLike | None
"""The output directory for a job's tables; ``None`` uses a new one under the shared checkpoint directory."""

# Internal partition columns, used only for file layout.
BATCH, BUCKET = "batch_no", "key_bucket"

_RECORD = "record.json"
_CLEARED = "cleared"
_SUCCESS = "_SUCCESS"


def resolve_output_dir(spark: SparkSession, output: Output) -> str:
    """Resolve a job's ``output`` argument to a directory path."""
    return (
        str(output).rstrip("/")
        if output
        else ManagedDirectory(spark, get_checkpoint_dir(spark), "output").path
    )


def overwrite_table(df: DataFrame, output: Output, name: str) -> DataFrame:
    """Overwrite the table ``name`` with ``df`` and return the written data."""
    table = StoredTable(
        df.sparkSession, f"{resolve_output_dir(df.sparkSession, output)}/{name}"
    )
    table.replace(df)
    return table.read()


def read_stored_table(spark: SparkSession, path: str | PathLike) -> DataFrame:
    """Read any job's output table using the schema it was written with."""
    _, commit = _read_last_commit(spark, str(path))
    if not commit or not Location(spark, f"{path}/{_SUCCESS}").exists():
        raise FileNotFoundError(f"no finished write is in place in {path}")
    return _scan(spark, str(path), commit).drop(BATCH, BUCKET)


def rebalance_for_write(df: DataFrame, column: str) -> DataFrame:
    """Rebalance for a partitioned write, producing few files per value and splitting skewed values across tasks."""
    return df.hint("rebalance", column)


def prune_to_matching_partitions(
    stored_df: DataFrame, df: DataFrame, column: str
) -> DataFrame:
    """Filter a table to the partitions present in ``df``, so no other partitions are scanned.

    Only the distinct partition values are collected to the driver.
    """
    return stored_df.filter(
        col(column).isin(
            [row[column] for row in df.select(column).distinct().collect()]
        )
    )


class StoredTable:
    """A single-writer table that can be overwritten in full or by values of its first partition column.

    Writes may have a sequence ``number``, such as a streaming batch ID. A write is skipped unless its number
    is greater than the last committed one, which makes batch replays idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, *partition_by: str):
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self._own_entries: dict[str, ManagedPath] = {}
        self._spent_write: ManagedDirectory | None = None
        commit_dir, self._record = _read_last_commit(spark, path)
        if commit_dir:
            self._put_in_place(commit_dir)

    @property
    def last_number(self) -> int:
        """The sequence number of the last commit, or -1 if there is none."""
        return self._record.get("number", -1)

    @property
    def schema(self) -> StructType:
        """The schema of the last commit."""
        return StructType.fromJson(self._record["schema"])

    def partitions(self) -> list[str]:
        """List the values of the first partition column that have a directory."""
        return [
            name.partition("=")[2]
            for name in Location(self.spark, self.path).names()
            if "=" in name
        ]

    def read(self) -> DataFrame:
        """Read the table. Evaluate the result before the next write, which moves the underlying files."""
        if not self._record:
            raise FileNotFoundError(f"nothing has been stored in {self.path} yet")
        return _scan(self.spark, self.path, self._record)

    def read_if_any(self) -> DataFrame | None:
        """Read the table, or return ``None`` if nothing has been written."""
        return self.read() if self._record else None

    def replace(self, df: DataFrame, number: int | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(df, number, None)

    def replace_partitions(
        self, df: DataFrame, including: Iterable = (), number: int | None = None
    ) -> None:
        """Overwrite the partitions present in ``df``, plus those in ``including`` even if they have no rows."""
        self._write(df, number, including)

    def _write(
        self, df: DataFrame, number: int | None, partitions: Iterable | None, **options
    ) -> None:
        number = self.last_number + 1 if number is None else number
        if number <= self.last_number:
            return
        commit_dir = ManagedDirectory(
            self.spark, f"{self.path}/_writes", f"{number:010d}"
        )
        staging_dir = commit_dir / "draft"
        try:
            df.write.options(**options).parquet(
                staging_dir.path, partitionBy=self.partition_by
            )
        except BaseException:
            commit_dir.remove()
            raise
        for value in partitions or ():
            (staging_dir / f"{self.partition_by[0]}={value}").make_folder()
        staged = _list_data_entries(staging_dir)
        existing = _list_data_entries(Location(self.spark, self.path))
        superseded = existing if partitions is None else existing & staged
        commit = {
            "number": number,
            "schema": df.schema.jsonValue(),
            "supersedes": sorted(superseded),
        }
        (commit_dir / _RECORD).write_text(json.dumps(commit))

        self._record, archives_prior_data = (
            commit,
            not superseded <= self._own_entries.keys(),
        )
        self._put_in_place(commit_dir)
        self._own_entries |= {
            name: ManagedPath(self.spark, f"{self.path}/{name}") for name in staged
        }
        if self._spent_write:
            self._spent_write.remove()
        self._spent_write = None if archives_prior_data else commit_dir
        logger.info("stored write %d of %s", number, self.path)

    def _put_in_place(self, commit_dir: Location) -> None:
        """Complete any pending file moves for the last commit."""
        table_dir = Location(self.spark, self.path)
        staging_dir = commit_dir / "draft"
        if self._record["supersedes"] and not (commit_dir / _CLEARED).exists():
            existing = set(table_dir.names())
            (commit_dir / "superseded").make_folder()
            for name in (_SUCCESS, *self._record["supersedes"]):
                if name in self._own_entries:
                    self._own_entries.pop(name).remove()
                elif name in existing:
                    (table_dir / name).move_to(commit_dir / "superseded" / name)
            (commit_dir / _CLEARED).make_folder()
        for name in _list_data_entries(staging_dir):
            (staging_dir / name).move_to(table_dir / name)
        (table_dir / _SUCCESS).touch()


class AppendOnlyTable(StoredTable):
    """A table that appends one ``batch_no`` partition per write."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, BATCH)

    def append(self, df: DataFrame, number: int | None = None, **options) -> None:
        """Append ``df`` as batch ``number`` (the next one by default), passing ``options`` to the Parquet writer."""
        number = self.last_number + 1 if number is None else number
        self._write(df.withColumn(BATCH, lit(number)), number, [number], **options)

    def read(self, batch: int | None = None) -> DataFrame:
        """Read all batches, or only ``batch`` if given."""
        df = super().read()
        return (df if batch is None else df.filter(col(BATCH) == batch)).drop(BATCH)


def _read_last_commit(spark: SparkSession, path: str) -> tuple[Location | None, dict]:
    commit_path = max(
        Location(spark, f"{path}/_writes/*/{_RECORD}").matches(), default=None
    )
    if commit_path is None:
        return None, {}
    return Location(spark, commit_path.removesuffix(f"/{_RECORD}")), json.loads(
        Location(spark, commit_path).read_text()
    )


def _list_data_entries(directory: Location) -> set[str]:
    return {
        name for name in directory.names() if name.startswith("part-") or "=" in name
    }


def _scan(spark: SparkSession, path: str, commit: dict) -> DataFrame:
    schema = StructType.fromJson(commit["schema"])
    return (
        spark.read.schema(schema)
        .parquet(path, pathGlobFilter="part-*")
        .selectExpr(*schema.names)
    )
