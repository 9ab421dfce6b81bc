"""Materialization of intermediate results to shared storage, so they survive executor loss."""

import tempfile
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from outfall.sources.files import ManagedDirectory

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="outfall-"))
    return sc.getCheckpointDir()


class Scratch:
    """A private scratch directory for intermediate tables.

    It is deleted on exit when used as a context manager, and otherwise when the application ends.
    """

    def __init__(self, spark: SparkSession):
        self._folder = ManagedDirectory(spark, get_checkpoint_dir(spark), "scratch")
        self._folder.remove_on_exit()
        self._numbers = count()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_exc_info) -> None:
        self._folder.remove()

    def save(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame to Parquet and read it back, so it is computed only once.

        This truncates the lineage and gives the planner accurate size statistics for downstream joins.
        """
        path = f"{self._folder.path}/{next(self._numbers)}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Save a DataFrame until the application ends, so a lazily evaluated result can read it repeatedly."""
    return Scratch(df.sparkSession).save(df)


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, preserving its partitions and the row order within each."""
    sc = df.sparkSession.sparkContext
    checkpoint_dir = get_checkpoint_dir(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()
