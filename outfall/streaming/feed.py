"""Streaming reads of input tables and micro-batch writes to stored tables."""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from outfall.config import InvalidParameter
from outfall.session import SHUFFLE_PARTITIONS, overriding, get_shuffle_partition_count
from outfall.sources.files import Location
from outfall.sources.schemas import get_schema_ddl
from outfall.sources.stored import BATCH, AppendOnlyTable, Output, resolve_output_dir
from outfall.sources.tables import Source, Tables, read_table, table_path

DEFAULT_BATCHES = 3
DEFAULT_BATCH_BYTES = 4 << 30
_MIN_FILE_ROWS = 50_000

BatchStep = Callable[[DataFrame, int], None]


class SourceChanged(InvalidParameter):
    """Raised when previously ingested rows have been deleted or modified in the source table."""


class TableStream:
    """A streaming source for one input table, with the job's checkpoint and output directory.

    A directory source is streamed in place, ``batch_bytes`` per micro-batch. A single file, catalog table or
    DataFrame has no directory to monitor, so on each start it is diffed against a staged copy of the previously
    ingested rows. New rows are staged as files sized for about ``batches`` micro-batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        table: str,
        output: Output,
        job_name: str,
        batches: int,
        batch_bytes: int,
    ):
        if batches < 1 or batch_bytes < 1:
            raise InvalidParameter(
                "a stream needs at least one batch, of at least one byte"
            )
        self.spark = spark
        self.folder = f"{resolve_output_dir(spark, output)}/{job_name}"
        reader = spark.readStream.schema(get_schema_ddl(table))
        if (
            isinstance(source, Mapping)
            or Location(spark, table_path(source, table)).stamp()
        ):
            staging_table = AppendOnlyTable(spark, f"{self.folder}/arrivals")
            files_per_batch = self._deal_out(
                read_table(spark, source, table), staging_table, batches
            )
            self.rows = reader.option("maxFilesPerTrigger", files_per_batch).parquet(
                f"{staging_table.path}/{BATCH}=*"
            )
        else:
            source_dir = Location(spark, table_path(source, table))
            if not source_dir.is_empty_folder():
                Tables(spark, source).require(table)
            self.rows = reader.option("maxBytesPerTrigger", batch_bytes).parquet(
                source_dir.path
            )

    def run(
        self, stream_df: DataFrame, process_batch: BatchStep, poll_seconds: int = 0
    ) -> None:
        """Run a stream derived from ``self.rows``, passing each micro-batch and its number to ``process_batch``.

        The query ends once all available files are processed or, with ``poll_seconds``, polls until it is stopped.
        Batches are numbered from 1, and Spark replays the uncommitted batch after a failure. Writes keyed by
        batch number take effect exactly once. If no file has ever been processed, an empty batch 0 is passed.
        """
        trigger = (
            {"processingTime": f"{poll_seconds} seconds"}
            if poll_seconds
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.foreachBatch(
                lambda batch_df, batch_id: process_batch(batch_df, batch_id + 1)
            )
            .outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
        )
        # The number of state store partitions is fixed when the query first starts.
        with overriding(
            self.spark,
            {SHUFFLE_PARTITIONS: str(get_shuffle_partition_count(self.spark))},
        ):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not Location(self.spark, f"{self.folder}/progress/commits").names():
            process_batch(self.spark.createDataFrame([], stream_df.schema).limit(0), 0)

    def _deal_out(
        self, df: DataFrame, staging_table: AppendOnlyTable, batches: int
    ) -> int:
        """Append new rows to ``staging_table`` and return the number of files per micro-batch."""
        row_count = df.count()
        staged_df = staging_table.read_if_any()
        if staged_df is not None:
            df = df.exceptAll(staged_df)
            row_count = row_count - staged_df.count()
            if df.count() != row_count:
                raise SourceChanged(
                    f"the table no longer has all the rows in {staging_table.path}; start on a new output"
                )
        rows_per_batch = max(1, math.ceil(row_count / batches))
        rows_per_task = math.ceil(
            rows_per_batch / self.spark.sparkContext.defaultParallelism
        )
        rows_per_file = min(rows_per_batch, max(rows_per_task, _MIN_FILE_ROWS))
        if row_count or staged_df is None:
            staging_table.append(df, maxRecordsPerFile=rows_per_file)
        return math.ceil(rows_per_batch / rows_per_file)
