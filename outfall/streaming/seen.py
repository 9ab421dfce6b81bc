"""Streaming deduplication that handles arbitrarily late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from outfall.sources.stored import (
    BATCH,
    StoredTable,
    rebalance_for_write,
    prune_to_matching_partitions,
)

APPENDS_BEFORE_COMPACTION = 64

_QUARTER = "quarter"


class DeduplicatedTable:
    """A table that deduplicates rows on insert. Rows must have a ``read_dt`` column and no nulls.

    Without a watermark, the state store would have to hold the whole history. Instead, this table is partitioned
    by quarter of ``read_dt``, and each batch is checked only against the matching partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path, BATCH, _QUARTER)

    def add(self, df: DataFrame, batch_number: int) -> DataFrame:
        """Insert and return the distinct rows not seen in any earlier batch."""
        # Each batch reserves two write numbers: one to compact earlier batches' small files, one to append its rows.
        compaction_number = 2 * batch_number
        append_number = 2 * batch_number + 1
        if len(self._table.partitions()) >= APPENDS_BEFORE_COMPACTION:
            compacted_df = self._table.read().withColumn(BATCH, lit(batch_number - 1))
            self._table.replace(
                rebalance_for_write(compacted_df, _QUARTER), compaction_number
            )

        quarter = expr(
            "concat(year(CAST(read_dt AS date)), '-Q', quarter(CAST(read_dt AS date)))"
        )
        new_df = df.distinct()
        existing_df = self._table.read_if_any()
        if existing_df is not None:
            pruned_df = prune_to_matching_partitions(
                existing_df, df.select(quarter.alias(_QUARTER)), _QUARTER
            )
            # Finding duplicates with a semi join first avoids shuffling the history when the batch is small.
            new_df = new_df.join(
                pruned_df.join(new_df, df.columns, "left_semi"), df.columns, "left_anti"
            )
        output_df = new_df.withColumns({BATCH: lit(batch_number), _QUARTER: quarter})
        self._table.replace_partitions(
            rebalance_for_write(output_df, _QUARTER), number=append_number
        )
        return (
            self._table.read().filter(col(BATCH) == batch_number).drop(BATCH, _QUARTER)
        )

    def read(self) -> DataFrame:
        """Return all stored rows."""
        return self._table.read().drop(BATCH, _QUARTER)
