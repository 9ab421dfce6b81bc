"""Hash-bucketed storage for streaming state, where each batch rewrites only the affected buckets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, struct

from outfall.operators.joins import get_broadcast_limit
from outfall.operators.skew import Plan
from outfall.session import get_shuffle_partition_count
from outfall.sources.files import Location
from outfall.sources.scratch import Scratch
from outfall.sources.stored import BUCKET, StoredTable, rebalance_for_write

FILES_BEFORE_COMPACTION = 8


class KeyedTable(StoredTable):
    """A table partitioned by hash bucket of its keys. Keys are numeric or temporal, and null is a valid key.

    The bucket count is fixed at creation to the number of shuffle partitions.
    """

    def __init__(self, spark: SparkSession, path: str, key_columns: Sequence[str]):
        super().__init__(spark, path, BUCKET)
        self._keys = list(key_columns)
        num_buckets = (
            self.schema[BUCKET].metadata["buckets"]
            if self.last_number >= 0
            else get_shuffle_partition_count(spark)
        )
        self._bucket = pmod(F.hash(*key_columns), lit(num_buckets)).alias(
            BUCKET, metadata={"buckets": num_buckets}
        )

    def read(self) -> DataFrame:
        return super().read().drop(BUCKET)

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Look up stored rows by key, scanning only the matching buckets. ``keys_df`` should be materialized."""
        return self._split(keys_df)[0]

    def upsert(
        self, updates_df: DataFrame, batch_number: int, merge_fn: Plan | None = None
    ) -> None:
        """Upsert ``updates_df`` by key. If given, ``merge_fn`` is applied to the union of new and matching stored rows.

        Only the affected buckets are rewritten. Their unmatched rows are copied without a shuffle, unless there are
        too many keys to broadcast or the buckets need small-file compaction.
        """
        with Scratch(self.spark) as scratch:
            self.upsert_saved(scratch.save(updates_df), batch_number, merge_fn)

    def upsert_saved(
        self, updates_df: DataFrame, batch_number: int, merge_fn: Plan | None = None
    ) -> None:
        """Like :meth:`upsert`, for input that is already materialized or otherwise cheap to re-read."""
        if self.last_number < 0:
            self.replace(
                self._gathered(merge_fn(updates_df) if merge_fn else updates_df),
                batch_number,
            )
            return
        matched_df, unmatched_df, buckets = self._split(updates_df)
        merged_df = (
            merge_fn(updates_df.unionByName(matched_df)) if merge_fn else updates_df
        )
        file_count = sum(
            len(Location(self.spark, f"{self.path}/{BUCKET}={bucket}").names())
            for bucket in buckets
        )
        if file_count > FILES_BEFORE_COMPACTION * len(buckets):
            output_df = self._gathered(merged_df.unionByName(unmatched_df))
        else:
            output_df = self._gathered(merged_df).unionByName(
                unmatched_df.select("*", self._bucket)
            )
        self.replace_partitions(output_df, buckets, batch_number)

    def _split(self, keys_df: DataFrame) -> tuple[DataFrame, DataFrame, list[int]]:
        """Return the stored rows matching ``keys_df``, the unmatched rows in the same buckets, and the bucket IDs."""
        counts = dict(keys_df.groupBy(self._bucket).count().collect())
        pruned_df = super().read().filter(col(BUCKET).isin(list(counts))).drop(BUCKET)
        lookup_df = keys_df.select(struct(*self._keys).alias("wanted"))
        if sum(counts.values()) <= get_broadcast_limit(self.spark):
            lookup_df = broadcast(lookup_df)
        condition = struct(*self._keys) == col("wanted")
        return (
            pruned_df.join(lookup_df, condition, "left_semi"),
            pruned_df.join(lookup_df, condition, "left_anti"),
            list(counts),
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        return rebalance_for_write(df.select("*", self._bucket), BUCKET)
