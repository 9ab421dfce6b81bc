"""Row numbering, lag/lead and top-N ranking without shuffling a large group into one partition."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    lag,
    lead,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from outfall.operators.joins import splittable_join
from outfall.operators.skew import apply_with_skew_split
from outfall.sources.scratch import checkpoint_rows, materialize

_SLICE_COLUMN = "_slice"


def with_row_number(df: DataFrame, order: Sequence[str], output_col: str) -> DataFrame:
    """Sort globally and prepend a column of consecutive row numbers starting at 1.

    Each range partition is numbered independently and offset by the row counts of the preceding ones; only
    per-partition statistics are collected to the driver. The result keeps its order when written.
    """
    sorted_df = checkpoint_rows(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {_SLICE_COLUMN: spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy(_SLICE_COLUMN).agg(F.min("_id"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][_SLICE_COLUMN] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = next_row_number - first_id
        next_row_number += row_count
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{_SLICE_COLUMN}]"
    )
    return sorted_df.selectExpr(f"_id + {offset_sql} AS {output_col}", *df.columns)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], value_col: str, n: int
) -> DataFrame:
    """Return the rows ranked in the top ``n`` per key by descending value, with the rank in ``place``.

    Tied rows share a rank and are all kept. Ranks are computed from counts per distinct value, and each
    task emits only its top values, so neither a skewed key nor a large tie is sorted in one task.
    """
    rank_window = Window.partitionBy(*keys).orderBy(desc(value_col))
    ranked_df = (
        df.filter(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .count()
        .withColumn("value_rank", row_number().over(rank_window))
        .filter(col("value_rank") <= n)
        .withColumn("place", (F.sum("count").over(rank_window) - col("count") + 1))
        .filter(col("place") <= n)
        .selectExpr(*keys, value_col, "CAST(place AS int) AS place")
    )
    return splittable_join(df, ranked_df, [*keys, value_col])


class KeyWindow:
    """Window functions over each key's ordered rows. The ordering must be unique within a key."""

    def __init__(self, keys: Sequence[str], order: Sequence[str]):
        self._window = Window.partitionBy(*keys).orderBy(*order)

    def previous(self, df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        """Add the previous row's ``value_col`` (lag); null for the first row."""
        return df.withColumn(output_col, lag(value_col).over(self._window))

    def following(self, df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        """Add the next row's ``value_col`` (lead); null for the last row."""
        return df.withColumn(output_col, lead(value_col).over(self._window))

    def position(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the 1-based row number within each key."""
        return df.withColumn(output_col, row_number().over(self._window).cast("bigint"))


class _SlicedKeyWindow(KeyWindow):
    """A :class:`KeyWindow` for keys range-partitioned into slices, combined using one summary row per slice."""

    def __init__(self, keys: Sequence[str], order: Sequence[str]):
        self._slice = [*keys, _SLICE_COLUMN]
        self._order = struct(*order)
        self._across = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
        super().__init__(self._slice, order)

    def previous(self, df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        return self._neighbour(
            df, value_col, output_col, lag, max_by(value_col, self._order)
        )

    def following(self, df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        return self._neighbour(
            df, value_col, output_col, lead, min_by(value_col, self._order)
        )

    def position(self, df: DataFrame, output_col: str) -> DataFrame:
        with_offset_df = self._carry(
            df, count("*"), F.sum("_carried").over(self._across) - col("_carried")
        )
        return with_offset_df.withColumn(
            output_col, row_number().over(self._window) + col("_carried")
        ).drop("_carried")

    def _neighbour(
        self,
        df: DataFrame,
        value_col: str,
        output_col: str,
        offset_fn: Callable,
        boundary_value: Column,
    ) -> DataFrame:
        with_boundary_df = self._carry(
            df, boundary_value, offset_fn("_carried").over(self._across)
        )
        is_boundary = offset_fn(_SLICE_COLUMN).over(self._window).isNull()
        value = when(is_boundary, col("_carried")).otherwise(
            offset_fn(value_col).over(self._window)
        )
        return with_boundary_df.withColumn(output_col, value).drop("_carried")

    def _carry(
        self, df: DataFrame, slice_agg: Column, cross_slice_expr: Column
    ) -> DataFrame:
        summaries_df = df.groupBy(*self._slice).agg(slice_agg.alias("_carried"))
        return df.join(
            summaries_df.withColumn("_carried", cross_slice_expr), self._slice
        )


def apply_window_plan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    plan: Callable[[DataFrame, KeyWindow], DataFrame],
) -> DataFrame:
    """Apply a per-key window plan, range-partitioning skewed keys across tasks.

    Keys must not be null. The plan may filter rows and add columns, but must preserve its input columns.
    """

    def apply_to_skewed(skewed_df: DataFrame) -> DataFrame:
        sliced_df = materialize(
            skewed_df.repartitionByRange(*keys, *order).withColumn(
                _SLICE_COLUMN, spark_partition_id()
            )
        )
        return plan(sliced_df, _SlicedKeyWindow(keys, order)).drop(_SLICE_COLUMN)

    return apply_with_skew_split(
        df,
        keys,
        lambda non_skewed_df: plan(non_skewed_df, KeyWindow(keys, order)),
        apply_to_skewed,
    )
