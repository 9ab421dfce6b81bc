"""Data skew handling: balance tasks by processing skewed and non-skewed keys with separate plans."""

import math
import operator
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lit, xxhash64

from outfall.session import get_shuffle_partition_count
from outfall.sources.scratch import materialize

Plan = Callable[[DataFrame], DataFrame]

SKEW_THRESHOLD_SETTING = "spark.outfall.crowdedKeyRows"
DEFAULT_SKEW_THRESHOLD = 250_000
TASK_ROWS_SETTING = "spark.outfall.taskRows"
# About 150 MB per hash table or sort, assuming a few numeric columns per row.
DEFAULT_TASK_ROWS = 1_000_000
MAX_NAMED_KEYS = 64
_TARGET_SAMPLES_PER_KEY = 100


class SkewStats(NamedTuple):
    """Sampled statistics: the largest skewed keys and an upper estimate of the non-skewed row count."""

    keys: list[Row]
    ordinary_rows: int


def repartition_for_parallelism(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition across all shuffle partitions before a step that is expensive relative to its input size.

    An explicit partition count prevents adaptive query execution (AQE) from coalescing the partitions.
    """
    return rows.repartition(get_shuffle_partition_count(rows.sparkSession), *keys)


def estimate_partition_count(
    rows: DataFrame, row_count: int | None = None
) -> int | None:
    """Return the partition count needed to bound the rows per task, with at least one partition per core.

    Return ``None`` if one partition is enough. Without ``row_count`` the input is counted, so it must be cheap to read.
    """
    num_partitions = math.ceil(
        (rows.count() if row_count is None else row_count) / _task_rows(rows)
    )
    return (
        max(num_partitions, rows.sparkSession.sparkContext.defaultParallelism)
        if num_partitions > 1
        else None
    )


def estimate_key_loads(
    rows: DataFrame,
    keys: Sequence[str],
    threshold: int | None = None,
    coarser: Sequence[Sequence[str]] = (),
) -> DataFrame:
    """Return keys with about ``threshold`` rows or more, largest first, with ``load`` as a multiple of the threshold.

    The threshold defaults to the configured skew threshold. Row counts are estimated by sampling the key columns.
    The estimate only affects how a key is processed, never whether it is. The same pass can estimate ``coarser``
    grouping sets over fewer columns; the result is then unordered, with each set's column count in ``width``.
    """
    threshold = threshold or _crowded_rows(rows)
    samples_per_key = min(threshold, _TARGET_SAMPLES_PER_KEY)
    sample_df = rows.selectExpr(*keys).sample(samples_per_key / threshold, seed=0)
    load = expr(f"count(*) / {samples_per_key} AS load")
    if coarser:
        width = expr(f"{len(keys)} - bit_count(grouping_id()) AS width")
        return (
            sample_df.groupingSets([keys, *coarser], *keys)
            .agg(load, width)
            .filter("load >= 1")
        )
    return sample_df.groupBy(*keys).agg(load).filter("load >= 1").orderBy(desc("load"))


def find_skewed_keys(
    rows: DataFrame,
    keys: Sequence[str],
    threshold: int | None = None,
    known: SkewStats | None = None,
) -> list[Row]:
    """Return the top ``MAX_NAMED_KEYS`` keys from :func:`estimate_key_loads`, or reuse ``known`` without a scan."""
    return (
        known.keys
        if known
        else estimate_key_loads(rows, keys, threshold).drop("load").take(MAX_NAMED_KEYS)
    )


def _estimate_key_and_duplicate_skew(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[SkewStats, SkewStats]:
    """Estimate key skew, and duplicate-row skew within the skewed keys, in a single pass."""
    # The sampling rate must be high enough to detect both one task's worth of rows and a skewed key.
    sample_threshold = min(_crowded_rows(rows), _task_rows(rows))
    level_window = Window.partitionBy("width")
    groups = (
        estimate_key_loads(rows, rows.columns, sample_threshold, coarser=[keys, []])
        .filter(f"width = 0 OR load * {sample_threshold} >= {_crowded_rows(rows)}")
        .withColumn(
            "level_rows", F.round(F.sum("load").over(level_window) * sample_threshold)
        )
        .withColumn("place", F.row_number().over(level_window.orderBy(desc("load"))))
        .filter(col("place") <= MAX_NAMED_KEYS)
        .collect()
    )
    row_counts_by_width = {group.width: group.level_rows for group in groups}

    def build_skew_stats(
        group_cols: Sequence[str], parent_cols: Sequence[str]
    ) -> SkewStats:
        skewed_keys = [
            Row(**{name: group[name] for name in group_cols})
            for group in groups
            if group.width == len(group_cols)
        ]
        non_skewed_count = row_counts_by_width.get(
            len(parent_cols), 0
        ) - row_counts_by_width.get(len(group_cols), 0)
        # Add three standard errors so that partitions are no larger than they would be with an exact count.
        return SkewStats(
            skewed_keys,
            math.ceil(
                non_skewed_count
                + 3
                * math.sqrt(
                    non_skewed_count
                    * max(sample_threshold / _TARGET_SAMPLES_PER_KEY - 1, 0)
                )
            ),
        )

    return build_skew_stats(keys, parent_cols=[]), build_skew_stats(
        rows.columns, parent_cols=keys
    )


def _matches_any_key(keys: Sequence[Row]) -> Column:
    """Build a predicate matching any of the keys. It is never null and can be pushed down to a Parquet scan."""
    return reduce(operator.or_, map(_matches_key, keys))


def apply_with_skew_split(
    rows: DataFrame,
    keys: Sequence[str],
    non_skewed_plan: Plan,
    skewed_plan: Plan,
    known: SkewStats | None = None,
) -> DataFrame:
    """Apply separate, equivalent plans to non-skewed and skewed keys and union the results.

    ``non_skewed_plan`` may shuffle a key into one partition; ``skewed_plan`` must not. If there may be too many
    skewed keys to inline, their hashes are materialized and broadcast, so other keys still use ``non_skewed_plan``.
    """
    skewed_keys = find_skewed_keys(rows, keys, known=known)
    if not skewed_keys:
        return non_skewed_plan(rows)
    if len(skewed_keys) == MAX_NAMED_KEYS:
        key_hash = xxhash64(*keys)
        skewed_hashes_df = broadcast(
            materialize(
                estimate_key_loads(rows, keys)
                .select(key_hash.alias("_crowded_key"))
                .distinct()
            )
        )
        non_skewed_df, skewed_df = (
            rows.join(skewed_hashes_df, key_hash == col("_crowded_key"), how)
            for how in ("anti", "semi")
        )
        return non_skewed_plan(non_skewed_df).unionByName(skewed_plan(skewed_df))
    is_skewed = _matches_any_key(skewed_keys)
    return non_skewed_plan(rows.filter(~is_skewed)).unionByName(
        skewed_plan(rows.filter(is_skewed))
    )


def aggregate_within_keys(
    rows: DataFrame,
    keys: Sequence[str],
    plan: Plan,
    skewed_plan: Plan | None = None,
    known: SkewStats | None = None,
) -> DataFrame:
    """Run a chain of progressively coarser aggregations whose grouping columns all include ``keys``.

    Non-skewed keys are shuffled once and the whole chain runs within each partition. A task then holds the hash
    tables of all steps at once, many times the compressed size that AQE sees, so the partition count is based on
    the row count. For skewed keys, each step has its own partial aggregation and shuffle, which distributes them by
    the finer grouping columns; ``skewed_plan`` can supply an equivalent plan for them. The input is sampled and
    counted first, unless ``known`` provides its skew statistics.
    """

    def aggregate_non_skewed(non_skewed_df: DataFrame) -> DataFrame:
        num_partitions = estimate_partition_count(
            non_skewed_df, known.ordinary_rows if known else None
        )
        return plan(
            non_skewed_df.repartition(num_partitions, *keys)
            if num_partitions
            else non_skewed_df.repartition(*keys)
        )

    return apply_with_skew_split(
        rows, keys, aggregate_non_skewed, skewed_plan or plan, known
    )


def aggregate_distinct_rows(
    rows: DataFrame,
    keys: Sequence[str],
    plan: Plan,
    skewed_plan: Plan | None = None,
    *,
    one_probe: bool = False,
) -> DataFrame:
    """Run :func:`aggregate_within_keys` on deduplicated rows, bounding task size even for skewed keys.

    Non-skewed keys reach ``plan`` sorted by all columns, so its windows over the leading columns need no extra sort.
    With ``one_probe``, a single pass replaces two sampling passes and two counts. The partition count is then
    estimated, which is suitable when the result does not depend on partitioning.
    """
    key_stats, duplicate_stats = (
        _estimate_key_and_duplicate_skew(rows, keys) if one_probe else (None, None)
    )

    def aggregate_skewed(skewed_df: DataFrame) -> DataFrame:
        distinct_df = aggregate_within_keys(
            skewed_df,
            skewed_df.columns,
            _deduplicate_within_partitions,
            DataFrame.distinct,
            duplicate_stats,
        )
        return (skewed_plan or plan)(distinct_df)

    return aggregate_within_keys(
        rows,
        keys,
        lambda df: plan(_deduplicate_within_partitions(df)),
        aggregate_skewed,
        key_stats,
    )


def _task_rows(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def _crowded_rows(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(SKEW_THRESHOLD_SETTING, str(DEFAULT_SKEW_THRESHOLD))
    )


def _deduplicate_within_partitions(rows: DataFrame) -> DataFrame:
    """Drop co-located duplicates using one sort instead of the two hash tables that ``distinct`` would build."""
    row_number = F.row_number().over(Window.partitionBy(*rows.columns).orderBy(lit(0)))
    return rows.withColumn("_copy", row_number).filter("_copy = 1").drop("_copy")


def _matches_key(key: Row) -> Column:
    return reduce(
        operator.and_,
        (
            col(name).eqNullSafe(_to_literal(value))
            for name, value in key.asDict().items()
        ),
    )


def _to_literal(value: object) -> Column:
    """Convert a value to a literal. Timestamps are naive, so they must bypass session time zone conversion."""
    return (
        lit(value.isoformat()).cast("timestamp_ntz")
        if isinstance(value, datetime)
        else lit(value)
    )
