"""Skew-resistant equi-joins. Null keys never match."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from outfall.operators.skew import (
    MAX_NAMED_KEYS,
    estimate_key_loads,
    repartition_for_parallelism,
    estimate_partition_count,
)
from outfall.sources.scratch import materialize

Join = Callable[[DataFrame, DataFrame, Sequence[str], str], DataFrame]

BROADCAST_KEYS_SETTING = "spark.outfall.broadcastKeys"
# About 100 MB as a hash table.
DEFAULT_BROADCAST_KEYS = 1_000_000
SALTS_PER_LOAD = 8
# Any key ranked below this cutoff holds less than one task's share of the rows, even with 100,000 tasks.
MAX_SALTED_KEYS = 100_000
TILE_ROWS = 1000


def splittable_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can always split a skewed key of ``left`` across tasks.

    Spark skips skew join optimization if one side comes directly from an aggregation on the join
    keys, or if the next step reuses the join's partitioning. Adding one bit of the key hash to the
    join keys prevents both. Whether to broadcast a side is left to Spark's size check.
    """
    for key in keys:
        if (
            left.schema[key].dataType.simpleString()
            != right.schema[key].dataType.simpleString()
        ):
            raise TypeError(f"join key {key} must have the same type on both sides")
    key_hash = expr(f"xxhash64({', '.join(f'`{key}`' for key in keys)}) & 1")
    hashed_left, hashed_right = (
        df.withColumn("_key_hash", key_hash) for df in (left, right)
    )
    return hashed_left.join(hashed_right, [*keys, "_key_hash"], how).drop("_key_hash")


def sized_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Join a large table to a lookup that scales with it, using enough partitions for each to sort in memory.

    ``rows`` must be cheap to count, unless ``sized_by``, a table with at least as many rows, is counted instead.
    Skewed keys are not split, so salt them first.
    """
    num_partitions = estimate_partition_count(rows if sized_by is None else sized_by)
    if not num_partitions:
        return splittable_join(rows, lookup, keys, how)
    return rows.repartition(num_partitions, *keys).join(
        lookup.repartition(num_partitions, *keys).hint("merge"), list(keys), how
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    join: Join = splittable_join,
) -> DataFrame:
    """Join a large table to a lookup with few rows per key, salting skewed keys. Not for right or full joins.

    AQE measures skew in compressed bytes, so it misses keys whose rows compress well. This function uses
    row counts instead, at the cost of a pass over the key columns. Only the lookup rows of skewed keys are
    replicated, once per salt, and a key's salt count is proportional to its row count. Drop unneeded columns
    first, since every column is hashed into the salt. ``join`` is the function used to join the salted sides.
    """
    key_hash = xxhash64(*keys).alias("_crowded_key")
    num_salts = coalesce("_salts", lit(1))
    salt_counts_df = estimate_key_loads(rows, keys).select(
        key_hash, ceil(col("load") * SALTS_PER_LOAD).alias("_salts")
    )
    top_salt_counts = salt_counts_df.take(MAX_NAMED_KEYS)
    if not top_salt_counts:
        return join(rows, lookup, keys, how)
    salt_lookup_df = (
        materialize(salt_counts_df.limit(MAX_SALTED_KEYS))
        if len(top_salt_counts) == MAX_NAMED_KEYS
        else None
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        hashed_df = df.select("*", key_hash)
        if salt_lookup_df is None:
            salt_count_map = map_from_arrays(
                *(
                    lit(list(column)).cast("array<bigint>")
                    for column in zip(*top_salt_counts)
                )
            )
            annotated_df = hashed_df.withColumn(
                "_salts", salt_count_map[col("_crowded_key")]
            )
        else:
            annotated_df = hashed_df.join(
                broadcast(salt_lookup_df), "_crowded_key", "left"
            )
        return annotated_df.withColumn("_salt", salt).drop("_crowded_key", "_salts")

    # Include the input partition ID in the salt so that duplicate rows are distributed too.
    row_salt = pmod(F.hash(spark_partition_id(), *rows.columns), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    return join(
        with_salt(rows, row_salt), with_salt(lookup, all_salts), [*keys, "_salt"], how
    ).drop("_salt")


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows to broadcast, assuming a few numeric columns per row."""
    return int(spark.conf.get(BROADCAST_KEYS_SETTING, str(DEFAULT_BROADCAST_KEYS)))


def fits_broadcast(keys: DataFrame, at_most: int | None = None) -> bool:
    """Return whether a table with a few numeric columns is small enough to broadcast.

    The table must be cheap to count, unless ``at_most``, an upper bound on its row count, is within the limit.
    """
    limit = get_broadcast_limit(keys.sparkSession)
    return (at_most is not None and at_most <= limit) or keys.count() <= limit


def filter_by_keys(
    rows: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    keep: bool = True,
    at_most: int | None = None,
) -> DataFrame:
    """Semi-join a large table to ``keys_df``, or anti-join it if ``keep`` is false.

    Keys must be numeric or temporal, and ``keys_df`` must be cheap to count. If it is small enough, it is
    broadcast and the large table is never shuffled; otherwise the join is salted. ``at_most``, an upper bound
    on the row count of ``keys_df``, can avoid the count.
    """
    how = "left_semi" if keep else "left_anti"
    keys_df = keys_df.selectExpr(*keys)
    if fits_broadcast(keys_df, at_most):
        return rows.join(broadcast(keys_df), list(keys), how)
    return salted_join(rows, keys_df, keys, how)


def with_match_flag(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in ``lookup``. No rows are added or dropped."""
    lookup_keys_df = lookup.selectExpr(*keys, f"true AS {output_col}").distinct()
    return splittable_join(rows, lookup_keys_df, keys, "left").withColumn(
        output_col, isnotnull(output_col)
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    keep_unmatched: bool = False,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Run a many-to-many join that returns every matching pair.

    A key with little input data can still produce a huge output, which AQE cannot detect.
    Both sides of each key are therefore salted into slices of about ``tile_rows`` rows, and each
    pair of slices is joined independently. Set ``keep_unmatched`` for a left outer join.
    """
    tagged_keys_df = left.selectExpr(*keys, "true AS is_left").union(
        right.selectExpr(*keys, "false AS is_left")
    )
    slice_counts_df = (
        tagged_keys_df.dropna()
        .groupBy(*keys)
        .agg(
            expr(f"ceil(count_if(is_left) / {tile_rows}) AS _left_slices"),
            expr(f"ceil(count_if(NOT is_left) / {tile_rows}) AS _right_slices"),
        )
        .filter("_left_slices > 0 AND _right_slices > 0")
    )
    tile_keys = [*keys, "_left_slice", "_right_slice"]

    def assign_tiles(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        salted_df = (
            splittable_join(rows, slice_counts_df, keys)
            .withColumn(
                f"_{side}_slice", pmod(xxhash64(*rows.columns), col(f"_{side}_slices"))
            )
            .withColumn(
                f"_{other_side}_slice",
                expr(f"explode(sequence(0L, _{other_side}_slices - 1))"),
            )
        )
        return repartition_for_parallelism(
            salted_df.drop("_left_slices", "_right_slices"), *tile_keys
        )

    matched_df = (
        assign_tiles(left, "left", "right")
        .join(assign_tiles(right, "right", "left"), tile_keys)
        .drop("_left_slice", "_right_slice")
    )
    if not keep_unmatched:
        return matched_df
    return matched_df.unionByName(
        splittable_join(left, slice_counts_df, keys, "left_anti"),
        allowMissingColumns=True,
    )
