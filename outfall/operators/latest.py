"""Latest-record selection and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr, rank, spark_partition_id

from outfall.operators.joins import fits_broadcast, splittable_join
from outfall.operators.skew import Plan, apply_with_skew_split
from outfall.sources.scratch import materialize


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str, key_filter: Plan = lambda df: df
) -> DataFrame:
    """Return all rows with the maximum ``order_col`` value per key, including ties and duplicates.

    Rows with a null key or order value are excluded, as are keys removed by ``key_filter``. Each task keeps only
    its local latest rows per key before the single shuffle. A skewed key can have any number of ties, so its
    per-task candidates stay distributed and are semi-joined to the key's maximum value.
    """

    def filter_latest(subset_df: DataFrame, *extra_keys: str) -> DataFrame:
        recency_rank = rank().over(
            Window.partitionBy(*keys, *extra_keys).orderBy(desc(order_col))
        )
        return (
            subset_df.withColumn("_age", recency_rank)
            .filter("_age = 1")
            .drop("_age", *extra_keys)
        )

    def filter_latest_skewed(skewed_df: DataFrame) -> DataFrame:
        candidates_df = materialize(
            filter_latest(
                key_filter(skewed_df).withColumn("_task", spark_partition_id()), "_task"
            )
        )
        max_values_df = candidates_df.groupBy(*keys).agg(
            F.max(order_col).alias(order_col)
        )
        return splittable_join(
            candidates_df, max_values_df, [*keys, order_col], "left_semi"
        )

    non_null_df = df.filter(
        " AND ".join(f"`{name}` IS NOT NULL" for name in (*keys, order_col))
    )
    return apply_with_skew_split(
        non_null_df,
        keys,
        lambda non_skewed_df: filter_latest(key_filter(non_skewed_df)),
        filter_latest_skewed,
    )


def latest_for_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Apply :func:`latest_per_key` to the rows matching ``keys_df``, which has some or all of the key columns.

    A small ``keys_df`` is broadcast to filter the input first. A large one is joined afterwards, to the reduced rows.
    """
    if fits_broadcast(keys_df):
        broadcast_keys_df = broadcast(keys_df)
        return latest_per_key(
            df,
            keys,
            order_col,
            lambda subset_df: subset_df.join(
                broadcast_keys_df, keys_df.columns, "left_semi"
            ),
        )
    return latest_per_key(df, keys, order_col).join(
        keys_df, keys_df.columns, "left_semi"
    )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the single row per key that ranks highest by ``order_cols``; nulls rank lowest.

    The remaining columns break ties, so the result does not depend on input order.
    """
    ranking_cols = [
        *order_cols,
        *(name for name in df.columns if name not in (*keys, *order_cols)),
    ]
    max_row = expr(f"max(struct({', '.join(ranking_cols)})) AS winner")
    return df.groupBy(*keys).agg(max_row).selectExpr(*keys, "winner.*")
