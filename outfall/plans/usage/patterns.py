"""Anomaly detection on monthly account usage: read gaps, zero-usage streaks and spikes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lag, row_number, size

from outfall.functions.columns import prevent_inlining
from outfall.functions.periods import month_index, period_of_index, year_of_index
from outfall.functions.statistics import median_of_sorted
from outfall.plans.usage.monthly import (
    MONTH_KEY,
    apply_to_monthly_use,
    filter_valid_reads,
)
from outfall.sources.schemas import ACCOUNT
from outfall.sources.tables import Source, read_table

SPIKE_FACTOR = 3
MIN_BASELINE_MONTHS = 6


def read_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find ranges of missing months between an account's reads, where an older read was used instead.

    Each account's reads for a year are shuffled as a single bitmask of periods.
    """
    read_months = (
        filter_valid_reads(read_table(spark, source, "meter_reads"))
        .groupBy(*ACCOUNT, "reading_year")
        .agg(expr("bit_or(shiftleft(1, reading_period)) AS periods"))
        .repartition(*ACCOUNT)
        .selectExpr("*", "explode(sequence(1, 12)) AS reading_period")
        .filter("getbit(periods, reading_period) = 1")
        .withColumn("month", month_index())
    )
    gap_start = lag("month").over(Window.partitionBy(*ACCOUNT).orderBy("month")) + 1
    gaps = read_months.withColumns(
        {"first": gap_start, "last": col("month") - 1}
    ).filter("first <= last")
    return gaps.select(
        *ACCOUNT,
        year_of_index("first").alias("from_year"),
        period_of_index("first").alias("from_period"),
        year_of_index("last").alias("to_year"),
        period_of_index("last").alias("to_period"),
        expr("last - first + 1 AS month_count"),
    )


def zero_use_streaks(
    spark: SparkSession, source: Source, *, min_months: int = 3
) -> DataFrame:
    """Find streaks of consecutive months with exactly zero usage, which suggest a stuck meter.

    A streak is ``ongoing`` if the account has no later month with reads.
    """
    account_window = Window.partitionBy(*ACCOUNT).orderBy("month")

    def find_streaks(monthly_df: DataFrame) -> DataFrame:
        return (
            # The input is already ordered by account, so only zero-usage months are buffered and re-sorted.
            monthly_df.withColumn(
                "is_last",
                col("month") == F.max("month").over(Window.partitionBy(*ACCOUNT)),
            )
            .filter("monthly_use = 0")
            .withColumn("streak", col("month") - row_number().over(account_window))
            .groupBy(*ACCOUNT, "streak")
            .agg(
                year_of_index(F.min("month")).alias("from_year"),
                period_of_index(F.min("month")).alias("from_period"),
                count("*").alias("month_count"),
                bool_or("is_last").alias("ongoing"),
            )
            .filter(col("month_count") >= min_months)
            .drop("streak")
        )

    return apply_to_monthly_use(read_table(spark, source, "meter_reads"), find_streaks)


def is_spike(
    factor: int = SPIKE_FACTOR, min_baseline_months: int = MIN_BASELINE_MONTHS
) -> Column:
    """Check if ``monthly_use`` exceeds ``factor`` times a positive ``baseline`` with enough ``baseline_months``."""
    return expr(
        f"baseline_months >= {min_baseline_months} AND monthly_use > {factor} * baseline AND baseline > 0"
    )


def use_spikes(
    spark: SparkSession,
    source: Source,
    *,
    factor: int = SPIKE_FACTOR,
    min_baseline_months: int = MIN_BASELINE_MONTHS,
) -> DataFrame:
    """Find months whose usage exceeds ``factor`` times the median of the account's previous twelve months.

    The account's smallest usage values give a lower bound on any median of at least ``min_baseline_months``
    months, so the exact baseline is computed only for months that exceed ``factor`` times that bound.
    """
    lower_bound = f"get(months, {max(min_baseline_months - 1, 0) // 2}).monthly_use"
    candidates = (
        f"filter(months, m -> m.monthly_use > {factor} * greatest({lower_bound}, 0))"
    )
    trailing_usage = expr(
        "filter(months, m -> m.month < month AND m.month >= month - 12).monthly_use"
    )

    def find_spikes(monthly_df: DataFrame) -> DataFrame:
        return (
            monthly_df.groupBy(*ACCOUNT)
            .agg(
                expr(
                    "sort_array(collect_list(struct(monthly_use, month, reading_year, reading_period))) AS months"
                )
            )
            .selectExpr("*", f"inline({candidates})")
            .withColumn("earlier", prevent_inlining(trailing_usage))
            .withColumns(
                {
                    "baseline": median_of_sorted("earlier"),
                    "baseline_months": size("earlier"),
                }
            )
            .filter(is_spike(factor, min_baseline_months))
            .selectExpr(
                *ACCOUNT,
                *MONTH_KEY,
                "monthly_use",
                "CAST(baseline AS double) AS baseline",
                "baseline_months",
            )
        )

    return apply_to_monthly_use(read_table(spark, source, "meter_reads"), find_spikes)
