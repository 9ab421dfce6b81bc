"""Reconciliation of metered usage against the stored winter averages used for residential billing."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, lead, month, year

from outfall.config import WINTER_PERIODS
from outfall.functions.periods import month_index, winter_year
from outfall.functions.rules import as_total
from outfall.operators.joins import sized_join
from outfall.operators.skew import aggregate_within_keys
from outfall.plans.billing.measures import get_latest_averages
from outfall.plans.usage.monthly import MONTH_KEY, apply_to_monthly_use
from outfall.sources.schemas import ACCOUNT
from outfall.sources.scratch import materialize
from outfall.sources.tables import Source, Tables

# Maximum log10 distance between a corrected average and the metered mean: about 40%.
_DECIMAL_SHIFT_TOLERANCE = 0.15


def winter_average_check(
    spark: SparkSession, source: Source, *, tolerance: int = 1
) -> DataFrame:
    """Compare each account's mean winter usage per year with the average stored for that year.

    ``differs`` is true if the two differ by more than ``tolerance`` units, and null if either is missing.
    """
    tables = Tables(spark, source)
    winter_keys = [*ACCOUNT, "winter_year"]

    def aggregate_by_winter(monthly_df: DataFrame) -> DataFrame:
        return (
            monthly_df.withColumn("winter_year", winter_year())
            .groupBy(*winter_keys)
            .agg(
                expr("CAST(count(*) AS int) AS months"),
                expr("sum(monthly_use) AS winter_use"),
            )
        )

    reads = tables["meter_reads"].filter(col("reading_period").isin(*WINTER_PERIODS))
    averages = (
        tables["winter_averages"]
        .dropna()
        .withColumn("winter_year", year("effective_date"))
    )
    metered_usage = apply_to_monthly_use(reads, aggregate_by_winter)
    stored_averages = aggregate_within_keys(
        averages, winter_keys, lambda df: get_latest_averages(df, winter_keys)
    )
    sizing_df = reads.select(*ACCOUNT).union(averages.select(*ACCOUNT))
    # Compare sums rather than means, because division by three is inexact in decimal arithmetic.
    differs = (
        expr("abs(winter_average * months - winter_use)") > col("months") * tolerance
    )
    return sized_join(
        metered_usage, stored_averages, winter_keys, "full", sized_by=sizing_df
    ).select(
        *winter_keys,
        expr("coalesce(months, 0) AS month_count"),
        expr("CAST(winter_use AS double) / months AS computed_average"),
        col("winter_average").alias("stored_average"),
        differs.alias("differs"),
    )


def slipped_winter_averages(
    spark: SparkSession, source: Source, *, min_months: int = 3
) -> DataFrame:
    """Find stored winter averages that are roughly 10x, 100x, etc. the metered mean, and suggest a correction.

    The usual cause is a misplaced decimal point, which inflates every bill for the address.
    ``suggested_average`` shifts the decimal point left by ``places``.
    """
    comparison = winter_average_check(spark, source).filter(
        col("month_count") >= min_months
    )
    return (
        comparison.withColumn(
            "magnitude", expr("log10(try_divide(stored_average, computed_average))")
        )
        .withColumn("places", expr("CAST(rint(magnitude) AS int)"))
        .filter(
            f"stored_average > 0 AND places >= 1 AND abs(magnitude - places) < {_DECIMAL_SHIFT_TOLERANCE}"
        )
        .selectExpr(
            *ACCOUNT,
            "winter_year",
            "stored_average",
            "computed_average",
            "places",
            "CAST(stored_average / CAST(pow(10, places) AS decimal(20,0)) AS decimal(18,4)) AS suggested_average",
        )
    )


def use_above_winter_average(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each month's usage with the winter average in effect; ``excess`` is the unbilled usage above it.

    Both sides are reduced to at most one row per account and month before the join.
    """
    tables = Tables(spark, source)
    first_month = month_index(year("effective_date"), month("effective_date"))
    next_month = lead("first_month").over(
        Window.partitionBy(*ACCOUNT).orderBy("first_month")
    )

    def build_effective_ranges(averages: DataFrame) -> DataFrame:
        latest_df = get_latest_averages(
            averages.withColumn("first_month", first_month), [*ACCOUNT, "first_month"]
        )
        return latest_df.withColumn("next_month", next_month)

    # Materialize the averages so the join redistributes them instead of reshuffling the monthly usage.
    effective_averages = materialize(
        aggregate_within_keys(
            tables["winter_averages"].dropna(), ACCOUNT, build_effective_ranges
        )
    )

    def join_effective_average(monthly_df: DataFrame) -> DataFrame:
        covers_month = (
            "first_month <= month AND (next_month IS NULL OR month < next_month)"
        )
        return monthly_df.join(effective_averages, ACCOUNT).filter(covers_month)

    return (
        apply_to_monthly_use(tables["meter_reads"], join_effective_average)
        .selectExpr(
            *ACCOUNT, *MONTH_KEY, "monthly_use", "effective_date", "winter_average"
        )
        .withColumn(
            "excess", as_total(expr("greatest(monthly_use - winter_average, 0)"))
        )
    )
