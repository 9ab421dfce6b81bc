"""Regression models for imputing missing monthly reads and winter averages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    upper,
    when,
)

from outfall.config import (
    DEFAULT_RULES,
    DEFAULT_RUN_DATE,
    RESIDENTIAL,
    WINTER_PERIODS,
    BillingRules,
    validate_period,
    parse_run_date,
)
from outfall.functions.periods import month_index, winter_year
from outfall.functions.statistics import log_use, median_of_sorted, use_from_log
from outfall.models.fitting import fit_robust_regression, is_held_out
from outfall.plans.billing.measures import get_year_end_averages
from outfall.plans.billing.selection import join_accounts_to_premises
from outfall.plans.usage.monthly import apply_to_monthly_use
from outfall.sources.schemas import ACCOUNT
from outfall.sources.scratch import materialize
from outfall.sources.tables import Source, Tables, read_table

# Each forecast feature is the median usage over these lags, in months before the target month.
_LOOKBACK_MONTHS = {
    "last_quarter": (1, 2, 3),
    "last_year": tuple(range(1, 13)),
    "same_season": (11, 12, 13, 23, 24, 25),
    "quarter_before_season": (13, 14, 15, 25, 26, 27),
}
_FORECAST_FEATURES = ["last_use", "is_same_period", *_LOOKBACK_MONTHS]
_WINTER_FEATURES = [
    "winter_mean",
    "winter_median",
    "all_winters",
    "per_read",
    "is_multi_family",
]


def monthly_use_forecast(
    spark: SparkSession, source: Source, *, period: int = 8, year: int = 2024
) -> DataFrame:
    """Forecast each account's usage for a billing month and return it with the latest prior and actual usage.

    The model is trained on the previous month and the same month a year earlier, each with features
    from its own history, so reads from the billing month or later cannot leak into a prediction.
    """
    validate_period(period)
    target_month = month_index(lit(year), lit(period))

    def build_histories(monthly_usage: DataFrame) -> DataFrame:
        return (
            monthly_usage.withColumns(
                {"age": target_month - col("month"), "use": log_use("monthly_use")}
            )
            .groupBy(*ACCOUNT)
            .agg(
                expr("min_by(monthly_use, age) FILTER (WHERE age > 0) AS carried_use"),
                expr("max(monthly_use) FILTER (WHERE age = 0) AS actual_use"),
                expr(
                    "sort_array(collect_list(struct(age, use)) FILTER (WHERE age > 0)) AS past"
                ),
            )
        )

    reads = read_table(spark, source, "meter_reads").filter(col("reading_year") <= year)
    examples = materialize(
        _build_forecast_examples(apply_to_monthly_use(reads, build_histories))
    )
    estimate = fit_robust_regression(
        examples, _FORECAST_FEATURES, col("known_use"), fallback=col("last_quarter")
    )
    predicted = use_from_log(estimate).alias("predicted_use")
    return examples.filter("age = 0").select(
        *ACCOUNT, "carried_use", "actual_use", predicted
    )


def _build_forecast_examples(histories: DataFrame) -> DataFrame:
    """Build features for the billing month (``age`` 0) and the two training months, labelled with ``known_use``."""
    lookback_usage = {
        name: expr(f"sort_array(filter(past, m -> m.age - age IN {lags}).use)")
        for name, lags in _LOOKBACK_MONTHS.items()
    }
    return (
        histories.selectExpr("*", "explode(array(0, 1, 12)) AS age")
        .selectExpr(
            "*",
            "get(filter(past, m -> m.age = age), 0).use AS known_use",
            "get(filter(past, m -> m.age > age), 0).use AS last_use",
            "if(age = 1, 0, 1) AS is_same_period",
        )
        .filter("last_use IS NOT NULL")
        .withColumns(lookback_usage)
        .withColumns(
            {
                name: coalesce(median_of_sorted(name), "last_use")
                for name in _LOOKBACK_MONTHS
            }
        )
        .drop("past")
    )


def winter_average_estimate(
    spark: SparkSession,
    source: Source,
    *,
    run_date: str = DEFAULT_RUN_DATE,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate a winter average for each metered residential account, for use when none is stored.

    Features come from meter reads and premises data. Every fifth customer is held out of training for evaluation.
    """
    year = parse_run_date(run_date).year
    tables = Tables(spark, source, rules)
    reads = tables["meter_reads"].filter("consumption IS NOT NULL")
    residential_accounts = join_accounts_to_premises(tables).filter(
        col("unit_type") == RESIDENTIAL
    )
    read_averages = reads.groupBy(*ACCOUNT).agg(
        avg(log_use("consumption")).alias("per_read")
    )
    winter_reads = reads.filter(col("reading_period").isin(*WINTER_PERIODS))
    # A missing usage level falls back to the next broader aggregate.
    level_columns = ["winter_mean", "winter_median", "all_winters", "per_read"]
    features_df = materialize(
        residential_accounts.join(read_averages, ACCOUNT)
        .join(
            apply_to_monthly_use(
                winter_reads, lambda df: _compute_winter_levels(df, year)
            ),
            ACCOUNT,
            "left",
        )
        .join(get_year_end_averages(tables["winter_averages"], year), ACCOUNT, "left")
        .select(
            *ACCOUNT,
            col("winter_average").alias("stored_average"),
            is_held_out("cust_no").alias("held_out"),
            upper("category").contains("MULTI").cast("int").alias("is_multi_family"),
            *(
                coalesce(*level_columns[index:]).alias(name)
                for index, name in enumerate(level_columns)
            ),
        )
    )
    examples = features_df.filter("NOT held_out AND stored_average > 0")
    estimate = fit_robust_regression(
        examples,
        _WINTER_FEATURES,
        log_use("stored_average"),
        fallback=col("winter_median"),
    )
    return features_df.select(
        *ACCOUNT, "stored_average", "held_out", use_from_log(estimate).alias("estimate")
    )


def _compute_winter_levels(monthly_usage: DataFrame, year: int) -> DataFrame:
    """Compute each account's log usage levels for the given year's winter and across all winters."""
    target_winter_usage = when(winter_year() == year, col("monthly_use"))

    def log_median(usage: Column) -> Column:
        return median_of_sorted(sort_array(collect_list(log_use(usage))))

    return monthly_usage.groupBy(*ACCOUNT).agg(
        log_use(avg(target_winter_usage)).alias("winter_mean"),
        log_median(target_winter_usage).alias("winter_median"),
        log_median(col("monthly_use")).alias("all_winters"),
    )
