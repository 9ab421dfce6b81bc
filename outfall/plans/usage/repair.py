"""Imputation of missing and anomalous usage to give each account a gap-free monthly series for billing."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    last,
    lead,
    size,
    sort_array,
    when,
)

from outfall.config import InvalidParameter, parse_month
from outfall.functions.periods import period_of_index, year_of_index
from outfall.functions.statistics import median_of_sorted
from outfall.plans.usage.monthly import apply_to_monthly_use
from outfall.plans.usage.patterns import is_spike
from outfall.sources.schemas import ACCOUNT
from outfall.sources.stored import Output, overwrite_table
from outfall.sources.tables import Source, read_table


def monthly_use_repair(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    first_month: str = "2021-09",
    last_month: str = "2024-08",
) -> DataFrame:
    """Build each account's monthly usage series, from its first to its last month with reads in the range.

    A month's ``status`` is MISSING, NEGATIVE, SPIKE or OK. For non-OK months, ``repaired_use`` is linearly
    interpolated between the nearest OK months. It takes the nearest OK value if only one side has one, and is null
    if neither does. Writes the table ``monthly_use_repair``.
    """
    start = parse_month(first_month)
    end = parse_month(last_month)
    if start > end:
        raise InvalidParameter(
            f"the first month {first_month} is after the last, {last_month}"
        )
    in_range = col("month").between(
        *(12 * bound.year + bound.month - 1 for bound in (start, end))
    )
    # Include the year before the range, which is needed for the spike baseline.
    reads = read_table(spark, source, "meter_reads").filter(
        col("reading_year").between(start.year - 1, end.year)
    )

    def repair_series(monthly_df: DataFrame) -> DataFrame:
        return _impute_monthly_use(
            _with_unread_months(
                _with_adjacent_valid_months(
                    _classify_months(monthly_df).filter(in_range)
                )
            )
        )

    return overwrite_table(
        apply_to_monthly_use(reads, repair_series, one_probe=True),
        output,
        "monthly_use_repair",
    )


def _account_month_window() -> Window:
    return Window.partitionBy(*ACCOUNT).orderBy("month")


def _classify_months(monthly_df: DataFrame) -> DataFrame:
    trailing_usage = sort_array(
        collect_list("monthly_use").over(_account_month_window().rangeBetween(-12, -1))
    )
    status = (
        when(col("monthly_use") < 0, "NEGATIVE")
        .when(is_spike(), "SPIKE")
        .otherwise("OK")
    )
    return (
        monthly_df.withColumn("earlier", trailing_usage)
        .withColumns(
            {
                "baseline": median_of_sorted("earlier"),
                "baseline_months": size("earlier"),
            }
        )
        .select(*ACCOUNT, "month", "monthly_use", status.alias("status"))
    )


def _with_adjacent_valid_months(monthly_df: DataFrame) -> DataFrame:
    """Add the latest OK month at or before each row, the next OK month, and the next month with reads.

    Missing months share the adjacent OK months of the preceding row, so they need no additional sort.
    """
    valid_month = expr(
        "if(status = 'OK', struct(month, CAST(monthly_use AS double) AS use), NULL)"
    )
    running_window = _account_month_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly_df.withColumn("good", valid_month).withColumns(
        {
            "before": last("good", ignorenulls=True).over(running_window),
            "after": expr("lead(good) IGNORE NULLS").over(_account_month_window()),
            "next_read": lead("month").over(_account_month_window()),
        }
    )


def _with_unread_months(monthly_df: DataFrame) -> DataFrame:
    return monthly_df.withColumn(
        "step", expr("explode(sequence(0, coalesce(next_read - month - 1, 0)))")
    ).selectExpr(
        *ACCOUNT,
        "month + step AS month",
        "if(step = 0, monthly_use, NULL) AS measured",
        "if(step = 0, status, 'MISSING') AS status",
        "before",
        "after",
    )


def _impute_monthly_use(monthly_df: DataFrame) -> DataFrame:
    weighted_sum = (
        "before.use * (after.month - month) + after.use * (month - before.month)"
    )
    estimate = f"coalesce(try_divide({weighted_sum}, after.month - before.month), before.use, after.use)"
    return monthly_df.select(
        *ACCOUNT,
        year_of_index("month").alias("reading_year"),
        period_of_index("month").alias("reading_period"),
        "measured",
        "status",
        expr(f"if(status = 'OK', before.use, {estimate}) AS repaired_use"),
    )
