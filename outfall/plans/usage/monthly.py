"""Monthly usage per account, the base dataset for all usage analysis."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, lead, upper

from outfall.config import DEFAULT_RULES, UNKNOWN, BillingRules
from outfall.functions.periods import month_index
from outfall.functions.rules import as_total
from outfall.functions.text import null_if_empty
from outfall.operators.skew import (
    Plan,
    aggregate_distinct_rows,
    estimate_partition_count,
)
from outfall.plans.billing.selection import join_accounts_to_premises
from outfall.session import SHUFFLE_PARTITIONS, overriding
from outfall.sources.schemas import ACCOUNT
from outfall.sources.scratch import materialize
from outfall.sources.stored import Output, overwrite_table
from outfall.sources.tables import Source, Tables

MONTH_KEY = ["reading_year", "reading_period"]


def filter_valid_reads(reads: DataFrame) -> DataFrame:
    """Keep reads with an account key, a valid billing month and non-null consumption."""
    return reads.dropna(subset=[*ACCOUNT, "reading_year", "consumption"]).filter(
        "reading_period BETWEEN 1 AND 12"
    )


def apply_to_monthly_use(
    reads: DataFrame, plan: Plan, *, one_probe: bool = False
) -> DataFrame:
    """Aggregate valid reads to one row per account and billing month, then apply a per-account plan.

    Each row has ``month`` (a :func:`month_index`) and ``monthly_use`` (the sum of deduplicated reads).
    The plan's windows and aggregations by account need no additional shuffle, and process at most one
    row per account and calendar month. For ``one_probe``, see :func:`aggregate_distinct_rows`.
    """
    group_keys = [*ACCOUNT, *MONTH_KEY]
    month_window = Window.partitionBy(*group_keys).orderBy("consumption")

    def aggregate_with_window(df: DataFrame) -> DataFrame:
        running_sum = F.sum("consumption").over(
            month_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        sums = df.withColumns(
            {
                "monthly_use": running_sum,
                "following": lead("consumption").over(month_window),
            }
        )
        return plan(
            sums.filter("following IS NULL").select(
                *group_keys, "monthly_use", month_index().alias("month")
            )
        )

    def aggregate_with_group_by(df: DataFrame) -> DataFrame:
        monthly_df = df.groupBy(*group_keys).agg(
            expr("sum(consumption) AS monthly_use")
        )
        return plan(monthly_df.withColumn("month", month_index()))

    # Put these columns first so the window sum can reuse the deduplication sort.
    sort_columns = [*group_keys, "consumption"]
    valid_reads = filter_valid_reads(reads).select(
        *sort_columns, *reads.drop(*sort_columns).columns
    )
    return aggregate_distinct_rows(
        valid_reads,
        ACCOUNT,
        aggregate_with_window,
        aggregate_with_group_by,
        one_probe=one_probe,
    )


def account_monthly_use(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Compute water usage, read count and meter count per account and billing month.

    The billing month comes from the read's period and year, never its date. Writes the table ``account_monthly_use``.
    Reads are grouped by account and month, so a large account needs a separate scan only if a single month is skewed.
    """
    group_keys = [*ACCOUNT, *MONTH_KEY]

    def aggregate_by_month(
        df: DataFrame, meter_count_expr: str = "count(DISTINCT ub_meter_con_id)"
    ) -> DataFrame:
        return df.groupBy(*group_keys).agg(
            expr("sum(consumption) AS monthly_use"),
            expr("count(*) AS read_count"),
            expr(f"{meter_count_expr} AS meter_count"),
            expr("max(read_dt) AS last_read_dt"),
        )

    def aggregate_with_window(df: DataFrame) -> DataFrame:
        # Nulls sort first, so counting changes in meter ID gives the distinct count and avoids two hash tables.
        prev_meter = lag("ub_meter_con_id").over(
            Window.partitionBy(*group_keys).orderBy("ub_meter_con_id")
        )
        return aggregate_by_month(
            df.withColumn("previous", prev_meter),
            "count_if(ub_meter_con_id IS DISTINCT FROM previous)",
        )

    reads = filter_valid_reads(Tables(spark, source)["meter_reads"])
    # Put these columns first so the deduplication sort also orders rows by meter.
    projected_reads = reads.select(
        *group_keys, "ub_meter_con_id", "consumption", "read_dt"
    )
    monthly_df = aggregate_distinct_rows(
        projected_reads,
        group_keys,
        aggregate_with_window,
        aggregate_by_month,
        one_probe=True,
    )
    return overwrite_table(monthly_df, output, "account_monthly_use")


def use_trend_by_city(
    spark: SparkSession, source: Source, *, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Compute water usage per city, unit type and month, with the prior year's total for the same month."""
    tables = Tables(spark, source, rules)
    locations = _get_account_locations(tables)
    enriched_df = apply_to_monthly_use(
        tables["meter_reads"], lambda df: df.join(locations, ACCOUNT, "left")
    )
    prior_year_window = (
        Window.partitionBy("city", "unit_type", "reading_period")
        .orderBy(col("reading_year").cast("bigint"))
        .rangeBetween(-1, -1)
    )
    return (
        enriched_df.fillna(UNKNOWN, ["city", "unit_type"])
        .groupBy("city", "unit_type", *MONTH_KEY)
        .agg(
            count("*").alias("account_count"),
            as_total(F.sum("monthly_use")).alias("total_use"),
        )
        .withColumn("prior_year_use", F.max("total_use").over(prior_year_window))
    )


def _get_account_locations(tables: Tables) -> DataFrame:
    """Return each account's city and unit type, materialized in bounded partitions if too large for one task."""
    locations = join_accounts_to_premises(tables).select(
        *ACCOUNT, null_if_empty(upper("city")).alias("city"), "unit_type"
    )
    num_partitions = estimate_partition_count(
        tables["accounts"].select("lot_no").union(tables["lots"].select("lot_no"))
    )
    if not num_partitions:
        return locations
    no_coalesce_conf = {
        SHUFFLE_PARTITIONS: str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overriding(tables.spark, no_coalesce_conf):
        return materialize(locations).repartition(num_partitions, *ACCOUNT)
