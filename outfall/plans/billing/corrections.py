"""Report variants that correct known issues. The original report retains its existing behavior."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when

from outfall.config import (
    DEFAULT_RULES,
    DEFAULT_RUN_DATE,
    DEFAULT_USE,
    BillingRules,
    Cycles,
    validate_period,
    parse_run_date,
)
from outfall.functions.periods import date_literal, in_date_range, in_month
from outfall.functions.rules import as_total
from outfall.operators.joins import splittable_join
from outfall.plans.billing.links import Links
from outfall.plans.billing.measures import (
    MEASUREMENT_COLUMNS,
    get_latest_averages,
    sum_latest_measurements,
    get_year_end_averages,
)
from outfall.plans.billing.own_use import (
    filter_self_metered,
    with_own_use,
    get_year_averages_by_address,
)
from outfall.sources.schemas import ACCOUNT, METER
from outfall.sources.tables import Source, Tables

BILL_GROUP = ["address_key", "billing_type"]


def totals_counted_once(
    spark: SparkSession,
    source: Source,
    *,
    cycles: Cycles = None,
    run_date: str = DEFAULT_RUN_DATE,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Compare each sewer-only account's reported total with a total corrected for double counting.

    In ``corrected``, a water account counts once regardless of its number of rates, two meters with the
    same measurement both count, and only the final winter average of the run year is used.
    """
    year = parse_run_date(run_date).year
    tables = Tables(spark, source, rules)
    links = Links.by_address(tables, cycles)
    latest_reads = links.latest_reads(tables["meter_reads"], links.metered)
    reported = links.with_totals(
        links.sewer_only(), latest_reads, tables["winter_averages"]
    )

    flows = sum_latest_measurements(latest_reads, figures=[*MEASUREMENT_COLUMNS, METER])
    winter_averages = get_year_end_averages(
        tables["winter_averages"], year
    ).withColumnRenamed("winter_average", "winter_sum")
    corrected_total = as_total(F.sum("amount")).alias("corrected")
    corrected = (
        links.contributions(flows, winter_averages)
        .groupBy(*BILL_GROUP)
        .agg(corrected_total)
    )
    return (
        splittable_join(reported, corrected, BILL_GROUP, "left")
        .selectExpr(
            *ACCOUNT, "billing_type", "billable_consumption AS reported", "corrected"
        )
        .withColumn("overstated", as_total(expr("reported - corrected")))
    )


def totals_for_period(
    spark: SparkSession,
    source: Source,
    *,
    cycles: Cycles = None,
    period: int = 7,
    year: int = 2024,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute sewer-only totals from one reading period and the winter averages that took effect in that month.

    ``contributing_accounts`` is the number of ``linked_accounts`` with a value for the period.
    """
    validate_period(period)
    tables = Tables(spark, source, rules)
    links = Links.by_address(tables, cycles)
    reads = tables["meter_reads"].filter(
        (col("reading_period") == period) & (col("reading_year") == year)
    )
    averages = tables["winter_averages"].filter(
        in_month("effective_date", year, period)
    )
    return links.with_counts(
        links.with_totals(links.sewer_only(), reads, averages)
    ).selectExpr(
        *ACCOUNT,
        "billing_type",
        "linked_accounts",
        "coalesce(contributing_accounts, 0) AS contributing_accounts",
        "billable_consumption",
    )


def totals_as_of_run_date(
    spark: SparkSession,
    source: Source,
    *,
    cycles: Cycles = None,
    run_date: str = DEFAULT_RUN_DATE,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute point-in-time sewer-only totals as of the run date.

    Uses only reads from the start of the run year through the run date (inclusive), and each account's
    winter average in effect on that date. All other report rules still apply.
    """
    as_of_date = parse_run_date(run_date)
    tables = Tables(spark, source, rules)
    links = Links.by_address(tables, cycles)
    reads = tables["meter_reads"].filter(
        in_date_range("read_dt", date(as_of_date.year, 1, 1), as_of_date)
    )
    averages = get_latest_averages(
        tables["winter_averages"].filter(
            col("effective_date") <= date_literal(as_of_date)
        )
    )
    totals = links.with_totals(links.sewer_only(), reads, averages)
    return totals.selectExpr(*ACCOUNT, "billing_type", "billable_consumption")


def own_use_with_default(
    spark: SparkSession,
    source: Source,
    *,
    cycles: Cycles = None,
    run_date: str = DEFAULT_RUN_DATE,
    default_use: int = DEFAULT_USE,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Return consumption for sewer accounts with their own water service, replacing zero with ``default_use``.

    Null and negative values are left unchanged.
    """
    year = parse_run_date(run_date).year
    tables = Tables(spark, source, rules)
    links = Links.by_address(tables, cycles)
    accounts = (
        links.water()
        .filter("has_sewer AND billing_type IS NOT NULL")
        .selectExpr("account_id", *BILL_GROUP)
    )
    latest_reads = links.latest_reads(
        tables["meter_reads"].drop(METER), filter_self_metered(links)
    )
    is_zero = col("measured").eqNullSafe(0)
    return with_own_use(
        accounts,
        latest_reads,
        get_year_averages_by_address(links, tables["winter_averages"], year),
    ).select(
        "account_id",
        "billing_type",
        "measured",
        as_total(when(is_zero, default_use).otherwise(col("measured"))).alias(
            "billable_consumption"
        ),
        is_zero.alias("defaulted"),
    )


def shared_address_split(
    spark: SparkSession,
    source: Source,
    *,
    cycles: Cycles = None,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Split an address's total evenly among the sewer-only accounts that are each billed for it in full.

    Shares are truncated toward zero at four decimal places and the remainder goes to the account with
    the lowest key, so they sum exactly to the total.
    """
    tables = Tables(spark, source, rules)
    links = Links.by_address(tables, cycles)
    groups = (
        links.sewer_only()
        .groupBy(*BILL_GROUP)
        .agg(
            count("*").alias("sharing_accounts"),
            F.min(struct(*ACCOUNT)).alias("lowest"),
        )
    )
    totals = links.with_totals(groups, tables["meter_reads"], tables["winter_averages"])
    total = col("billable_consumption")
    account_count = col("sharing_accounts")
    remainder = total % expr("sharing_accounts * 0.0001")
    even_share = as_total((total - remainder) / account_count)
    share = when(struct(*ACCOUNT) == col("lowest"), even_share + remainder).otherwise(
        even_share
    )
    return splittable_join(
        links.sewer_only(), totals.filter(total.isNotNull()), BILL_GROUP
    ).select(
        *ACCOUNT,
        *BILL_GROUP,
        total.alias("address_total"),
        account_count,
        as_total(share).alias("account_share"),
    )
