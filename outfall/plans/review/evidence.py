"""Supporting detail for the report's account links and totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, datediff, expr, upper, when, year

from outfall.config import (
    DEFAULT_RULES,
    DEFAULT_RUN_DATE,
    MONTHLY_FLOW,
    BillingRules,
    Cycles,
    parse_run_date,
)
from outfall.functions.periods import date_literal
from outfall.functions.rules import as_total
from outfall.functions.text import null_if_empty
from outfall.operators.joins import splittable_join, tiled_join
from outfall.operators.lists import concat_distinct_sorted
from outfall.plans.billing.links import Links
from outfall.plans.billing.measures import (
    get_last_read_times,
    latest_flow,
    sum_winter_averages,
)
from outfall.plans.billing.selection import premises, get_served_accounts
from outfall.sources.schemas import ACCOUNT
from outfall.sources.scratch import Scratch
from outfall.sources.stored import Output, overwrite_table
from outfall.sources.tables import Source, Tables


def sewer_water_links(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    cycles: Cycles = None,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per sewer-only account and linked water account, with lot, customer and city match flags.

    Writes the table ``sewer_water_links``, an exploded form of the report's account list that avoids large cells.
    """
    with Scratch(spark) as scratch:
        links = Links.by_address(
            Tables(spark, source, rules), cycles, scratch, carrying=["lot_no", "city"]
        )
        sewer = links.sewer_only().selectExpr(
            *ACCOUNT, "address_key", "lot_no", "upper(city) AS city"
        )
        water = links.water().selectExpr(
            "address_key",
            "account_id AS water_account_id",
            "cust_no AS water_cust_no",
            "lot_no AS water_lot_no",
            "upper(city) AS water_city",
        )
        linked_pairs = tiled_join(sewer, water, ["address_key"]).selectExpr(
            *ACCOUNT,
            "water_account_id",
            "address_key",
            "lot_no = water_lot_no AS same_lot",
            "cust_no = water_cust_no AS same_customer",
            "city = water_city AS same_city",
        )
        return overwrite_table(linked_pairs, output, "sewer_water_links")


def report_total_breakdown(
    spark: SparkSession,
    source: Source,
    *,
    cycles: Cycles = None,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each linked water account's contributions to its address totals.

    Summing the two contributions by ``address_key`` gives the report's monthly and winter totals.
    """
    tables = Tables(spark, source, rules)
    links = Links.by_address(tables, cycles)
    water = links.scratch.save(
        links.linked_water().selectExpr(
            *ACCOUNT, "account_id", "address_key", "water_rows"
        )
    )
    return (
        water.join(latest_flow(tables["meter_reads"], water), ACCOUNT, "left")
        .join(sum_winter_averages(tables["winter_averages"]), ACCOUNT, "left")
        .selectExpr(
            "account_id",
            "address_key",
            "water_rows",
            "last_read_dt",
            "latest_flow",
            "winter_sum",
        )
        .withColumns(
            {
                "flow_contribution": as_total(expr("water_rows * latest_flow")),
                "winter_contribution": as_total(expr("water_rows * winter_sum")),
            }
        )
    )


def latest_read_freshness(
    spark: SparkSession,
    source: Source,
    *,
    cycles: Cycles = None,
    run_date: str = DEFAULT_RUN_DATE,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the age of the latest read for each water account used in monthly-flow bills.

    ``finding`` is NEVER_READ, FUTURE (after the run date), STALE (before the run's year) or CURRENT.
    """
    as_of_date = parse_run_date(run_date)
    tables = Tables(spark, source, rules)
    links = Links.by_address(tables, cycles)
    dependent_counts = (
        links.sewer_only(MONTHLY_FLOW)
        .groupBy("address_key")
        .agg(count("*").alias("dependent_accounts"))
    )
    age_days = datediff(date_literal(as_of_date), col("last_read_dt").cast("date"))
    finding = (
        when(age_days.isNull(), "NEVER_READ")
        .when(age_days < 0, "FUTURE")
        .when(year("last_read_dt") < as_of_date.year, "STALE")
        .otherwise("CURRENT")
    )
    return (
        splittable_join(links.water(), dependent_counts, ["address_key"])
        .join(get_last_read_times(tables["meter_reads"]), ACCOUNT, "left")
        .select(
            "account_id",
            "dependent_accounts",
            "last_read_dt",
            age_days.alias("age_days"),
            finding.alias("finding"),
        )
    )


def cross_city_addresses(
    spark: SparkSession,
    source: Source,
    *,
    cycles: Cycles = None,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Find street addresses that occur in multiple cities, where the report links accounts at different locations."""
    tables = Tables(spark, source, rules)
    lot_counts_by_city = (
        premises(tables["lots"])
        .filter("address_key IS NOT NULL")
        .groupBy("address_key", null_if_empty(upper("city")).alias("city"))
        .agg(count("*").alias("lot_count"))
        .withColumn("city_count", expr("if(city IS NULL, 0L, 1L)"))
    )
    addresses = concat_distinct_sorted(
        lot_counts_by_city,
        ["address_key"],
        "city",
        "cities",
        summing=["city_count", "lot_count"],
    )
    account_counts = (
        get_served_accounts(tables, cycles)
        .groupBy("address_key")
        .agg(
            expr("count_if(is_sewer_only) AS sewer_only_count"),
            expr("count_if(water_rows > 0) AS water_count"),
        )
    )
    return (
        addresses.filter("city_count > 1")
        .join(account_counts, "address_key", "left")
        .fillna(0)
    )
