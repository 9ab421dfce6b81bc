"""Meter read and winter average histories of the selected water accounts, and their totals per address."""

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    expr,
    lag,
    least,
    lit,
    months_between,
    trunc,
    when,
)

from outfall.config import (
    DEFAULT_RULES,
    DEFAULT_RUN_DATE,
    MONTHLY_FLOW,
    BillingRules,
    Cycles,
    parse_run_date,
)
from outfall.functions.periods import date_literal, in_year
from outfall.functions.rules import as_total
from outfall.operators.joins import salted_join, splittable_join
from outfall.plans.billing.links import Links
from outfall.plans.billing.measures import (
    MEASUREMENT_COLUMNS,
    deduplicate_measurements,
    latest_flow,
    get_latest_reads_for_accounts,
)
from outfall.plans.billing.selection import (
    get_contributing_water_accounts,
    get_water_rate_rows,
)
from outfall.sources.schemas import ACCOUNT, METER
from outfall.sources.scratch import materialize
from outfall.sources.tables import Source, Tables


def winter_history(
    spark: SparkSession,
    source: Source,
    *,
    cycles: Cycles = None,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Return all stored winter averages for the selected water accounts, repeated per water rate row."""
    history = _join_history_to_water_rows(
        Tables(spark, source, rules), "winter_averages", cycles
    )
    return history.selectExpr(
        "account_id", "service_address", "winter_average", "effective_date"
    )


def water_meter_reads(
    spark: SparkSession,
    source: Source,
    *,
    cycles: Cycles = None,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Return all meter reads for the selected water accounts, repeated per water rate row."""
    history = _join_history_to_water_rows(
        Tables(spark, source, rules), "meter_reads", cycles
    )
    return history.selectExpr(
        "account_id",
        *MEASUREMENT_COLUMNS,
        "read_dt",
        "ub_meter_con_id",
        "service_address",
    )


def latest_reads(
    spark: SparkSession,
    source: Source,
    *,
    cycles: Cycles = None,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each selected water account's latest reads, keeping ties with distinct measurements."""
    water, measurements = _get_water_rows_and_latest_reads(
        Tables(spark, source, rules), cycles
    )
    return splittable_join(measurements, water, ACCOUNT).selectExpr(
        "account_id", *MEASUREMENT_COLUMNS, "read_dt", "service_address"
    )


def address_monthly_flow(
    spark: SparkSession,
    source: Source,
    *,
    cycles: Cycles = None,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Sum the latest metered consumption by address, counting each water account once per water rate row."""
    water, measurements = _get_water_rows_and_latest_reads(
        Tables(spark, source, rules), cycles
    )
    return _group_by_address(
        water, measurements.groupBy(*ACCOUNT).agg(expr("sum(consumption) AS flow"))
    ).agg(
        expr("count(*) AS account_count"),
        expr("sum(water_rows) AS water_rows"),
        as_total(expr("sum(water_rows * flow)")).alias("monthly_flow"),
    )


def address_winter_total(
    spark: SparkSession,
    source: Source,
    *,
    cycles: Cycles = None,
    run_date: str = DEFAULT_RUN_DATE,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Sum the stored winter averages by address, both across all years and for the run year only."""
    in_billing_year = in_year("effective_date", parse_run_date(run_date).year)
    tables = Tables(spark, source, rules)
    account_totals = (
        tables["winter_averages"]
        .groupBy(*ACCOUNT)
        .agg(
            F.sum("winter_average").alias("all_years"),
            F.sum(when(in_billing_year, col("winter_average"))).alias("billing_year"),
        )
    )
    return _group_by_address(
        get_contributing_water_accounts(tables, cycles), account_totals
    ).agg(
        as_total(expr("sum(water_rows * all_years)")).alias("winter_total"),
        as_total(expr("sum(water_rows * billing_year)")).alias("year_total"),
    )


def monthly_flow_backfill(
    spark: SparkSession,
    source: Source,
    *,
    cycles: Cycles = None,
    run_date: str = DEFAULT_RUN_DATE,
    months: int = 36,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Backfill the billable flow of each linked monthly-flow address for past billing dates.

    Billing dates are the first days of the ``months`` months ending with the run month. A read is effective
    from the next billing date until a later read supersedes it. Accounts and lots use their current state.
    """
    last_billing_date = trunc(date_literal(parse_run_date(run_date)), "month")
    tables = Tables(spark, source, rules)
    links = Links.by_address(tables, cycles)
    water = links.linked_water(MONTHLY_FLOW)

    # Billing dates are expressed as month offsets counting back from the last one (offset 0).
    read_month = trunc(col("read_dt").cast("date"), "month")
    first_billed_offset = months_between(last_billing_date, read_month).cast("int") - 1
    reads = tables["meter_reads"].filter(
        col("read_dt") < last_billing_date.cast("timestamp_ntz")
    )
    reads = reads.withColumn("since", least(first_billed_offset, lit(months - 1)))
    flows = latest_flow(reads, links.metered, [*ACCOUNT, "since"])
    superseded_offset = lag("since", default=-1).over(
        Window.partitionBy(*ACCOUNT).orderBy("since")
    )
    effective_flows = (
        flows.withColumn("until", superseded_offset + 1)
        .join(water, ACCOUNT)
        .selectExpr(
            "address_key",
            "explode(sequence(until, since)) AS back",
            "water_rows * latest_flow AS flow",
        )
    )
    date_spine = (
        water.select("address_key")
        .distinct()
        .selectExpr("*", f"explode(sequence(0, {months - 1})) AS back")
    )
    return (
        effective_flows.unionByName(date_spine, allowMissingColumns=True)
        .groupBy(
            add_months(last_billing_date, -col("back")).alias("billing_date"),
            "address_key",
        )
        .agg(as_total(F.sum("flow")).alias("monthly_flow"))
    )


def _join_history_to_water_rows(
    tables: Tables, history_table: str, cycles: Cycles
) -> DataFrame:
    """Join a history table to the water rate rows.

    The rate rows are materialized so Spark has accurate size statistics and never picks the history as the build side.
    """
    water_rates = get_water_rate_rows(tables, cycles).filter("account_id IS NOT NULL")
    lookup = materialize(
        water_rates.selectExpr(*ACCOUNT, "account_id", "service_address")
    )
    return salted_join(tables[history_table], lookup, ACCOUNT)


def _get_water_rows_and_latest_reads(
    tables: Tables, cycles: Cycles
) -> tuple[DataFrame, DataFrame]:
    accounts = get_contributing_water_accounts(tables, cycles)
    water = materialize(
        accounts.selectExpr(
            *ACCOUNT, "account_id", "service_address", "address_key", "water_rows"
        )
    )
    return water, deduplicate_measurements(
        get_latest_reads_for_accounts(tables["meter_reads"].drop(METER), water)
    )


def _group_by_address(water: DataFrame, account_totals: DataFrame) -> GroupedData:
    return (
        water.filter("address_key IS NOT NULL")
        .join(account_totals, ACCOUNT, "left")
        .groupBy("address_key")
    )
