"""Extracts of the sewer accounts at each stage of the report pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from outfall.config import (
    DEFAULT_RULES,
    DEFAULT_RUN_DATE,
    MONTHLY_FLOW,
    WINTER_AVERAGE,
    BillingRules,
    Cycles,
    parse_run_date,
)
from outfall.operators.joins import splittable_join
from outfall.plans.billing.links import Links
from outfall.plans.billing.own_use import (
    filter_self_metered,
    with_latest_consumption,
    with_year_averages,
    get_year_averages_by_address,
)
from outfall.plans.billing.report import build_billable_rows, with_water_status
from outfall.plans.billing.selection import get_served_accounts, sewer_accounts
from outfall.sources.schemas import ACCOUNT, METER
from outfall.sources.stored import Output, overwrite_table
from outfall.sources.tables import Source, Tables


def export_sewer_accounts(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    cycles: Cycles = None,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the selected sewer rows to the ``sewer_accounts`` table for downstream use."""
    return overwrite_table(
        sewer_accounts(spark, source, cycles=cycles, rules=rules),
        output,
        "sewer_accounts",
    )


def own_water_lookup(
    spark: SparkSession,
    source: Source,
    *,
    cycles: Cycles = None,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each selected sewer account, with its own ID if it is also a selected water account."""
    return _get_sewer_accounts(Tables(spark, source, rules), cycles).selectExpr(
        *ACCOUNT, "own_water_account"
    )


def sewer_only_flags(
    spark: SparkSession,
    source: Source,
    *,
    cycles: Cycles = None,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Flag each selected sewer account as Y if it has no water service of its own, otherwise N."""
    accounts = _get_sewer_accounts(Tables(spark, source, rules), cycles)
    return accounts.selectExpr(
        *ACCOUNT, "account_id", "own_water_account", "sewer_only"
    )


def sewer_only_accounts(
    spark: SparkSession,
    source: Source,
    *,
    cycles: Cycles = None,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the selected sewer accounts that are not also selected water accounts."""
    accounts = _get_sewer_accounts(Tables(spark, source, rules), cycles).filter(
        "is_sewer_only"
    )
    return accounts.selectExpr(*ACCOUNT, "account_id", "service_address")


def sewer_billing_types(
    spark: SparkSession,
    source: Source,
    *,
    cycles: Cycles = None,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each selected sewer account with the billing type derived from its category."""
    accounts = _get_sewer_accounts(Tables(spark, source, rules), cycles)
    return accounts.selectExpr(*ACCOUNT, "category", "unit_type", "billing_type")


def sewer_account_links(
    spark: SparkSession,
    source: Source,
    *,
    cycles: Cycles = None,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each selected sewer account with its own ID if it has water, else the water accounts at its address."""
    links = Links.by_address(
        Tables(spark, source, rules), cycles, carrying=["service_address"]
    )
    accounts_with_links = links.with_lists(links.served.filter("has_sewer"))
    return accounts_with_links.selectExpr(
        *ACCOUNT, "service_address", "linked_water_accounts"
    )


def address_year_averages(
    spark: SparkSession,
    source: Source,
    *,
    cycles: Cycles = None,
    run_date: str = DEFAULT_RUN_DATE,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Return sewer accounts whose address has winter averages in the run year, with the minimum and maximum."""
    tables = Tables(spark, source, rules)
    links = Links.by_address(tables, cycles)
    averages = get_year_averages_by_address(
        links, tables["winter_averages"], parse_run_date(run_date).year
    )
    accounts = links.served.filter("has_sewer").selectExpr(*ACCOUNT, "address_key")
    ranges = averages.groupBy("address_key").agg(
        F.min("measured").alias("lowest"), F.max("measured").alias("highest")
    )
    return splittable_join(accounts, ranges, ["address_key"]).selectExpr(
        *accounts.columns, "lowest", "highest"
    )


def own_winter_averages(
    spark: SparkSession,
    source: Source,
    *,
    cycles: Cycles = None,
    run_date: str = DEFAULT_RUN_DATE,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Return all sewer accounts, joining self-metered residential ones to their address's run-year winter averages."""
    tables = Tables(spark, source, rules)
    links = Links.by_address(tables, cycles)
    residential, other_accounts = _split_by_own_water(links, WINTER_AVERAGE)
    with_averages = with_year_averages(
        residential,
        get_year_averages_by_address(
            links, tables["winter_averages"], parse_run_date(run_date).year
        ),
    )
    all_accounts = with_averages.unionByName(other_accounts, allowMissingColumns=True)
    return all_accounts.selectExpr(
        *ACCOUNT, "billing_type", "measured AS winter_average"
    )


def own_latest_flows(
    spark: SparkSession,
    source: Source,
    *,
    cycles: Cycles = None,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Return all sewer accounts, joining self-metered commercial ones to their distinct latest reads."""
    tables = Tables(spark, source, rules)
    links = Links.by_address(tables, cycles)
    commercial, other_accounts = _split_by_own_water(links, MONTHLY_FLOW)
    latest_reads = links.latest_reads(
        tables["meter_reads"].drop(METER), filter_self_metered(links)
    )
    with_consumption = with_latest_consumption(commercial, latest_reads)
    all_accounts = with_consumption.unionByName(
        other_accounts, allowMissingColumns=True
    )
    return all_accounts.selectExpr(*ACCOUNT, "billing_type", "measured AS consumption")


def account_billable_use(
    spark: SparkSession,
    source: Source,
    *,
    cycles: Cycles = None,
    run_date: str = DEFAULT_RUN_DATE,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each sewer account's billable consumption, without the listings' address and rate columns."""
    tables = Tables(spark, source, rules)
    links = Links.by_address(tables, cycles)
    linked_rows, self_metered_rows = build_billable_rows(
        _project_sewer_accounts(links), links, tables, parse_run_date(run_date).year
    )
    billable_rows = with_water_status(linked_rows.unionByName(self_metered_rows))
    return billable_rows.selectExpr(
        *ACCOUNT, "sewer_only", "billing_type", "billable_consumption"
    )


def _get_sewer_accounts(tables: Tables, cycles: Cycles) -> DataFrame:
    return with_water_status(get_served_accounts(tables, cycles).filter("has_sewer"))


def _project_sewer_accounts(links: Links) -> DataFrame:
    accounts = links.served.filter("has_sewer")
    return accounts.selectExpr(
        *ACCOUNT, "account_id", "address_key", "billing_type", "is_sewer_only"
    )


def _split_by_own_water(links: Links, billing_type: str) -> tuple[DataFrame, DataFrame]:
    """Split sewer accounts into those with their own water service and the given billing type, and the rest."""
    accounts = _project_sewer_accounts(links)
    predicate = ~col("is_sewer_only") & col("billing_type").eqNullSafe(billing_type)
    return accounts.filter(predicate), accounts.filter(~predicate)
