"""Extracts that join two source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from outfall.config import DEFAULT_RULES, BillingRules, Cycles
from outfall.functions.keys import account_id
from outfall.functions.rules import is_water_code
from outfall.operators.joins import salted_join, splittable_join, with_match_flag
from outfall.plans.billing.measures import get_last_read_times, sum_winter_averages
from outfall.plans.billing.selection import (
    get_contributing_water_accounts,
    filter_open_rates,
    premises,
)
from outfall.sources.schemas import ACCOUNT
from outfall.sources.tables import Source, Tables


def account_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Join each account row to its rate rows."""
    tables = Tables(spark, source)
    return splittable_join(tables["accounts"], tables["service_rates"], ACCOUNT)


def account_lots(spark: SparkSession, source: Source) -> DataFrame:
    """Join each account row to its lot's address and category, dropping rows with no matching lot."""
    tables = Tables(spark, source)
    accounts_with_premises = splittable_join(
        tables["accounts"], premises(tables["lots"]), ["lot_no"]
    )
    return accounts_with_premises.selectExpr(
        *ACCOUNT, "lot_no", "service_address", "city", "category"
    )


def accounts_in_requested_cycles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the account rows whose billing cycle is requested in ``billing_runs``."""
    tables = Tables(spark, source)
    requested_cycles = (
        tables["billing_runs"]
        .select(explode("cycles").alias("billing_cycle"))
        .distinct()
    )
    accounts = tables["accounts"]
    return splittable_join(
        accounts, requested_cycles, ["billing_cycle"], "left_semi"
    ).select(accounts.columns)


def accounts_with_water_flag(
    spark: SparkSession, source: Source, *, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Return each account row with a flag indicating whether the account has an open water rate."""
    tables = Tables(spark, source, rules)
    water_rates = filter_open_rates(tables["service_rates"], is_water_code(rules=rules))
    return with_match_flag(tables["accounts"], water_rates, ACCOUNT, "has_water_rate")


def accounts_with_last_read(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account row with its latest read timestamp, or null if it has no reads."""
    tables = Tables(spark, source)
    return splittable_join(
        tables["accounts"], get_last_read_times(tables["meter_reads"]), ACCOUNT, "left"
    )


def accounts_with_winter_sum(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account row with the sum of its winter averages, or null (not zero) if it has none."""
    tables = Tables(spark, source)
    return splittable_join(
        tables["accounts"],
        sum_winter_averages(tables["winter_averages"]),
        ACCOUNT,
        "left",
    )


def averages_by_printed_id(
    spark: SparkSession,
    source: Source,
    *,
    cycles: Cycles = None,
    rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Join winter averages to the selected water accounts on formatted account ID, without fan-out."""
    tables = Tables(spark, source, rules)
    averages = tables["winter_averages"].select(
        account_id().alias("account_id"), "winter_average", "effective_date"
    )
    water_accounts = get_contributing_water_accounts(tables, cycles).select(
        "account_id", "billing_cycle"
    )
    return salted_join(averages, water_accounts, ["account_id"])


def reads_by_water_rate(
    spark: SparkSession, source: Source, *, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Join each read to its account's open water rate rows, showing the fan-out that multiplies totals."""
    tables = Tables(spark, source, rules)
    water_rates = filter_open_rates(tables["service_rates"], is_water_code(rules=rules))
    return salted_join(tables["meter_reads"], water_rates, ACCOUNT)
