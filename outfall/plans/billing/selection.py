"""Select the sewer and water accounts included in a billing run."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from outfall.config import DEFAULT_RULES, BillingRules, Cycles
from outfall.functions.keys import account_id, address_key, service_address
from outfall.functions.rules import (
    billing_type,
    in_cycles,
    is_active,
    is_irrigation,
    is_open,
    is_sewer_code,
    is_water_code,
    unit_type,
)
from outfall.operators.joins import salted_join, splittable_join
from outfall.sources.schemas import ACCOUNT
from outfall.sources.tables import Source, Tables

RATE_ROW_COLUMNS = [
    "account_id",
    "billing_cycle",
    "service_code",
    "service_address",
    "address_key",
    "city",
    "state",
    "zip",
    "category",
]


def premises(lots: DataFrame, rules: BillingRules = DEFAULT_RULES) -> DataFrame:
    """Return one row per lot with its formatted address, address join key, classification and irrigation flag."""
    address_col = service_address()
    unit_type_col = unit_type(rules=rules)
    derived_columns = {
        "service_address": address_col,
        "address_key": address_key(address_col),
        "unit_type": unit_type_col,
        "billing_type": billing_type(unit_type_col),
        "irrigation": is_irrigation(rules=rules),
    }
    return lots.withColumns(derived_columns).selectExpr(
        "lot_no",
        "trim(city) AS city",
        "trim(state) AS state",
        "trim(zip) AS zip",
        "misc_2 AS category",
        *derived_columns
    )


def join_accounts_to_premises(tables: Tables, how: str = "inner") -> DataFrame:
    """Join deduplicated accounts of any status to their premises.

    A ``left`` join keeps accounts with no matching lot, leaving ``has_lot`` null.
    """
    lots = premises(tables["lots"], tables.rules).withColumn("has_lot", lit(True))
    return splittable_join(tables["accounts"].distinct(), lots, ["lot_no"], how)


def get_account_unit_types(tables: Tables) -> DataFrame:
    """Return one row per account whose premises have a non-null ``unit_type``."""
    return (
        join_accounts_to_premises(tables)
        .filter("unit_type IS NOT NULL")
        .selectExpr(*ACCOUNT, "unit_type")
    )


def filter_billed_accounts(
    accounts: DataFrame, cycles: Cycles, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Filter the account master to active accounts in the given billing cycles."""
    return accounts.filter(
        is_active(rules=rules) & in_cycles(rules.run_cycles(cycles))
    ).drop("acct_status")


def filter_open_rates(rates: DataFrame, code_predicate: Column) -> DataFrame:
    """Return the rate rows that have no end date and satisfy ``code_predicate``."""
    return rates.filter(is_open() & code_predicate).drop("rate_final_date")


def get_served_accounts(tables: Tables, cycles: Cycles) -> DataFrame:
    """Return one row per billed account that has a matching lot and an open sewer or water rate.

    In addition to the account and premises columns, each row contains:

    - ``has_sewer``: whether the account has an open sewer rate.
    - ``water_rows``: its row count in :func:`water_accounts`, or 0 if its ID cannot be
      formatted. The report counts an account's consumption that many times, so using the count as a
      weight gives the same totals without fanning out the history tables.
    - ``is_sewer_only``: whether it has sewer service and no water rows.

    Accounts and rates are unioned and aggregated instead of joined, so partial aggregation
    collapses duplicates in either table before the shuffle.
    """
    is_sewer = is_sewer_code(rules=tables.rules)
    is_water = is_water_code(rules=tables.rules)
    rates = filter_open_rates(tables["service_rates"], is_sewer | is_water)
    rates = rates.withColumns({"is_sewer": is_sewer, "is_water": is_water})
    account_services = (
        filter_billed_accounts(tables["accounts"], cycles, tables.rules)
        .unionByName(rates, allowMissingColumns=True)
        .groupBy(*ACCOUNT)
        .agg(
            expr("max(lot_no) AS lot_no"),
            expr("max(billing_cycle) AS billing_cycle"),
            expr("count_if(is_sewer) > 0 AS has_sewer"),
            expr("count(billing_cycle) * count_if(is_water) AS water_rows"),
        )
        .filter("has_sewer OR water_rows > 0")
        .withColumn("account_id", account_id())
    )
    return (
        splittable_join(
            account_services, premises(tables["lots"], tables.rules), ["lot_no"]
        )
        .withColumn(
            "water_rows",
            expr("if(account_id IS NOT NULL AND NOT irrigation, water_rows, 0)"),
        )
        .withColumn("is_sewer_only", expr("has_sewer AND water_rows = 0"))
    )


def get_contributing_water_accounts(tables: Tables, cycles: Cycles) -> DataFrame:
    """Return one row per served account whose water consumption counts towards sewer bills."""
    return get_served_accounts(tables, cycles).filter("water_rows > 0")


def get_sewer_rate_rows(tables: Tables, cycles: Cycles) -> DataFrame:
    """Return the rows of :func:`sewer_accounts` with all account and premises columns."""
    return _get_rate_rows(tables, cycles, is_sewer_code(rules=tables.rules))


def get_water_rate_rows(tables: Tables, cycles: Cycles) -> DataFrame:
    """Return the rows of :func:`water_accounts` with all account and premises columns."""
    return _get_rate_rows(tables, cycles, is_water_code(rules=tables.rules)).filter(
        "NOT irrigation"
    )


def sewer_accounts(
    spark: SparkSession,
    source: Source,
    *,
    cycles: Cycles = None,
    rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the active sewer accounts in the given cycles, one row per open sewer rate.

    Duplicate account or rate rows fan out in the join, and accounts with no matching lot are dropped.
    """
    return get_sewer_rate_rows(Tables(spark, source, rules), cycles).selectExpr(
        *RATE_ROW_COLUMNS
    )


def water_accounts(
    spark: SparkSession,
    source: Source,
    *,
    cycles: Cycles = None,
    rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the active water accounts in the given cycles, one row per open water rate, excluding irrigation lots.

    Lots with a null irrigation marker are also excluded because they are not known to drain to the sewer.
    """
    return get_water_rate_rows(Tables(spark, source, rules), cycles).selectExpr(
        *RATE_ROW_COLUMNS
    )


def _get_rate_rows(tables: Tables, cycles: Cycles, code_predicate: Column) -> DataFrame:
    billed_accounts = filter_billed_accounts(tables["accounts"], cycles, tables.rules)
    accounts = splittable_join(
        billed_accounts, premises(tables["lots"], tables.rules), ["lot_no"]
    )
    rates = filter_open_rates(tables["service_rates"], code_predicate)
    return salted_join(rates, accounts, ACCOUNT).withColumn("account_id", account_id())
