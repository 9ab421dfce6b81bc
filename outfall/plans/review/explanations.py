"""Explain why an account is included in or excluded from the report, and why its total may be missing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, expr, isnotnull, isnull, when

from outfall.config import (
    DEFAULT_RULES,
    DEFAULT_RUN_DATE,
    MONTHLY_FLOW,
    BillingRules,
    Cycles,
    parse_run_date,
)
from outfall.functions.keys import account_id
from outfall.functions.periods import date_literal
from outfall.functions.rules import (
    in_cycles,
    is_active,
    is_open,
    is_sewer_code,
    is_water_code,
)
from outfall.functions.text import normalize_code
from outfall.operators.joins import splittable_join, with_match_flag
from outfall.operators.lists import concat_distinct_sorted
from outfall.plans.billing.links import Links
from outfall.plans.billing.measures import latest_flow
from outfall.plans.billing.selection import (
    get_contributing_water_accounts,
    join_accounts_to_premises,
    filter_open_rates,
    premises,
    get_served_accounts,
)
from outfall.sources.schemas import ACCOUNT
from outfall.sources.scratch import materialize
from outfall.sources.tables import Source, Tables

SELECTED = "SELECTED"


def missing_total_reasons(
    spark: SparkSession,
    source: Source,
    *,
    cycles: Cycles = None,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the first applicable reason code for each sewer-only account with a null total.

    WATER_EXCLUDED means the address has a current or past water rate that the run does not select.
    NO_WATER means it has never had one.
    """
    tables = Tables(spark, source, rules)
    links = Links.by_address(tables, cycles)
    unbilled = links.with_counts(
        links.bills(tables).filter("billable_consumption IS NULL")
    )
    water_rates = tables["service_rates"].filter(is_water_code(rules=rules))
    water_addresses = _get_address_keys(
        _filter_accounts_with_rates(tables["accounts"], water_rates), tables
    )
    is_linked = col("linked_accounts") > 0
    reason = (
        when(isnull("address_key"), "NO_ADDRESS")
        .when(isnull("billing_type"), "UNCLASSIFIED")
        .when(is_linked & (col("billing_type") == MONTHLY_FLOW), "NO_READS")
        .when(is_linked, "NO_WINTER_AVERAGE")
        .when(col("has_water_rate"), "WATER_EXCLUDED")
        .otherwise("NO_WATER")
    )
    flagged = with_match_flag(
        unbilled, water_addresses, ["address_key"], "has_water_rate"
    )
    return flagged.select(*ACCOUNT, "address_key", reason.alias("reason"))


def doubtful_sewer_only(
    spark: SparkSession,
    source: Source,
    *,
    cycles: Cycles = None,
    run_date: str = DEFAULT_RUN_DATE,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Find accounts reported as sewer-only that have their own water rate in effect on the run date."""
    as_of_date = date_literal(parse_run_date(run_date))
    tables = Tables(spark, source, rules)
    is_effective = is_open() | (col("rate_final_date") >= as_of_date)
    effective_water_rates = tables["service_rates"].filter(
        is_water_code(rules=rules) & is_effective
    )
    cause = (
        when(isnull("account_id"), "WIDE_ID")
        .when(isnull("irrigation"), "NO_MARKER")
        .when(col("irrigation"), "IRRIGATION")
        .otherwise("FUTURE_END")
    )
    conflicting_rates = splittable_join(
        effective_water_rates,
        get_served_accounts(tables, cycles).filter("is_sewer_only"),
        ACCOUNT,
    )
    codes = conflicting_rates.select(
        *ACCOUNT, cause.alias("cause"), normalize_code("service_code").alias("code")
    )
    return concat_distinct_sorted(
        codes, [*ACCOUNT, "cause"], "code", "water_codes"
    ).selectExpr(*ACCOUNT, "water_codes", "cause")


def account_stage_trace(
    spark: SparkSession,
    source: Source,
    *,
    cycles: Cycles = None,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each account's sewer and water selection outcomes: the first filter it fails, or SELECTED."""
    tables = Tables(spark, source, rules)
    rate_flags = (
        tables["service_rates"]
        .groupBy(*ACCOUNT)
        .agg(
            bool_or(when(is_sewer_code(rules=rules), is_open())).alias(
                "sewer_rate_open"
            ),
            bool_or(when(is_water_code(rules=rules), is_open())).alias(
                "water_rate_open"
            ),
        )
    )
    accounts = join_accounts_to_premises(tables, "left").join(
        rate_flags, ACCOUNT, "left"
    )

    def build_exclusion_reason(rate_open_col: str) -> Column:
        return (
            when(~is_active(rules=rules).eqNullSafe(True), "NOT_ACTIVE")
            .when(~in_cycles(rules.run_cycles(cycles)).eqNullSafe(True), "OTHER_CYCLE")
            .when(isnull("has_lot"), "NO_LOT")
            .when(isnull(rate_open_col), "NO_RATE")
            .when(~col(rate_open_col), "RATE_ENDED")
        )

    sewer_exclusion = build_exclusion_reason("sewer_rate_open")
    water_exclusion = (
        build_exclusion_reason("water_rate_open")
        .when(isnull("irrigation"), "NO_MARKER")
        .when(col("irrigation"), "IRRIGATION")
    )
    outcomes = accounts.select(
        *ACCOUNT,
        account_id().alias("account_id"),
        "service_address",
        sewer_exclusion.otherwise(SELECTED).alias("sewer_outcome"),
        water_exclusion.otherwise(SELECTED).alias("water_outcome"),
    )
    has_own_water = (col("water_outcome") == SELECTED) & isnotnull("account_id")
    return outcomes.withColumn(
        "in_report", (col("sewer_outcome") == SELECTED) & ~has_own_water
    )


def water_without_sewer(
    spark: SparkSession,
    source: Source,
    *,
    cycles: Cycles = None,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Return water accounts and their latest flow at addresses with no active sewer account in any cycle."""
    tables = Tables(spark, source, rules)
    sewer_rates = filter_open_rates(tables["service_rates"], is_sewer_code(rules=rules))
    sewer_addresses = _get_address_keys(
        _filter_accounts_with_rates(
            tables["accounts"].filter(is_active(rules=rules)), sewer_rates
        ),
        tables,
    )
    water = get_contributing_water_accounts(tables, cycles).selectExpr(
        *ACCOUNT, "account_id", "address_key"
    )
    unmatched_water = materialize(
        splittable_join(
            water.filter("address_key <> ''"),
            sewer_addresses,
            ["address_key"],
            "left_anti",
        )
    )
    flows = latest_flow(tables["meter_reads"], unmatched_water)
    return unmatched_water.join(flows, ACCOUNT, "left").selectExpr(
        "account_id", "address_key", "latest_flow"
    )


def water_in_other_cycles(
    spark: SparkSession,
    source: Source,
    *,
    cycles: Cycles = None,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Find water accounts that the report would link if they were billed in one of the run's cycles.

    ``dependent_accounts`` counts the sewer-only accounts whose totals omit the water account's consumption.
    """
    tables = Tables(spark, source, rules)
    is_active_in_other_cycle = is_active(rules=rules) & ~in_cycles(
        rules.run_cycles(cycles)
    ).eqNullSafe(True)
    water = (
        _filter_accounts_with_rates(
            join_accounts_to_premises(tables),
            filter_open_rates(tables["service_rates"], is_water_code(rules=rules)),
        )
        .withColumn("account_id", account_id())
        .filter(
            is_active_in_other_cycle & expr("account_id IS NOT NULL AND NOT irrigation")
        )
    )
    sewer_only = get_served_accounts(tables, cycles).filter("is_sewer_only")
    dependent_counts = sewer_only.groupBy("address_key").agg(
        count("*").alias("dependent_accounts")
    )
    excluded_water = splittable_join(water, dependent_counts, ["address_key"])
    return excluded_water.selectExpr(
        "account_id", "billing_cycle", "address_key", "dependent_accounts"
    )


def _filter_accounts_with_rates(accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the distinct account rows that have at least one match in ``rates``."""
    return accounts.distinct().join(
        rates.selectExpr(*ACCOUNT).distinct(), ACCOUNT, "left_semi"
    )


def _get_address_keys(accounts: DataFrame, tables: Tables) -> DataFrame:
    lots = premises(tables["lots"]).join(
        accounts.select("lot_no").distinct(), "lot_no", "left_semi"
    )
    return lots.select("address_key").distinct()
