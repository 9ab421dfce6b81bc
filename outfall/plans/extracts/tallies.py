"""Extracts that aggregate source rows by key."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, year

from outfall.config import DEFAULT_RULES, BillingRules, Cycles, normalize_cycles
from outfall.functions.text import normalize_code
from outfall.operators.lists import concat_distinct_sorted
from outfall.plans.billing.measures import get_last_read_times
from outfall.plans.billing.report import REPORT_TABLES
from outfall.plans.billing.selection import (
    filter_billed_accounts,
    get_contributing_water_accounts,
    filter_open_rates,
)
from outfall.sources.schemas import ACCOUNT, SCHEMAS
from outfall.sources.tables import Source, Tables, read_table


def source_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return the total and non-null row counts for each column of the report's five source tables."""

    def profile_table(table: str) -> DataFrame:
        count_entries_sql = ", ".join(
            f"'{column}', count({column})" for column in SCHEMAS[table]
        )
        counts = read_table(spark, source, table).selectExpr(
            "count(*) AS table_rows", f"map({count_entries_sql}) AS filled"
        )
        return counts.selectExpr(
            f"'{table}' AS table_name",
            "explode(filled) AS (column_name, filled_rows)",
            "table_rows",
        )

    return reduce(DataFrame.union, map(profile_table, REPORT_TABLES))


def accounts_per_cycle(
    spark: SparkSession,
    source: Source,
    *,
    cycles: Cycles = None,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Count the active accounts in each requested cycle; a count of 0 suggests a mistyped cycle."""
    requested_cycles = spark.tvf.explode(
        lit(normalize_cycles(rules.run_cycles(cycles)))
    ).toDF("billing_cycle")
    accounts = filter_billed_accounts(
        read_table(spark, source, "accounts"), cycles, rules
    ).distinct()
    counts = accounts.groupBy("billing_cycle").agg(count("*").alias("active_accounts"))
    return requested_cycles.join(counts, "billing_cycle", "left").fillna(0)


def averages_per_year(spark: SparkSession, source: Source) -> DataFrame:
    """Count and sum winter averages by effective year; undated rows are grouped under a null year."""
    return (
        read_table(spark, source, "winter_averages")
        .groupBy(year("effective_date").alias("effective_year"))
        .agg(
            count("*").alias("average_rows"),
            F.sum("winter_average").alias("winter_sum"),
        )
    )


def last_read_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest read timestamp for each account in the meter history."""
    return get_last_read_times(read_table(spark, source, "meter_reads"))


def open_rate_code_lists(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's open rate codes as a delimited string, skipping blanks to avoid extra separators."""
    rates = filter_open_rates(
        read_table(spark, source, "service_rates"), normalize_code("service_code") != ""
    ).dropna()
    return concat_distinct_sorted(
        rates.withColumn("code", normalize_code("service_code")),
        ACCOUNT,
        "code",
        "service_codes",
    )


def water_account_lists(
    spark: SparkSession,
    source: Source,
    *,
    cycles: Cycles = None,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the selected water account IDs at each address as a delimited string."""
    water_accounts = get_contributing_water_accounts(
        Tables(spark, source, rules), cycles
    ).filter("address_key IS NOT NULL")
    return concat_distinct_sorted(
        water_accounts, ["address_key"], "account_id", "water_accounts"
    )
