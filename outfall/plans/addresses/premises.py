"""Counts of lots and accounts by category and by address."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from outfall.config import DEFAULT_RULES, BillingRules
from outfall.functions.rules import billing_type, is_active, unit_type
from outfall.functions.text import normalize_code
from outfall.plans.billing.selection import premises
from outfall.sources.schemas import ACCOUNT
from outfall.sources.tables import Source, Tables


def premises_classes(
    spark: SparkSession, source: Source, *, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the unit type, billing type, lot count and active account count for each premises category in use."""
    tables = Tables(spark, source, rules)
    return (
        tables["lots"]
        .join(
            _count_accounts_per_lot(tables["accounts"].filter(is_active(rules=rules))),
            "lot_no",
            "left",
        )
        .groupBy(normalize_code("misc_2").alias("category"))
        .agg(
            expr("count(*) AS lot_count"),
            expr("coalesce(sum(accounts), 0) AS active_accounts"),
        )
        .withColumn("unit_type", unit_type("category", rules))
        .select(
            "category",
            "unit_type",
            billing_type().alias("billing_type"),
            "lot_count",
            "active_accounts",
        )
    )


def approx_crowded_addresses(
    spark: SparkSession, source: Source, *, min_accounts: int = 5, one_in: int = 2000
) -> DataFrame:
    """Return heavy-hitter addresses with at least ``min_accounts`` accounts and ``1 / one_in`` of the total.

    These are typically blank, placeholder or campus addresses, and they inflate the report's lists and totals.
    Counts are exact because partial aggregation is so effective that a sketch would save nothing.
    """
    tables = Tables(spark, source)
    address_counts = (
        premises(tables["lots"])
        .filter("address_key IS NOT NULL")
        .join(_count_accounts_per_lot(tables["accounts"]), "lot_no")
        .groupBy("address_key")
        .agg(expr("sum(accounts) AS account_count"))
    )
    account_count = col("account_count")
    total_accounts = address_counts.agg(F.sum("account_count")).scalar()
    return address_counts.filter(
        (account_count >= min_accounts) & (account_count * one_in >= total_accounts)
    )


def _count_accounts_per_lot(accounts: DataFrame) -> DataFrame:
    return (
        accounts.selectExpr(*ACCOUNT, "lot_no")
        .distinct()
        .groupBy("lot_no")
        .agg(expr("count(*) AS accounts"))
    )
