"""Control totals for a billing run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from outfall.config import DEFAULT_RULES, BillingRules, Cycles
from outfall.functions.rules import as_total
from outfall.operators.ordering import top_n_per_key
from outfall.plans.billing.links import Links
from outfall.sources.schemas import ACCOUNT
from outfall.sources.tables import Source, Tables

_SUMMARY_LEVELS = """
    stack(3,
        'DETAIL', billing_cycle, coalesce(billing_type, 'UNCLASSIFIED'),
        'CYCLE', billing_cycle, NULL,
        'TOTAL', NULL, NULL
    ) AS (row_level, billing_cycle, billing_type)
"""


def billing_summary(
    spark: SparkSession,
    source: Source,
    *,
    cycles: Cycles = None,
    rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Roll up report totals by cycle and billing type, by cycle, and overall.

    ``listed_consumption`` sums every account's value. ``address_consumption`` counts a value shared by
    multiple accounts only once; the difference between the two is water billed more than once.
    """
    tables = Tables(spark, source, rules)
    links = Links.by_address(tables, cycles)
    group_keys = ["billing_cycle", "billing_type", "address_key"]
    account_counts = (
        links.sewer_only().groupBy(*group_keys).agg(count("*").alias("accounts"))
    )
    group_totals = links.with_counts(
        links.with_totals(
            account_counts, tables["meter_reads"], tables["winter_averages"]
        )
    )
    rollup_keys = ["row_level", "billing_cycle", "billing_type"]
    return (
        group_totals.selectExpr(
            _SUMMARY_LEVELS,
            "address_key",
            "billing_type AS billed_by",
            "linked_accounts > 0 AS is_linked",
            "billable_consumption AS total",
            "accounts",
        )
        .groupBy(*rollup_keys, "address_key", "billed_by", "is_linked", "total")
        .agg(expr("sum(accounts) AS accounts"))
        .groupBy(*rollup_keys)
        .agg(
            expr("sum(accounts) AS account_count"),
            expr("sum(if(is_linked, accounts, 0)) AS with_links"),
            expr("sum(if(total IS NOT NULL, accounts, 0)) AS with_total"),
            as_total(expr("sum(accounts * total)")).alias("listed_consumption"),
            as_total(F.sum("total")).alias("address_consumption"),
        )
    )


def top_sewer_only_accounts(
    spark: SparkSession,
    source: Source,
    *,
    cycles: Cycles = None,
    places: int = 10,
    rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the largest sewer-only bills per cycle and billing type. Tied rows share a rank and are all included."""
    tables = Tables(spark, source, rules)
    group_keys = ["billing_cycle", "billing_type"]
    links = Links.by_address(tables, cycles, carrying=["service_address"])
    bills = links.bills(tables).filter("billable_consumption IS NOT NULL")
    totals = links.scratch.save(
        bills.selectExpr(
            *ACCOUNT, *group_keys, "service_address", "billable_consumption"
        )
    )
    return top_n_per_key(totals, group_keys, "billable_consumption", places).selectExpr(
        *ACCOUNT, *group_keys, "place", "service_address", "billable_consumption"
    )
