"""Consumption for sewer accounts that have their own water service."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from outfall.config import MONTHLY_FLOW, WINTER_AVERAGE
from outfall.functions.keys import account_id
from outfall.functions.periods import in_year
from outfall.functions.rules import as_total
from outfall.operators.joins import splittable_join, tiled_join
from outfall.plans.billing.links import Links
from outfall.sources.schemas import ACCOUNT


def filter_self_metered(links: Links) -> DataFrame:
    """Return the sewer accounts that are billed on their own meter reads."""
    return (
        links.water()
        .filter(col("has_sewer") & (col("billing_type") == MONTHLY_FLOW))
        .selectExpr(*ACCOUNT)
    )


def get_year_averages_by_address(
    links: Links, averages: DataFrame, year: int
) -> DataFrame:
    """Return each water address's distinct winter averages that take effect in ``year``, as ``measured``."""
    account_averages = (
        averages.filter(in_year("effective_date", year))
        .drop("effective_date")
        .distinct()
    )
    joined = splittable_join(account_averages, links.water(), ACCOUNT)
    return links.scratch.save(
        joined.select(
            "address_key", as_total("winter_average").alias("measured")
        ).distinct()
    )


def with_year_averages(df: DataFrame, year_averages: DataFrame) -> DataFrame:
    """Left-join the output of :func:`get_year_averages_by_address`, repeating each row per average at its address.

    This includes averages from other accounts at the same address. Unmatched rows get a null ``measured``.
    """
    return tiled_join(df, year_averages, ["address_key"], keep_unmatched=True)


def with_latest_consumption(df: DataFrame, latest_reads: DataFrame) -> DataFrame:
    """Add ``measured``, repeating each row per distinct consumption value in its account's latest reads."""
    consumption = latest_reads.select(
        account_id().alias("account_id"), as_total("consumption").alias("measured")
    ).distinct()
    # Handle unmatched rows separately: only an inner join can split the side skewed by an account's many tied reads.
    unmatched = splittable_join(
        df, consumption.select("account_id").distinct(), ["account_id"], "left_anti"
    )
    return splittable_join(consumption, df, ["account_id"]).unionByName(
        unmatched, allowMissingColumns=True
    )


def with_own_use(
    df: DataFrame, latest_reads: DataFrame, year_averages: DataFrame
) -> DataFrame:
    """Add ``measured`` by billing type for accounts with their own water service; null if the billing type is null."""
    billing_type = col("billing_type")
    winter = with_year_averages(
        df.filter(billing_type == WINTER_AVERAGE), year_averages
    )
    monthly = with_latest_consumption(
        df.filter(billing_type == MONTHLY_FLOW), latest_reads
    )
    return winter.unionByName(monthly).unionByName(
        df.filter(billing_type.isNull()), allowMissingColumns=True
    )
