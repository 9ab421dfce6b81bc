"""Per-account aggregations of meter reads and winter averages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from outfall.functions.periods import in_year
from outfall.operators.joins import filter_by_keys
from outfall.operators.latest import latest_for_keys, deduplicate_by_key
from outfall.sources.schemas import ACCOUNT

# An account's reads that match on timestamp and these columns are duplicates, even across different meters.
MEASUREMENT_COLUMNS = ["consumption", "reading_period", "reading_year"]


def filter_by_accounts(history: DataFrame, accounts: DataFrame) -> DataFrame:
    """Filter a history table to the given accounts. ``accounts`` should already be materialized."""
    return filter_by_keys(history, accounts, ACCOUNT)


def deduplicate_measurements(reads: DataFrame) -> DataFrame:
    """Deduplicate reads by account, timestamp and measurement, as the report does."""
    return reads.selectExpr(*ACCOUNT, *MEASUREMENT_COLUMNS, "read_dt").distinct()


def get_latest_reads_for_accounts(
    reads: DataFrame, accounts: DataFrame, keys: Sequence[str] = ACCOUNT
) -> DataFrame:
    """Return the given accounts' reads at the latest timestamp per key. ``accounts`` should already be materialized."""
    return latest_for_keys(reads, accounts.selectExpr(*ACCOUNT), keys, "read_dt")


def sum_latest_measurements(
    latest_reads: DataFrame,
    keys: Sequence[str] = ACCOUNT,
    figures: Sequence[str] = MEASUREMENT_COLUMNS,
) -> DataFrame:
    """Aggregate the latest reads to one row per key with ``last_read_dt`` and ``latest_flow``.

    ``latest_flow`` is the total consumption after deduplicating by key, timestamp and the ``figures`` columns.
    """
    grouped = (
        latest_reads.selectExpr(*keys, "read_dt", *figures).distinct().groupBy(*keys)
    )
    return grouped.agg(
        F.max("read_dt").alias("last_read_dt"),
        F.sum("consumption").alias("latest_flow"),
    )


def latest_flow(
    reads: DataFrame, accounts: DataFrame, keys: Sequence[str] = ACCOUNT
) -> DataFrame:
    """Select the given accounts' latest reads from the full history and apply :func:`sum_latest_measurements`."""
    return sum_latest_measurements(
        get_latest_reads_for_accounts(
            reads.selectExpr(*keys, "read_dt", *MEASUREMENT_COLUMNS), accounts, keys
        ),
        keys,
    )


def get_last_read_times(reads: DataFrame) -> DataFrame:
    """Return ``last_read_dt`` per account, or null if none of its reads has a timestamp."""
    return (
        reads.dropna(subset=ACCOUNT)
        .groupBy(*ACCOUNT)
        .agg(expr("max(read_dt) AS last_read_dt"))
    )


def sum_winter_averages(averages: DataFrame) -> DataFrame:
    """Sum all stored winter averages per account into ``winter_sum``, as the report does."""
    return averages.groupBy(*ACCOUNT).agg(expr("sum(winter_average) AS winter_sum"))


def get_latest_averages(
    averages: DataFrame, keys: Sequence[str] = ACCOUNT
) -> DataFrame:
    """Return the latest winter average per key, breaking ties by highest value. Rows with nulls are ignored."""
    return deduplicate_by_key(
        averages.dropna(), keys, ["effective_date", "winter_average"]
    )


def get_year_end_averages(averages: DataFrame, year: int) -> DataFrame:
    """Return each account's latest ``winter_average`` with an effective date in ``year``."""
    return get_latest_averages(averages.filter(in_year("effective_date", year))).drop(
        "effective_date"
    )
