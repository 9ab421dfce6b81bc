"""Incremental updates of the latest meter reads and the bills derived from them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, rank

from outfall.config import DEFAULT_RULES, MONTHLY_FLOW, BillingRules, Cycles
from outfall.functions.rules import as_total
from outfall.operators.joins import splittable_join
from outfall.operators.skew import aggregate_within_keys
from outfall.plans.billing.links import Links
from outfall.plans.billing.measures import (
    MEASUREMENT_COLUMNS,
    deduplicate_measurements,
    filter_by_accounts,
)
from outfall.sources.schemas import ACCOUNT
from outfall.sources.scratch import Scratch
from outfall.sources.stored import Output, StoredTable
from outfall.sources.tables import Source, Tables
from outfall.streaming.feed import DEFAULT_BATCH_BYTES, DEFAULT_BATCHES, TableStream
from outfall.streaming.keyed import KeyedTable

_ACCOUNT_MEASUREMENT_COLUMNS = [*ACCOUNT, *MEASUREMENT_COLUMNS, "read_dt"]


class LatestMeasurements(KeyedTable):
    """The distinct measurements at each account's latest read timestamp.

    These are stored as table rows rather than a state store value, because an account with many
    meters can have an unbounded number of reads with the same timestamp.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, f"{folder}/latest_figures", ACCOUNT)

    def advance(
        self, reads: DataFrame, batch_number: int, scratch: Scratch
    ) -> DataFrame:
        """Upsert a batch's latest measurements and return their account keys. ``reads`` must be cheap to re-read."""
        valid_df = reads.dropna(subset=[*ACCOUNT, "read_dt"])
        updates_df = scratch.save(
            aggregate_within_keys(
                valid_df,
                ACCOUNT,
                _get_latest_measurements_by_window,
                _get_latest_measurements,
            )
        )
        self.upsert_saved(updates_df, batch_number, _get_latest_measurements)
        return updates_df.selectExpr(*ACCOUNT)


def _get_latest_measurements(reads: DataFrame) -> DataFrame:
    latest_times_df = reads.groupBy(*ACCOUNT).agg(F.max("read_dt").alias("read_dt"))
    return deduplicate_measurements(
        splittable_join(reads, latest_times_df, latest_times_df.columns, "left_semi")
    )


def _get_latest_measurements_by_window(reads: DataFrame) -> DataFrame:
    recency_rank = rank().over(Window.partitionBy(*ACCOUNT).orderBy(desc("read_dt")))
    return deduplicate_measurements(
        reads.withColumn("age", recency_rank).filter("age = 1")
    )


def stream_latest_reads(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    batches: int = DEFAULT_BATCHES,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    poll_seconds: int = 0,
) -> DataFrame:
    """Incrementally maintain each account's latest read timestamp and flow in the ``latest_reads`` table.

    Late-arriving older reads are ignored. A late read tied on timestamp counts unless it duplicates a measurement.
    """
    stream = TableStream(
        spark,
        source,
        "meter_reads",
        output,
        "stream_latest_reads",
        batches,
        batch_bytes,
    )
    measurements_table = LatestMeasurements(spark, stream.folder)
    latest_reads_table = KeyedTable(spark, f"{stream.folder}/latest_reads", ACCOUNT)

    def process_batch(reads: DataFrame, batch_number: int) -> None:
        with Scratch(spark) as scratch:
            measurements_df = measurements_table.rows_of(
                measurements_table.advance(reads, batch_number, scratch)
            )
            updates_df = measurements_df.groupBy(*ACCOUNT).agg(
                expr("max(read_dt) AS last_read_dt"),
                expr("count(*) AS tied_reads"),
                expr("sum(consumption) AS latest_flow"),
            )
            latest_reads_table.upsert(updates_df, batch_number)

    stream.run(
        stream.rows.selectExpr(*_ACCOUNT_MEASUREMENT_COLUMNS),
        process_batch,
        poll_seconds,
    )
    return latest_reads_table.read()


def stream_sewer_only_flow(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    cycles: Cycles = None,
    rules: BillingRules = DEFAULT_RULES,
    batches: int = DEFAULT_BATCHES,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    poll_seconds: int = 0,
) -> DataFrame:
    """Incrementally maintain bills for monthly-flow sewer-only accounts in the ``sewer_only_flow`` table.

    Accounts and links are snapshotted when the stream first starts. Each batch recomputes only the
    addresses that it has reads for.
    """
    stream = TableStream(
        spark,
        source,
        "meter_reads",
        output,
        "stream_sewer_only_flow",
        batches,
        batch_bytes,
    )
    accounts_df = _get_linked_accounts(stream, Tables(spark, source, rules), cycles)
    sewer_df = accounts_df.filter("water_rows = 0").drop("water_rows")
    water_df = accounts_df.filter("water_rows > 0")
    measurements_table = LatestMeasurements(spark, stream.folder)
    bills_table = KeyedTable(spark, f"{stream.folder}/sewer_only_flow", ACCOUNT)

    def process_batch(reads: DataFrame, batch_number: int) -> None:
        with Scratch(spark) as scratch:
            updated_keys_df = measurements_table.advance(
                scratch.save(filter_by_accounts(reads, water_df)), batch_number, scratch
            )
            addresses_df = scratch.save(
                filter_by_accounts(water_df, updated_keys_df)
                .select("address_key")
                .distinct()
            )
            linked_water_df = scratch.save(
                splittable_join(water_df, addresses_df, ["address_key"], "left_semi")
            )
            totals_df = (
                measurements_table.rows_of(linked_water_df)
                .groupBy(*ACCOUNT)
                .agg(expr("sum(consumption) AS flow"))
                .join(linked_water_df, ACCOUNT)
                .groupBy("address_key")
                .agg(
                    as_total(expr("sum(water_rows * flow)")).alias(
                        "billable_consumption"
                    )
                )
            )
            is_initial_load = bills_table.last_number < 0
            affected_df = (
                sewer_df
                if is_initial_load
                else splittable_join(
                    sewer_df, addresses_df, ["address_key"], "left_semi"
                )
            )
            updates_df = splittable_join(
                affected_df, totals_df, ["address_key"], "left"
            )
            bills_table.upsert(
                updates_df.selectExpr(*sewer_df.columns, "billable_consumption"),
                batch_number,
            )

    stream.run(
        stream.rows.selectExpr(*_ACCOUNT_MEASUREMENT_COLUMNS),
        process_batch,
        poll_seconds,
    )
    return bills_table.read()


def _get_linked_accounts(
    stream: TableStream, tables: Tables, cycles: Cycles
) -> DataFrame:
    """Load or create the snapshot of billable sewer-only accounts (no water rows) and their linked water accounts."""
    snapshot_table = StoredTable(stream.spark, f"{stream.folder}/linked_accounts")
    if snapshot_table.last_number < 0:
        with Scratch(stream.spark) as scratch:
            links = Links.by_address(tables, cycles, scratch)
            accounts_df = links.sewer_only(MONTHLY_FLOW).unionByName(
                links.linked_water(MONTHLY_FLOW)
            )
            snapshot_table.replace(
                accounts_df.selectExpr(*ACCOUNT, "address_key", "water_rows")
            )
    return snapshot_table.read()
