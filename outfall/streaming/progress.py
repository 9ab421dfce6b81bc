"""Streaming aggregations that track meter reading progress by billing cycle and by meter."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from outfall.functions.rules import as_total
from outfall.plans.billing.measures import filter_by_accounts
from outfall.sources.schemas import ACCOUNT, METER
from outfall.sources.scratch import Scratch, materialize
from outfall.sources.stored import Output
from outfall.sources.tables import Source, read_table
from outfall.streaming.feed import DEFAULT_BATCH_BYTES, DEFAULT_BATCHES, TableStream
from outfall.streaming.keyed import KeyedTable
from outfall.streaming.seen import DeduplicatedTable

_DAY_AND_CYCLE = ["read_day", "billing_cycle"]


def stream_daily_read_totals(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    batches: int = DEFAULT_BATCHES,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    poll_seconds: int = 0,
) -> DataFrame:
    """Incrementally aggregate reads by day and billing cycle into the ``daily_read_totals`` table.

    Reads are grouped by event date, however late they arrive. Reads for unknown accounts are grouped under
    a null cycle. Each batch updates only the affected days and cycles.
    """
    stream = TableStream(
        spark,
        source,
        "meter_reads",
        output,
        "stream_daily_read_totals",
        batches,
        batch_bytes,
    )
    cycles_df = materialize(
        read_table(spark, source, "accounts")
        .selectExpr(*ACCOUNT, "billing_cycle")
        .distinct()
    )
    totals_table = KeyedTable(
        spark, f"{stream.folder}/daily_read_totals", _DAY_AND_CYCLE
    )
    metrics_df = stream.rows.filter("read_dt IS NOT NULL").selectExpr(
        *ACCOUNT,
        "CAST(read_dt AS date) AS read_day",
        "1L AS read_rows",
        "if(consumption IS NULL, 1L, 0L) AS missing_values",
        "consumption",
    )

    def sum_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(*_DAY_AND_CYCLE).agg(*_sum_aggregates())

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        with Scratch(spark) as scratch:
            per_account_df = scratch.save(
                batch_df.groupBy(*ACCOUNT, "read_day").agg(*_sum_aggregates())
            )
            totals_table.upsert(
                sum_totals(
                    per_account_df.join(
                        filter_by_accounts(cycles_df, per_account_df), ACCOUNT, "left"
                    )
                ),
                batch_number,
                sum_totals,
            )

    stream.run(metrics_df, process_batch, poll_seconds)
    return totals_table.read()


def stream_meter_spells(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    gap_days: int = 45,
    batches: int = DEFAULT_BATCHES,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    poll_seconds: int = 0,
) -> DataFrame:
    """Incrementally sessionize each meter's reads into the ``meter_spells`` table.

    A gap of more than ``gap_days`` ends a session. A late-arriving read may extend a session or merge two.
    """
    stream = TableStream(
        spark,
        source,
        "meter_reads",
        output,
        "stream_meter_spells",
        batches,
        batch_bytes,
    )
    read_times_table = DeduplicatedTable(spark, f"{stream.folder}/read_times")
    sessions_table = KeyedTable(spark, f"{stream.folder}/meter_spells", [METER])

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        new_times_df = read_times_table.add(batch_df, batch_number)
        # Reads in one tumbling window of gap_days share a session, so pre-aggregating bounds the rows per meter.
        intervals_df = (
            new_times_df.groupBy(
                METER,
                expr(
                    f"floor(unix_date(CAST(read_dt AS date)) / {gap_days}) AS stretch"
                ),
            )
            .agg(
                expr("min(read_dt) AS first_read_dt"),
                expr("max(read_dt) AS last_read_dt"),
                expr("count(*) AS read_times"),
            )
            .drop("stretch")
        )
        sessions_table.upsert(
            intervals_df, batch_number, lambda df: _merge_intervals(df, gap_days)
        )

    stream.run(
        stream.rows.select(METER, "read_dt").dropna(), process_batch, poll_seconds
    )
    return sessions_table.read()


def _sum_aggregates() -> list[Column]:
    return [
        expr("sum(read_rows) AS read_rows"),
        expr("sum(missing_values) AS missing_values"),
        as_total(F.sum("consumption")).alias("consumption"),
    ]


def _merge_intervals(intervals_df: DataFrame, gap_days: int) -> DataFrame:
    """Merge each meter's intervals that overlap or are at most ``gap_days`` apart."""
    meter_window = Window.partitionBy(METER).orderBy("first_read_dt")
    max_prev_end = F.max("last_read_dt").over(
        meter_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "after_gap",
            col("first_read_dt") > max_prev_end + expr(f"INTERVAL {gap_days} DAYS"),
        )
        .withColumn("spell", count_if("after_gap").over(meter_window))
        .groupBy(METER, "spell")
        .agg(
            expr("min(first_read_dt) AS first_read_dt"),
            expr("max(last_read_dt) AS last_read_dt"),
            expr("sum(read_times) AS read_times"),
        )
        .drop("spell")
    )
