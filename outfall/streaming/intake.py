"""Streaming ingestion of meter read uploads and account changes."""

from pyspark.sql import DataFrame, SparkSession

from outfall.plans.maintenance.accounts import changes_to_states, get_latest_states
from outfall.plans.maintenance.uploads import (
    filter_valid_lines,
    validate_upload_lines,
    refused_lines,
)
from outfall.sources.schemas import ACCOUNT, READ_COLUMNS
from outfall.sources.scratch import Scratch
from outfall.sources.stored import AppendOnlyTable, Output
from outfall.sources.tables import Source, read_table
from outfall.streaming.feed import DEFAULT_BATCH_BYTES, DEFAULT_BATCHES, TableStream
from outfall.streaming.keyed import KeyedTable
from outfall.streaming.seen import DeduplicatedTable


def stream_upload_intake(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    batches: int = DEFAULT_BATCHES,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    poll_seconds: int = 0,
) -> DataFrame:
    """Append valid uploaded reads to the ``accepted_reads`` table, deduplicating across batches.

    Reads are compared by parsed value, not raw text. Invalid lines go to the ``refused_lines`` table.
    """
    stream = TableStream(
        spark,
        source,
        "read_uploads",
        output,
        "stream_upload_intake",
        batches,
        batch_bytes,
    )
    accounts_df = read_table(spark, source, "accounts")
    accepted_table = DeduplicatedTable(spark, f"{stream.folder}/accepted_reads")
    rejected_table = AppendOnlyTable(spark, f"{stream.folder}/refused_lines")

    def process_batch(lines_df: DataFrame, batch_number: int) -> None:
        with Scratch(spark) as scratch:
            validated_df = scratch.save(validate_upload_lines(lines_df, accounts_df))
            accepted_table.add(
                filter_valid_lines(validated_df).selectExpr(*READ_COLUMNS), batch_number
            )
            rejected_table.append(refused_lines(validated_df), batch_number)

    stream.run(stream.rows, process_batch, poll_seconds)
    return accepted_table.read()


def stream_account_state(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    batches: int = DEFAULT_BATCHES,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    poll_seconds: int = 0,
) -> DataFrame:
    """Stream the change log and upsert each account's latest change into the ``account_state`` table.

    The state store holds one change per account, so a late-arriving older change never overwrites a newer one.
    """
    stream = TableStream(
        spark,
        source,
        "account_changes",
        output,
        "stream_account_state",
        batches,
        batch_bytes,
    )
    states_df = changes_to_states(stream.rows)
    state_table = KeyedTable(spark, f"{stream.folder}/account_state", ACCOUNT)
    stream.run(
        get_latest_states(states_df).selectExpr(*states_df.columns),
        state_table.upsert,
        poll_seconds,
    )
    return state_table.read()
