"""Maintain the meter history as a table partitioned by month."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from outfall.config import parse_month
from outfall.functions.periods import in_date_range, month_end, month_label
from outfall.operators.joins import filter_by_keys, with_match_flag
from outfall.operators.latest import deduplicate_by_key
from outfall.plans.maintenance.uploads import filter_valid_lines, validate_upload_lines
from outfall.sources.schemas import ACCOUNT, READ_COLUMNS
from outfall.sources.scratch import Scratch
from outfall.sources.stored import (
    Output,
    StoredTable,
    rebalance_for_write,
    resolve_output_dir,
    prune_to_matching_partitions,
)
from outfall.sources.tables import Source, Tables, read_table

READ_KEY = [*ACCOUNT, "ub_meter_con_id", "read_dt"]
QUARANTINE = "quarantine"

_MAX_PRUNING_MONTHS = 120
_UPLOAD_TYPE = "struct<received_at: timestamp_ntz, line_id: bigint>"


def history_partition_value() -> Column:
    """Return a read's partition value: its month, or ``quarantine`` if its account key or date is missing."""
    is_incomplete = expr("cust_no IS NULL OR cust_sequence IS NULL OR read_dt IS NULL")
    return when(is_incomplete, QUARANTINE).otherwise(month_label("read_dt"))


def get_latest_valid_uploads(tables: Tables) -> DataFrame:
    """Return the latest valid upload per read key; ``upload`` holds its received timestamp and line ID."""
    valid_lines = filter_valid_lines(
        validate_upload_lines(tables["read_uploads"], tables["accounts"])
    )
    reads = valid_lines.selectExpr(
        *READ_COLUMNS, "struct(received_at, line_id) AS upload"
    )
    return deduplicate_by_key(reads, READ_KEY, ["upload"])


def upsert_reads(
    history: DataFrame,
    uploads: DataFrame,
    replaced_keys: DataFrame | None = None,
    at_most: int | None = None,
) -> DataFrame:
    """Upsert uploaded reads into the history, replacing all existing rows with the same read key.

    If ``replaced_keys`` gives the uploaded keys already in the history, only those are used in the anti join.
    ``at_most`` is the number of uploads, if known.
    """
    keys_to_remove = uploads if replaced_keys is None else replaced_keys
    unchanged_reads = filter_by_keys(
        history, keys_to_remove, READ_KEY, keep=False, at_most=at_most
    )
    return unchanged_reads.unionByName(uploads.selectExpr(*history.columns))


def meter_read_upsert(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Upsert new and corrected reads into ``meter_history`` and return the full table.

    The first run initializes the table from ``meter_reads``; later runs overwrite only the affected month partitions.
    ``origin`` is KEPT, UPDATED or INSERTED. Upload metadata is stored with each read, so the upsert
    is idempotent and ignores uploads older than the stored one.
    """
    tables = Tables(spark, source)
    history_table = StoredTable(
        spark, f"{resolve_output_dir(spark, output)}/meter_history", "folder"
    )
    with Scratch(spark) as scratch:
        uploads = scratch.save(
            get_latest_valid_uploads(tables).withColumn(
                "folder", history_partition_value()
            )
        )
        history = history_table.read_if_any()
        if history is None:
            metadata_columns = {
                "origin": lit("KEPT"),
                "upload": lit(None).cast(_UPLOAD_TYPE),
                "folder": history_partition_value(),
            }
            history = tables["meter_reads"].withColumns(metadata_columns)
        else:
            uploads = scratch.save(
                _filter_newer_uploads(
                    uploads, prune_to_matching_partitions(history, uploads, "folder")
                )
            )
            history = prune_to_matching_partitions(history, uploads, "folder")
        counts_by_month = dict(uploads.groupBy("folder").count().collect())
        replaced_keys = scratch.save(
            _find_replaced_read_keys(history, uploads, counts_by_month)
        )
        merged_history = upsert_reads(
            history,
            _with_origin(uploads, replaced_keys),
            replaced_keys,
            at_most=sum(counts_by_month.values()),
        )
        history_table.replace_partitions(rebalance_for_write(merged_history, "folder"))
    return history_table.read().selectExpr(*READ_COLUMNS, "origin")


def _is_read_in_months(months: Sequence[str]) -> Column:
    """Match reads in the given months, using date ranges to allow predicate pushdown to the Parquet scan."""
    range_predicates = (
        in_date_range("read_dt", first_day, month_end(first_day))
        for first_day in map(parse_month, months)
    )
    return reduce(or_, range_predicates, lit(False))


def _filter_newer_uploads(uploads: DataFrame, history: DataFrame) -> DataFrame:
    merged_uploads = history.filter("upload IS NOT NULL").selectExpr(
        *READ_KEY, "upload AS merged"
    )
    return (
        uploads.join(merged_uploads, READ_KEY, "left")
        .filter("merged IS NULL OR upload > merged")
        .drop("merged")
    )


def _find_replaced_read_keys(
    history: DataFrame, uploads: DataFrame, counts_by_month: Mapping[str, int]
) -> DataFrame:
    """Return the uploaded read keys that already exist in the history.

    The scan is pruned to the uploads' months unless there are more than ``_MAX_PRUNING_MONTHS``.
    """
    candidate_reads = (
        history.filter(_is_read_in_months(list(counts_by_month)))
        if len(counts_by_month) <= _MAX_PRUNING_MONTHS
        else history
    )
    stored_keys = candidate_reads.selectExpr(*READ_KEY)
    return filter_by_keys(
        stored_keys, uploads, READ_KEY, at_most=sum(counts_by_month.values())
    ).distinct()


def _with_origin(uploads: DataFrame, replaced_keys: DataFrame) -> DataFrame:
    flagged_uploads = with_match_flag(uploads, replaced_keys, READ_KEY, "is_stored")
    return flagged_uploads.withColumn(
        "origin", expr("if(is_stored, 'UPDATED', 'INSERTED')")
    )


def meter_history_archive(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    months: Sequence[str] = (),
) -> DataFrame:
    """Write deduplicated reads to ``meter_archive``, partitioned by month, and reconcile row counts with the input.

    Reads with a missing account key or date go to the ``quarantine`` partition. If ``months`` (yyyy-MM)
    is given, only those partitions are overwritten and reported; the others are left unchanged.
    """
    archive = StoredTable(
        spark, f"{resolve_output_dir(spark, output)}/meter_archive", "folder"
    )
    reads = read_table(spark, source, "meter_reads")
    if months:
        reads = reads.filter(
            _is_read_in_months(months) & (history_partition_value() != QUARANTINE)
        )
    distinct_reads = rebalance_for_write(
        reads.distinct().withColumn("folder", history_partition_value()), "folder"
    )
    if months:
        archive.replace_partitions(distinct_reads, including=months)
    else:
        archive.replace(distinct_reads)

    source_counts = reads.groupBy(history_partition_value().alias("folder")).agg(
        expr("count(*) AS source_rows")
    )
    archived_reads = (
        archive.read().filter(col("folder").isin(*months)) if months else archive.read()
    )
    archive_totals = archived_reads.groupBy("folder").agg(
        expr("count(*) AS stored_rows"), expr("sum(consumption) AS consumption")
    )
    return source_counts.join(archive_totals, "folder")
