"""Tests that streaming jobs match batch results regardless of arrival order, including across restarts."""

import random
import re
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pytest

from outfall.plans.maintenance.uploads import read_upload_load
from outfall.session import overriding, get_shuffle_partition_count
from outfall.sources.schemas import SchemaError
from outfall.sources.scratch import Scratch
from outfall.sources.stored import StoredTable, read_stored_table
from outfall.sources.tables import read_table
from outfall.streaming.feed import SourceChanged
from outfall.streaming.intake import stream_account_state, stream_upload_intake
from outfall.streaming.keyed import KeyedTable
from outfall.streaming.latest import (
    LatestMeasurements,
    stream_latest_reads,
    stream_sewer_only_flow,
)
from outfall.streaming.progress import stream_daily_read_totals, stream_meter_spells
from tests.awkward import generate_edge_case_tables
from tests.support import (
    to_multiset,
    capture_write_plans,
    get_sql_rows,
    stopping_at,
    write_file,
    list_data_files,
)


class StreamInputDirectory:
    """An input directory where one table receives new files incrementally."""

    def __init__(self, folder, table):
        self.folder, self._table = folder, table
        self._files = folder / f"{table}.parquet"
        self._files.mkdir(parents=True)
        for name, rows in generate_edge_case_tables().items():
            if name != table:
                write_file(folder / f"{name}.parquet", name, rows)

    def deliver(self, *row_batches):
        for rows in row_batches:
            staging_file = self.folder / "draft"
            write_file(staging_file, self._table, rows)
            staging_file.rename(
                self._files / f"{len(list(self._files.iterdir()))}.parquet"
            )


parametrize_streams = pytest.mark.parametrize(
    ("job", "table", "last_written"),
    [
        (stream_latest_reads, "meter_reads", "latest_reads"),
        (stream_sewer_only_flow, "meter_reads", "sewer_only_flow"),
        (stream_daily_read_totals, "meter_reads", "daily_read_totals"),
        (stream_meter_spells, "meter_reads", "meter_spells"),
        (stream_upload_intake, "read_uploads", "refused_lines"),
        (stream_account_state, "account_changes", "account_state"),
    ],
)


@parametrize_streams
def test_restart_recovers_from_mid_batch_failure(
    spark, awkward, tmp_path, monkeypatch, job, table, last_written
):
    rows = generate_edge_case_tables()[table]
    random.Random(3).shuffle(rows)
    source = StreamInputDirectory(tmp_path / "in", table)
    output_dir = tmp_path / "out"
    source.deliver(rows[0::3], rows[1::3])
    with stopping_at(monkeypatch, f"/{last_written}/_writes/0000000002"):
        job(spark, source.folder, output_dir, batch_bytes=1)
    source.deliver(rows[2::3])
    assert to_multiset(job(spark, source.folder, output_dir)) == get_sql_rows(
        awkward, job
    )
    assert to_multiset(job(spark, source.folder, output_dir)) == get_sql_rows(
        awkward, job
    )


@parametrize_streams
def test_restart_processes_rows_added_to_single_file_source(
    spark, awkward, make_folder, tmp_path, job, table, last_written
):
    job(
        spark,
        make_folder(
            **generate_edge_case_tables()
            | {table: generate_edge_case_tables()[table][::2]}
        ),
        tmp_path,
        batches=1,
    )
    assert to_multiset(job(spark, awkward, tmp_path, batches=1)) == get_sql_rows(
        awkward, job
    )
    table_path = f"{tmp_path}/{job.__name__}/{last_written}"
    assert (
        spark.read.parquet(table_path).count()
        == read_stored_table(spark, table_path).count()
    )


def test_dataframe_source_must_be_append_only(spark, awkward, tmp_path):
    reads_df, accounts_df = (
        read_table(spark, awkward, table) for table in ("meter_reads", "accounts")
    )

    def run_daily_totals(df):
        return stream_daily_read_totals(
            spark, {"meter_reads": df, "accounts": accounts_df}, tmp_path, batches=1
        )

    run_daily_totals(reads_df.filter("cust_no < 20"))
    assert (
        to_multiset(run_daily_totals(reads_df))
        == to_multiset(run_daily_totals(reads_df))
        == get_sql_rows(awkward, stream_daily_read_totals)
    )
    with pytest.raises(SourceChanged, match="no longer has all the rows"):
        run_daily_totals(reads_df.replace(77, 78, "cust_no"))


def test_small_batch_does_not_shuffle_or_rewrite_unaffected_state(
    spark, sample, tmp_path, monkeypatch
):
    reads_df = read_table(spark, sample, "meter_reads")
    with Scratch(spark) as scratch, overriding(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        state = LatestMeasurements(spark, str(tmp_path))
        state.advance(reads_df, 1, scratch)
        files_before = list_data_files(tmp_path)
        small_batch_df = scratch.save(reads_df.filter("cust_no = 77").limit(10))
        plans = capture_write_plans(monkeypatch)
        state.advance(small_batch_df, 2, scratch)
    assert (
        len(
            {
                file.parent
                for file in list_data_files(tmp_path)
                if file not in files_before
            }
        )
        == 1
    )
    scans = [
        line
        for line in plans[-1].splitlines()
        if "FileScan" in line and "key_bucket" in line
    ]
    assert (
        0
        < len(scans)
        == len(
            re.findall(
                r"BroadcastHashJoin \[struct\(cust_no.*Left(?:Semi|Anti)", plans[-1]
            )
        )
    )


def test_replay_of_unacknowledged_batch_is_idempotent(
    spark, awkward, tmp_path, monkeypatch
):
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(table, df, batch_id, combine):
        original_upsert(table, df, batch_id, combine)
        if batch_id == 2:
            raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        stream_daily_read_totals(spark, awkward, tmp_path)
    assert to_multiset(
        stream_daily_read_totals(spark, awkward, tmp_path)
    ) == get_sql_rows(awkward, stream_daily_read_totals)


def test_compaction_preserves_latest_reads(spark, awkward, tmp_path, monkeypatch):
    monkeypatch.setattr("outfall.streaming.keyed.FILES_BEFORE_COMPACTION", 2)
    assert to_multiset(
        stream_latest_reads(spark, awkward, tmp_path, batches=10)
    ) == get_sql_rows(awkward, stream_latest_reads)
    assert len(
        list_data_files(tmp_path / "stream_latest_reads/latest_figures")
    ) <= 3 * get_shuffle_partition_count(spark)


def test_compaction_and_restart_preserve_meter_sessions(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr("outfall.streaming.seen.APPENDS_BEFORE_COMPACTION", 2)
    with stopping_at(monkeypatch, "/meter_spells/_writes/0000000003"):
        stream_meter_spells(spark, awkward, tmp_path, batches=4)
    assert to_multiset(
        stream_meter_spells(spark, awkward, tmp_path, batches=4)
    ) == get_sql_rows(awkward, stream_meter_spells)
    assert (
        len(
            StoredTable(
                spark, f"{tmp_path}/stream_meter_spells/read_times"
            ).partitions()
        )
        == 2
    )


def test_late_arriving_read_merges_two_meter_sessions(spark, tmp_path):
    first, middle, last = (
        datetime(2024, 2, 1) + timedelta(days=45 * step) for step in range(3)
    )
    beyond_gap = last + timedelta(days=45, microseconds=1)
    source = StreamInputDirectory(tmp_path / "in", "meter_reads")
    output_dir = tmp_path / "out"

    def ingest_and_sessionize(*timestamps):
        source.deliver([(1, 1, 1, 1, 2024, timestamp, 9) for timestamp in timestamps])
        return to_multiset(stream_meter_spells(spark, source.folder, output_dir))

    assert ingest_and_sessionize(first, last) == to_multiset(
        [(9, first, first, 1), (9, last, last, 1)]
    )
    assert ingest_and_sessionize(middle, first, beyond_gap) == to_multiset(
        [(9, first, last, 3), (9, beyond_gap, beyond_gap, 1)]
    )


def test_polling_stream_ingests_new_files_while_running(spark, awkward, tmp_path):
    changes = generate_edge_case_tables()["account_changes"]
    source = StreamInputDirectory(tmp_path / "in", "account_changes")
    output_dir = tmp_path / "out"
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_account_state, spark, source.folder, output_dir, poll_seconds=1
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for rows in (changes[:100], changes[100:]):
                source.deliver(rows)
                query.processAllAvailable()
        finally:
            query.stop()
    assert to_multiset(future.result()) == get_sql_rows(awkward, stream_account_state)


def test_ingestion_quarantines_each_invalid_line_once(spark, awkward, tmp_path):
    stream_upload_intake(spark, awkward, tmp_path)
    rejected_df = read_stored_table(
        spark, f"{tmp_path}/stream_upload_intake/refused_lines"
    )
    statuses = {
        line_id: status
        for line_id, status, *_ in get_sql_rows(awkward, read_upload_load)
    }
    lines = generate_edge_case_tables()["read_uploads"]
    assert to_multiset(rejected_df) == to_multiset(
        (*line, statuses[line[0]]) for line in lines if statuses[line[0]] != "OK"
    )


def test_stream_widens_types_and_rejects_missing_columns(spark, tmp_path):
    narrow_types_df = spark.sql(
        "SELECT 1 AS cust_no, 1 AS cust_sequence, 1.5 AS consumption, 3 AS reading_period, 2024 AS reading_year, "
        "DATE '2024-03-10' AS read_dt, 7 AS ub_meter_con_id"
    )
    narrow_types_df.write.parquet(f"{tmp_path}/narrow/meter_reads.parquet")
    assert to_multiset(stream_latest_reads(spark, tmp_path / "narrow")) == to_multiset(
        [(1, 1, datetime(2024, 3, 10), 1, 1.5)]
    )
    narrow_types_df.drop("consumption").write.parquet(
        f"{tmp_path}/short/meter_reads.parquet"
    )
    with pytest.raises(SchemaError, match="consumption is missing"):
        stream_latest_reads(spark, tmp_path / "short")
