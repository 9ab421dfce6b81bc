"""Tests for batch job outputs, failure recovery and reruns."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from outfall.plans.billing.report import ordered_review_listing, sewer_only_report
from outfall.plans.billing.runs import sewer_only_report_by_run
from outfall.plans.maintenance.accounts import account_change_merge
from outfall.plans.maintenance.history import meter_history_archive, meter_read_upsert
from outfall.plans.maintenance.refresh import report_refresh
from outfall.plans.maintenance.uploads import read_upload_load
from outfall.plans.review.audit import source_integrity_audit
from outfall.session import overriding
from outfall.sources.schemas import SCHEMAS
from outfall.sources.stored import read_stored_table
from tests.support import to_multiset, get_sql_rows, stopping_at, list_data_files


def stored(spark, output_dir, table_name):
    return read_stored_table(spark, f"{output_dir}/{table_name}")


def read(consumption, month):
    return (1, 1, consumption, month, 2024, datetime(2024, month, 5), 9)


def upload(line_id, upload_day, consumption, month):
    return (
        line_id,
        "route.csv",
        datetime(2024, 9, upload_day),
        f"1,1,{consumption},{month},2024,{month:02}/05/2024,9",
    )


def test_restart_processes_only_missing_runs(spark, awkward, tmp_path, monkeypatch):
    reports_dir = tmp_path / "reports_by_run"
    with stopping_at(monkeypatch, "reports_by_run/_writes/0000000001"):
        sewer_only_report_by_run(spark, awkward, tmp_path, runs_per_pass=1)
    first_run_files = list_data_files(reports_dir)
    assert [partition_dir.name for partition_dir in reports_dir.glob("run_id=*")] == [
        "run_id=1"
    ]

    assert to_multiset(
        sewer_only_report_by_run(spark, awkward, tmp_path)
    ) == get_sql_rows(awkward, sewer_only_report_by_run)
    all_run_files = list_data_files(reports_dir)
    assert sorted(
        partition_dir.name for partition_dir in reports_dir.glob("run_id=*")
    ) == ["run_id=1", "run_id=2", "run_id=3"]
    assert list_data_files(reports_dir / "run_id=1") == first_run_files

    sewer_only_report_by_run(spark, awkward, tmp_path)
    assert list_data_files(reports_dir) == all_run_files
    rejection_reasons = dict(stored(spark, tmp_path, "refused_runs").collect())
    assert sorted(rejection_reasons) == [4, 5, 6, 7, 8]
    assert "not a real date" in rejection_reasons[4]
    assert "no billing cycle" in rejection_reasons[7]


def test_load_resumes_interrupted_run_and_appends_only_new_lines(
    spark, make_folder, tmp_path, monkeypatch
):
    accounts = [(1, 1, 1, 4, "ACTIVE")]
    # The truncated line is synthetic test data.
    initial_uploads = [
        upload(1, 1, 10, 7),
        (2, "route.csv", datetime(2024, 9, 1), "1,1,"),
    ]
    with stopping_at(monkeypatch, "/refused_lines/"):
        read_upload_load(
            spark,
            make_folder(accounts=accounts, read_uploads=initial_uploads),
            tmp_path,
        )
    updated_input_dir = make_folder(
        accounts=accounts, read_uploads=[*initial_uploads, upload(3, 2, 20, 8)]
    )
    for _ in range(2):
        assert to_multiset(
            read_upload_load(spark, updated_input_dir, tmp_path)
        ) == get_sql_rows(updated_input_dir, read_upload_load)
    reads_df = stored(spark, tmp_path, "uploaded_reads")
    assert reads_df.dtypes == list(SCHEMAS["meter_reads"].items())
    assert to_multiset(reads_df) == to_multiset([read(10, 7), read(20, 8)])
    rejected_df = stored(spark, tmp_path, "refused_lines").select(
        "file_name", "raw_line", "status"
    )
    assert to_multiset(rejected_df) == to_multiset(
        [("route.csv", "1,1,", "FIELD_COUNT")]
    )


def test_incremental_upsert_rewrites_only_changed_month_partitions(
    spark, make_folder, tmp_path
):
    base_tables = {
        "accounts": [(1, 1, 1, 4, "ACTIVE")],
        "meter_reads": [read(1, 6), read(2, 7), read(2, 7), read(3, 8)],
    }
    history_dir = tmp_path / "meter_history"
    meter_read_upsert(
        spark, make_folder(**base_tables, read_uploads=[upload(1, 20, 30, 8)]), tmp_path
    )
    files_before = list_data_files(history_dir)

    stale = upload(2, 10, 99, 8)
    correction = upload(3, 21, 20, 7)
    new = upload(4, 21, 40, 9)
    merged_df = meter_read_upsert(
        spark,
        make_folder(**base_tables, read_uploads=[stale, correction, new]),
        tmp_path,
    )
    assert to_multiset(merged_df.select("consumption", "origin")) == to_multiset(
        [(1, "KEPT"), (20, "UPDATED"), (30, "UPDATED"), (40, "INSERTED")]
    )
    assert {
        file.parent.name[-7:]
        for file in list_data_files(history_dir)
        if file not in files_before
    } == {"2024-07", "2024-09"}


def test_late_arriving_update_does_not_restore_deleted_account(
    spark, make_folder, tmp_path
):
    accounts = [(1, 1, 1, 4, "ACTIVE"), (2, 1, 2, 4, "ACTIVE")]
    deletion = (5, "D", datetime(2024, 9, 20), 1, 1, None, None, None)
    account_change_merge(
        spark, make_folder(accounts=accounts, account_changes=[deletion]), tmp_path
    )
    late_updates = [
        (customer, "U", datetime(2024, 9, 10), customer, 1, 7, 5, "FINAL")
        for customer in (1, 2)
    ]
    master_df = account_change_merge(
        spark, make_folder(accounts=accounts, account_changes=late_updates), tmp_path
    )
    assert to_multiset(master_df) == to_multiset([(2, 1, 7, 5, "FINAL", 2)])


def test_archive_overwrites_only_requested_month_partition(
    spark, make_folder, tmp_path
):
    undated_read = (1, 1, 5, 7, 2024, None, 9)
    meter_history_archive(
        spark, make_folder(meter_reads=[read(1, 6), read(2, 7), undated_read]), tmp_path
    )
    updated_input_dir = make_folder(meter_reads=[read(10, 6), read(20, 7), read(20, 7)])
    assert to_multiset(
        meter_history_archive(spark, updated_input_dir, tmp_path, months=["2024-07"])
    ) == to_multiset([("2024-07", 2, 1, 20)])
    assert to_multiset(
        read_stored_table(spark, f"{tmp_path}/meter_archive")
    ) == to_multiset(
        [
            (*read(1, 6), "2024-06"),
            (*read(20, 7), "2024-07"),
            (*undated_read, "quarantine"),
        ]
    )


def test_listing_lines_are_sorted_across_files_in_filename_order(
    spark, sample, tmp_path
):
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ordered_review_listing(spark, sample, tmp_path, cycles=[4])
        row_count = ordered_review_listing(spark, sample, tmp_path).count()
    files = list_data_files(tmp_path)
    assert len(files) > 1
    line_numbers = [
        line_no
        for file in files
        for line_no in pq.ParquetFile(file).read()["line_no"].to_pylist()
    ]
    assert line_numbers == list(range(1, row_count + 1))


def test_audit_writes_failing_rows(spark, make_folder, tmp_path):
    source_integrity_audit(
        spark, make_folder(service_rates=[(1, None, "SB1", None)] * 3), tmp_path
    )
    row_json = (
        '{"cust_no":1,"cust_sequence":null,"service_code":"SB1","rate_final_date":null}'
    )
    assert to_multiset(stored(spark, tmp_path, "audit_failures")) == to_multiset(
        [
            ("service_rates", "repeated_row", row_json, 2),
            ("service_rates", "unknown_account", row_json, 3),
        ]
    )
