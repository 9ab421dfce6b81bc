"""Tests for input schema validation, scratch storage and table writes."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from outfall.plans.billing.report import sewer_only_report
from outfall.session import SHUFFLE_PARTITIONS, overriding
from outfall.sources.files import Location
from outfall.sources.schemas import SCHEMAS, SchemaError
from outfall.sources.scratch import Scratch, get_checkpoint_dir
from outfall.sources.stored import AppendOnlyTable, StoredTable, read_stored_table
from outfall.sources.tables import read_table
from outfall.streaming.keyed import KeyedTable
from tests.support import to_multiset, stopping_at, list_data_files


def make_df(spark, *rows):
    return spark.sql(f"SELECT * FROM VALUES {', '.join(rows)} AS t(key, value)")


def test_missing_column_raises_schema_error(spark, make_folder):
    input_dir = make_folder()
    read_table(spark, input_dir, "lots")
    pq.write_table(
        pq.read_table(input_dir / "lots.parquet").drop_columns("misc_16"),
        input_dir / "lots.parquet",
    )
    with pytest.raises(SchemaError, match="table lots: column misc_16 is missing"):
        sewer_only_report(spark, input_dir)


def test_narrower_types_are_widened_and_extra_columns_dropped(spark):
    source_df = spark.sql(
        "SELECT 'x' AS remark, 1 AS CUST_NO, 2 AS cust_sequence, 1.5 AS consumption, 3S AS reading_period, "
        "2024 AS reading_year, :day AS read_dt, 7 AS ub_meter_con_id",
        {"day": date(2024, 3, 10)},
    )
    reads_df = read_table(spark, {"meter_reads": source_df}, "meter_reads")
    assert dict(reads_df.dtypes) == SCHEMAS["meter_reads"]
    assert to_multiset(reads_df) == to_multiset(
        [(1, 2, 1.5, 3, 2024, datetime(2024, 3, 10), 7)]
    )


@pytest.mark.parametrize("kind", ["double", "string", "decimal(18,6)", "decimal(20,4)"])
def test_lossy_casts_are_rejected(spark, empty, kind):
    averages_df = read_table(spark, empty, "winter_averages")
    incompatible_df = averages_df.withColumn(
        "winter_average", averages_df.winter_average.cast(kind)
    )
    with pytest.raises(SchemaError, match="column winter_average is"):
        read_table(spark, {"winter_averages": incompatible_df}, "winter_averages")


def test_scratch_is_created_under_checkpoint_dir_and_cleaned_up(spark):
    with Scratch(spark) as scratch:
        file = Path(urlparse(scratch.save(spark.range(3)).inputFiles()[0]).path)
        assert file.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)
    assert not file.parents[1].exists()
    assert file.parents[2].exists()


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_uncommitted_writes_are_not_visible(spark, tmp_path, monkeypatch):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        read_stored_table(spark, tmp_path)
    table.replace(make_df(spark, "(1, 'old')"))
    with stopping_at(monkeypatch, str(tmp_path)):
        table.replace(make_df(spark, "(1, 'half')"))
    with pytest.raises(Exception, match="task failed"):
        table.replace(
            spark.range(1).selectExpr(
                "int(id) AS key", "string(raise_error('task failed')) AS value"
            )
        )
    assert (
        to_multiset(table.read())
        == to_multiset(spark.read.parquet(str(tmp_path)))
        == to_multiset([(1, "old")])
    )
    table.replace(make_df(spark, "(1, 'new')"))
    assert (
        to_multiset(table.read())
        == to_multiset(spark.read.parquet(str(tmp_path)))
        == to_multiset([(1, "new")])
    )


@pytest.mark.parametrize("moves", range(1, 6))
def test_restart_completes_write_interrupted_between_file_moves(
    spark, tmp_path, monkeypatch, moves
):
    StoredTable(spark, str(tmp_path), "key").replace(
        make_df(spark, "(1, 'old')", "(2, 'old')")
    )
    original_move_to = Location.move_to
    remaining_moves = iter(range(moves))

    def move_or_fail(location, target):
        if next(remaining_moves, None) is None:
            raise InterruptedError
        original_move_to(location, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", move_or_fail)
        StoredTable(spark, str(tmp_path), "key").replace(
            make_df(spark, "(2, 'new')", "(3, 'new')")
        )
    StoredTable(spark, str(tmp_path), "key")
    assert to_multiset(read_stored_table(spark, tmp_path)) == to_multiset(
        [(2, "new"), (3, "new")]
    )


def test_replace_cleans_up_only_stale_files_from_current_run(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    StoredTable(spark, str(tmp_path)).replace(make_df(spark, "(1, 'earlier run')"))
    table = StoredTable(spark, str(tmp_path))
    for value in range(4):
        table.replace(make_df(spark, f"(1, '{value}')"))
    values = [
        value
        for file in tmp_path.rglob("*.parquet")
        for value in pq.read_table(file)["value"].to_pylist()
    ]
    assert sorted(values) == ["3", "earlier run"]
    assert to_multiset(table.read()) == to_multiset([(1, "3")])
    assert (tmp_path / "notes.txt").exists()


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    for batch_id in (0, 1, 1):
        AppendOnlyTable(spark, str(tmp_path)).append(
            make_df(spark, f"({batch_id}, 'x')"), batch_id
        )
    assert to_multiset(read_stored_table(spark, tmp_path)) == to_multiset(
        [(0, "x"), (1, "x")]
    )
    assert to_multiset(AppendOnlyTable(spark, str(tmp_path)).read(0)) == to_multiset(
        [(0, "x")]
    )


def test_replace_partitions_overwrites_or_clears_only_target_partitions(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path), "key")
    table.replace(make_df(spark, "(1, 'a')", "(2, 'b')", "(3, 'c')"))
    table.replace_partitions(make_df(spark, "(2, 'new')"), including=[3])
    assert to_multiset(read_stored_table(spark, tmp_path)) == to_multiset(
        [(1, "a"), (2, "new")]
    )
    assert to_multiset(spark.read.parquet(str(tmp_path))) == to_multiset(
        [("a", 1), ("new", 2)]
    )


def test_upsert_replaces_all_rows_per_key_across_restart_and_compaction(
    spark, tmp_path, monkeypatch
):
    with overriding(spark, {SHUFFLE_PARTITIONS: "1"}):
        initial_df = make_df(spark, "(1, 'a')", "(1, 'b')", "(2, 'c')", "(NULL, 'd')")
        KeyedTable(spark, str(tmp_path), ["key"]).upsert(initial_df, 8)
    KeyedTable(spark, str(tmp_path), ["key"]).upsert(
        make_df(spark, "(1, 'e')", "(3, 'f')"), 9
    )
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(make_df(spark, "(NULL, 'g')", "(3, 'h')"), 10)
    monkeypatch.setattr("outfall.streaming.keyed.FILES_BEFORE_COMPACTION", 1)
    table.upsert(make_df(spark, "(4, 'i')"), 11)
    assert len(list_data_files(tmp_path)) == 1
    assert to_multiset(read_stored_table(spark, tmp_path)) == to_multiset(
        [(1, "e"), (2, "c"), (None, "g"), (3, "h"), (4, "i")]
    )
