"""Tests that jobs scan the meter history no more often than necessary, with or without data skew."""

import re
from datetime import datetime

import pytest

from outfall.catalog import jobs
from outfall.operators.joins import BROADCAST_KEYS_SETTING
from outfall.operators.skew import (
    SKEW_THRESHOLD_SETTING,
    TASK_ROWS_SETTING,
    aggregate_distinct_rows,
)
from outfall.session import overriding
from outfall.sources.tables import read_table
from tests.support import to_multiset, get_final_plan, capture_write_plans, get_sql_rows

# One year of synthetic reads: 30 accounts with one meter each and one account with 20 meters.
READS = [
    (
        customer,
        1,
        5 + (customer + period + meter) % 4,
        period,
        2023,
        datetime(2023, period, 1),
        meter,
    )
    for customer in range(31)
    for meter in range(1 if customer else 20)
    for period in range(1, 13)
]
# Synthetic bad records: a null in each column in turn, an out-of-range period (13), and a duplicate read.
READS_WITH_NULLS = [
    (*READS[-1][:index], None, *READS[-1][index + 1 :]) for index in range(7)
]
READS_WITH_NULLS += [(1, 1, 5, 13, 2023, None, 1), READS[-1]]
SKEWED_DUPLICATE_READS = 150 * [(0, 1, 3, 2, 2023, None, None)]


@pytest.fixture
def run_counting(spark):
    """Provide a function that runs a job on a folder and returns its rows and the number of meter history scans."""

    def run_job(job_name, folder, settings):
        rows_scanned = spark.sparkContext.accumulator(0)
        history_df = read_table(spark, folder, "meter_reads")

        def count_rows(batches):
            for batch in batches:
                rows_scanned.add(batch.num_rows)
                yield batch

        source_tables = {
            table: read_table(spark, folder, table)
            for table in ("accounts", "read_uploads")
        }
        with overriding(spark, settings):
            rows = to_multiset(
                jobs()[job_name](
                    spark,
                    source_tables
                    | {
                        "meter_reads": history_df.mapInArrow(
                            count_rows, history_df.schema
                        )
                    },
                )
            )
        return rows, rows_scanned.value / history_df.count()

    return run_job


@pytest.mark.parametrize(
    ("crowded_rows", "flood", "passes"),
    [("1000", [], 2), ("100", [], 3), ("100", SKEWED_DUPLICATE_READS, 4)],
)
def test_repair_is_planned_in_one_scan(
    run_counting, make_folder, crowded_rows, flood, passes
):
    folder = make_folder(meter_reads=READS + READS_WITH_NULLS + flood)
    expected = get_sql_rows(folder, jobs()["monthly_use_repair"])
    assert run_counting(
        "monthly_use_repair", folder, {SKEW_THRESHOLD_SETTING: crowded_rows}
    ) == (expected, passes)


def test_repair_sorts_months_once(spark, make_folder, monkeypatch):
    usage_by_customer = {
        1: {1: -1, 3: 0.1, 6: 0.7, 7: -1, 8: -2, 10: 0, 12: -1},
        2: {2: -1, 4: -1},
        3: {5: 4},
    }
    reads = [
        (customer, 1, usage, period, 2023, None, 1)
        for customer, usage_by_period in usage_by_customer.items()
        for period, usage in usage_by_period.items()
    ]
    folder = make_folder(meter_reads=reads + READS_WITH_NULLS)
    plans = capture_write_plans(monkeypatch)
    repaired_df = jobs()["monthly_use_repair"](spark, folder)
    assert to_multiset(repaired_df) == get_sql_rows(
        folder, jobs()["monthly_use_repair"]
    )
    assert all(
        row.repaired_use == float(row.measured)
        for row in repaired_df.filter("status = 'OK'").collect()
    )
    assert (
        plans[-1].count(" Sort ") == 2
    ), "one sort for the reads and one for the months"


@pytest.mark.parametrize(
    ("crowded_rows", "flood", "passes"),
    [("100", [], 2), ("15", [], 3), ("100", SKEWED_DUPLICATE_READS, 4)],
)
def test_monthly_use_rescans_only_for_skewed_months(
    run_counting, make_folder, crowded_rows, flood, passes
):
    folder = make_folder(meter_reads=READS + READS_WITH_NULLS + flood)
    expected = get_sql_rows(folder, jobs()["account_monthly_use"])
    assert run_counting(
        "account_monthly_use", folder, {SKEW_THRESHOLD_SETTING: crowded_rows}
    ) == (expected, passes)


def test_monthly_use_counts_distinct_non_null_meters(spark, make_folder):
    meters_by_period = {1: [7, None, -3, 7, 0, None, -3], 2: [7, 7], 3: [None, None]}
    reads = [
        (1, 1, usage, period, 2023, None, meter)
        for period, meters in meters_by_period.items()
        for usage, meter in enumerate(meters)
    ]
    monthly_df = jobs()["account_monthly_use"](
        spark, make_folder(meter_reads=2 * reads)
    )
    assert to_multiset(
        monthly_df.select("reading_period", "read_count", "meter_count")
    ) == to_multiset([(1, 7, 3), (2, 2, 1), (3, 2, 0)])


@pytest.fixture
def uploaded(make_folder):
    # Synthetic upload: 30 new reads, one correction to the duplicated read, two to another, and three rejected lines.
    lines = [f"{customer},1,9,1,2024,01/01/2024,0" for customer in range(30)]
    lines += [
        "30,1,70,12,2023,12/01/2023,0",
        "2,1,71,3,2023,03/01/2023,0",
        "2,1,72,3,2023,03/01/2023,0",
    ]
    lines += [None, "30,1,73,12,2023,12/01/2023,", "99,1,74,1,2024,01/01/2024,0"]
    return make_folder(
        meter_reads=READS + READS_WITH_NULLS + SKEWED_DUPLICATE_READS,
        accounts=2 * [(customer, 1, 1, 4, "ACTIVE") for customer in range(31)],
        read_uploads=[
            (line_no, "route.csv", datetime(2024, 2, 1), line)
            for line_no, line in enumerate(lines)
        ],
    )


@pytest.mark.parametrize(("broadcast_keys", "passes"), [("32", 2), ("2", 3), ("1", 4)])
def test_upsert_probes_for_skew_only_above_broadcast_limit(
    run_counting, uploaded, broadcast_keys, passes
):
    expected = get_sql_rows(uploaded, jobs()["meter_read_upsert"])
    assert run_counting(
        "meter_read_upsert", uploaded, {BROADCAST_KEYS_SETTING: broadcast_keys}
    ) == (expected, passes)


def test_upsert_with_many_inserts_does_not_shuffle_history_twice(
    spark, uploaded, monkeypatch
):
    plans = capture_write_plans(monkeypatch)
    with overriding(
        spark,
        {BROADCAST_KEYS_SETTING: "2", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        jobs()["meter_read_upsert"](spark, uploaded)
    assert re.search("BroadcastHashJoin .* LeftAnti", plans[-1])


def test_small_upsert_does_not_trigger_count_action(spark, uploaded, monkeypatch):
    monkeypatch.setattr(
        type(spark.range(0)), "count", lambda df: pytest.fail("rows were counted")
    )
    assert to_multiset(jobs()["meter_read_upsert"](spark, uploaded)) == get_sql_rows(
        uploaded, jobs()["meter_read_upsert"]
    )


def get_distinct_and_partition_counts(df, one_probe):
    """Return the distinct row count per key and the explicit repartition counts in the physical plan."""
    counts_df = aggregate_distinct_rows(
        df,
        ["key"],
        lambda subset_df: subset_df.groupBy("key").count(),
        one_probe=one_probe,
    )
    return to_multiset(counts_df), [
        int(partition_count)
        for partition_count in re.findall(
            r"(\d+)\), REPARTITION_BY_NUM", get_final_plan(counts_df)
        )
    ]


@pytest.mark.parametrize("named_keys", [2, 64])
def test_one_probe_distinguishes_null_keys_skewed_keys_and_duplicates(
    spark, monkeypatch, named_keys
):
    monkeypatch.setattr("outfall.operators.skew.MAX_NAMED_KEYS", named_keys)
    key_expr = "CASE WHEN id < 800 THEN id + 3 WHEN id % 3 > 0 THEN id % 3 END AS key"
    df = spark.range(3000).selectExpr(key_expr, "if(id < 2000, id, NULL) AS value")
    with overriding(spark, {SKEW_THRESHOLD_SETTING: "100", TASK_ROWS_SETTING: "40"}):
        distinct_counts, partition_counts = get_distinct_and_partition_counts(
            df, one_probe=True
        )
        assert (distinct_counts, partition_counts) == get_distinct_and_partition_counts(
            df, one_probe=False
        )
    assert distinct_counts == to_multiset(
        [(None, 401), (1, 401), (2, 401), *((key, 1) for key in range(3, 803))]
    )
    assert partition_counts == [
        max(row_count // 40, spark.sparkContext.defaultParallelism)
        for row_count in (800, 1200)
    ]


def test_estimated_partition_counts_match_or_slightly_exceed_exact_counts(spark):
    df = spark.range(0, 60_000, numPartitions=4).selectExpr(
        "if(id % 2 = 0, -1, id % 1000) AS key", "id AS value"
    )
    with overriding(spark, {SKEW_THRESHOLD_SETTING: "1000", TASK_ROWS_SETTING: "1000"}):
        (distinct_counts, estimated_partitions), (expected, exact_partitions) = (
            get_distinct_and_partition_counts(df, one_probe=True),
            get_distinct_and_partition_counts(df, one_probe=False),
        )
    assert distinct_counts == expected
    assert all(
        exact <= estimated <= 1.2 * exact
        for estimated, exact in zip(estimated_partitions, exact_partitions, strict=True)
    )


def test_one_probe_handles_empty_input(spark):
    assert get_distinct_and_partition_counts(
        spark.range(0).selectExpr("id AS key", "id AS value"), one_probe=True
    ) == (to_multiset([]), [])
