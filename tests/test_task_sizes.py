"""Test that task count grows with input size while task size stays bounded, even with few shuffle partitions."""

import re
from datetime import date, datetime

import pytest

from outfall.catalog import jobs
from outfall.operators.skew import (
    SKEW_THRESHOLD_SETTING,
    TASK_ROWS_SETTING,
    aggregate_distinct_rows,
)
from outfall.plain_sql import build_plain_sql
from outfall.plans.usage.monthly import apply_to_monthly_use
from outfall.session import SHUFFLE_PARTITIONS, overriding
from outfall.sources.tables import read_table
from tests.support import (
    to_multiset,
    get_final_plan,
    lot,
    capture_write_plans,
    get_sql_rows,
    write_tables,
)

TASK_ROWS = 40
SMALL_TASKS = {TASK_ROWS_SETTING: str(TASK_ROWS), SHUFFLE_PARTITIONS: "2"}
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
FITTED_COLUMNS = ["predicted_use", "cluster_no"]


@pytest.fixture(scope="module")
def town(tmp_path_factory):
    # Synthetic history of 960 reads: 40 accounts over two years, some with a stuck meter and some with a leak.
    def get_consumption(customer, year, period):
        if year == 2024 and period in (4, 5, 6) and customer % 10 < 2:
            return 900 * (customer % 10)
        return 10 + customer + (customer * period + year) % 7

    reads = [
        (
            customer,
            1,
            get_consumption(customer, year, period),
            period,
            year,
            datetime(year, period, 1),
            customer,
        )
        for year in (2023, 2024)
        for period in range(1, 13)
        for customer in range(40)
    ]
    edge_case_reads = [
        reads[0],
        (5, 1, 3, 12, 2024, datetime(2024, 12, 1), 5),
        (None, 1, 3, 1, 2024, None, None),
    ]
    averages = [
        (customer, 1, year - 2000, date(year, 7, 1))
        for customer in range(30)
        for year in (2022, 2024)
    ]
    return write_tables(
        tmp_path_factory.mktemp("town"),
        lots=[lot(1)],
        accounts=[(customer, 1, 1, 4, "ACTIVE") for customer in range(30)],
        winter_averages=averages,
        meter_reads=reads + edge_case_reads,
    )


@pytest.fixture(scope="module")
def campuses(tmp_path_factory):
    # Synthetic year of 840 reads, each duplicated: 40 accounts with one meter and three with ten.
    reads = [
        (
            customer,
            1,
            5 + (customer * period + meter) % 7 + 90 * (period == 9),
            period,
            2024,
            read_time,
            meter,
        )
        for customer in range(43)
        for meter in range(1 if customer < 40 else 10)
        for period in range(1, 13)
        for read_time in 2 * [datetime(2024, period, 1)]
    ]
    return write_tables(tmp_path_factory.mktemp("campuses"), meter_reads=reads)


@pytest.fixture
def run_job(spark, monkeypatch):
    """Provide a job runner that uses small tasks and returns the rows (without fitted columns) and all final plans."""

    def run(name, data_dir, settings=None):
        plans = capture_write_plans(monkeypatch)
        with overriding(spark, SMALL_TASKS | (settings or {})):
            result_df = jobs()[name](spark, data_dir)
            return to_multiset(result_df.drop(*FITTED_COLUMNS)), "\n".join(
                [*plans, get_final_plan(result_df)]
            )

    return run


def get_buffering_operators(plan):
    """Return the plan operators that buffer rows in memory, in reverse execution order."""
    return re.findall(r"\b(HashAggregate|Sort)\b", plan)


def get_partition_counts(plan, first_key):
    """Return the partition counts of shuffles whose leading partition key is ``first_key``."""
    return [
        int(count)
        for count in re.findall(rf"hashpartitioning\({first_key}#.*, (\d+)\)", plan)
    ]


def get_fixed_partition_counts(plan):
    """Return the partition counts of shuffles by account that adaptive query execution cannot coalesce."""
    return [
        int(count)
        for count in re.findall(
            r"hashpartitioning\(cust_no.*, (\d+)\), REPARTITION_BY_NUM", plan
        )
    ]


@pytest.mark.parametrize(
    ("name", "reads_held"),
    [
        ("monthly_use_repair", 960),
        ("account_monthly_use", 960),
        ("monthly_use_forecast", 960),
        ("seasonal_profile_clusters", 960),
        ("use_spikes", 960),
        ("use_above_winter_average", 960),
        ("conflicting_reads", 960),
        ("use_trend_by_city", 960),
        ("zero_use_streaks", 960),
        ("stream_latest_reads", 320),
        ("winter_average_check", 320),
    ],
)
def test_partition_count_scales_with_reads_without_changing_results(
    spark, town, monkeypatch, name, reads_held
):
    job = jobs()[name]
    expected = (
        get_sql_rows(town, job)
        if build_plain_sql(job)
        else to_multiset(job(spark, town).drop(*FITTED_COLUMNS))
    )
    plans = capture_write_plans(monkeypatch)
    with overriding(spark, SMALL_TASKS):
        result_df = job(spark, town)
        plans.append(get_final_plan(result_df))
        assert expected and to_multiset(result_df.drop(*FITTED_COLUMNS)) == expected
    assert (
        max(get_fixed_partition_counts("\n".join(plans)), default=0)
        >= reads_held / TASK_ROWS
    )


def test_skewed_key_partition_count_ignores_heavily_duplicated_rows(spark):
    df = spark.range(3000).selectExpr(
        "if(id < 30, id + 1, 0) AS cust_no", "if(id < 1030, id div 2, NULL) AS value"
    )
    with overriding(spark, SMALL_TASKS | {SKEW_THRESHOLD_SETTING: "100"}):
        counts_df = aggregate_distinct_rows(
            df, ["cust_no"], lambda subset_df: subset_df.groupBy("cust_no").count()
        )
        assert get_fixed_partition_counts(get_final_plan(counts_df)) == [
            max(1000 // TASK_ROWS, spark.sparkContext.defaultParallelism)
        ]
        assert to_multiset(counts_df) == to_multiset(
            [(0, 501), *((customer, 1) for customer in range(1, 31))]
        )


def test_monthly_use_joins_averages_without_extra_shuffle(spark, town):
    with overriding(
        spark,
        SMALL_TASKS
        | {SHUFFLE_PARTITIONS: "500", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        plan = get_final_plan(jobs()["use_above_winter_average"](spark, town))
    assert [
        int(count) for count in re.findall(r"hashpartitioning\(.*, (\d+)\)", plan)
    ] == 2 * get_fixed_partition_counts(plan)


@pytest.mark.parametrize("crowded_rows", ["25", "100"])
def test_anomaly_scores_shuffle_reads_into_bounded_partitions_without_derived_columns(
    spark, town, crowded_rows
):
    job = jobs()["read_anomaly_scores"]
    expected = to_multiset(job(spark, town))
    with overriding(spark, SMALL_TASKS | {SKEW_THRESHOLD_SETTING: crowded_rows}):
        scores_df = job(spark, town)
        plan = get_final_plan(scores_df)
        assert to_multiset(scores_df) == expected
    assert min(get_fixed_partition_counts(plan), default=0) >= 960 / TASK_ROWS
    assert "LOG1P" not in plan.partition("Exchange hashpartitioning")[2]


def test_forecast_buffers_reads_in_single_sort(run_job, town):
    rows, plan = run_job("monthly_use_forecast", town)
    assert len(rows) == 40
    assert get_buffering_operators(plan) == ["Sort"]


@pytest.mark.parametrize("crowded_rows", ["2", "5", "100"])
def test_monthly_use_drops_only_exact_duplicates(spark, make_folder, crowded_rows):
    day = datetime(2024, 1, 9)
    january_reads = [
        (5, day, 1),
        (5, day, 2),
        (5, None, 1),
        (5, None, None),
        (-2, day, 1),
        (None, day, 1),
    ]
    reads = [
        (1, 1, usage, 1, 2024, read_time, meter)
        for usage, read_time, meter in 2 * january_reads
    ] + [(1, 1, 5, 2, 2024, day, 1)]
    with overriding(spark, {SKEW_THRESHOLD_SETTING: crowded_rows}):
        reads_df = read_table(spark, make_folder(meter_reads=reads), "meter_reads")
        totals_df = apply_to_monthly_use(
            reads_df,
            lambda monthly_df: monthly_df.select("reading_period", "monthly_use"),
        )
        assert to_multiset(totals_df) == to_multiset([(1, 18), (2, 5)])


def test_non_skewed_accounts_keep_partition_count_with_many_skewed_keys(
    spark, run_job, campuses, monkeypatch
):
    expected = to_multiset(
        jobs()["seasonal_profile_clusters"](spark, campuses).drop(*FITTED_COLUMNS)
    )
    monkeypatch.setattr("outfall.operators.skew.MAX_NAMED_KEYS", 2)
    rows, plan = run_job(
        "seasonal_profile_clusters", campuses, {SKEW_THRESHOLD_SETTING: "100"}
    )
    assert len(rows) == 43 and rows == expected
    account_partition_counts = re.findall(
        r"hashpartitioning\(cust_no#\w+, cust_sequence#\w+, (\d+)\), REPARTITION_BY_NUM",
        plan,
    )
    assert account_partition_counts == [
        str(max(960 // TASK_ROWS, spark.sparkContext.defaultParallelism))
    ]


def test_spikes_avoid_full_row_hash_aggregate_for_skewed_accounts(run_job, campuses):
    rows, plan = run_job("use_spikes", campuses, {SKEW_THRESHOLD_SETTING: "100"})
    assert len(rows) == 43 and rows == get_sql_rows(campuses, jobs()["use_spikes"])
    assert "Union" in plan
    assert not re.search(r"HashAggregate\(keys=\[[^\]]*read_dt", plan)


def test_conflicts_and_last_read_times_share_one_shuffle_and_one_sort(run_job, town):
    rows, plan = run_job("conflicting_reads", town)
    assert rows and rows == get_sql_rows(town, jobs()["conflicting_reads"])
    assert plan.count("Exchange ") == len(get_fixed_partition_counts(plan)) == 1
    assert get_buffering_operators(plan) == ["Sort"]


@pytest.mark.parametrize("crowded_rows", ["3", "6", "100"])
def test_incomplete_reads_do_not_conflict_but_can_be_latest(
    run_job, make_folder, crowded_rows
):
    early = datetime(2024, 1, 9)
    late = datetime(2024, 2, 9)
    conflicting_reads = [(usage, early, 1) for usage in (7, 3, 7, None, -1)]
    extra_reads_by_customer = {
        1: [(9, None, 1)],
        2: [(None, late, 1)],
        3: [(1, late, None), (2, late, None)],
        4: 2 * [(4, early, 2)],
    }
    reads = [
        (customer, 1, usage, 1, 2024, read_time, meter)
        for customer, extra_reads in extra_reads_by_customer.items()
        for usage, read_time, meter in conflicting_reads + extra_reads
    ]
    rows, _ = run_job(
        "conflicting_reads",
        make_folder(meter_reads=reads),
        {SKEW_THRESHOLD_SETTING: crowded_rows},
    )
    assert rows == to_multiset(
        (customer, 1, 1, early, 4, 3, -1, 7, customer in (1, 4))
        for customer in extra_reads_by_customer
    )


def test_account_lot_join_partition_count_scales_with_row_count(run_job, make_folder):
    data_dir = make_folder(
        lots=[lot(lot_no, city=f"Town {lot_no % 3}") for lot_no in range(200)],
        accounts=[
            (customer % 190, 1, customer % 190, 4, "ACTIVE") for customer in range(200)
        ],
        meter_reads=[
            (customer, 1, 2, 1, year, None, 1)
            for customer in range(200)
            for year in (2023, 2024)
        ],
    )
    rows, plan = run_job("use_trend_by_city", data_dir, NO_BROADCAST)
    assert rows and rows == get_sql_rows(data_dir, jobs()["use_trend_by_city"])
    assert min(get_partition_counts(plan, "lot_no")) >= 400 / TASK_ROWS
    assert min(get_partition_counts(plan, "cust_no")) >= 400 / TASK_ROWS


def test_streaks_avoid_hash_aggregate_over_all_accounts(run_job, town):
    rows, plan = run_job("zero_use_streaks", town)
    assert rows and rows == get_sql_rows(town, jobs()["zero_use_streaks"])
    assert get_buffering_operators(plan) == [
        "HashAggregate",
        "HashAggregate",
        "Sort",
        "Sort",
    ]
    assert get_buffering_operators(
        re.split(r"Filter .*monthly_use#\d+ = 0", plan)[-1]
    ) == ["Sort"]


def test_winter_use_joins_stored_averages_in_bounded_partitions(run_job, town):
    rows, plan = run_job("winter_average_check", town, {SKEW_THRESHOLD_SETTING: "9"})
    assert rows and rows == get_sql_rows(town, jobs()["winter_average_check"])
    assert "Union" in plan
    assert not re.search(
        r"hashpartitioning\(.*winter_year.*ENSURE_REQUIREMENTS",
        plan.partition("Union")[0],
    )
    assert get_partition_counts(plan, "cust_no")[0] >= (320 + 60) / TASK_ROWS
