"""Tests for the query plans used at scale, forced on small inputs."""

import re

import pytest

from outfall.catalog import jobs
from outfall.config import DEFAULT_CYCLES
from outfall.operators.joins import BROADCAST_KEYS_SETTING
from outfall.operators.skew import SKEW_THRESHOLD_SETTING
from outfall.plain_sql import build_plain_sql
from outfall.plans.billing.corrections import totals_for_period
from outfall.plans.billing.links import Links
from outfall.plans.billing.report import PREMISES_DISPLAY_COLUMNS, build_report_rows
from outfall.session import overriding
from outfall.sources.tables import Tables
from tests.support import to_multiset, get_final_plan, capture_write_plans, get_sql_rows

LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    BROADCAST_KEYS_SETTING: "0",
    SKEW_THRESHOLD_SETTING: "35",
}
NO_SKEWED_KEYS = {SKEW_THRESHOLD_SETTING: "100000"}
FULL_PLAN_TEXT = {"spark.sql.maxMetadataStringLength": "2000"}


@pytest.mark.parametrize(
    "name",
    [
        "sewer_billing_basis",
        "latest_reads",
        "water_meter_reads",
        "meter_read_upsert",
        "account_history",
        "account_monthly_use",
        "use_trend_by_city",
        "use_above_winter_average",
        "zero_use_streaks",
        "use_spikes",
        "meter_handovers",
        "latest_read_rows",
        "monthly_flow_backfill",
        "link_history",
        "monthly_use_repair",
    ],
)
def test_results_match_sql_with_skewed_keys_and_no_broadcast(spark, awkward, name):
    with overriding(spark, LARGE_SCALE_SETTINGS):
        assert to_multiset(jobs()[name](spark, awkward)) == get_sql_rows(
            awkward, jobs()[name]
        )


@pytest.mark.parametrize(
    "name", ["sewer_billing_basis", "sewer_only_report_by_run", "report_refresh"]
)
def test_results_match_sql_when_long_account_lists_are_distributed(
    spark, awkward, monkeypatch, name
):
    monkeypatch.setattr("outfall.plans.billing.links.LONG_LIST", 2)
    assert to_multiset(jobs()[name](spark, awkward)) == get_sql_rows(
        awkward, jobs()[name]
    )


def test_report_plan_has_no_broadcast_single_partition_or_python_udf(spark, awkward):
    tables = Tables(spark, awkward)
    with overriding(spark, LARGE_SCALE_SETTINGS | NO_SKEWED_KEYS):
        plan = get_final_plan(
            build_report_rows(
                Links.by_address(
                    tables, DEFAULT_CYCLES, carrying=PREMISES_DISPLAY_COLUMNS
                ),
                tables,
            )
        )
    for operator in (
        "Broadcast",
        "CartesianProduct",
        "SinglePartition",
        "rangepartitioning",
        "Python",
    ):
        assert operator not in plan


@pytest.mark.parametrize(
    "name", ["sewer_only_report", "latest_reads", "sewer_billing_basis"]
)
def test_meter_history_is_pruned_and_reduced_before_shuffle(
    spark, sample, monkeypatch, name
):
    plans = capture_write_plans(monkeypatch)
    with overriding(
        spark, LARGE_SCALE_SETTINGS | FULL_PLAN_TEXT | {SKEW_THRESHOLD_SETTING: "2000"}
    ):
        plans.append(get_final_plan(jobs()[name](spark, sample)))
    scan_stages = [
        stage
        for plan in plans
        for stage in plan.split("Exchange ")
        if "meter_reads.parquet" in stage
    ]
    assert (
        len(scan_stages) == 2
    ), "one scan for the crowded account and one for all others"
    for stage in scan_stages:
        assert re.search("WindowGroupLimit .* Partial", stage)
        assert "IsNotNull(read_dt)" in stage
        assert "ub_meter_con_id" not in stage


def test_accounts_with_water_service_skip_account_list_join(
    spark, awkward, monkeypatch
):
    original_join_lists = Links.join_lists
    sewer_only_flags = []

    def spy_join_lists(links, df, *args):
        sewer_only_flags.extend(df.select("is_sewer_only").distinct().collect())
        return original_join_lists(links, df, *args)

    monkeypatch.setattr(Links, "join_lists", spy_join_lists)
    jobs()["sewer_billing_basis"](spark, awkward)
    assert sewer_only_flags == [(True,)]


def test_initial_upsert_scans_full_history_once(spark, sample, monkeypatch):
    plans = capture_write_plans(monkeypatch)
    with overriding(spark, FULL_PLAN_TEXT):
        jobs()["meter_read_upsert"](spark, sample)
    scans = [
        line
        for plan in plans
        for line in plan.splitlines()
        if "meter_reads.parquet" in line
    ]
    assert ["GreaterThanOrEqual(read_dt" in scan for scan in scans] == [True, False]


@pytest.mark.parametrize("settings", [{}, LARGE_SCALE_SETTINGS])
def test_period_totals_use_predicate_pushdown_and_column_pruning(
    spark, sample, settings
):
    with overriding(spark, FULL_PLAN_TEXT | settings):
        plan = get_final_plan(totals_for_period(spark, sample))
    assert "EqualTo(reading_period,7)" in plan
    assert "GreaterThanOrEqual(effective_date,2024-07-01)" in plan
    assert "ub_meter_con_id" not in plan


@pytest.mark.parametrize(
    "name", [name for name, job in jobs().items() if not build_plain_sql(job)]
)
def test_jobs_without_sql_equivalent_accept_empty_tables(spark, empty, name):
    assert jobs()[name](spark, empty).collect() == []
