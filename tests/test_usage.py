"""Test usage analysis on short synthetic histories, covering boundary conditions and non-default parameters."""

from datetime import date, datetime

from outfall.plans.billing.histories import monthly_flow_backfill
from outfall.plans.extracts.listings import reads_newest_first
from outfall.plans.usage.patterns import read_gaps, use_spikes, zero_use_streaks
from outfall.plans.usage.winter import slipped_winter_averages, winter_average_check
from tests.support import to_multiset, lot


def make_monthly_reads(customer, *monthly_usage):
    """Build one read per month starting in October 2023, skipping months whose usage is ``None``."""
    months = (
        (2023 + (9 + offset) // 12, (9 + offset) % 12 + 1, usage)
        for offset, usage in enumerate(monthly_usage)
    )
    return [
        (customer, 1, usage, period, year, datetime(year, period, 1), customer)
        for year, period, usage in months
        if usage is not None
    ]


def test_read_gap_spans_year_boundary(spark, make_folder):
    data_dir = make_folder(
        meter_reads=make_monthly_reads(1, None, 5, None, None, 5, 5, None)
    )
    assert to_multiset(read_gaps(spark, data_dir)) == to_multiset(
        [(1, 1, 2023, 12, 2024, 1, 2)]
    )


def test_missing_month_ends_zero_use_streak(spark, make_folder):
    data_dir = make_folder(
        meter_reads=make_monthly_reads(1, 0, 0, None, 0, 0, 0)
        + make_monthly_reads(2, 0, 0, 0, 4, 0)
    )
    assert to_multiset(zero_use_streaks(spark, data_dir, min_months=2)) == to_multiset(
        [
            (1, 1, 2023, 10, 2, False),
            (1, 1, 2024, 1, 3, True),
            (2, 1, 2023, 10, 3, False),
        ]
    )


def test_spike_must_exceed_exact_threshold(spark, make_folder):
    data_dir = make_folder(
        meter_reads=make_monthly_reads(1, 1, 1.0001, 2.0001)
        + make_monthly_reads(2, 1, 1.0001, 2.0002)
    )
    spikes_df = use_spikes(spark, data_dir, factor=2, min_baseline_months=2)
    assert to_multiset(
        spikes_df.select("cust_no", "baseline", "baseline_months")
    ) == to_multiset([(2, 1.00005, 2)])


def test_validates_stored_averages_against_repeating_decimal_mean(spark, make_folder):
    stored_averages = {1: 4.3333, 2: 4.3334, 3: 335}
    data_dir = make_folder(
        meter_reads=[
            read
            for customer in stored_averages
            for read in make_monthly_reads(customer, 99, 99, 3, 3, 4)
        ],
        winter_averages=[
            (customer, 1, average, date(2024, 7, 1))
            for customer, average in stored_averages.items()
        ],
    )
    checked_df = winter_average_check(spark, data_dir).select("cust_no", "differs")
    assert to_multiset(checked_df) == to_multiset([(1, False), (2, True), (3, True)])
    decimal_shifts_df = slipped_winter_averages(spark, data_dir).selectExpr(
        "cust_no", "places", "string(suggested_average)"
    )
    assert to_multiset(decimal_shifts_df) == to_multiset([(3, 2, "3.3500")])


def test_midnight_read_is_billed_next_month_and_forward_filled(spark, make_folder):
    data_dir = make_folder(
        lots=[lot(1)],
        accounts=[(1, 1, 1, 4, "ACTIVE"), (2, 1, 1, 4, "ACTIVE")],
        service_rates=[(1, 1, "WF1", None), (2, 1, "SB1", None)],
        meter_reads=make_monthly_reads(1, 7, None, 9, 11),
    )
    flows_df = monthly_flow_backfill(
        spark, data_dir, run_date="01/15/2024", months=4
    ).drop("address_key")
    assert to_multiset(flows_df) == to_multiset(
        [
            (date(2023, 10, 1), None),
            (date(2023, 11, 1), 7),
            (date(2023, 12, 1), 7),
            (date(2024, 1, 1), 9),
        ]
    )


def test_reads_are_sorted_by_account_then_newest_first(spark, make_folder):
    sorted_df = reads_newest_first(
        spark,
        make_folder(
            meter_reads=make_monthly_reads(10, 4, 3) + make_monthly_reads(9, 2, 1)
        ),
    )
    assert [row.consumption for row in sorted_df.collect()] == [1, 2, 3, 4]
