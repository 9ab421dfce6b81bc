"""Tests that approximate aggregates stay within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

from outfall.plans.extracts.listings import lot_unit_types
from outfall.plans.usage.sketches import (
    approx_consumption_quantiles,
    approx_read_coverage,
)
from tests.support import get_sql_rows, table_rows


def test_approx_coverage_is_within_five_percent(spark, folder):
    groups = defaultdict(list)
    for cust_no, cust_sequence, _, period, year, _, meter_id in table_rows(
        folder, "meter_reads"
    ):
        if year is not None and period in range(1, 13):
            for key in ((year, period), (year, 0)):
                groups[key].append(((cust_no, cust_sequence), meter_id))
    result = approx_read_coverage(spark, folder).collect()
    assert sorted(row[:2] for row in result) == sorted(groups)
    for year, period, read_count, approx_accounts, approx_meters in result:
        reads = groups[year, period]
        exact_accounts = len(
            {account_key for account_key, _ in reads if None not in account_key}
        )
        exact_meters = len({meter_id for _, meter_id in reads} - {None})
        assert read_count == len(reads)
        assert abs(approx_accounts - exact_accounts) <= max(2, 0.05 * exact_accounts)
        assert abs(approx_meters - exact_meters) <= max(2, 0.05 * exact_meters)


def test_approx_quantiles_are_within_rank_error_bounds(spark, folder):
    unit_type_by_lot = {
        lot_no: unit_type
        for lot_no, _, unit_type in get_sql_rows(folder, lot_unit_types)
    }
    unit_type_by_account = {
        row[:2]: unit_type_by_lot.get(row[2]) for row in table_rows(folder, "accounts")
    }
    groups = defaultdict(list)
    for cust_no, cust_sequence, consumption, period, *_ in table_rows(
        folder, "meter_reads"
    ):
        if consumption is not None and period in range(1, 13):
            groups[
                unit_type_by_account.get((cust_no, cust_sequence)) or "UNKNOWN", period
            ].append(consumption)
    result = approx_consumption_quantiles(spark, folder).collect()
    assert sorted(row[:2] for row in result) == sorted(groups)
    for unit_type, period, read_count, *quantiles in result:
        sorted_values = sorted(groups[unit_type, period])
        assert read_count == len(sorted_values)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in sorted_values
            assert (
                bisect_left(sorted_values, value)
                <= (probability + 0.002) * read_count + 1
            )
            assert (
                bisect_right(sorted_values, value)
                >= (probability - 0.002) * read_count - 1
            )
