"""Tests for history jobs, using synthetic data with hand-calculated expected results."""

from datetime import datetime

from outfall.plans.maintenance.accounts import account_history
from outfall.plans.maintenance.links import link_history
from outfall.plans.usage.meters import meter_handovers
from outfall.plans.usage.repair import monthly_use_repair
from tests.support import to_multiset, lot


def day(day_of_month):
    return datetime(2024, 9, day_of_month)


# The water account changes cycle, is closed, is reopened and moves; the sewer account follows it and is then deleted.
ACCOUNT_MOVE_TABLES = {
    "lots": [lot(1), lot(2, "2")],
    "accounts": [(1, 1, 1, 4, "ACTIVE"), (2, 1, 1, 4, "ACTIVE")],
    "service_rates": [(1, 1, "SB1", None), (2, 1, "WF1", None)],
    "account_changes": [
        (1, "U", day(2), 2, 1, 1, 5, "ACTIVE"),
        (2, "U", day(5), 2, 1, 1, 5, "CLOSED"),
        (3, "U", day(8), 2, 1, 1, 5, "ACTIVE"),
        (4, "U", day(12), 2, 1, 2, 5, "ACTIVE"),
        (5, "U", day(12), 1, 1, 2, 4, "ACTIVE"),
        (6, "U", day(15), 1, 1, 2, 4, "ACTIVE"),
        (7, "D", day(20), 1, 1, None, None, None),
    ],
}


def test_no_op_updates_do_not_create_versions(spark, make_folder):
    versions_df = account_history(spark, make_folder(**ACCOUNT_MOVE_TABLES)).filter(
        "cust_no = 1"
    )
    assert to_multiset(
        versions_df.select("version", "lot_no", "valid_from", "valid_to")
    ) == to_multiset([(1, 1, None, day(12)), (2, 2, day(12), day(20))])


def test_link_ends_only_on_account_close_move_or_delete(spark, make_folder):
    assert to_multiset(
        link_history(spark, make_folder(**ACCOUNT_MOVE_TABLES))
    ) == to_multiset(
        [
            (1, 1, "000002-001", 1, "1  ALDER ST", None, day(5)),
            (1, 1, "000002-001", 2, "1  ALDER ST", day(8), day(12)),
            (1, 1, "000002-001", 3, "2  ALDER ST", day(12), day(20)),
        ]
    )


def test_meter_handovers_are_ordered_by_first_read(spark, make_folder):
    reads = [
        (customer, 1, 5, 9, 2024, day(n), 7)
        for customer, n in [(3, 1), (3, 4), (1, 6), (2, 8), (1, 9)]
    ]
    assert to_multiset(
        meter_handovers(spark, make_folder(meter_reads=reads))
    ) == to_multiset(
        [(7, 3, 1, 1, 1, day(4), day(6), False), (7, 1, 1, 2, 1, day(9), day(8), True)]
    )


def test_invalid_and_missing_months_are_linearly_interpolated(spark, make_folder):
    usage_by_period = dict.fromkeys(range(1, 7), 10) | {7: 500, 9: -1, 10: 18, 11: -3}
    reads = [
        (1, 1, usage, period, 2023, None, 1)
        for period, usage in usage_by_period.items()
    ] + [(2, 1, -4, 8, 2023, None, 2)]
    repaired_df = monthly_use_repair(
        spark, make_folder(meter_reads=reads), first_month="2023-06"
    )
    assert to_multiset(
        repaired_df.select("reading_period", "status", "repaired_use")
    ) == to_multiset(
        [
            (6, "OK", 10),
            (7, "SPIKE", 12),
            (8, "MISSING", 14),
            (9, "NEGATIVE", 16),
            (10, "OK", 18),
            (11, "NEGATIVE", 18),
        ]
        + [(8, "NEGATIVE", None)]
    )
