"""Tests for the billing report on a small synthetic dataset with manually calculated expected results."""

from datetime import date, datetime

import pytest

from outfall.catalog import jobs
from outfall.config import DEFAULT_RULES, BillingRules, InvalidParameter
from outfall.plans.billing.comparison import rule_change_impact
from outfall.plans.billing.corrections import (
    own_use_with_default,
    shared_address_split,
    totals_for_period,
)
from outfall.plans.billing.histories import (
    latest_reads,
    water_meter_reads,
    winter_history,
)
from outfall.plans.billing.report import (
    sewer_billing_basis,
    sewer_link_listing,
    sewer_only_report,
)
from outfall.plans.billing.selection import sewer_accounts, water_accounts
from tests.support import to_multiset, lot, write_tables

LOTS = [
    (1, "10", "", "Alder St", "Northtown", "COMMERCIAL", ""),
    (2, " 10 ", "", "ALDER ST", "Southtown", "COMMERCIAL", ""),
    (3, "10", "", "Alder St", "Northtown", "COMMERCIAL", "IRRIGATION"),
    (4, "10", "", "Alder St", "Northtown", "COMMERCIAL", None),
    (5, "20", "N", "Birch Ave", "Northtown", "MULTI FAMILY", ""),
    (6, "30", "", "Cedar Blvd", "Northtown", "INDUSTRIAL", ""),
    (7, "30", "", "Cedar Blvd.", "Northtown", "INDUSTRIAL", ""),
    (8, "40", None, "Dune Rd", "Northtown", "SINGLE FAMILY", ""),
    (9, "20", "N", "Birch Ave", "Northtown", "VACANT", ""),
    (10, "", "", "", "Northtown", "INSTITUTIONAL", ""),
    (11, "", "", "", "Southtown", "COM FAM", ""),
]
# (customer, lot, cycle, status, rate codes). Customer 8's rate has an end date in the future.
ACCOUNTS = [
    (1, 1, 4, "ACTIVE", "SB1 SF1"),
    (2, 1, 4, "ACTIVE", "WF1 WB1"),
    (3, 2, 5, "active ", "wa1"),
    (4, 3, 4, "ACTIVE", "WF1 SW1"),
    (5, 4, 4, "ACTIVE", "WF1"),
    (6, 1, 7, "ACTIVE", "WF1"),
    (7, 1, 4, "CLOSED", "WF1 SB1"),
    (8, 1, 4, "ACTIVE", "WF1"),
    (9, 5, 6, "ACTIVE", "SW1 SW1"),
    (10, 5, 6, "ACTIVE", "WF1 WB1"),
    (11, 5, 6, "ACTIVE", "WF1 SW1"),
    (12, 6, 4, "ACTIVE", "SB1"),
    (13, 7, 4, "ACTIVE", "WF1 SB1"),
    (14, 8, 5, "ACTIVE", "SW1"),
    (15, 8, 5, "ACTIVE", "WF1"),
    (16, 9, 6, "ACTIVE", "SW1"),
    (17, 10, 5, "ACTIVE", "SB1"),
    (18, 11, 5, "ACTIVE", "WF1 SB1"),
    (1234567, 6, 4, "ACTIVE", "WF1 SB1"),
]
# (customer, consumption, period, year). Each read has a distinct meter and is dated the 15th.
READS = [
    (2, 99, 7, 2024),
    (2, 10, 8, 2024),
    (2, 10, 8, 2024),
    (2, 4, 8, 2024),
    (3, 7, 12, 2022),
    (3, 50, None, None),
    *((customer, 1000, 8, 2024) for customer in range(4, 9)),
    (13, 0, 8, 2024),
    (18, 2, 8, 2024),
    (18, 3, 1, 2025),
]
TABLES = {
    "lots": [(*row[:5], "ZZ", "01000", *row[5:]) for row in LOTS],
    "accounts": [
        (customer, 1, lot_no, cycle, status)
        for customer, lot_no, cycle, status, _ in ACCOUNTS
    ],
    "service_rates": [
        (customer, 1, code, date(2030, 1, 31) if customer == 8 else None)
        for customer, *_, codes in ACCOUNTS
        for code in codes.split()
    ],
    "winter_averages": [
        (10, 1, 6, date(2023, 7, 1)),
        (10, 1, 8, date(2024, 7, 1)),
        (11, 1, 0, date(2024, 7, 1)),
        (15, 1, 9, date(2024, 7, 1)),
    ],
    "meter_reads": [
        (
            customer,
            1,
            consumption,
            period,
            year,
            year and datetime(year, period, 15),
            meter_id,
        )
        for meter_id, (customer, consumption, period, year) in enumerate(READS)
    ],
}

BILL_COLUMNS = [
    "account_id",
    "service_address",
    "service_code",
    "billing_type",
    "linked_water_accounts",
]
# 35 = 2 rates x (10 + 4) + 7, and 28 = 2 rates x (6 + 8) + 0.
REPORT = [
    ("000001-001", "10  Alder St", "SB1", "MONTHLY FLOW", "000002-001, 000003-001", 35),
    ("000001-001", "10  Alder St", "SF1", "MONTHLY FLOW", "000002-001, 000003-001", 35),
    ("000004-001", "10  Alder St", "SW1", "MONTHLY FLOW", "000002-001, 000003-001", 35),
    (
        "000009-001",
        "20 N Birch Ave",
        "SW1",
        "WINTER AVERAGE",
        "000010-001, 000011-001",
        28,
    ),
    ("000012-001", "30  Cedar Blvd", "SB1", "MONTHLY FLOW", None, None),
    ("000014-001", None, "SW1", "WINTER AVERAGE", None, None),
    ("000016-001", "20 N Birch Ave", "SW1", None, "000010-001, 000011-001", None),
    ("000017-001", "", "SB1", "MONTHLY FLOW", "000018-001", 3),
    (None, "30  Cedar Blvd", "SB1", "MONTHLY FLOW", None, None),
]


@pytest.fixture(scope="module")
def utility(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("utility"), **TABLES)


def bills(report_df):
    return to_multiset(report_df.select(*BILL_COLUMNS, "billable_consumption"))


def test_report_matches_expected_bills(spark, utility):
    report_df = sewer_only_report(spark, utility)
    assert bills(report_df) == to_multiset(REPORT)
    assert dict(report_df.dtypes)["billable_consumption"] == "decimal(28,4)"


@pytest.mark.parametrize(
    ("stage", "rows"),
    [
        (sewer_accounts, 13),
        (water_accounts, 10),
        (sewer_link_listing, 12),
        (winter_history, 6),
        (water_meter_reads, 13),
        (latest_reads, 5),
    ],
)
def test_stage_row_counts(spark, utility, stage, rows):
    assert stage(spark, utility).count() == rows


@pytest.mark.parametrize(
    ("run_date", "averages"), [("09/01/2024", [0, 8]), ("1/1/2023", [6])]
)
def test_run_year_only_affects_accounts_with_water_service(
    spark, utility, run_date, averages
):
    basis_df = sewer_billing_basis(spark, utility, run_date=run_date)
    assert bills(basis_df.filter("sewer_only = 'Y'")) == to_multiset(REPORT)
    with_water_df = basis_df.filter("sewer_only = 'N'").select(
        "account_id", "billable_consumption"
    )
    assert to_multiset(with_water_df) == to_multiset(
        [
            *(("000011-001", value) for value in averages),
            ("000013-001", 0),
            ("000018-001", 3),
        ]
    )


def test_report_ignores_row_order_older_reads_and_duplicate_sewer_rates(
    spark, make_folder
):
    tables = {name: rows[::-1] for name, rows in TABLES.items()}
    tables["meter_reads"] += [
        (customer, 1, 500, 1, 2001, datetime(2001, 1, 1), 1) for customer in (2, 3, 18)
    ]
    tables["service_rates"] += [
        rate for rate in TABLES["service_rates"] if rate[2][0] == "S"
    ]
    assert bills(sewer_only_report(spark, make_folder(**tables))) == to_multiset(REPORT)


def test_duplicate_water_rates_double_totals_but_not_linked_account_lists(
    spark, make_folder
):
    report_df = sewer_only_report(
        spark, make_folder(**TABLES | {"service_rates": TABLES["service_rates"] * 2})
    )
    assert bills(report_df) == to_multiset(
        (*bill, total and 2 * total) for *bill, total in REPORT
    )


def test_cycle_filter_applies_to_sewer_and_water_accounts(spark, utility):
    report_df = sewer_only_report(spark, utility, cycles=[4, 7]).filter(
        "account_id = '000004-001'"
    )
    assert bills(report_df) == to_multiset(
        [
            (
                "000004-001",
                "10  Alder St",
                "SW1",
                "MONTHLY FLOW",
                "000002-001, 000006-001",
                1028,
            )
        ]
    )


def test_period_totals_use_reads_from_requested_period(spark, utility):
    totals_df = totals_for_period(spark, utility, period=12, year=2022).filter(
        "cust_no = 1"
    )
    assert to_multiset(totals_df) == to_multiset([(1, 1, "MONTHLY FLOW", 2, 1, 7)])


def test_default_applies_only_to_zero_consumption(spark, utility):
    assert to_multiset(
        own_use_with_default(spark, utility).drop("billing_type")
    ) == to_multiset(
        [
            ("000011-001", 0, 5, True),
            ("000011-001", 8, 8, False),
            ("000013-001", 0, 5, True),
            ("000018-001", 3, 3, False),
        ]
    )


def test_negative_total_is_split_exactly(spark, make_folder):
    input_dir = make_folder(
        lots=[lot(1)],
        accounts=[(customer, 1, 1, 4, "ACTIVE") for customer in range(4)],
        service_rates=[
            (customer, 1, "SB1" if customer else "WF1", None) for customer in range(4)
        ],
        meter_reads=[(0, 1, -2, 8, 2024, datetime(2024, 8, 1), 1)],
    )
    shares_df = shared_address_split(spark, input_dir).selectExpr(
        "cust_no", "string(account_share)"
    )
    assert to_multiset(shares_df) == to_multiset(
        [(1, "-0.6668"), (2, "-0.6666"), (3, "-0.6666")]
    )


@pytest.mark.parametrize(
    "parameters",
    [
        {"run_date": "02/30/2024"},
        {"run_date": "2024-09-01"},
        {"cycles": []},
        {"cycles": [None]},
    ],
)
def test_invalid_parameters_are_rejected_before_writing_output(
    spark, utility, tmp_path, parameters
):
    with pytest.raises(InvalidParameter):
        sewer_only_report(spark, utility, tmp_path, **parameters)
    assert not list(tmp_path.iterdir())


def test_custom_service_codes_produce_same_bills_with_matching_rules(
    spark, make_folder
):
    prefixes = {"S": "d.", "W": "h*"}
    prefixed_rates = [
        (*account, prefixes[code[0].upper()] + code, end_date)
        for *account, code, end_date in TABLES["service_rates"]
    ]
    input_dir = make_folder(
        **TABLES | {"service_rates": [*prefixed_rates, (5, 1, "DXSB1", None)]}
    )
    report_df = sewer_only_report(
        spark,
        input_dir,
        rules=BillingRules(sewer_prefixes=["D. "], water_prefixes=["h*"]),
    )
    assert bills(report_df) == to_multiset(
        (*bill[:2], f"d.{bill[2]}", *bill[3:]) for bill in REPORT
    )


def test_rule_change_impact_lists_affected_accounts(spark, utility):
    assert rule_change_impact(spark, utility, rules=DEFAULT_RULES).collect() == []
    rules = BillingRules(excluded_markers=[], residential_marks=["fam", "vac"])
    changes_df = rule_change_impact(spark, utility, rules=rules)
    assert to_multiset(
        changes_df.select(
            "cust_no", "change_kind", "old_consumption", "new_consumption"
        )
    ) == to_multiset(
        [(1, "CHANGED", 35, 1035), (4, "REMOVED", 35, None), (16, "CHANGED", None, 28)]
    )


@pytest.mark.parametrize(
    ("name", "condition", "columns", "expected"),
    [
        # 31 = 10 + 10 + 4 + 7: all meters are summed, with accounts deduplicated. 8 is the run year's winter average.
        (
            "totals_counted_once",
            "cust_no IN (1, 9)",
            "reported corrected overstated",
            [(35, 31, 4), (28, 8, 20)],
        ),
        # The 2022 and 2025 reads are excluded, and only the winter average effective on the run date is used.
        (
            "totals_as_of_run_date",
            "cust_no IN (1, 9, 17)",
            "cust_no billable_consumption",
            [(1, 28), (9, 16), (17, 2)],
        ),
        # The Southtown water account no longer matches; the addresses with "Blvd." and a null directional now do.
        (
            "links_by_standard_address",
            "cust_no IN (1, 12, 14)",
            "linked_water_accounts billable_consumption gained lost",
            [
                ("000002-001", 28, 0, 1),
                ("000013-001", 0, 1, 0),
                ("000015-001", 9, 1, 0),
            ],
        ),
        # 101 = 35 + 35 + 28 + 3, and 66 with the shared 35 counted once.
        (
            "billing_summary",
            "row_level = 'TOTAL'",
            "account_count with_links with_total listed_consumption address_consumption",
            [(8, 5, 4, 101, 66)],
        ),
        (
            "missing_total_reasons",
            "true",
            "cust_no reason",
            [
                (12, "WATER_EXCLUDED"),
                (14, "NO_ADDRESS"),
                (16, "UNCLASSIFIED"),
                (1234567, "WATER_EXCLUDED"),
            ],
        ),
        (
            "water_in_other_cycles",
            "true",
            "account_id billing_cycle dependent_accounts",
            [("000006-001", 7, 2)],
        ),
    ],
)
def test_related_jobs_return_expected_rows(
    spark, utility, name, condition, columns, expected
):
    assert to_multiset(
        jobs()[name](spark, utility).filter(condition).select(columns.split())
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("asked", "customers", "total"),
    [
        ({"account": "000001-001"}, {1, 2, 3}, [35]),
        ({"account": "none", "address": "20 n b"}, {9, 10, 11, 16}, [28, None]),
    ],
)
def test_traces_account_or_address_to_bill(spark, utility, asked, customers, total):
    rows = (
        jobs()["follow_account_or_address"](spark, utility, **asked)
        .orderBy("cust_no")
        .collect()
    )
    assert {row.cust_no for row in rows} == customers
    assert [row.amount for row in rows if row.stage == "REPORT"] == total
