"""Tests for transitively related accounts and the assignment of water accounts at shared addresses."""

import re
from collections import defaultdict
from datetime import datetime
from itertools import combinations

from outfall.plans.billing.selection import water_accounts
from outfall.plans.extracts.listings import account_ids, lot_addresses
from outfall.plans.extracts.stages import sewer_account_links
from outfall.plans.relations.assignment import shared_address_assignment
from outfall.plans.relations.groups import nearest_water_account, related_account_groups
from outfall.plans.review.evidence import sewer_water_links
from tests import brute_force
from tests.support import to_multiset, lot, collect_records, get_sql_rows, table_rows


def build_relation_graph(folder):
    """Return all accounts and an adjacency map of directly related accounts."""
    address_by_lot = {
        lot_no: address_key
        for lot_no, _, address_key in get_sql_rows(folder, lot_addresses)
    }
    zip_match_by_lot = {
        row[0]: re.match(" *([0-9]{5})", row[6] or "")
        for row in table_rows(folder, "lots")
    }
    lot_by_account = {row[:2]: row[2] for row in table_rows(folder, "accounts")}
    accounts_by_match_key = defaultdict(list)
    for account, lot_no in lot_by_account.items():
        if lot_no in address_by_lot:
            accounts_by_match_key["lot", lot_no].append(account)
            if address_by_lot[lot_no]:
                accounts_by_match_key["address", address_by_lot[lot_no]].append(account)
            if zip_match_by_lot[lot_no]:
                accounts_by_match_key[account[0], zip_match_by_lot[lot_no][1]].append(
                    account
                )
    return lot_by_account, brute_force.build_adjacency(
        pair
        for group in accounts_by_match_key.values()
        for pair in combinations(group, 2)
    )


def test_groups_match_brute_force(spark, folder):
    groups = brute_force.find_connected_components(*build_relation_graph(folder))
    assert to_multiset(related_account_groups(spark, folder)) == to_multiset(
        (*account, *min(group), len(group)) for group in groups for account in group
    )


def test_chains_have_no_length_limit(spark, make_folder):
    folder = make_folder(
        lots=[lot(lot_no, str(lot_no)) for lot_no in range(301)],
        accounts=[
            (customer, sequence, customer + sequence, 4, "ACTIVE")
            for customer in range(300)
            for sequence in (0, 1)
        ],
        service_rates=[(0, 0, "SB1", None), (299, 1, "WF1", None)],
    )
    assert to_multiset(nearest_water_account(spark, folder)) == to_multiset(
        [(0, 0, 599, "000299-001")]
    )
    assert to_multiset(
        related_account_groups(spark, folder).select("group_size").distinct()
    ) == to_multiset([(600,)])


def test_each_shared_water_account_is_assigned_to_one_linked_sewer_account(
    spark, folder
):
    candidates_by_water_id = defaultdict(set)
    for cust_no, cust_sequence, water_id, *_ in get_sql_rows(folder, sewer_water_links):
        candidates_by_water_id[water_id].add((cust_no, cust_sequence))
    assignments = collect_records(shared_address_assignment(spark, folder))
    shared_water_ids = [
        water_id
        for water_id, accounts in candidates_by_water_id.items()
        if len(accounts) > 1
    ]
    assert sorted(row["water_account_id"] for row in assignments) == sorted(
        shared_water_ids
    )
    assert all(
        (row["cust_no"], row["cust_sequence"])
        in candidates_by_water_id[row["water_account_id"]]
        for row in assignments
    )


def test_assignment_prefers_strongest_evidence_and_breaks_ties_by_nearest_lot(
    spark, make_folder
):
    sewer_rows = [(1, 1, 1), (2, 1, 2)]
    water_rows = [(1, 2, 1), (1, 3, 2), (1, 4, 3), (7, 1, 3), (8, 1, 3), (9, 1, 4)]
    folder = make_folder(
        lots=[lot(1), lot(2), lot(3), lot(4, city="Southtown")],
        accounts=[(*account, 4, "ACTIVE") for account in sewer_rows + water_rows],
        service_rates=[
            (*account[:2], "SB1" if account in sewer_rows else "WF1", None)
            for account in sewer_rows + water_rows
        ],
        meter_reads=[(1, 2, 12, 8, 2024, datetime(2024, 8, 1), 1)],
    )
    assignments_df = shared_address_assignment(spark, folder)
    assert to_multiset(
        assignments_df.select(
            "water_account_id", "cust_no", "evidence", "candidates", "contribution"
        )
    ) == to_multiset(
        [
            ("000001-002", 1, "SAME_LOT_AND_CUSTOMER", 1, 12),
            ("000001-003", 2, "SAME_LOT", 1, None),
            ("000001-004", 1, "SAME_CUSTOMER", 1, None),
            ("000007-001", 2, "SAME_CITY_AND_UNIT_TYPE", 1, None),
            ("000008-001", 2, "SAME_CITY_AND_UNIT_TYPE", 1, None),
            ("000009-001", 2, "ADDRESS_ONLY", 1, None),
        ]
    )


def test_assigns_expected_owners_and_flags_only_exact_ties_as_guesses(
    spark, make_folder
):
    # Customer, lot and category of the sewer-only accounts; the water accounts are on unclassified lots.
    sewer_rows = [
        (1, 10, "COM"),
        (2, 20, "COM"),
        (3, 30, "FAM"),
        (4, 40, "VACANT"),
        (5, 90, "COM"),
        (6, 90, "COM"),
    ]
    expected_owners = {5: 1, 12: 1, 15: 1, 18: 2, 21: 3, 41: 2, 91: 5, 92: 6}
    folder = make_folder(
        lots=[
            *{lot(lot_no, category=category) for _, lot_no, category in sewer_rows},
            *(lot(n, category="") for n in expected_owners),
        ],
        accounts=[(n, 1, lot_no, 4, "ACTIVE") for n, lot_no, _ in sewer_rows]
        + [(100, n, n, 4, "ACTIVE") for n in expected_owners],
        service_rates=[
            *((n, 1, "SB1", None) for n, *_ in sewer_rows),
            *((100, n, "WF1", None) for n in expected_owners),
        ],
        winter_averages=[(100, 21, 6, None)],
    )
    assignments_df = shared_address_assignment(spark, folder).select(
        "water_account_id", "cust_no", "is_guess"
    )
    assert to_multiset(assignments_df) == to_multiset(
        (f"000100-{n:03d}", owner, n in (15, 91, 92))
        for n, owner in expected_owners.items()
    )
