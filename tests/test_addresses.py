"""Tests for address cleaning, parsing and matching. All addresses and notes are synthetic."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from outfall.plans.addresses.parsing import address_field_parsing, links_by_building
from outfall.plans.addresses.standard import (
    standard_addresses,
    concat_street_fields,
    with_standard_words,
    tokenize_address,
)
from outfall.plans.addresses.variants import (
    address_clusters,
    address_variant_pairs,
    approx_similar_street_names,
    links_by_address_cluster,
)
from outfall.plans.addresses.verdicts import contradicted_verdicts
from outfall.sources.tables import Tables
from tests import brute_force
from tests.support import to_multiset, lot, collect_records, get_sql_rows, table_rows

ADDRESS_PARTS = ["house_number", "direction", "street", "suffix", "unit", "note"]
# Each case pairs a raw (street number, directional, name) input with its expected parsed components.
PARSING_CASES = [
    (("12", "", "Alder Street"), ("12", None, "ALDER", "ST", None, None)),
    (("", None, "12 alder st., Suite 4"), ("12", None, "ALDER", "ST", "STE 4", None)),
    ((" 12", "", "Alder\xa0St #7"), ("12", None, "ALDER", "ST", "# 7", None)),
    (
        ("12", "", "Alder St (gate 5, north side"),
        ("12", None, "ALDER", "ST", None, "(gate 5, north side"),
    ),
    (
        ("12", "", "Alder St Bldg 2 Apt 3 dog in yard"),
        ("12", None, "ALDER", "ST", "BLDG 2 APT 3", "DOG IN YARD"),
    ),
    (("Apt 3", "", "12 Alder St"), ("12", None, "ALDER", "ST", "APT 3", None)),
    (("14-B", "North", "Old Court Road"), ("14B", "N", "OLD CT", "RD", None, None)),
    (("N", "14 1/2", "Peña Ave"), ("14 1/2", "N", "PEÑA", "AVE", None, None)),
    (("16", "", "5th Avenue West"), ("16", "W", "5TH", "AVE", None, None)),
    (("18", "", "North Street"), ("18", None, "N", "ST", None, None)),
    (("20", "", "Broadway"), ("20", None, "BROADWAY", None, None, None)),
    (
        ("21", "", "Broadway dog in yard"),
        ("21", None, "BROADWAY", None, None, "DOG IN YARD"),
    ),
    (
        ("23", "", "Alder St key with unit manager"),
        ("23", None, "ALDER", "ST", None, "KEY WITH UNIT MANAGER"),
    ),
    (("9", "", "Mount St"), ("9", None, "MOUNT", "ST", None, None)),
    (
        ("9", "", "Mount St Helens Ave"),
        ("9", None, "MOUNT ST HELENS", "AVE", None, None),
    ),
    (("9", "", "Mount St Marys Rd"), ("9", None, "MOUNT ST MARYS", "RD", None, None)),
    (
        ("8", "", "Mount St Marys Rd ring twice"),
        ("8", None, "MOUNT ST MARYS", "RD", None, "RING TWICE"),
    ),
    (("5", "", "Old Court"), ("5", None, "OLD", "CT", None, None)),
    (("5", "", "Old Court House Rd"), ("5", None, "OLD CT HOUSE", "RD", None, None)),
    (("7", "", "Port St Lucie"), ("7", None, "PORT ST LUCIE", None, None, None)),
    (("22", "S", None), ("22", "S", None, None, None, None)),
    ((None, "", "Alder St"), (None, None, "ALDER", "ST", None, None)),
    (("", " ", None), (None,) * 6),
]


def get_spellings_and_variant_pairs(folder):
    """Return each lot's ``(zip5, address)`` and the address pairs within the edit distance threshold."""
    standardized_rows = get_sql_rows(folder, standard_addresses)
    spellings = {
        lot_no: (zip5, address)
        for lot_no, address, _, zip5 in standardized_rows
        if address and zip5
    }
    blocks = defaultdict(set)
    for zip5, address in spellings.values():
        blocks[zip5, address.split(" ")[0]].add(address)
    return spellings, [
        (zip5, *pair)
        for (zip5, _), addresses in blocks.items()
        for pair in brute_force.find_edit_distance_pairs(addresses)
    ]


def test_variant_pairs_match_brute_force(spark, folder):
    spellings, pairs = get_spellings_and_variant_pairs(folder)
    lot_counts = Counter(spellings.values())
    assert pairs
    assert to_multiset(address_variant_pairs(spark, folder)) == to_multiset(
        (zip5, a, b, distance, lot_counts[zip5, a], lot_counts[zip5, b])
        for zip5, a, b, distance in pairs
    )


def test_clusters_match_brute_force(spark, folder):
    spellings, pairs = get_spellings_and_variant_pairs(folder)
    lot_counts = Counter(spellings.values())
    adjacency = brute_force.build_adjacency(
        ((zip5, a), (zip5, b)) for zip5, a, b, _ in pairs
    )
    clusters = {}
    for members in brute_force.find_connected_components(lot_counts, adjacency):
        _, canonical = min(
            members, key=lambda spelling: (-lot_counts[spelling], spelling)
        )
        clusters |= dict.fromkeys(
            members,
            (canonical, len(members), sum(lot_counts[member] for member in members)),
        )
    assert to_multiset(address_clusters(spark, folder)) == to_multiset(
        (lot_no, *spelling, *clusters[spelling])
        for lot_no, spelling in spellings.items()
    )


def test_misspelled_address_links_through_its_cluster(spark, make_folder):
    folder = make_folder(
        lots=[
            lot(1, name="Aldre St"),
            lot(2),
            lot(3, name="Aldre St", zip_code=None),
            lot(4, "2"),
        ],
        accounts=[(customer, 1, customer, 4, "ACTIVE") for customer in range(1, 5)],
        service_rates=[
            (customer, 1, "SB1" if customer == 1 else "WF1", None)
            for customer in range(1, 5)
        ],
        meter_reads=[
            (customer, 1, 10 * customer, 8, 2024, datetime(2024, 8, 1), 1)
            for customer in range(2, 5)
        ],
    )
    assert to_multiset(links_by_address_cluster(spark, folder)) == to_multiset(
        [(1, 1, "MONTHLY FLOW", "000002-001", 20, 1, 1)]
    )


def test_contradicted_verdicts_match_brute_force(spark, make_folder):
    choice = random.Random(4).choice
    reviews = [
        (
            review_id,
            choice(range(60)),
            choice(range(60)),
            choice([True, False, None]),
            None,
        )
        for review_id in range(120)
    ]
    match_graph = brute_force.build_adjacency(
        (a, b) for _, a, b, verdict, _ in reviews if verdict
    )
    expected = [
        (review_id, a, b, None, b in brute_force.shortest_path_lengths(a, match_graph))
        for review_id, a, b, verdict, _ in reviews
        if verdict is False
    ]
    assert {row[-1] for row in expected} == {True, False}
    assert to_multiset(
        contradicted_verdicts(spark, make_folder(address_reviews=reviews))
    ) == to_multiset(expected)


def test_similar_street_names_have_no_false_positives_and_high_recall(spark, folder):
    names = {
        row[3].strip(" ").upper()
        for row in table_rows(folder, "lots")
        if row[3] is not None
    }
    expected = to_multiset(
        (*pair, score)
        for pair, score in brute_force.find_trigram_similar_pairs(names, 0.7).items()
    )
    actual = to_multiset(approx_similar_street_names(spark, folder))
    assert actual
    assert actual <= expected
    assert len(expected - actual) <= math.floor(0.02 * len(expected))


def test_joined_word_lookup_matches_inlined_lookup(spark, awkward):
    tables = Tables(spark, awkward)
    lots_df = tables["lots"].select(
        "lot_no", tokenize_address(concat_street_fields()).alias("words")
    )
    inlined_df, joined_df = (
        with_standard_words(lots_df, tables["address_words"], inline_limit)
        for inline_limit in (100, 1)
    )
    assert sorted(joined_df.collect()) == sorted(inlined_df.collect())


@pytest.fixture
def typed_lots(sample):
    lots = [
        lot(lot_no, street_number, name, directional)
        for lot_no, ((street_number, directional, name), _) in enumerate(PARSING_CASES)
    ]
    return {"lots": lots, "address_words": table_rows(sample, "address_words")}


def test_parses_raw_addresses_and_groups_units_by_building(
    spark, make_folder, typed_lots
):
    parsed_df = address_field_parsing(spark, make_folder(**typed_lots)).orderBy(
        "lot_no"
    )
    assert [tuple(row) for row in parsed_df.select(ADDRESS_PARTS).collect()] == [
        parts for _, parts in PARSING_CASES
    ]
    buildings = [
        tuple(row)
        for row in parsed_df.select("building_lot_no", "building_lots").collect()
    ]
    assert buildings == [(0, 6)] * 6 + [
        (lot_no, 1) for lot_no in range(6, len(PARSING_CASES))
    ]


def test_building_assignments_agree_with_manual_reviews(spark, sample):
    building_by_lot = {
        row["lot_no"]: row["building_lot_no"]
        for row in collect_records(address_field_parsing(spark, sample))
    }
    agreements = [
        (building_by_lot[a] == building_by_lot[b]) == verdict
        for _, a, b, verdict, _ in table_rows(sample, "address_reviews")
        if verdict is not None and a in building_by_lot and b in building_by_lot
    ]
    assert sum(agreements) / len(agreements) > 0.8


def test_unit_links_to_building_only_within_same_zip_code(
    spark, make_folder, typed_lots
):
    typed_lots["lots"].append(lot(99, "12", "Alder\xa0St #7", zip_code="02000"))
    folder = make_folder(
        **typed_lots,
        accounts=[
            (1, 1, 2, 4, "ACTIVE"),
            (2, 1, 0, 4, "ACTIVE"),
            (3, 1, 99, 4, "ACTIVE"),
        ],
        service_rates=[(1, 1, "SB1", None), (2, 1, "WF1", None), (3, 1, "WF1", None)],
        meter_reads=[
            (customer, 1, 10 * customer, 8, 2024, datetime(2024, 8, 1), 1)
            for customer in (2, 3)
        ],
    )
    assert to_multiset(links_by_building(spark, folder)) == to_multiset(
        [(1, 1, "MONTHLY FLOW", "000002-001", 20, 1, 1)]
    )


def test_does_not_link_accounts_across_streets_with_common_prefix(
    spark, make_folder, typed_lots
):
    folder = make_folder(
        **typed_lots
        | {
            "lots": [
                lot(1, "9", "Mount St Helens Ave"),
                lot(2, "9", "Mount St Marys Rd"),
            ]
        },
        accounts=[(1, 1, 1, 4, "ACTIVE"), (2, 1, 2, 4, "ACTIVE")],
        service_rates=[(1, 1, "SB1", None), (2, 1, "WF1", None)],
    )
    assert to_multiset(links_by_building(spark, folder)) == to_multiset(
        [(1, 1, "MONTHLY FLOW", None, None, 0, 0)]
    )
