"""Small test tables with many nulls, duplicates, ties, boundary values and skewed keys.

All addresses, accounts and malformed lines are synthetic.
"""

import random
from datetime import date, datetime, timedelta

SKEWED_ACCOUNT = (77, 1)

_STREETS = [
    "Alder St",
    "ALDER STREET",
    "alder st.",
    "Aldre St",
    "Straße Blvd",
    "Peña\tAve",
    "Oak\xa0Rd Apt 2",
    "🌲 Way",
]
_CITIES = ["Northtown", "Northtown", " NORTHTOWN ", "Southtown", "St. Oak", "", None]
_CATEGORIES = [
    "COMMERCIAL",
    "Industrial ",
    "COM/MULTI FAM",
    "SINGLE FAMILY",
    " multi-family",
    " COMMERCIAL",
    "",
    None,
]
_STATUSES = ["ACTIVE"] * 6 + ["active  ", " ACTIVE", "CLOSED", None]
_CODES = [
    "SB1",
    "sb1",
    "SF2 ",
    "SW1",
    "WF1",
    "WF1",
    "wb2",
    "WA1  ",
    " WF1",
    "S",
    "",
    None,
]
_AMOUNTS = [0, 0, 1, 4, 4, 7.5, 10.0001, 90, -3, "12345678901234.5678", None]
_LINES = [
    None,
    "",
    "   ",
    " Cust_No ,cust_sequence",
    "77,1,5,9,2024,09/12/2024",
    "77,1,5,9,2024,09/12/2024,1,",
    "77,1,5.12345,9,2024,09/12/2024,1",
    "77,1,+5,9,2024,09/12/2024,1",
    "77,1,5.,9,2024,09/12/2024,1",
    "77,1,5,13,2024,09/12/2024,1",
    "77,1,5,00,2024,09/12/2024,1",
    "77,1,5,9,24,09/12/2024,1",
    "77,1,٥,9,2024,09/12/2024,1",
    "77,1,5,9,2024,09/12/2024,1\n",
    "77,\t1,5,9,2024,09/12/2024,1",
    "1234567890123456789,1,5,9,2024,09/12/2024,1",
    "77,1,x,9,2024,02/30/2024,1",
    "77,1,5,9,2024,02/30/2024,1",
    "77,1,5,9,2024,9/12/2024,1",
    "77,1,5,9,2024,01/01/0000,1",
    "77,1,5,9,2024,09/12/2024 24:00,1",
    "77,1,5,9,2024,09/12/2024  08:04,1",
    "77,1,5,3,2024,03/10/2024 02:30,1",
    "77,1,-0.5,09,2024,02/29/2024,1",
    " 0077 , 01 , -0.50 , 9 , 2024 , 02/29/2024 00:00 , 001 ",
    "5555,1,5,9,2024,09/12/2024,1",
]


def generate_edge_case_tables(seed=7):
    choice = random.Random(seed).choice
    account_keys = [
        (customer, sequence)
        for customer in (-5, *range(1, 40), 999999, 1234567, 2**40)
        for sequence in (1, 2, 3)
    ]
    account_keys += [(2, 1000), (3, 1000)]
    accounts = [(*SKEWED_ACCOUNT, 3, 4, "ACTIVE")]
    accounts += [
        (
            *key,
            choice([*range(62), None]),
            choice([4, 4, 5, 5, 6, 7, None]),
            choice(_STATUSES),
        )
        for key in account_keys
    ]
    foreign_keys = [*account_keys, (None, 1), (1, None), (5555, 1)]
    reads = _generate_reads(choice, foreign_keys)
    tables = {
        "accounts": accounts,
        "service_rates": _generate_rates(choice, foreign_keys),
        "winter_averages": _generate_averages(choice, foreign_keys),
        "meter_reads": reads,
        "account_changes": _generate_changes(choice, account_keys),
    }
    tables_with_duplicates = {
        name: rows + [choice(rows) for _ in rows[::10]] for name, rows in tables.items()
    }
    return tables_with_duplicates | {
        "lots": _generate_lots(choice),
        "read_uploads": _generate_uploads(choice, reads),
        "address_reviews": [
            (n, choice(range(62)), choice(range(62)), choice([True, False, None]), None)
            for n in range(40)
        ],
        "billing_runs": [
            (1, "09/01/2024", [4, 5, 6]),
            (2, "3/4/2023", [4, 4, None, 7]),
            (3, "09/01/2024", [99]),
            (4, "02/30/2024", [4]),
            (5, " 09/01/2024", [4]),
            (6, None, [4]),
            (7, "09/01/2024", [None]),
            (8, "09/01/2024", None),
        ],
        "address_words": [
            ("STREET", "ST"),
            ("ST", "ST"),
            ("BLVD", "BLVD"),
            ("NORTH", "N"),
            ("AVE", "STREET"),
        ],
    }


def _generate_lots(choice):
    lots = []
    for lot_no in range(60):
        street = (
            choice(["1", " 1 ", "2"]),
            choice(["", "", " ", "North", None]),
            choice(_STREETS),
        )
        if lot_no % 3 == 0:
            street = ("1", "", "Campus Blvd")
        elif lot_no % 10 == 1:
            street = ("", " ", "")
        zip_code = choice(["01000", " 01000-1234", "01000", "02000", "0100", None])
        marker = (
            ""
            if lot_no == 3
            else choice(["", "", "", "", "DOMESTIC", " IRR", "irr meter", None])
        )
        lots.append(
            (
                lot_no,
                *street,
                choice(_CITIES),
                choice(["ZZ ", None]),
                zip_code,
                choice(_CATEGORIES),
                marker,
            )
        )
    return lots


def _generate_rates(choice, account_keys):
    end_dates = [None] * 6 + [date(2024, 8, 31), date(2024, 9, 1), date(9999, 12, 31)]
    rates = [
        (*key, choice(_CODES), choice(end_dates))
        for key in account_keys
        for _ in range(choice([0, 2, 3, 4, 5]))
    ]
    return [*rates, (*SKEWED_ACCOUNT, "WF1", None), (*SKEWED_ACCOUNT, "WB1", None)]


def _generate_averages(choice, account_keys):
    dates = [
        date(2022, 7, 1),
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2024, 7, 1),
        date(2024, 7, 31),
        None,
    ]
    return [
        (*key, choice(_AMOUNTS), choice(dates))
        for key in account_keys
        for _ in range(choice(range(5)))
    ]


def _generate_reads(choice, account_keys):
    reads = []
    for meter, key in enumerate([*account_keys, *[SKEWED_ACCOUNT] * 60]):
        baseline = choice([0, 2, 10])
        for month in range(2023 * 12, 2023 * 12 + choice([0, 3, 14, 20, 22])):
            year, period = month // 12, month % 12 + 1
            read_dt = datetime(year, period, choice([1, 1, 16]), choice([0, 0, 9]))
            for _ in range(choice([0, 1, 1, 1, 1, 1, 1, 1, 2, 3])):
                amount = choice([baseline] * 30 + _AMOUNTS)
                billing_period = (
                    choice([period] * 40 + [0, 13, None]),
                    choice([year] * 40 + [None]),
                )
                reads.append(
                    (
                        *key,
                        amount,
                        *billing_period,
                        choice([read_dt] * 30 + [None]),
                        choice([meter] * 9 + [1, None]),
                    )
                )
    return reads


def _generate_uploads(choice, reads):
    complete_reads = [read for read in reads if None not in read][::40]
    corrections = []
    for customer, sequence, _, period, year, read_dt, meter in complete_reads * 3:
        timestamp = read_dt + timedelta(days=choice([0, 400]))
        corrections.append(
            f"{customer},{sequence},{choice([1, 2, 3])},{period},{year},{timestamp:%m/%d/%Y %H:%M},{meter}"
        )
    return [
        (line_id, f"route{line_id % 3}.csv", datetime(2024, 9, choice([10, 11])), line)
        for line_id, line in enumerate(_LINES + corrections)
    ]


def _generate_changes(choice, account_keys):
    changed_keys = [*account_keys[::2], (4444, 1), *[SKEWED_ACCOUNT] * 35]
    return [
        (
            change_id,
            choice(["U", "U", "U", "I", "D", "d"]),
            datetime(2024, 9, choice(range(1, 31)), choice([0, 12])),
            *choice(changed_keys),
            choice([3, 3, 6, None]),
            choice([4, 4, 4, 7]),
            choice(["ACTIVE", "ACTIVE", "ACTIVE", "active", None]),
        )
        for change_id in range(200)
    ]
