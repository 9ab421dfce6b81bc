"""Edge-case tests for column expressions. All input strings are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import struct

from outfall.config import InvalidParameter, parse_run_date
from outfall.functions.keys import account_id, address_key, service_address, zip5
from outfall.functions.periods import (
    month_index,
    period_of_index,
    typed_date,
    year_of_index,
)
from outfall.functions.rules import is_active, is_irrigation, unit_type

DATE_CASES = {
    "09/01/2024": date(2024, 9, 1),
    "2/29/2024": date(2024, 2, 29),
    "2/29/2023": None,
    "13/01/2024": None,
    "09/01/24": None,
    "09/01/2024\n": None,
    "٩/01/2024": None,
    "01/01/0000": None,
    None: None,
}


def evaluate_expression(spark, expression, schema, inputs):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return dict(
        zip(
            inputs,
            (
                row[0]
                for row in spark.createDataFrame(rows, schema)
                .select(expression)
                .collect()
            ),
        )
    )


def test_account_id_is_never_truncated(spark):
    cases = {
        (123, 4): "000123-004",
        (999999, 999): "999999-999",
        (1234567, 1): None,
        (1, 1000): None,
        (None, 1): None,
    }
    assert (
        evaluate_expression(
            spark, account_id(), "cust_no long, cust_sequence long", cases
        )
        == cases
    )


def test_address_key_trims_only_spaces_and_uppercases_unicode(spark):
    cases = {
        (" 10 ", "", "Alder St "): "10  ALDER ST",
        ("10", "n", "Straße\t"): "10 N STRASSE\t",
        ("", " ", ""): "",
        ("10", None, "Alder St"): None,
    }
    assert (
        evaluate_expression(
            spark,
            address_key(service_address("a", "b", "c")),
            "a string, b string, c string",
            cases,
        )
        == cases
    )


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            is_active,
            {"active  ": True, " ACTIVE": False, "ACTIVE\t": False, None: None},
        ),
        (
            is_irrigation,
            {
                "irr meter": True,
                "NON-IRR": False,
                "x\nIRR": False,
                "": False,
                None: None,
            },
        ),
        (
            unit_type,
            {
                "com/multi fam": "NON-RESIDENTIAL",
                " COM FAM": "RESIDENTIAL",
                "LIGHT INDUSTRIAL": None,
            },
        ),
        (
            zip5,
            {" 01000-1234": "01000", "010001": "01000", "0100": None, "\t01000": None},
        ),
        (typed_date, DATE_CASES),
    ],
)
def test_text_rules(spark, function, cases):
    assert evaluate_expression(spark, function("text"), "text string", cases) == cases


@pytest.mark.parametrize("text", DATE_CASES)
def test_run_date_parsing_matches_column_date_parsing(text):
    if DATE_CASES[text]:
        assert parse_run_date(text) == DATE_CASES[text]
    else:
        with pytest.raises(InvalidParameter):
            parse_run_date(text)


def test_month_index_is_consecutive_across_year_boundaries(spark):
    next_month_index = month_index() + 1
    expression = struct(
        year_of_index(next_month_index), period_of_index(next_month_index)
    )
    cases = {(2023, 12): (2024, 1), (2024, 1): (2024, 2), (-1, 11): (-1, 12)}
    assert (
        evaluate_expression(
            spark, expression, "reading_year int, reading_period int", cases
        )
        == cases
    )
