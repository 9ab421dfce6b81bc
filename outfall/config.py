"""The utility's billing rules and the parameters of a billing run."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, fields
from datetime import date

DEFAULT_CYCLES = (4, 5, 6)
DEFAULT_RUN_DATE = "09/01/2024"

# Labels printed on the report.
RESIDENTIAL = "RESIDENTIAL"
NON_RESIDENTIAL = "NON-RESIDENTIAL"
WINTER_AVERAGE = "WINTER AVERAGE"
MONTHLY_FLOW = "MONTHLY FLOW"
UNKNOWN = "UNKNOWN"

# Units billed to an account whose own usage is zero.
DEFAULT_USE = 5

# Winter billing months; December belongs to the following year's winter.
WINTER_PERIODS = (12, 1, 2, 3)

Cycles = Sequence[int | None] | None
"""The billing cycles of a run; ``None`` falls back to the cycles in its billing rules."""

_RUN_DATE_PATTERN = re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})")


class InvalidParameter(ValueError):
    """Raised when a run parameter, such as a date, period or cycle list, is invalid."""


def parse_run_date(text: str | None) -> date:
    """Read a run date typed as month/day/year, refusing anything that is not a real date."""
    match = _RUN_DATE_PATTERN.fullmatch(text or "")
    if match is None:
        raise InvalidParameter(f"run date {text!r} is not written as month/day/year")
    month, day, year = map(int, match.groups())
    try:
        return date(year, month, day)
    except ValueError:
        raise InvalidParameter(f"run date {text!r} is not a real date") from None


def parse_month(text: str) -> date:
    """Parse a yyyy-MM string into the first day of that month."""
    try:
        return date.fromisoformat(f"{text}-01")
    except ValueError:
        raise InvalidParameter(f"month {text!r} is not written as yyyy-MM") from None


def normalize_cycles(cycles: Cycles) -> list[int]:
    """Return the sorted, distinct, non-null billing cycles, raising ``InvalidParameter`` if there are none."""
    distinct_cycles = sorted({cycle for cycle in cycles or () if cycle is not None})
    if not distinct_cycles:
        raise InvalidParameter("no billing cycle is given")
    return distinct_cycles


def validate_period(period: int) -> None:
    """Raise ``InvalidParameter`` unless the reading period is between 1 and 12."""
    if not 1 <= period <= 12:
        raise InvalidParameter(f"reading period {period} is not between 1 and 12")


@dataclass(frozen=True)
class BillingRules:
    """Rules for selecting and classifying the accounts to bill. Defaults match the billing system's codes.

    Strings are matched literally, ignoring case and trailing spaces. Water usage is excluded for a lot whose marker
    is null or starts with one of ``excluded_markers``. A category is residential if it contains one of
    ``residential_marks``, unless it starts with one of ``non_residential_prefixes``.
    """

    statuses: Sequence[str] = ("ACTIVE",)
    cycles: Cycles = DEFAULT_CYCLES
    sewer_prefixes: Sequence[str] = ("SB", "SF", "SW")
    water_prefixes: Sequence[str] = ("WF", "WB", "WA")
    excluded_markers: Sequence[str] = ("IRR",)
    non_residential_prefixes: Sequence[str] = ("COM", "IND", "INS")
    residential_marks: Sequence[str] = ("FAM",)

    def __post_init__(self) -> None:
        for name in (field.name for field in fields(self)):
            values = getattr(self, name)
            if isinstance(values, str):
                raise InvalidParameter(
                    f"the rule {name} takes a list, not the text {values!r}"
                )
            normalized = (
                normalize_cycles(values)
                if name == "cycles"
                else (text.rstrip(" ").upper() for text in values)
            )
            object.__setattr__(self, name, tuple(normalized))

    def run_cycles(self, requested: Cycles) -> Cycles:
        """Return the requested cycles, or the configured cycles if ``requested`` is ``None``."""
        return self.cycles if requested is None else requested


DEFAULT_RULES = BillingRules()
