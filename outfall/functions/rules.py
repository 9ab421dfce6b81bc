"""Billing rules as column expressions. Predicates return null for null input unless noted otherwise."""

from pyspark.sql import Column
from pyspark.sql.functions import isnull, when

from outfall import config
from outfall.config import DEFAULT_RULES, BillingRules
from outfall.functions.columns import ColumnOrName, as_column
from outfall.functions.text import contains_any, normalize_code, starts_with_any

TOTAL_TYPE = "decimal(28,4)"


def is_active(
    status: ColumnOrName = "acct_status", rules: BillingRules = DEFAULT_RULES
) -> Column:
    """Check whether an account has an active status."""
    return normalize_code(status).isin(list(rules.statuses))


def in_cycles(cycles: config.Cycles, cycle: ColumnOrName = "billing_cycle") -> Column:
    """Check whether an account is billed in one of the given cycles."""
    return as_column(cycle).isin(config.normalize_cycles(cycles))


def is_open(final_date: ColumnOrName = "rate_final_date") -> Column:
    """Check whether a rate has no end date; even a future end date counts as closed. Never returns null."""
    return isnull(final_date)


def is_sewer_code(
    code: ColumnOrName = "service_code", rules: BillingRules = DEFAULT_RULES
) -> Column:
    """Check whether a rate is for sewer service."""
    return starts_with_any(code, rules.sewer_prefixes)


def is_water_code(
    code: ColumnOrName = "service_code", rules: BillingRules = DEFAULT_RULES
) -> Column:
    """Check whether a rate is for water service."""
    return starts_with_any(code, rules.water_prefixes)


def is_irrigation(
    marker: ColumnOrName = "misc_16", rules: BillingRules = DEFAULT_RULES
) -> Column:
    """Check whether a lot is marked as irrigation, meaning its water never enters the sewer."""
    return starts_with_any(marker, rules.excluded_markers)


def unit_type(
    category: ColumnOrName = "misc_2", rules: BillingRules = DEFAULT_RULES
) -> Column:
    """Classify a premises category. The non-residential rule takes precedence; null if neither rule matches."""
    is_non_residential = starts_with_any(category, rules.non_residential_prefixes)
    is_residential = contains_any(category, rules.residential_marks)
    return when(is_non_residential, config.NON_RESIDENTIAL).when(
        is_residential, config.RESIDENTIAL
    )


def billing_type(unit: ColumnOrName = "unit_type") -> Column:
    """Map a unit type to its billing type: winter average for residential, monthly flow for non-residential."""
    unit = as_column(unit)
    return when(unit == config.RESIDENTIAL, config.WINTER_AVERAGE).when(
        unit == config.NON_RESIDENTIAL, config.MONTHLY_FLOW
    )


def as_total(usage: ColumnOrName) -> Column:
    """Cast water usage to the decimal type shared by all totals."""
    return as_column(usage).cast(TOTAL_TYPE)
