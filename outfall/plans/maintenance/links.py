"""Build the effective-dated history of links between water accounts and sewer-only accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, expr, greatest, isnotnull, least, struct

from outfall.config import DEFAULT_RULES, BillingRules
from outfall.functions.keys import account_id
from outfall.functions.rules import (
    in_cycles,
    is_active,
    is_open,
    is_sewer_code,
    is_water_code,
)
from outfall.operators.joins import splittable_join, tiled_join
from outfall.operators.ordering import apply_window_plan
from outfall.plans.billing.selection import premises
from outfall.plans.maintenance.accounts import (
    get_effective_dated_states,
    build_scd2_versions,
)
from outfall.sources.schemas import ACCOUNT
from outfall.sources.scratch import Scratch
from outfall.sources.stored import Output, overwrite_table
from outfall.sources.tables import Source, Tables

_LINK_PAIR_KEY = [*ACCOUNT, "water_account_id"]


def link_history(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the maximal contiguous intervals in which each water account was linked to a sewer-only account.

    Account states come from the change log, while rates and lots use their current values. Intervals are
    ``[valid_from, valid_to)``, and a null bound is open-ended. Each account's history is first collapsed into
    intervals of constant role and address, whose intersections are the link intervals.
    Writes the ``link_history`` table.
    """
    tables = Tables(spark, source, rules)
    with Scratch(spark) as scratch:
        states = scratch.save(_get_link_states(tables))
        role_intervals = scratch.save(
            build_scd2_versions(states).select(
                *ACCOUNT, "state.*", "valid_from", "valid_to"
            )
        )
        water_intervals = role_intervals.filter("has_water").select(
            "address_key",
            account_id().alias("water_account_id"),
            col("valid_from").alias("water_from"),
            col("valid_to").alias("water_to"),
        )
        link_intervals = scratch.save(
            tiled_join(
                role_intervals.filter("NOT has_water"), water_intervals, ["address_key"]
            )
            .withColumn("valid_from", greatest("valid_from", "water_from"))
            .withColumn("valid_to", least("valid_to", "water_to"))
            .filter("(valid_from < valid_to) IS NOT FALSE")
            .select(*_LINK_PAIR_KEY, "address_key", "valid_from", "valid_to")
        )
        numbered_intervals = apply_window_plan(
            link_intervals,
            _LINK_PAIR_KEY,
            ["valid_from"],
            lambda df, window: window.position(df, "span_no"),
        )
        history = numbered_intervals.selectExpr(
            *_LINK_PAIR_KEY,
            "CAST(span_no AS int) AS span_no",
            "address_key",
            "valid_from",
            "valid_to"
        )
        return overwrite_table(history, output, "link_history")


def _get_link_states(tables: Tables) -> DataFrame:
    """Return each account's ``state`` after every change: its address and role, marked ``deleted`` if not linkable."""
    rules = tables.rules
    service_flags = (
        tables["service_rates"]
        .filter(is_open())
        .groupBy(*ACCOUNT)
        .agg(
            bool_or(is_sewer_code(rules=rules)).alias("sewer"),
            bool_or(is_water_code(rules=rules)).alias("water"),
        )
    )
    states = splittable_join(get_effective_dated_states(tables), service_flags, ACCOUNT)
    states_with_premises = splittable_join(
        states, premises(tables["lots"], rules), ["lot_no"], "left"
    )
    has_water = (
        expr("water AND NOT irrigation") & account_id().isNotNull()
    ).eqNullSafe(True)
    is_linkable = (
        is_active(rules=rules)
        & in_cycles(rules.cycles)
        & isnotnull("address_key")
        & (has_water | col("sewer"))
    )
    state = struct(
        (~is_linkable.eqNullSafe(True)).alias("deleted"),
        has_water.alias("has_water"),
        "address_key",
    )
    return states_with_premises.select(*ACCOUNT, "valid_from", state.alias("state"))
