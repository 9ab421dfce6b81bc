"""Assign water accounts at addresses shared by multiple sewer-only accounts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, lit, row_number, struct

from outfall.config import (
    DEFAULT_RULES,
    MONTHLY_FLOW,
    WINTER_AVERAGE,
    BillingRules,
    Cycles,
)
from outfall.functions.rules import as_total
from outfall.operators.joins import splittable_join, with_match_flag
from outfall.operators.ordering import apply_window_plan
from outfall.plans.billing.links import Links
from outfall.plans.billing.measures import latest_flow, sum_winter_averages
from outfall.sources.schemas import ACCOUNT
from outfall.sources.scratch import Scratch
from outfall.sources.tables import Source, Tables

# Keys for matching a water account to a sewer-only account at the same address, strongest first.
MATCH_KEY_EXPRESSIONS = {
    "SAME_LOT_AND_CUSTOMER": "concat(lot_no, ' ', cust_no)",
    "SAME_LOT": "string(lot_no)",
    "SAME_CUSTOMER": "string(cust_no)",
    "SAME_CITY_AND_UNIT_TYPE": "concat(unit_type, ' ', upper(nullif(city, '')))",
    "SAME_CITY": "upper(nullif(city, ''))",
    "ADDRESS_ONLY": "''",
}
# Tie-breakers for sewer-only accounts with equal evidence: prefer those billed on the water account's history type,
# then any billed account, then the rest. Each expression must evaluate to the same value on both sides.
FIT_EXPRESSIONS = {
    "BILLED_ON_ITS_HISTORY": f"if(is_sewer_only, billing_type, if(has_averages, '{WINTER_AVERAGE}', '{MONTHLY_FLOW}'))",
    "BILLED_OTHERWISE": "if(is_sewer_only AND billing_type IS NULL, NULL, '')",
    "NOT_BILLED": "''",
}

_MATCH_GROUP_KEY = ["address_key", "match_rank", "shared"]
_GROUP_LOT_KEY = [*_MATCH_GROUP_KEY, "sewer_lot_no"]


def shared_address_assignment(
    spark: SparkSession,
    source: Source,
    *,
    cycles: Cycles = None,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Assign each water account at an address with multiple sewer-only accounts to exactly one of them.

    Candidates are ranked by strongest ``evidence``, then best ``fit`` for the water account's history type, then
    nearest lot number. If multiple ``candidates`` still tie, water accounts are assigned round-robin and flagged
    ``is_guess`` for staff review. ``contribution`` is the amount the water account adds to the assigned account's
    total; it is null when the fit is NOT_BILLED, which happens only if no billable account has equally strong
    evidence. Accounts are grouped by match key, so candidate pairs are never enumerated.
    """
    tables = Tables(spark, source, rules)
    scratch = Scratch(spark)
    links = Links.by_address(
        tables, cycles, scratch, carrying=["lot_no", "city", "unit_type"]
    )
    water, sewer = _find_best_match_groups(
        links, tables["winter_averages"].filter("winter_average IS NOT NULL")
    )
    sewer = scratch.save(sewer.withColumn("sewer_lot_no", col("lot_no")))
    members = _with_nearest_lot(water, sewer, scratch).unionByName(
        sewer, allowMissingColumns=True
    )
    numbered = _with_row_number(
        members,
        [*_GROUP_LOT_KEY, "is_sewer_only"],
        ["turn", "lot_no", *ACCOUNT],
        "seat",
        scratch,
    )
    sewer = numbered.filter("is_sewer_only").select(
        *_GROUP_LOT_KEY, "seat", struct(*ACCOUNT).alias("sewer"), "billing_type"
    )
    water = numbered.filter("NOT is_sewer_only").selectExpr(
        *_GROUP_LOT_KEY,
        "(seat - 1) % seats + 1 AS seat",
        *ACCOUNT,
        "account_id",
        "candidates",
        "lot_distance",
    )

    flows = latest_flow(tables["meter_reads"], links.metered)
    amounts = links.contributions(
        flows, sum_winter_averages(tables["winter_averages"])
    ).drop("address_key")
    return (
        splittable_join(water, sewer, [*_GROUP_LOT_KEY, "seat"])
        .join(amounts, [*ACCOUNT, "billing_type"], "left")
        .select(
            "address_key",
            col("account_id").alias("water_account_id"),
            "sewer.*",
            "billing_type",
            get(
                lit(list(MATCH_KEY_EXPRESSIONS)),
                expr(f"int(match_rank DIV {len(FIT_EXPRESSIONS)})"),
            ).alias("evidence"),
            get(
                lit(list(FIT_EXPRESSIONS)), col("match_rank") % len(FIT_EXPRESSIONS)
            ).alias("fit"),
            "lot_distance",
            "candidates",
            expr("candidates > 1 AS is_guess"),
            as_total(expr("water_rows * amount")).alias("contribution"),
        )
    )


def _find_best_match_groups(
    links: Links, winter_averages: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each water account with its best-ranked match group, and the sewer-only accounts in those groups."""
    shared_addresses = (
        links.sewer_only().groupBy("address_key").count().filter("count > 1")
    )
    shared_address_accounts = splittable_join(
        links.served, shared_addresses, ["address_key"], "left_semi"
    )
    match_keys_sql = ", ".join(
        f"concat({fit}, ':', {evidence})"
        for evidence in MATCH_KEY_EXPRESSIONS.values()
        for fit in FIT_EXPRESSIONS.values()
    )
    accounts = links.scratch.save(
        with_match_flag(
            shared_address_accounts, winter_averages, ACCOUNT, "has_averages"
        )
        .selectExpr("*", f"posexplode(array({match_keys_sql})) AS (match_rank, shared)")
        .filter("shared IS NOT NULL")
        .selectExpr(
            *ACCOUNT,
            *_MATCH_GROUP_KEY,
            "lot_no",
            "account_id",
            "billing_type",
            "is_sewer_only",
            "water_rows",
        )
    )
    sewer = accounts.filter("is_sewer_only")
    candidate_matches = splittable_join(
        accounts.filter("water_rows > 0"),
        sewer.select(*_MATCH_GROUP_KEY).distinct(),
        _MATCH_GROUP_KEY,
        "left_semi",
    )
    match_priority = row_number().over(
        Window.partitionBy(*ACCOUNT).orderBy("match_rank")
    )
    water = links.scratch.save(
        candidate_matches.withColumn("turn", match_priority).filter("turn = 1")
    )
    return water, splittable_join(
        sewer, water.select(*_MATCH_GROUP_KEY).distinct(), _MATCH_GROUP_KEY, "left_semi"
    ).withColumn("turn", match_priority)


def _with_nearest_lot(
    water: DataFrame, sewer: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add the nearest ``sewer_lot_no`` in each water account's match group.

    ``seats`` counts the group's sewer-only accounts on that lot, and ``candidates`` counts all those equally near.
    A water account's row number among water accounts and sewer lots combined, minus its row number among water
    accounts alone, is the number of sewer lots that precede it.
    """
    lots = sewer.groupBy(*_MATCH_GROUP_KEY, "lot_no", "is_sewer_only").agg(
        count("*").alias("seats")
    )
    order_by = ["lot_no", "is_sewer_only", *ACCOUNT]
    combined = _with_row_number(
        water.unionByName(lots, allowMissingColumns=True),
        _MATCH_GROUP_KEY,
        order_by,
        "place",
        scratch,
    )
    numbered = _with_row_number(
        combined, [*_MATCH_GROUP_KEY, "is_sewer_only"], order_by, "own_place", scratch
    )
    lots = numbered.filter("is_sewer_only").selectExpr(
        *_MATCH_GROUP_KEY, "own_place AS beside", "lot_no AS sewer_lot_no", "seats"
    )
    water_positions = numbered.filter("NOT is_sewer_only").drop("seats")
    water_positions = water_positions.withColumn(
        "beside", expr("explode(sequence(place - own_place, place - own_place + 1))")
    )
    account_window = Window.partitionBy(*ACCOUNT)
    return (
        splittable_join(water_positions, lots, [*_MATCH_GROUP_KEY, "beside"])
        .withColumn("lot_distance", expr("abs(lot_no - sewer_lot_no)"))
        .withColumn(
            "candidates", F.sum("seats").over(account_window.orderBy("lot_distance"))
        )
        .withColumn(
            "choice",
            row_number().over(account_window.orderBy("lot_distance", "sewer_lot_no")),
        )
        .filter("choice = 1")
    )


def _with_row_number(
    df: DataFrame,
    partition_keys: list[str],
    order_by: list[str],
    output_col: str,
    scratch: Scratch,
) -> DataFrame:
    return apply_window_plan(
        scratch.save(df),
        partition_keys,
        order_by,
        lambda subset, window: window.position(subset, output_col),
    )
