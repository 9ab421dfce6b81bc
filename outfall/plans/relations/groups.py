"""Connected components and shortest paths over related accounts.

Two accounts are related if they share a lot, a non-empty address, or a customer within one ZIP code.
Related pairs are never enumerated. Instead, each account is an edge between its ``site`` node (its
address, falling back to its lot) and its ``holding`` node (its customer and ZIP code), so the graph
grows linearly with the number of accounts, regardless of how many share a node.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least, struct

from outfall.config import DEFAULT_RULES, BillingRules, Cycles
from outfall.functions.keys import zip5
from outfall.operators.graph import connected_components, nearest_sources
from outfall.operators.joins import splittable_join
from outfall.plans.billing.links import Links
from outfall.plans.billing.selection import join_accounts_to_premises
from outfall.sources.schemas import ACCOUNT
from outfall.sources.scratch import Scratch
from outfall.sources.tables import Source, Tables


def related_account_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return every account with the lowest account key and the account count of its connected component."""
    scratch = Scratch(spark)
    account_nodes = _with_nodes(
        join_accounts_to_premises(Tables(spark, source), "left")
    )
    accounts = scratch.save(
        account_nodes.selectExpr(
            *ACCOUNT, "if(has_lot, site, NULL) AS site", "holding", "zip5"
        )
    )
    components = connected_components(
        _build_edges(accounts), scratch
    ).withColumnRenamed("node", "site")
    account_groups = splittable_join(accounts, components, ["site"], "left").selectExpr(
        *ACCOUNT,
        "coalesce(component, site, concat_ws(' ', 'account', cust_no, cust_sequence)) AS group_key",
    )
    min_account = F.min(struct(*ACCOUNT)).alias("lowest")
    group_stats = account_groups.groupBy("group_key").agg(
        min_account, expr("count(*) AS group_size")
    )
    return splittable_join(account_groups, group_stats, ["group_key"]).selectExpr(
        *ACCOUNT, *(f"lowest.{name} AS group_{name}" for name in ACCOUNT), "group_size"
    )


def nearest_water_account(
    spark: SparkSession,
    source: Source,
    *,
    cycles: Cycles = None,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Find the nearest water account by shortest path for each unlinked sewer-only account.

    Paths may pass through accounts of any status. Ties are broken by lowest ID. ``hops`` and the ID
    are null if no water account is reachable.
    """
    tables = Tables(spark, source, rules)
    scratch = Scratch(spark)
    links = Links.by_address(tables, cycles, scratch, carrying=["lot_no", "zip"])
    source_nodes = (
        _with_nodes(links.water())
        .selectExpr("explode(array(site, holding)) AS node", "account_id")
        .dropna()
        .groupBy("node")
        .agg(expr("min(account_id) AS source"))
    )
    nearest = nearest_sources(
        _build_edges(_with_nodes(join_accounts_to_premises(tables))),
        source_nodes,
        scratch,
    )

    unlinked = _with_nodes(
        links.with_counts(links.sewer_only()).filter("linked_accounts = 0")
    )
    for node_col in ("site", "holding"):
        via_node = nearest.selectExpr(
            f"node AS {node_col}",
            f"struct(distance + 1 AS hops, source) AS via_{node_col}",
        )
        unlinked = splittable_join(unlinked, via_node, [node_col], "left")
    return unlinked.withColumn("best", least("via_site", "via_holding")).selectExpr(
        *ACCOUNT, "best.hops", "best.source AS water_account_id"
    )


def _with_nodes(accounts: DataFrame) -> DataFrame:
    return accounts.withColumn("zip5", zip5()).withColumns(
        {
            "site": expr(
                "if(address_key <> '', concat('address ', address_key), concat('lot ', lot_no))"
            ),
            "holding": expr("concat('zip ', zip5, ' ', cust_no)"),
        }
    )


def _build_edges(accounts: DataFrame) -> DataFrame:
    return (
        accounts.selectExpr("site AS a", "holding AS b", "zip5 AS block")
        .dropna()
        .distinct()
    )
