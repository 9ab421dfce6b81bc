"""Account-level diffs between two versions of the report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sha2, struct

from outfall.concurrency import run_concurrently
from outfall.config import DEFAULT_RULES, BillingRules
from outfall.operators.joins import splittable_join
from outfall.plans.billing.links import Links
from outfall.plans.billing.report import (
    REPORT_COLUMNS,
    REPORT_TABLES,
    build_sewer_lines,
)
from outfall.sources.schemas import ACCOUNT, METER
from outfall.sources.scratch import Scratch
from outfall.sources.tables import Source, Tables

# Proposed rules that also bill suspended accounts, an additional cycle, and public and mixed-use premises.
WIDER_RULES = BillingRules(
    statuses=("ACTIVE", "SUSPENDED"),
    cycles=(4, 5, 6, 7),
    sewer_prefixes=("SF", "SW"),
    water_prefixes=("WF", "WB", "WX"),
    excluded_markers=("IRR", "FIRE"),
    non_residential_prefixes=("COM", "IND", "INS", "PUB"),
    residential_marks=("FAM", "MIXED"),
)


class ReportVersion:
    """The ``old`` or ``new`` version of the report.

    Bills and linked account lists are materialized once and reused for both the report rows and the diff.
    """

    def __init__(self, name: str, links: Links, tables: Tables):
        self._name = name
        self._links = links
        self._tables = tables
        self._bills = links.scratch.save(links.bills(tables))
        self._lists = links.scratch.save(
            links.lists().withColumn("digest", sha2("linked_water_accounts", 256))
        )

    def report(self) -> DataFrame:
        """Return the report rows for this version."""
        lines = build_sewer_lines(
            self._bills, self._tables, carrying=["address_key", "billable_consumption"]
        )
        return self._links.join_lists(lines, self._lists, ["address_key"]).selectExpr(
            *REPORT_COLUMNS
        )

    def accounts(self, *compare_columns: str) -> DataFrame:
        """Return each account with a struct of its linked account list's hash and ``compare_columns``.

        Comparing hashes means the full list only has to be joined to accounts that differ.
        """
        return splittable_join(
            self._bills, self._lists, ["address_key"], "left"
        ).select(
            *ACCOUNT,
            col("address_key").alias(f"{self._name}_key"),
            struct("digest", *compare_columns).alias(self._name),
        )

    def with_links(self, df: DataFrame) -> DataFrame:
        """Add this version's linked account list to each compared account."""
        key = f"{self._name}_key"
        account_lists = self._lists.selectExpr(
            f"address_key AS {key}", f"linked_water_accounts AS {self._name}_links"
        )
        return self._links.join_lists(df, account_lists, [key])


def diff_reports(
    old: ReportVersion, new: ReportVersion, *extra_columns: str
) -> DataFrame:
    """Return accounts that were ADDED, REMOVED, or CHANGED in their linked accounts, total or ``extra_columns``."""
    before, after = (
        version.accounts("billable_consumption", *extra_columns)
        for version in (old, new)
    )
    changes = before.join(after, ACCOUNT, "full").filter("NOT (old <=> new)")
    return new.with_links(old.with_links(changes)).selectExpr(
        *ACCOUNT,
        "CASE WHEN old IS NULL THEN 'ADDED' WHEN new IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS change_kind",
        *(
            f"{side}.{name} AS {side}_{name}"
            for name in extra_columns
            for side in ("old", "new")
        ),
        "old_links",
        "new_links",
        "old.billable_consumption AS old_consumption",
        "new.billable_consumption AS new_consumption",
    )


def rule_change_impact(
    spark: SparkSession,
    source: Source,
    *,
    rules: BillingRules = WIDER_RULES,
    old_rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the sewer-only accounts that switching to ``rules`` would add, remove or bill differently.

    Each row has the old and new billing type, linked accounts and total. The meter history is read
    once for both versions.
    """
    scratch = Scratch(spark)
    old, new = (
        Tables(spark, source, rule_set).require(*REPORT_TABLES)
        for rule_set in (old_rules, rules)
    )
    links = run_concurrently(
        spark,
        lambda tables: Links.by_address(tables, tables.rules.cycles, scratch),
        (old, new),
    )
    reads = links[0].latest_reads(
        old["meter_reads"].drop(METER), links[0].metered.union(links[1].metered)
    )
    reads = reads.withColumn(METER, lit(None).cast("bigint"))
    versions = list(
        zip(
            ("old", "new"),
            links,
            (old.replacing(meter_reads=reads), new.replacing(meter_reads=reads)),
        )
    )
    return diff_reports(
        *run_concurrently(spark, lambda version: ReportVersion(*version), versions),
        "billing_type",
    )
