"""The sewer-only report and the broader listings it is a subset of."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from outfall.config import (
    DEFAULT_RULES,
    DEFAULT_RUN_DATE,
    BillingRules,
    Cycles,
    parse_run_date,
)
from outfall.functions.rules import is_sewer_code
from outfall.operators.joins import splittable_join
from outfall.operators.ordering import with_row_number
from outfall.plans.billing.links import Links
from outfall.plans.billing.own_use import (
    filter_self_metered,
    with_own_use,
    get_year_averages_by_address,
)
from outfall.plans.billing.selection import filter_open_rates
from outfall.sources.schemas import ACCOUNT, METER
from outfall.sources.scratch import Scratch
from outfall.sources.stored import Output, overwrite_table
from outfall.sources.tables import Source, Tables

REPORT_TABLES = ("accounts", "service_rates", "lots", "winter_averages", "meter_reads")

PREMISES_DISPLAY_COLUMNS = [
    "category",
    "service_address",
    "city",
    "state",
    "zip",
    "unit_type",
]
LINE_COLUMNS = [
    "account_id",
    "billing_cycle",
    "category",
    "service_address",
    "city",
    "state",
    "zip",
    "service_code",
    "unit_type",
    "own_water_account",
    "sewer_only",
    "billing_type",
]
LISTING_COLUMNS = [*LINE_COLUMNS, "linked_water_accounts"]
REPORT_COLUMNS = [*LISTING_COLUMNS, "billable_consumption"]

REPORT_SORT_COLUMNS = [
    "billing_cycle",
    "unit_type",
    "account_id",
    "service_code",
    "service_address",
    "city",
    "state",
    "zip",
    "category",
]


def with_water_status(accounts: DataFrame) -> DataFrame:
    """Add the ``own_water_account`` and ``sewer_only`` display columns to sewer accounts."""
    return accounts.selectExpr(
        "*",
        "if(is_sewer_only, NULL, account_id) AS own_water_account",
        "if(is_sewer_only, 'Y', 'N') AS sewer_only",
    )


def build_sewer_lines(
    accounts: DataFrame, tables: Tables, carrying: Sequence[str] = ("address_key",)
) -> DataFrame:
    """Build one line per served account and open sewer code, deduplicated on the output columns.

    Deduplication happens here while the rows are narrow; linked account lists and totals are derived from them.
    """
    sewer_rates = filter_open_rates(
        tables["service_rates"], is_sewer_code(rules=tables.rules)
    ).distinct()
    lines = with_water_status(splittable_join(sewer_rates, accounts, ACCOUNT))
    return lines.selectExpr(*carrying, *LINE_COLUMNS, "is_sewer_only").distinct()


def build_report_rows(links: Links, tables: Tables) -> DataFrame:
    """Build the report rows, retaining the join key columns."""
    lines = build_sewer_lines(links.sewer_only(), tables, carrying=links.on)
    return links.with_lists(
        links.with_totals(lines, tables["meter_reads"], tables["winter_averages"])
    )


def build_billable_rows(
    df: DataFrame, links: Links, tables: Tables, year: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into sewer-only rows with their address total and other sewer rows with their own consumption."""
    latest_reads = links.latest_reads(
        tables["meter_reads"].drop(METER),
        links.metered.union(filter_self_metered(links)),
    )
    averages = tables["winter_averages"]
    sewer_only = links.with_totals(df.filter("is_sewer_only"), latest_reads, averages)
    own_water = with_own_use(
        df.filter("NOT is_sewer_only"),
        latest_reads,
        get_year_averages_by_address(links, averages, year),
    )
    return sewer_only.drop("contributing_accounts"), own_water.withColumnRenamed(
        "measured", "billable_consumption"
    )


def sewer_only_report(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    cycles: Cycles = None,
    rules: BillingRules = DEFAULT_RULES,
    run_date: str = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Report every sewer-only account with the water accounts at its address and its billable consumption.

    There is one row per account and open sewer code. Non-residential premises are billed on the sum of
    those water accounts' latest reads, and residential premises on the sum of all their stored winter
    averages. The total is null if there are no values to sum. Both sums use the full history, so
    ``run_date`` is validated but does not affect the result. ``cycles`` overrides ``rules.cycles``
    (4, 5 and 6 by default). Writes the table ``sewer_only_report``.
    """
    parse_run_date(run_date)
    tables = Tables(spark, source, rules).require(*REPORT_TABLES)
    with Scratch(spark) as scratch:
        rows = build_report_rows(
            Links.by_address(tables, cycles, scratch, PREMISES_DISPLAY_COLUMNS), tables
        )
        return overwrite_table(
            rows.selectExpr(*REPORT_COLUMNS), output, "sewer_only_report"
        )


def sewer_link_listing(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    cycles: Cycles = None,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """List every sewer account with its linked water accounts and billing type.

    An account with its own water service links only to itself. Writes the table ``sewer_link_listing``.
    """
    tables = Tables(spark, source, rules)
    with Scratch(spark) as scratch:
        links = Links.by_address(tables, cycles, scratch, PREMISES_DISPLAY_COLUMNS)
        rows = links.with_lists(build_sewer_lines(links.served, tables))
        return overwrite_table(
            rows.selectExpr(*LISTING_COLUMNS), output, "sewer_link_listing"
        )


def sewer_billing_basis(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    cycles: Cycles = None,
    rules: BillingRules = DEFAULT_RULES,
    run_date: str = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Compute billable consumption for every sewer account, with or without its own water service.

    Sewer-only rows match the report. An account with its own water service appears once per distinct
    value, taken from either the run year's winter averages at its address or its own latest reads.
    Writes the table ``sewer_billing_basis``.
    """
    year = parse_run_date(run_date).year
    tables = Tables(spark, source, rules).require(*REPORT_TABLES)
    with Scratch(spark) as scratch:
        links = Links.by_address(tables, cycles, scratch, PREMISES_DISPLAY_COLUMNS)
        lines = scratch.save(build_sewer_lines(links.served, tables))
        sewer_only, own_water = build_billable_rows(lines, links, tables, year)
        rows = links.with_lists(sewer_only).unionByName(
            own_water.withColumn("linked_water_accounts", col("account_id"))
        )
        return overwrite_table(
            rows.selectExpr(*REPORT_COLUMNS), output, "sewer_billing_basis"
        )


def ordered_review_listing(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    cycles: Cycles = None,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the report sorted by cycle, unit type and account, with line numbers for manual review.

    Writes the table ``ordered_review_listing``. Reading its files in name order preserves the sort order.
    """
    tables = Tables(spark, source, rules).require(*REPORT_TABLES)
    with Scratch(spark) as scratch:
        links = Links.by_address(tables, cycles, scratch, PREMISES_DISPLAY_COLUMNS)
        lines = build_sewer_lines(links.sewer_only(), tables)
        lines_with_totals = links.with_totals(
            lines, tables["meter_reads"], tables["winter_averages"]
        )
        # Assign line numbers while the rows are narrow, so the account lists only go through the final sort.
        rows = links.with_lists(
            with_row_number(lines_with_totals, REPORT_SORT_COLUMNS, "line_no")
        )
        return overwrite_table(
            rows.selectExpr("line_no", *REPORT_COLUMNS).orderBy("line_no"),
            output,
            "ordered_review_listing",
        )
