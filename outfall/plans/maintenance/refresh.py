"""Refresh the stored report and produce a diff for the billing staff."""

from pyspark.sql import DataFrame, SparkSession

from outfall.concurrency import run_concurrently
from outfall.config import DEFAULT_RULES, BillingRules, Cycles
from outfall.plans.billing.comparison import ReportVersion, diff_reports
from outfall.plans.billing.links import Links
from outfall.plans.billing.report import PREMISES_DISPLAY_COLUMNS, REPORT_TABLES
from outfall.plans.maintenance.accounts import (
    union_master_and_changes,
    get_latest_states,
)
from outfall.plans.maintenance.history import upsert_reads, get_latest_valid_uploads
from outfall.sources.scratch import Scratch
from outfall.sources.stored import (
    Output,
    StoredTable,
    resolve_output_dir,
    overwrite_table,
)
from outfall.sources.tables import Source, Tables


def report_refresh(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    cycles: Cycles = None,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Apply account changes and uploaded reads to the report and return the accounts that differ.

    The ``sewer_only_report`` table is initialized with the old report if it has no version yet, then replaced with
    the new one. The differences (ADDED, REMOVED or CHANGED) are written to the ``report_changes`` table.

    An upload can update or insert a read but never removes a read timestamp. The history is therefore
    filtered once to each account's latest reads, and both reports are computed from those.
    """
    old_tables = Tables(spark, source, rules).require(
        *REPORT_TABLES, "account_changes", "read_uploads"
    )
    new_tables = old_tables.replacing(
        accounts=get_latest_states(union_master_and_changes(old_tables)).filter(
            "NOT deleted"
        )
    )
    output_dir = resolve_output_dir(spark, output)
    report_table = StoredTable(spark, f"{output_dir}/sewer_only_report")
    with Scratch(spark) as scratch:
        old_links, new_links = run_concurrently(
            spark,
            lambda tables: Links.by_address(
                tables, cycles, scratch, PREMISES_DISPLAY_COLUMNS
            ),
            (old_tables, new_tables),
        )
        old_reads = old_links.latest_reads(
            old_tables["meter_reads"], old_links.metered.union(new_links.metered)
        )
        new_reads = upsert_reads(
            old_reads, scratch.save(get_latest_valid_uploads(old_tables))
        )

        version_args = (
            ("old", old_links, old_tables.replacing(meter_reads=old_reads)),
            ("new", new_links, new_tables.replacing(meter_reads=new_reads)),
        )
        old_version, new_version = run_concurrently(
            spark, lambda args: ReportVersion(*args), version_args
        )
        if report_table.last_number < 0:
            report_table.replace(old_version.report())
        report_table.replace(new_version.report())
        return overwrite_table(
            diff_reports(old_version, new_version), output_dir, "report_changes"
        )
