"""Batch report generation for the requested billing runs."""

import logging
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    format_string,
    get,
    when,
)

from outfall.config import DEFAULT_RULES, BillingRules
from outfall.functions.periods import typed_date
from outfall.plans.billing.links import Links
from outfall.plans.billing.report import (
    REPORT_COLUMNS,
    REPORT_TABLES,
    build_report_rows,
)
from outfall.plans.billing.selection import get_served_accounts
from outfall.sources.scratch import Scratch
from outfall.sources.stored import (
    Output,
    StoredTable,
    resolve_output_dir,
    overwrite_table,
)
from outfall.sources.tables import Source, Tables

logger = logging.getLogger(__name__)


def sewer_only_report_by_run(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    runs_per_pass: int = 12,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Generate the report for each valid row of ``billing_runs``, using that run's cycles and date.

    Writes one partition per run to ``reports_by_run``, and invalid runs with their rejection reason
    to ``refused_runs``. Each batch of up to ``runs_per_pass`` runs shares one pass over the inputs and
    is committed together. Rerunning with the same output skips completed runs.
    """
    tables = Tables(spark, source, rules).require(*REPORT_TABLES)
    output_dir = resolve_output_dir(spark, output)
    checked_runs = _validate_runs(tables["billing_runs"])
    if not overwrite_table(
        checked_runs.filter("reason IS NOT NULL").select("run_id", "reason"),
        output_dir,
        "refused_runs",
    ).isEmpty():
        logger.warning(
            "some billing runs are refused; %s/refused_runs says why", output_dir
        )

    valid_runs = checked_runs.filter("reason IS NULL")
    reports = StoredTable(spark, f"{output_dir}/reports_by_run", "run_id")
    completed_ids = set(reports.partitions())
    requested_runs = valid_runs.select("run_id", "cycles").toLocalIterator()
    for batch in batched(
        (run for run in requested_runs if str(run.run_id) not in completed_ids),
        runs_per_pass,
    ):
        _write_reports(tables, valid_runs, batch, reports)
    if reports.last_number < 0:
        _write_reports(tables, valid_runs, (), reports)
    return reports.read().join(valid_runs, "run_id", "left_semi")


def _validate_runs(billing_runs: DataFrame) -> DataFrame:
    """Return each run with its parsed date, distinct cycles and rejection ``reason`` (null if valid)."""
    run_date = typed_date("run_date")
    cycles = array_distinct(array_compact("cycles"))
    date_error = format_string(
        "run date '%s' is not a real date written as month/day/year", "run_date"
    )
    reason = when(run_date.isNull(), date_error).when(
        get(cycles, 0).isNull(), "no billing cycle is given"
    )
    return billing_runs.select(
        "run_id",
        run_date.alias("run_date"),
        cycles.alias("cycles"),
        reason.alias("reason"),
    )


def _write_reports(
    tables: Tables, runs: DataFrame, batch: Sequence[Row], reports: StoredTable
) -> None:
    """Write the report partitions for a batch of runs.

    The run is part of the join key, so each run links only to the water accounts in its own cycles.
    """
    run_ids = [run.run_id for run in batch]
    cycles = [cycle for run in batch for cycle in run.cycles]
    schedule = runs.filter(col("run_id").isin(run_ids))
    schedule = schedule.selectExpr(
        "run_id", "run_date", "explode(cycles) AS billing_cycle"
    )
    with Scratch(tables.spark) as scratch:
        served = scratch.save(
            get_served_accounts(tables, cycles or tables.rules.cycles).join(
                schedule, "billing_cycle"
            )
        )
        links = Links(served, scratch, on=("run_id", "run_date", "address_key"))
        rows = build_report_rows(links, tables).selectExpr(
            "run_id", "run_date", "year(run_date) AS billing_year", *REPORT_COLUMNS
        )
        reports.replace_partitions(rows, including=run_ids)
