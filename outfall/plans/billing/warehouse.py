"""Run the report in a warehouse, reading from and publishing to the catalog."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from outfall.config import DEFAULT_RULES, BillingRules, InvalidParameter
from outfall.plans.billing.report import REPORT_TABLES, sewer_only_report
from outfall.sources.files import ManagedDirectory
from outfall.sources.stored import Output
from outfall.sources.tables import Source, Tables, read_raw_table

# Catalog names of the five source tables in the billing system.
CATALOG_NAMES = {
    "accounts": "ub_master",
    "service_rates": "ub_service_rate",
    "lots": "lot",
    "winter_averages": "ub_winter_average",
    "meter_reads": "ub_meter_hist",
}


def catalog_report(
    spark: SparkSession,
    source: Source = CATALOG_NAMES,
    output: Output = None,
    *,
    result: str = "sewer_lister",
    as_view: bool = False,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the report from its five catalog sources and publish it as the table or view ``result``.

    ``source`` maps each source to a table or view name; a directory or DataFrame is first registered as a temporary
    view under its name in ``CATALOG_NAMES``. Each run writes a new directory under ``output`` or the warehouse and
    then points ``result`` at it, so readers see the last completed run and files from earlier runs are retained.
    """
    source_names = {
        table: _resolve_catalog_name(spark, source, table) for table in REPORT_TABLES
    }
    Tables(spark, source_names).require(*REPORT_TABLES)
    existing_type = _get_replaceable_object_type(spark, result, source_names)
    run_dir = ManagedDirectory(
        spark, str(output or spark.conf.get("spark.sql.warehouse.dir")), "report"
    ).path
    report = sewer_only_report(spark, source_names, run_dir, rules=rules)
    path = f"{run_dir}/sewer_only_report"
    quoted_name = ".".join(
        _quote_identifier(part.strip("`")) for part in result.split(".")
    )

    if (
        existing_type == "EXTERNAL"
        and not as_view
        and spark.table(result).dtypes == report.dtypes
    ):
        spark.sql(f"ALTER TABLE {quoted_name} SET LOCATION :path", {"path": path})
    else:
        if existing_type == "EXTERNAL" or (existing_type == "VIEW" and not as_view):
            spark.sql(
                f"DROP {'VIEW' if existing_type == 'VIEW' else 'TABLE'} {quoted_name}"
            )
        if as_view:
            spark.sql(
                f"CREATE OR REPLACE VIEW {quoted_name} AS SELECT * FROM parquet.{_quote_identifier(path)}"
            )
        else:
            spark.catalog.createTable(quoted_name, path, "parquet", report.schema)
    spark.catalog.refreshTable(quoted_name)
    return spark.table(quoted_name)


def _resolve_catalog_name(spark: SparkSession, source: Source, table: str) -> str:
    if isinstance(source, Mapping) and isinstance(source.get(table), str):
        return source[table]
    read_raw_table(spark, source, table).createOrReplaceTempView(CATALOG_NAMES[table])
    return CATALOG_NAMES[table]


def _get_replaceable_object_type(
    spark: SparkSession, result: str, source_names: Mapping[str, str]
) -> str | None:
    """Return the catalog object type of ``result``, or None if it does not exist.

    Raises ``InvalidParameter`` if it is a source, or is neither an external table nor a persistent view
    (for example, a managed table, which owns its files).
    """
    if not spark.catalog.tableExists(result):
        return None
    target, *source_tables = (
        spark.catalog.getTable(name) for name in (result, *source_names.values())
    )
    if f"{target.database}.{target.name}".lower() in {
        f"{table.database}.{table.name}".lower() for table in source_tables
    }:
        raise InvalidParameter(f"the result {result} is one of the sources")
    if target.tableType not in ("EXTERNAL", "VIEW"):
        raise InvalidParameter(
            f"{result} is already a {target.tableType.lower()} table; drop it or name another"
        )
    return target.tableType


def _quote_identifier(identifier: str) -> str:
    return f"`{identifier.replace('`', '``')}`"
