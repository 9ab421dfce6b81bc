"""Data quality checks for source table errors that silently drop or inflate report rows."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    dense_rank,
    explode,
    expr,
    first,
    isnull,
    lead,
    lit,
    row_number,
    struct,
    to_json,
    when,
)

from outfall.config import DEFAULT_RULES, BillingRules
from outfall.functions.keys import account_id, service_address
from outfall.functions.rules import unit_type
from outfall.operators.joins import splittable_join, with_match_flag
from outfall.operators.skew import aggregate_within_keys
from outfall.plans.billing.measures import get_last_read_times
from outfall.plans.billing.report import REPORT_TABLES
from outfall.sources.schemas import ACCOUNT, SCHEMAS
from outfall.sources.stored import Output, overwrite_table
from outfall.sources.tables import Source, Tables

REPEATED_ROW = "repeated_row"

_ROW_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class _TableAudit:
    """Data quality rules for one table: row-level value checks and foreign key checks."""

    table: str
    value_rules: dict[str, Column]
    key_rules: dict[str, tuple[str, list[str]]]

    def failures(self, tables: Tables) -> DataFrame:
        """Return one row per distinct failing row and rule, with the number of failing occurrences."""
        columns = list(SCHEMAS[self.table])
        distinct_rows = (
            tables[self.table].groupBy(*columns).agg(count("*").alias("copies"))
        )
        failure_conditions = {REPEATED_ROW: col("copies") > 1, **self.value_rules}
        for rule, (parent_table, join_keys) in self.key_rules.items():
            distinct_rows = with_match_flag(
                distinct_rows, tables[parent_table], join_keys, f"in_{parent_table}"
            )
            failure_conditions[rule] = ~col(f"in_{parent_table}")
        failed_rules = array(
            *(when(condition, rule) for rule, condition in failure_conditions.items())
        )
        return (
            distinct_rows.filter(reduce(or_, failure_conditions.values()))
            .withColumn("rule_name", explode(failed_rules))
            .filter("rule_name IS NOT NULL")
            .select(
                lit(self.table).alias("table_name"),
                "rule_name",
                to_json(struct(*columns), _ROW_JSON_OPTIONS).alias("failing_row"),
                expr(
                    f"if(rule_name = '{REPEATED_ROW}', copies - 1, copies) AS rows_failed"
                ),
            )
        )

    def sizes(self, tables: Tables) -> DataFrame:
        """Return one row per rule with the table's row count."""
        rule_names = explode(lit([REPEATED_ROW, *self.value_rules, *self.key_rules]))
        row_count = tables[self.table].selectExpr("count(*) AS rows_checked")
        return row_count.select(
            lit(self.table).alias("table_name"),
            rule_names.alias("rule_name"),
            "rows_checked",
        )


def _build_audits(rules: BillingRules) -> list[_TableAudit]:
    account_key_rules = {"unknown_account": ("accounts", ACCOUNT)}
    address = service_address()

    def build_history_rules(value_col: str, date_col: str) -> dict[str, Column]:
        return {
            "null_value": isnull(value_col),
            "negative_value": col(value_col) < 0,
            "null_date": isnull(date_col),
        }

    lot_rules = {
        "null_address": address.isNull(),
        "empty_address": address == "",
        "no_marker": isnull("misc_16"),
        "unclassified": unit_type(rules=rules).isNull(),
    }
    period_rules = {
        "bad_period": expr(
            "reading_period IS NULL OR reading_period NOT BETWEEN 1 AND 12"
        )
    }
    return [
        _TableAudit(
            "accounts",
            {"wide_id": account_id().isNull()},
            {
                "unknown_lot": ("lots", ["lot_no"]),
                "no_rate": ("service_rates", ACCOUNT),
            },
        ),
        _TableAudit("service_rates", {}, account_key_rules),
        _TableAudit("lots", lot_rules, {}),
        _TableAudit(
            "winter_averages",
            build_history_rules("winter_average", "effective_date"),
            account_key_rules,
        ),
        _TableAudit(
            "meter_reads",
            build_history_rules("consumption", "read_dt") | period_rules,
            account_key_rules,
        ),
    ]


def source_integrity_audit(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Return checked and failed row counts for each source table and rule.

    The job fails if a table's columns or types differ from its declared schema. Failing rows are
    written to ``audit_failures`` as JSON, along with their table and rule names.
    """
    tables = Tables(spark, source, rules).require(*REPORT_TABLES)
    audits = _build_audits(rules)
    failures = overwrite_table(
        reduce(DataFrame.union, (audit.failures(tables) for audit in audits)),
        output,
        "audit_failures",
    )
    rule_keys = ["table_name", "rule_name"]
    failure_counts = failures.groupBy(*rule_keys).agg(
        F.sum("rows_failed").alias("rows_failed")
    )
    return (
        reduce(DataFrame.union, (audit.sizes(tables) for audit in audits))
        .join(failure_counts, rule_keys, "left")
        .fillna(0)
    )


def conflicting_reads(spark: SparkSession, source: Source) -> DataFrame:
    """Find meters with different consumption values at the same timestamp, which the report would sum.

    ``is_latest`` flags conflicts at an account's latest read time, since those affect current bills.
    """
    reads = Tables(spark, source)["meter_reads"]
    read_keys = [*ACCOUNT, "ub_meter_con_id", "read_dt"]

    def find_conflicts_grouped(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*read_keys)
            .agg(
                expr("count(*) AS read_rows"),
                expr("count(DISTINCT consumption) AS value_count"),
                expr("min(consumption) AS lowest"),
                expr("max(consumption) AS highest"),
            )
            .filter("value_count > 1")
        )

    def find_conflicts_windowed(df: DataFrame) -> DataFrame:
        consumption_window = Window.partitionBy(*read_keys).orderBy("consumption")
        running_stats = df.select(
            *df.drop("consumption").columns,
            row_number().over(consumption_window).cast("bigint").alias("read_rows"),
            dense_rank().over(consumption_window).cast("bigint").alias("value_count"),
            first("consumption").over(consumption_window).alias("lowest"),
            col("consumption").alias("highest"),
            lead("consumption").over(consumption_window).alias("following"),
        )
        return running_stats.filter("following IS NULL AND value_count > 1").drop(
            "following"
        )

    def aggregate_regular_accounts(df: DataFrame) -> DataFrame:
        # Match the ordering used for conflict detection so that both windows share one sort.
        account_window = Window.partitionBy(*ACCOUNT).orderBy(
            "ub_meter_con_id", "read_dt", "consumption"
        )
        last_read_time = F.max("read_dt").over(
            account_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        return find_conflicts_windowed(
            df.withColumn("last_read_dt", last_read_time).dropna()
        )

    def aggregate_skewed_accounts(df: DataFrame) -> DataFrame:
        skewed_conflicts = aggregate_within_keys(
            df.dropna(), read_keys, find_conflicts_windowed, find_conflicts_grouped
        )
        return splittable_join(skewed_conflicts, get_last_read_times(df), ACCOUNT)

    timestamped_reads = reads.selectExpr(*read_keys, "consumption").dropna(
        subset=[*ACCOUNT, "read_dt"]
    )
    conflicts = aggregate_within_keys(
        timestamped_reads,
        ACCOUNT,
        aggregate_regular_accounts,
        aggregate_skewed_accounts,
    )
    return conflicts.withColumn("is_latest", expr("read_dt = last_read_dt")).drop(
        "last_read_dt"
    )
