"""Apply the change log to the account master."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from outfall.operators.latest import deduplicate_by_key
from outfall.operators.ordering import KeyWindow, apply_window_plan
from outfall.sources.schemas import ACCOUNT
from outfall.sources.scratch import Scratch
from outfall.sources.stored import (
    Output,
    StoredTable,
    resolve_output_dir,
    overwrite_table,
)
from outfall.sources.tables import Source, Tables

DELETE = "D"
ACCOUNT_VALUES = ["lot_no", "billing_cycle", "acct_status"]


def changes_to_states(changes: DataFrame) -> DataFrame:
    """Convert each change to the resulting account state; deletes become tombstones with null attributes."""
    is_deleted_sql = f"change_type <=> '{DELETE}'"
    value_exprs = (
        f"if({is_deleted_sql}, NULL, {column}) AS {column}" for column in ACCOUNT_VALUES
    )
    return changes.selectExpr(
        *ACCOUNT,
        "change_id",
        "changed_at",
        f"{is_deleted_sql} AS deleted",
        *value_exprs,
    )


def get_latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state of each account, regardless of arrival order."""
    return deduplicate_by_key(states, ACCOUNT, ["changed_at", "change_id"])


def union_master_and_changes(tables: Tables) -> DataFrame:
    """Union the account master rows, as undated initial states, with the states from the change log."""
    initial_states = tables["accounts"].withColumn("deleted", lit(False))
    return changes_to_states(tables["account_changes"]).unionByName(
        initial_states, allowMissingColumns=True
    )


def get_effective_dated_states(tables: Tables) -> DataFrame:
    """Return one state per account and effective timestamp, ``valid_from``."""
    deduplicated_states = deduplicate_by_key(
        union_master_and_changes(tables), [*ACCOUNT, "changed_at"], ["change_id"]
    )
    return deduplicated_states.withColumnRenamed("changed_at", "valid_from")


def build_scd2_versions(states: DataFrame) -> DataFrame:
    """Build a numbered SCD Type 2 version with ``valid_to`` for each interval of unchanged, non-deleted ``state``."""
    return apply_window_plan(states, ACCOUNT, ["valid_from"], _assign_versions)


def account_change_merge(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Merge the change log into the ``account_master`` table and return the non-deleted accounts.

    The first run initializes the table from ``accounts``. The table retains tombstones and each account's latest
    change timestamp, so a late-arriving older change cannot overwrite newer data or restore a deleted account.
    """
    tables = Tables(spark, source)
    master = StoredTable(spark, f"{resolve_output_dir(spark, output)}/account_master")
    stored_states = master.read_if_any()
    states = (
        union_master_and_changes(tables)
        if stored_states is None
        else stored_states.unionByName(changes_to_states(tables["account_changes"]))
    )
    master.replace(get_latest_states(states))
    return (
        master.read()
        .filter("NOT deleted")
        .selectExpr(*ACCOUNT, *ACCOUNT_VALUES, "change_id AS last_change_id")
    )


def account_history(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Build the SCD Type 2 account history for point-in-time lookups of lot, cycle and status.

    No-op changes create no version, and a delete closes the current version without opening another.
    The initial version from the account master has a null ``valid_from``. Writes the ``account_history`` table.
    """
    state = struct("deleted", *ACCOUNT_VALUES).alias("state")
    states = get_effective_dated_states(Tables(spark, source)).select(
        *ACCOUNT, "valid_from", state
    )
    with Scratch(spark) as scratch:
        versions = build_scd2_versions(scratch.save(states)).selectExpr(
            *ACCOUNT,
            "CAST(version AS int) AS version",
            *(f"state.{column}" for column in ACCOUNT_VALUES),
            "valid_from",
            "valid_to",
        )
        return overwrite_table(versions, output, "account_history")


def _assign_versions(states: DataFrame, in_time: KeyWindow) -> DataFrame:
    changed_states = in_time.previous(states, "state", "state_before").filter(
        "NOT (state <=> state_before)"
    )
    non_deleted_states = in_time.following(
        changed_states, "valid_from", "valid_to"
    ).filter("NOT state.deleted")
    return in_time.position(non_deleted_states, "version")
