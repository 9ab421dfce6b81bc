"""Trace the lineage of an account or address from source rows to the bill."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, upper

from outfall.config import DEFAULT_RULES, BillingRules
from outfall.functions.keys import account_id
from outfall.functions.rules import TOTAL_TYPE
from outfall.operators.joins import salted_join, splittable_join
from outfall.plans.billing.links import Links
from outfall.plans.billing.measures import (
    deduplicate_measurements,
    get_latest_reads_for_accounts,
    filter_by_accounts,
)
from outfall.plans.billing.report import REPORT_TABLES
from outfall.plans.billing.selection import (
    join_accounts_to_premises,
    get_sewer_rate_rows,
    get_water_rate_rows,
)
from outfall.sources.schemas import ACCOUNT, METER
from outfall.sources.scratch import Scratch
from outfall.sources.tables import Source, Tables

# The campus, which has the most accounts and meters of any address.
SPOT_CHECK_ADDRESS = "1  Quorrelmoor"

_VALUE_COLUMN_TYPES = {
    "detail": "string",
    "amount": TOTAL_TYPE,
    "dated": "timestamp_ntz",
    "reading_period": "int",
    "reading_year": "int",
    METER: "bigint",
}
_READ_EXPRESSIONS = [
    "consumption AS amount",
    "read_dt AS dated",
    "reading_period",
    "reading_year",
]


def follow_account_or_address(
    spark: SparkSession,
    source: Source,
    *,
    account: str = "",
    address: str = "",
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the rows for an account, or for all accounts at an address, at each stage from source to bill.

    ``account`` is a formatted account ID; if it is sewer-only, its linked water accounts are included. ``address`` is
    a case-insensitive service address prefix. If neither is given, the job spot-checks ``SPOT_CHECK_ADDRESS`` and the
    linked sewer-only account with the lowest ID. The stages are ACCOUNT, RATE, SEWER, WATER, WINTER, READ, LATEST and
    REPORT. Only accounts at the relevant addresses are processed.
    """
    tables, scratch = Tables(spark, source, rules).require(*REPORT_TABLES), Scratch(
        spark
    )
    if not (account or address):
        account = _get_first_linked_account(
            Links.by_address(tables, rules.cycles, scratch)
        )
        address = SPOT_CHECK_ADDRESS
    matches_account = account_id() == lit(account)
    is_requested = matches_account | col("address_key").startswith(
        upper(lit(address or None))
    )

    scoped_accounts = scratch.save(
        _select_with_same_address_accounts(
            join_accounts_to_premises(tables, "left"), is_requested, matches_account
        )
    )
    tables = tables.replacing(
        **{
            name: filter_by_accounts(tables[name], scoped_accounts)
            for name in REPORT_TABLES
            if name != "lots"
        }
    )
    links = Links.by_address(tables, rules.cycles, scratch)
    linked_water = splittable_join(
        links.water(),
        links.sewer_only().filter(matches_account),
        ["address_key"],
        "left_semi",
    )
    account_keys = (
        scoped_accounts.filter(is_requested)
        .select(*ACCOUNT)
        .union(linked_water.select(*ACCOUNT))
    )
    traced_accounts = scratch.save(
        scoped_accounts.join(account_keys, ACCOUNT, "left_semi").select(
            *ACCOUNT, "service_address"
        )
    )
    stage_rows = salted_join(
        scratch.save(_build_stage_rows(tables, links)), traced_accounts, ACCOUNT
    )
    value_cols = (
        col(name).cast(data_type) for name, data_type in _VALUE_COLUMN_TYPES.items()
    )
    return stage_rows.select(*traced_accounts.columns, "stage", *value_cols)


def _get_first_linked_account(links: Links) -> str | None:
    water_addresses = links.water().select("address_key").distinct()
    linked = splittable_join(
        links.sewer_only(), water_addresses, ["address_key"], "left_semi"
    )
    return linked.agg(F.min("account_id")).first()[0]


def _select_with_same_address_accounts(
    accounts: DataFrame, is_requested: Column, matches_account: Column
) -> DataFrame:
    """Return the requested accounts plus those at the specified account's address; their bills depend on no others."""
    account_address = (
        accounts.filter(matches_account).agg(F.min("address_key")).first()[0]
    )
    scoped_accounts = accounts.filter(
        is_requested | (col("address_key") == lit(account_address))
    )
    return scoped_accounts.select(*ACCOUNT, "service_address", "address_key")


def _build_stage_rows(tables: Tables, links: Links) -> DataFrame:
    bills = links.with_lists(links.bills(tables))
    rate_exprs = [
        "service_code AS detail",
        "CAST(rate_final_date AS timestamp_ntz) AS dated",
    ]
    winter_exprs = [
        "winter_average AS amount",
        "CAST(effective_date AS timestamp_ntz) AS dated",
    ]
    stages = {
        "ACCOUNT": (tables["accounts"], ["acct_status AS detail"]),
        "RATE": (tables["service_rates"], rate_exprs),
        "SEWER": (
            get_sewer_rate_rows(tables, tables.rules.cycles),
            ["service_code AS detail"],
        ),
        "WATER": (
            get_water_rate_rows(tables, tables.rules.cycles),
            ["service_code AS detail"],
        ),
        "WINTER": (tables["winter_averages"], winter_exprs),
        "READ": (tables["meter_reads"], [*_READ_EXPRESSIONS, METER]),
        "LATEST": (
            deduplicate_measurements(
                get_latest_reads_for_accounts(tables["meter_reads"], links.water())
            ),
            _READ_EXPRESSIONS,
        ),
        "REPORT": (
            bills,
            ["linked_water_accounts AS detail", "billable_consumption AS amount"],
        ),
    }
    stage_dfs = (
        df.selectExpr(*ACCOUNT, f"'{stage}' AS stage", *value_exprs)
        for stage, (df, value_exprs) in stages.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), stage_dfs)
