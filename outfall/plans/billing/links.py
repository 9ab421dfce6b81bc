"""Link sewer-only accounts to the water accounts at the same address."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from outfall.config import MONTHLY_FLOW, WINTER_AVERAGE, Cycles
from outfall.functions.rules import as_total
from outfall.operators.joins import splittable_join, tiled_join
from outfall.operators.lists import concat_distinct_sorted
from outfall.operators.skew import find_skewed_keys
from outfall.plans.billing.measures import (
    latest_flow,
    get_latest_reads_for_accounts,
    sum_winter_averages,
)
from outfall.plans.billing.selection import get_served_accounts
from outfall.sources.schemas import ACCOUNT
from outfall.sources.scratch import Scratch
from outfall.sources.tables import Tables

LINK_COLUMNS = [
    *ACCOUNT,
    "account_id",
    "billing_cycle",
    "address_key",
    "billing_type",
    "has_sewer",
    "water_rows",
    "is_sewer_only",
]
# An address with at least this many water accounts has a list large enough to skew the tasks that write it.
LONG_LIST = 2000


@dataclass(frozen=True)
class Links:
    """The served accounts of a run and the join key (``on``) that links them.

    Account pairs are never generated. The water side is aggregated to one row per join key and then
    joined to the sewer side.
    """

    served: DataFrame
    scratch: Scratch
    on: Sequence[str] = ("address_key",)

    @classmethod
    def by_address(
        cls,
        tables: Tables,
        cycles: Cycles,
        scratch: Scratch | None = None,
        carrying: Sequence[str] = (),
    ) -> "Links":
        """Build the links used by the report, joining on ``address_key``.

        Every method reads the accounts, so they are materialized once, with ``LINK_COLUMNS`` and
        any extra columns from :func:`get_served_accounts` listed in ``carrying``.
        """
        scratch = scratch or Scratch(tables.spark)
        return cls(
            scratch.save(
                get_served_accounts(tables, cycles).selectExpr(*LINK_COLUMNS, *carrying)
            ),
            scratch,
        )

    def sewer_only(self, billing_type: str | None = None) -> DataFrame:
        """Return the sewer-only accounts, optionally filtered by billing type."""
        accounts = self.served.filter("is_sewer_only")
        return (
            accounts.filter(col("billing_type") == billing_type)
            if billing_type
            else accounts
        )

    def water(self) -> DataFrame:
        """Return the accounts with at least one qualifying water rate row."""
        return self.served.filter("water_rows > 0")

    def linked_water(self, billing_type: str | None = None) -> DataFrame:
        """Return the water accounts linked to at least one account in :meth:`sewer_only`."""
        sewer_keys = self.sewer_only(billing_type).selectExpr(*self.on).distinct()
        return splittable_join(self.water(), sewer_keys, self.on, "left_semi")

    @cached_property
    def metered(self) -> DataFrame:
        """The accounts whose meter reads contribute to a sewer-only bill.

        This is a small subset of all accounts, often small enough to filter the history without a shuffle.
        """
        return self.scratch.save(self.linked_water(MONTHLY_FLOW).selectExpr(*ACCOUNT))

    def latest_reads(self, reads: DataFrame, accounts: DataFrame) -> DataFrame:
        """Materialize and return the reads at each given account's latest read timestamp."""
        return self.scratch.save(get_latest_reads_for_accounts(reads, accounts))

    def lists(self) -> DataFrame:
        """Return ``linked_water_accounts`` for each join key with both sewer-only and water accounts."""
        return concat_distinct_sorted(
            self.linked_water(), self.on, "account_id", "linked_water_accounts"
        )

    def totals(self, reads: DataFrame, averages: DataFrame) -> DataFrame:
        """``billable_consumption`` and ``contributing_accounts`` per link key and billing type."""
        flows = latest_flow(reads, self.metered)
        return (
            self.contributions(flows, sum_winter_averages(averages))
            .groupBy(*self.on, "billing_type")
            .agg(
                as_total(expr("sum(water_rows * amount)")).alias(
                    "billable_consumption"
                ),
                expr("count(amount) AS contributing_accounts"),
            )
        )

    def with_counts(
        self, df: DataFrame, output_column: str = "linked_accounts"
    ) -> DataFrame:
        """Add the number of water accounts matching each row's join key, or 0 if there are none."""
        counts = self.water().groupBy(*self.on).agg(count("*").alias(output_column))
        return splittable_join(df, counts, self.on, "left").fillna({output_column: 0})

    def with_lists(self, df: DataFrame) -> DataFrame:
        """Add ``linked_water_accounts``: the linked IDs for a sewer-only row, otherwise the row's own ID."""
        account_lists = self.lists().selectExpr("*", "true AS is_sewer_only")
        joined = self.join_lists(df, account_lists, [*self.on, "is_sewer_only"])
        linked_ids = expr("if(is_sewer_only, linked_water_accounts, account_id)")
        return joined.withColumn("linked_water_accounts", linked_ids)

    def join_lists(
        self, df: DataFrame, account_lists: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Left-join account lists to ``df``, spreading rows with very long lists across tasks to avoid skew."""
        if not self._has_long_lists:
            return splittable_join(df, account_lists, keys, "left")
        return tiled_join(
            self.scratch.save(df),
            self.scratch.save(account_lists),
            keys,
            keep_unmatched=True,
        )

    def with_totals(
        self, df: DataFrame, reads: DataFrame, averages: DataFrame
    ) -> DataFrame:
        """Left-join :meth:`totals` to sewer-only rows. The total is null when there are no values to sum."""
        return splittable_join(
            df, self.totals(reads, averages), [*self.on, "billing_type"], "left"
        )

    def contributions(self, flows: DataFrame, winter_sums: DataFrame) -> DataFrame:
        """Return one row per water account and ``billing_type`` with the ``amount`` it contributes.

        ``flows`` must contain ``latest_flow`` per account and ``winter_sums`` must contain ``winter_sum``.
        """
        monthly = flows.selectExpr(
            *ACCOUNT, f"'{MONTHLY_FLOW}' AS billing_type", "latest_flow AS amount"
        )
        winter = winter_sums.selectExpr(
            *ACCOUNT, f"'{WINTER_AVERAGE}' AS billing_type", "winter_sum AS amount"
        )
        return monthly.union(winter).join(
            self.water().selectExpr(*ACCOUNT, *self.on, "water_rows"), ACCOUNT
        )

    def bills(self, tables: Tables) -> DataFrame:
        """Return one row per sewer-only account with its reported total."""
        return self.with_totals(
            self.sewer_only(), tables["meter_reads"], tables["winter_averages"]
        )

    @cached_property
    def _has_long_lists(self) -> bool:
        return bool(
            find_skewed_keys(self.water().dropna(subset=self.on), self.on, LONG_LIST)
        )
