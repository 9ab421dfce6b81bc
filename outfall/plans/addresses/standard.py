"""Address standardization and account linking on standardized addresses."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat_ws,
    expr,
    from_json,
    lit,
    regexp_extract_all,
    transform,
    upper,
)

from outfall.config import DEFAULT_RULES, BillingRules, Cycles
from outfall.functions.columns import ColumnOrName
from outfall.functions.keys import zip5
from outfall.functions.text import null_if_empty
from outfall.operators.joins import splittable_join
from outfall.plans.billing.links import LINK_COLUMNS, Links
from outfall.plans.billing.selection import get_served_accounts
from outfall.sources.schemas import ACCOUNT
from outfall.sources.scratch import Scratch
from outfall.sources.tables import Source, Tables

STANDARD_KEY = ("standard_address", "standard_city", "zip5")
MAX_INLINE_WORDS = 500

# Tokens are delimited by a space, period, comma, tab, line break or no-break space.
_WORD_PATTERN = "[^ .,\t\n\r\N{NO-BREAK SPACE}]+"


def concat_street_fields() -> Column:
    """Concatenate a lot's three street fields, so that it does not matter which field a token is in."""
    return concat_ws(" ", "street_number", "street_directional", "street_name")


def tokenize_address(text: ColumnOrName) -> Column:
    """Split text into an array of uppercase tokens."""
    return regexp_extract_all(upper(text), lit(_WORD_PATTERN), 0)


def with_standard_words(
    lots: DataFrame, address_words: DataFrame, max_inline: int = MAX_INLINE_WORDS
) -> DataFrame:
    """Replace each known spelling in the lots' ``words`` array with its standard form.

    A small lookup table is inlined as a map literal to avoid a shuffle; a larger one is joined.
    """
    word_mappings = address_words.take(max_inline + 1)
    if len(word_mappings) <= max_inline:
        word_map = from_json(
            lit(json.dumps(dict(word_mappings))), "map<string, string>"
        )
        return lots.withColumn(
            "words", transform("words", lambda word: coalesce(word_map[word], word))
        )

    tokens_df = lots.selectExpr("lot_no", "posexplode(words) AS (place, spelling)")
    standardized_df = (
        splittable_join(tokens_df, address_words, ["spelling"], "left")
        .withColumn("word", coalesce("standard_word", "spelling"))
        .groupBy("lot_no")
        .agg(expr("sort_array(collect_list(struct(place, word))).word AS replaced"))
    )
    return (
        lots.join(standardized_df, "lot_no", "left")
        .withColumn("words", coalesce("replaced", "words"))
        .drop("replaced")
    )


def standardize_city_and_zip() -> dict[str, Column]:
    """Return expressions for a lot's ``standard_city`` and ``zip5``; each is null if its input is missing or invalid."""
    return {
        "standard_city": null_if_empty(array_join(tokenize_address("city"), " ")),
        "zip5": zip5(),
    }


def standardize_addresses(tables: Tables) -> DataFrame:
    """Return one row per lot with its standardized address, city and ZIP code."""
    lots = with_standard_words(
        tables["lots"].withColumn("words", tokenize_address(concat_street_fields())),
        tables["address_words"],
    )
    address_cols = {"standard_address": null_if_empty(array_join("words", " "))}
    return lots.withColumns(address_cols | standardize_city_and_zip()).selectExpr(
        "lot_no", *STANDARD_KEY
    )


def standard_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Return each lot's standardized address, so that variants such as Blvd., BLVD and Boulevard match."""
    return standardize_addresses(Tables(spark, source))


def links_by_standard_address(
    spark: SparkSession,
    source: Source,
    *,
    cycles: Cycles = None,
    rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Return each sewer-only account's linked water accounts and billable consumption.

    Accounts are matched on standardized address, city and ZIP code.
    ``gained`` and ``lost`` count the water accounts added and removed relative to the report's list.
    """
    tables = Tables(spark, source, rules)
    return relink_and_compare(tables, cycles, standardize_addresses(tables))


def relink_and_compare(
    tables: Tables, cycles: Cycles, lot_keys: DataFrame
) -> DataFrame:
    """Relink accounts on each ``lot_no``'s join key from ``lot_keys``, and compare with the report's links.

    The comparison only needs the number of water accounts matching the old key, the new key and both.
    """
    new_key_cols = [name for name in lot_keys.columns if name != "lot_no"]
    scratch = Scratch(tables.spark)
    accounts = get_served_accounts(tables, cycles).selectExpr(*LINK_COLUMNS, "lot_no")
    keyed_accounts = scratch.save(
        splittable_join(accounts, lot_keys, ["lot_no"], "left")
    )
    links = Links(keyed_accounts, scratch, on=new_key_cols)
    bills = links.bills(tables)
    for count_col, key_cols in {
        "by_old": ["address_key"],
        "by_new": new_key_cols,
        "by_both": ["address_key", *new_key_cols],
    }.items():
        bills = Links(keyed_accounts, scratch, on=key_cols).with_counts(
            bills, count_col
        )
    return links.with_lists(bills).selectExpr(
        *ACCOUNT,
        "billing_type",
        "linked_water_accounts",
        "billable_consumption",
        "by_new - by_both AS gained",
        "by_old - by_both AS lost",
    )
