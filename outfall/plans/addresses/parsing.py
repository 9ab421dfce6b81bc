"""Parse free-text addresses into components so that units can be linked to their building."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    isnotnull,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    trim,
    when,
    xxhash64,
)

from outfall.config import DEFAULT_RULES, BillingRules, Cycles
from outfall.functions.text import null_if_empty
from outfall.operators.joins import splittable_join
from outfall.plans.addresses.standard import (
    relink_and_compare,
    standardize_city_and_zip,
    concat_street_fields,
    with_standard_words,
    tokenize_address,
)
from outfall.sources.scratch import materialize
from outfall.sources.tables import Source, Tables

# Standard directionals and unit designators. All other words in the lookup table are street suffixes.
DIRECTIONS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")
UNIT_WORDS = ("APT", "BLDG", "STE", "UNIT", "#")

BUILDING_PARTS = ["house_number", "direction", "street", "suffix"]
BUILDING_KEY = ["building_address", "zip5"]

_BRACKETED_PATTERN = r"\([^)]*\)?|\[[^\]]*\]?"
# A unit identifier contains a digit or is one or two letters; anything else after a designator is free text.
_UNIT_PATTERN = rf"(?:^| )((?:{'|'.join(UNIT_WORDS)})(?: #)? (?:[^ ]*[0-9][^ ]*|[^ #]{{1,2}})(?![^ ]))"
_HOUSE_NUMBER_PATTERN = (
    r"^(.*?)(?<![^ ])([0-9]+(?:-[0-9]+|-?[A-Z])?(?: [0-9]/[0-9])?)(?: |$)"
)
# During parsing, street suffixes are marked with a trailing period, which no other token can contain.
_SUFFIX_PATTERN = r"[^ ]+\."
_DIRECTION_PATTERN = "|".join(DIRECTIONS)
_STREET_ENDING_PATTERN = rf" ({_SUFFIX_PATTERN})(?: ({_DIRECTION_PATTERN}))?"


def parse_lot_addresses(tables: Tables) -> DataFrame:
    """Return one row per lot with its standardized address components; missing components are null.

    The unit is extracted first, then the house number, and the remainder is split into direction, street and last
    suffix. Bracketed text is treated as a note, as is text after a street line that another lot in the ZIP code has.
    """
    raw_address = concat_street_fields()
    without_notes = replace(
        regexp_replace(raw_address, _BRACKETED_PATTERN, " "), lit("#"), lit(" # ")
    )
    lots = tables["lots"].withColumns(
        {
            "words": tokenize_address(without_notes),
            "bracketed": regexp_extract_all(raw_address, lit(_BRACKETED_PATTERN), 0),
        }
        | standardize_city_and_zip()
    )
    lots = with_standard_words(lots, _with_marked_suffixes(tables["address_words"]))
    lots = _extract_house_number(
        _extract_unit(lots.withColumn("rest", array_join("words", " ")))
    )
    lots = materialize(
        lots.select(
            "lot_no",
            "house_number",
            "unit",
            "rest",
            "bracketed",
            *standardize_city_and_zip(),
        )
    )
    lots = _split_street_line(_extract_trailing_note(lots))
    derived_cols = {
        "note": null_if_empty(concat_ws(" ", "bracketed", "trailing_text")),
        "building_address": when(isnotnull("street"), concat_ws(" ", *BUILDING_PARTS)),
    }
    return lots.withColumns(derived_cols).selectExpr(
        "lot_no", *BUILDING_PARTS, "unit", *derived_cols, *standardize_city_and_zip()
    )


def address_field_parsing(spark: SparkSession, source: Source) -> DataFrame:
    """Return each lot's house number, direction, street, suffix and unit, and the building it belongs to.

    Lots with a house number and the same building address and ZIP code form a building. ``building_lot_no``
    is its lowest lot number, preferring lots without a unit. Any other lot is treated as its own building.
    """
    lots = materialize(parse_lot_addresses(Tables(spark, source)))
    buildings = (
        lots.filter("house_number IS NOT NULL")
        .groupBy(*BUILDING_KEY)
        .agg(
            expr(
                "coalesce(min(if(unit IS NULL, lot_no, NULL)), min(lot_no)) AS main_lot"
            ),
            expr("count(*) AS size"),
        )
    )
    return splittable_join(lots, buildings, BUILDING_KEY, "left").selectExpr(
        *lots.columns,
        "coalesce(main_lot, lot_no) AS building_lot_no",
        "coalesce(size, 1) AS building_lots",
    )


def links_by_building(
    spark: SparkSession,
    source: Source,
    *,
    cycles: Cycles = None,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each sewer-only account's linked water accounts and billable consumption, matching by building.

    ``gained`` and ``lost`` count the water accounts added and removed relative to the report's list.
    """
    tables = Tables(spark, source, rules)
    building_expr = "if(house_number IS NULL, NULL, building_address) AS building"
    buildings = parse_lot_addresses(tables).selectExpr("lot_no", building_expr, "zip5")
    return relink_and_compare(tables, cycles, buildings)


def _with_marked_suffixes(address_words: DataFrame) -> DataFrame:
    """Add identity mappings for standard words to the lookup table and append a period to every suffix."""
    standard_spellings = address_words.selectExpr("standard_word AS spelling").dropna()
    grouped_spellings = address_words.unionByName(
        standard_spellings, allowMissingColumns=True
    ).groupBy("spelling")
    word = coalesce(F.max("standard_word"), "spelling")
    marked_word = when(word.isin(*DIRECTIONS, *UNIT_WORDS), word).otherwise(
        concat(word, lit("."))
    )
    return grouped_spellings.agg(marked_word.alias("standard_word"))


def _extract_unit(lots: DataFrame) -> DataFrame:
    unit = array_join(regexp_extract_all("rest", lit(_UNIT_PATTERN), 1), " ")
    return lots.withColumns(
        {"unit": null_if_empty(unit), "rest": regexp_replace("rest", _UNIT_PATTERN, "")}
    )


def _extract_house_number(lots: DataFrame) -> DataFrame:
    house_number = regexp_replace(
        regexp_extract("rest", _HOUSE_NUMBER_PATTERN, 2), "-(?=[A-Z])", ""
    )
    remainder = trim(regexp_replace("rest", _HOUSE_NUMBER_PATTERN, "$1"))
    return lots.withColumns(
        {"house_number": null_if_empty(house_number), "rest": remainder}
    )


def _extract_trailing_note(lots: DataFrame) -> DataFrame:
    """Truncate a line that does not end in a street suffix to a prefix matching a full street line in its ZIP code.

    Use the longest matching prefix that ends in a street suffix, falling back to the shortest match.
    """
    ends_in_suffix = col("rest").rlike(f"{_STREET_ENDING_PATTERN}$")
    cut_position = col("cut")
    line_hash = xxhash64("zip5", "rest").alias("line")
    known_lines = lots.filter(
        ~col("rest").rlike(f"^(?:{_DIRECTION_PATTERN}|{_SUFFIX_PATTERN})$")
    ).select(line_hash)
    prefixes = (
        lots.filter(~ends_in_suffix & col("rest").contains(" "))
        .withColumn("cut", expr("explode(sequence(1, regexp_count(rest, ' ')))"))
        .withColumn("rest", expr("substring_index(rest, ' ', cut)"))
        .select(
            "lot_no",
            line_hash,
            when(ends_in_suffix, cut_position).otherwise(-cut_position).alias("cut"),
        )
    )
    best_prefix_lengths = (
        splittable_join(prefixes, known_lines.distinct(), ["line"])
        .groupBy("lot_no")
        .agg(F.abs(F.max(cut_position)).alias("cut"))
    )
    street_line = expr("substring_index(rest, ' ', cut)")
    note = _strip_suffix_markers(substr("rest", length(street_line) + 2))
    return lots.join(best_prefix_lengths, "lot_no", "left").withColumns(
        {"rest": coalesce(street_line, "rest"), "trailing_text": note}
    )


def _split_street_line(lots: DataFrame) -> DataFrame:
    """In ``N ST`` the direction is the street's name, and in ``MOUNT ST HELENS AVE`` only the last suffix is one."""
    line_pattern = rf"(?s)^(?:({_DIRECTION_PATTERN})(?:$| (?!{_SUFFIX_PATTERN}$)))?(.*?)(?:{_STREET_ENDING_PATTERN})?$"
    predirectional, street, suffix, postdirectional = (
        null_if_empty(regexp_extract("rest", line_pattern, group))
        for group in range(1, 5)
    )
    components = {
        "direction": coalesce(predirectional, postdirectional),
        "street": _strip_suffix_markers(street),
        "suffix": _strip_suffix_markers(suffix),
    }
    return lots.withColumns(components)


def _strip_suffix_markers(text: Column) -> Column:
    return replace(text, lit("."))
