"""Entity resolution of lots into physical premises."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, struct

from outfall.models.address_matching import (
    compare_addresses,
    fit_match_score,
    build_reviewed_pairs,
)
from outfall.models.fitting import DEFAULT_PASSES
from outfall.operators.edit_distance import find_similar_pairs
from outfall.operators.graph import connected_components
from outfall.operators.joins import splittable_join
from outfall.operators.ordering import KeyWindow, apply_window_plan
from outfall.plans.addresses.parsing import BUILDING_PARTS, parse_lot_addresses
from outfall.plans.addresses.standard import standardize_addresses
from outfall.sources.scratch import Scratch
from outfall.sources.stored import Output, overwrite_table
from outfall.sources.tables import Source, Tables

_ADDRESS_COLUMNS = [*BUILDING_PARTS, "standard_city", "zip5"]
_STREET_LINE = "concat_ws(' ', {}, suffix, direction)"
# Addresses are blocked by area and house number, then sorted within each block. A typo near the start of a
# street name sorts two spellings far apart, so the reversed name is also used as a sort key.
_AREA_COLUMNS = ["zip5", "standard_city"]
_SORT_KEYS = [
    (area, _STREET_LINE.format(street))
    for area in _AREA_COLUMNS
    for street in ("street", "reverse(street)")
]


def premises_resolution(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    max_passes: int = DEFAULT_PASSES,
) -> DataFrame:
    """Assign each lot a ``premises_id`` (the lowest lot number at its premises) and the premises' lot count.

    Lots whose addresses differ only in unit and notes share a spelling key. Spellings are blocked by house number
    and zip or city. Within a block, candidate pairs have street names within edit distance two or are nearest
    neighbours in one of several sort orders. The model trained on clerical reviews links each spelling to its best
    match among the more complete or more frequent ones. Allowing only one link stops an incomplete address from
    merging two premises. Lots without an address remain singletons, and every fifth review is held out.
    Writes the ``premises`` table.
    """
    tables = Tables(spark, source)
    with Scratch(spark) as scratch:
        parsed_addresses = scratch.save(parse_lot_addresses(tables))
        score = fit_match_score(
            scratch.save(build_reviewed_pairs(tables, parsed_addresses)), max_passes
        )
        lots = scratch.save(_with_spelling_key(tables, parsed_addresses))
        agg_exprs = [
            "min(lot_no) AS node",
            "count(*) AS lots",
            *(f"min({name}) AS {name}" for name in _ADDRESS_COLUMNS),
        ]
        spellings = scratch.save(lots.groupBy("spelling").agg(*map(expr, agg_exprs)))
        pair_features = compare_addresses(
            _find_candidate_pairs(spellings, scratch),
            "a.node AS a",
            "b.node AS b",
            "b.rank AS rank",
        )
        matches_by_node = (
            pair_features.withColumn("score", score).filter("score >= 0.5").groupBy("a")
        )
        edges = matches_by_node.agg(
            max_by("b", struct("score", "rank")).alias("b")
        ).withColumn("block", col("b"))

        clustered = spellings.join(connected_components(edges, scratch), "node", "left")
        clustered = scratch.save(
            clustered.selectExpr(
                "spelling", "node", "lots", "coalesce(component, node) AS component"
            )
        )
        premises = clustered.groupBy("component").agg(
            F.min("node").alias("premises_id"), F.sum("lots").alias("premises_lots")
        )
        resolved_lots = splittable_join(
            lots, splittable_join(clustered, premises, ["component"]), ["spelling"]
        )
        return overwrite_table(
            resolved_lots.select("lot_no", "premises_id", "premises_lots"),
            output,
            "premises",
        )


def _with_spelling_key(tables: Tables, parsed_addresses: DataFrame) -> DataFrame:
    """Add the ``spelling`` grouping key. If house number or street is missing, the full address must match."""
    has_all_street_fields = expr(
        "concat(street_number, street_directional, street_name) IS NOT NULL AS typed_fully"
    )
    spelling_key = expr(
        f"""CASE WHEN house_number IS NOT NULL AND street IS NOT NULL THEN to_json(struct({", ".join(_ADDRESS_COLUMNS)}))
                 WHEN standard_address IS NOT NULL AND typed_fully
                      THEN to_json(struct(standard_address, standard_city, zip5))
                 ELSE string(lot_no) END"""
    )
    return (
        parsed_addresses.join(
            standardize_addresses(tables).select("lot_no", "standard_address"), "lot_no"
        )
        .join(tables["lots"].select("lot_no", has_all_street_fields), "lot_no")
        .select("lot_no", spelling_key.alias("spelling"), *_ADDRESS_COLUMNS)
    )


def _find_candidate_pairs(spellings: DataFrame, scratch: Scratch) -> DataFrame:
    """Return candidate spelling pairs, possibly with duplicates. ``b`` has more non-null fields, or else more lots."""
    field_count_expr = " + ".join(
        f"int({name} IS NOT NULL)" for name in _ADDRESS_COLUMNS
    )
    addresses = spellings.filter(
        "house_number IS NOT NULL AND street IS NOT NULL"
    ).selectExpr(
        "*",
        "regexp_extract(house_number, '^[0-9]+', 0) AS number",
        f"struct({', '.join(_ADDRESS_COLUMNS)}, string(NULL) AS unit, node, array({field_count_expr}, lots, -node) AS rank) AS own",
    )
    pairs = _find_similar_street_pairs(addresses, scratch).union(
        _find_sorted_neighbourhood_pairs(addresses, scratch)
    )
    return pairs.selectExpr(
        "if(own.rank < other.rank, own, other) AS a",
        "if(own.rank < other.rank, other, own) AS b",
    )


def _find_similar_street_pairs(addresses: DataFrame, scratch: Scratch) -> DataFrame:
    """Find all pairs with equal or similar street names per area and house number, regardless of block size."""
    block_keys = ["area_kind", "area", "number"]
    areas_expr = f"posexplode(array({', '.join(_AREA_COLUMNS)})) AS (area_kind, area)"
    area_addresses = addresses.selectExpr("number", "street", "own", areas_expr).filter(
        "area IS NOT NULL"
    )
    street_counts = scratch.save(area_addresses.groupBy(*block_keys, "street").count())
    similar_streets = find_similar_pairs(
        street_counts.drop("count"), block_keys, "street", scratch
    )
    pairs = similar_streets.selectExpr(
        *(f"{name}_a AS {name}" for name in block_keys), "street_a", "street_b"
    )
    pairs = pairs.union(
        street_counts.filter("count > 1").select(*block_keys, "street", "street")
    )
    for street_column, name in (("street_a", "own"), ("street_b", "other")):
        side = area_addresses.selectExpr(
            *block_keys, f"street AS {street_column}", f"own AS {name}"
        )
        pairs = splittable_join(pairs, side, [*block_keys, street_column])
    return pairs.filter("street_a <> street_b OR own.node < other.node").select(
        "own", "other"
    )


def _find_sorted_neighbourhood_pairs(
    addresses: DataFrame, scratch: Scratch
) -> DataFrame:
    """Find pairs at most two rows apart in any of the sort orders, regardless of street name similarity."""
    sort_key_structs = ", ".join(
        f"struct({index} AS sorting, {area} AS area, {line} AS line)"
        for index, (area, line) in enumerate(_SORT_KEYS)
    )
    addresses = addresses.selectExpr(
        "node", "number", "own", f"inline(array({sort_key_structs}))"
    )

    def add_lag_columns(df: DataFrame, window: KeyWindow) -> DataFrame:
        return window.previous(
            window.previous(df, "own", "last"), "last", "second_last"
        )

    area_addresses = scratch.save(addresses.filter("area IS NOT NULL"))
    lagged = apply_window_plan(
        area_addresses, ["sorting", "area", "number"], ["line", "node"], add_lag_columns
    )
    return lagged.selectExpr(
        "own", "explode(array_compact(array(last, second_last))) AS other"
    )
