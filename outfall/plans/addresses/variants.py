"""Fuzzy matching and clustering of addresses and street names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, substring_index

from outfall.config import DEFAULT_RULES, BillingRules, Cycles
from outfall.operators.edit_distance import find_similar_pairs
from outfall.operators.graph import connected_components
from outfall.operators.joins import splittable_join
from outfall.operators.trigram_similarity import similar_pairs
from outfall.plans.addresses.standard import relink_and_compare, standardize_addresses
from outfall.sources.scratch import Scratch
from outfall.sources.tables import Source, Tables, read_table

_SPELLING_KEY = ["zip5", "standard_address"]


def address_variant_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Return pairs of standardized addresses with the same ZIP code and house number and an edit distance of 1 or 2."""
    scratch = Scratch(spark)
    spellings = scratch.save(
        _aggregate_spellings(standardize_addresses(Tables(spark, source)))
    ).dropna()
    return _find_variant_pairs(spellings, scratch).selectExpr(
        "zip5_a AS zip5",
        "standard_address_a AS address_a",
        "standard_address_b AS address_b",
        "distance",
        "lots_a",
        "lots_b",
    )


def address_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each lot a canonical address: the most common spelling in its cluster.

    Clusters are the connected components of the address variant pairs. Lots without a standardized
    address or a five-digit ZIP code are dropped.
    """
    scratch = Scratch(spark)
    lots = scratch.save(
        standardize_addresses(Tables(spark, source)).drop("standard_city")
    ).dropna()
    spellings = scratch.save(_aggregate_spellings(lots))
    pairs = _find_variant_pairs(spellings, scratch)
    edges = pairs.selectExpr(
        "node_a AS a", "node_b AS b", "xxhash64(zip5_a, first_word_a) AS block"
    )
    clustered = spellings.join(
        connected_components(edges, scratch), "node", "left"
    ).withColumn("component", coalesce("component", "node"))
    clusters = clustered.groupBy("component").agg(
        expr(
            "min(struct(-lots, standard_address)).standard_address AS canonical_address"
        ),
        expr("count(*) AS spellings"),
        expr("sum(lots) AS cluster_lots"),
    )
    return splittable_join(
        lots, splittable_join(clustered, clusters, ["component"]), _SPELLING_KEY
    ).selectExpr(
        "lot_no", *_SPELLING_KEY, "canonical_address", "spellings", "cluster_lots"
    )


def links_by_address_cluster(
    spark: SparkSession,
    source: Source,
    *,
    cycles: Cycles = None,
    rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Return each sewer-only account's linked water accounts and total, using the address cluster as the join key.

    ``gained`` and ``lost`` count the water accounts added and removed relative to the report.
    """
    clusters = address_clusters(spark, source).select(
        "lot_no", "zip5", "canonical_address"
    )
    return relink_and_compare(Tables(spark, source, rules), cycles, clusters)


def approx_similar_street_names(
    spark: SparkSession, source: Source, *, threshold: float = 0.7
) -> DataFrame:
    """Return similar street name pairs across all lots, to find spellings missing from the standardization word list.

    The trigram ``similarity`` is exact, but each pair has a false negative probability of at most 0.1%.
    """
    names = read_table(spark, source, "lots").selectExpr(
        "upper(trim(street_name)) AS name"
    )
    return similar_pairs(names, "name", threshold, Scratch(spark)).toDF(
        "name_a", "name_b", "similarity"
    )


def _aggregate_spellings(lots: DataFrame) -> DataFrame:
    """Count lots per ZIP code and spelling, using the lowest lot number as the ``node`` ID."""
    return (
        lots.groupBy(*_SPELLING_KEY)
        .agg(expr("count(*) AS lots"), expr("min(lot_no) AS node"))
        .withColumn("first_word", substring_index("standard_address", " ", 1))
    )


def _find_variant_pairs(spellings: DataFrame, scratch: Scratch) -> DataFrame:
    return find_similar_pairs(
        spellings, ["zip5", "first_word"], "standard_address", scratch
    )
