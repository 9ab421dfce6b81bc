"""Address matching model trained on clerical reviews to predict whether two lots are the same premises."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, greatest

from outfall.models.fitting import DEFAULT_PASSES, fit_probability, is_held_out
from outfall.operators.joins import splittable_join
from outfall.plans.addresses.parsing import parse_lot_addresses
from outfall.sources.scratch import Scratch
from outfall.sources.tables import Source, Tables

# Mismatch predicates for two parsed addresses. Each is symmetric; null is treated as false.
_CONFLICTS = {
    "other_number": "regexp_extract(a.house_number, '^[0-9]+', 0) <> regexp_extract(b.house_number, '^[0-9]+', 0)",
    "other_street": "levenshtein(a.street, b.street, 3) < 0",
    "other_suffix": "a.suffix <> b.suffix",
    "other_direction": "a.direction <> b.direction",
    "other_city": "levenshtein(a.standard_city, b.standard_city, 3) < 0",
}
_SOFT_CONFLICTS = {
    "number_written_otherwise": "a.house_number <> b.house_number",
    "street_written_otherwise": "a.street <> b.street",
    "other_zip": "a.zip5 <> b.zip5",
    "other_unit": "a.unit <> b.unit",
    "one_unit": "(a.unit IS NULL) <> (b.unit IS NULL)",
    "one_direction": "(a.direction IS NULL) <> (b.direction IS NULL)",
    "no_number": "a.house_number IS NULL OR b.house_number IS NULL",
    "no_street": "a.street IS NULL OR b.street IS NULL",
}
_REVIEW_COLUMNS = ["review_id", "same_premises", "held_out"]


def address_match_model(
    spark: SparkSession, source: Source, *, max_passes: int = DEFAULT_PASSES
) -> DataFrame:
    """Predict the match probability for each reviewed pair of known lots, labelled or not.

    Features encode only the differences between the parsed addresses, so the score is symmetric.
    Every fifth review is held out of training for evaluation.
    """
    tables = Tables(spark, source)
    scratch = Scratch(spark)
    pairs = scratch.save(
        build_reviewed_pairs(tables, scratch.save(parse_lot_addresses(tables)))
    )
    scored = pairs.select(
        *_REVIEW_COLUMNS, fit_match_score(pairs, max_passes).alias("score")
    )
    return scored.withColumn("predicted_same", col("score") >= 0.5)


def build_reviewed_pairs(tables: Tables, parsed_addresses: DataFrame) -> DataFrame:
    """Return each review of two known lots with its address comparison features."""
    pairs = tables["address_reviews"].withColumn("held_out", is_held_out("review_id"))
    for side in "ab":
        addresses = parsed_addresses.selectExpr(
            f"lot_no AS lot_no_{side}", f"struct(*) AS {side}"
        )
        pairs = splittable_join(pairs, addresses, [f"lot_no_{side}"])
    return compare_addresses(pairs, *_REVIEW_COLUMNS)


def compare_addresses(pairs: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Compute model features from the parsed addresses ``a`` and ``b`` of each pair."""
    feature_exprs = (
        f"if({predicate}, 1, 0) AS {name}"
        for name, predicate in (_CONFLICTS | _SOFT_CONFLICTS).items()
    )
    return pairs.selectExpr(*passthrough_columns, *feature_exprs).withColumn(
        "any_conflict", greatest(*_CONFLICTS)
    )


def fit_match_score(reviews: DataFrame, max_passes: int) -> Column:
    """Fit the model on reviews outside the holdout set and return a match probability expression."""
    fallback_score = expr("if(any_conflict + no_street = 0, 0.9D, 0.1D)")
    features = [*_CONFLICTS, *_SOFT_CONFLICTS, "any_conflict"]
    return fit_probability(
        reviews.filter("NOT held_out"),
        features,
        col("same_premises"),
        fallback_score,
        max_passes,
    )
