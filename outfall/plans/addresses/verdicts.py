"""Consistency checks for manual review verdicts on lot pairs."""

from pyspark.sql import DataFrame, SparkSession

from outfall.operators.graph import connected_components
from outfall.operators.joins import splittable_join
from outfall.sources.scratch import Scratch
from outfall.sources.tables import Source, read_table


def contradicted_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return every "different premises" verdict, flagging those whose lots match transitively through other verdicts.

    If ``contradicted`` is true, at least one verdict in the cycle is wrong and needs another review.
    """
    reviews = read_table(spark, source, "address_reviews")
    matches = reviews.filter("same_premises").selectExpr(
        "lot_no_a AS a", "lot_no_b AS b"
    )
    components = connected_components(
        matches.selectExpr("*", "explode(array(a, b)) AS block"), Scratch(spark)
    )
    non_matches = reviews.filter("NOT same_premises")
    for side in "ab":
        non_matches = splittable_join(
            non_matches,
            components.toDF(f"lot_no_{side}", f"place_{side}"),
            [f"lot_no_{side}"],
            "left",
        )
    contradicted = (
        "lot_no_a = lot_no_b OR coalesce(place_a = place_b, false) AS contradicted"
    )
    return non_matches.selectExpr(
        "review_id", "lot_no_a", "lot_no_b", "reviewed_on", contradicted
    )
