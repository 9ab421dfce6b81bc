"""Trigram similarity self-join using MinHash LSH followed by exact verification.

Texts are compared only if they share an LSH band, the only step that can cause false negatives. Buckets
skewed by common words are split further by prefix filtering on each text's rarest trigrams, one of which two
similar sets must share (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
WWW 2008). A bitmap filter then prunes most of the remaining candidate pairs inside the join.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_union,
    col,
    explode,
    lit,
    regexp_extract_all,
    row_number,
    size,
    transform,
    xxhash64,
)

from outfall.functions.columns import prevent_inlining
from outfall.operators.joins import splittable_join
from outfall.operators.skew import repartition_for_parallelism
from outfall.sources.scratch import Scratch

SKEWED_BUCKET_THRESHOLD = 500
_HASHES_PER_BAND = 5
# False negative rate for a pair exactly at the threshold; it is far lower for more similar pairs.
_MISS_RATE = 0.001
_BITMAP_COLUMNS = [f"bits_{word}" for word in range(4)]
_ENTRY_COLUMNS = ["text", "size", *_BITMAP_COLUMNS]


def similar_pairs(
    df: DataFrame,
    text_col: str,
    threshold: float,
    scratch: Scratch,
    crowded_bucket: int = SKEWED_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return pairs ``a`` < ``b`` of distinct texts whose exact trigram Jaccard ``similarity`` meets the threshold.

    Texts too short to contain a trigram are excluded.
    """
    if not 0 < threshold < 1:
        raise ValueError("the similarity threshold must lie between 0 and 1")
    distinct_df = repartition_for_parallelism(
        df.selectExpr(f"{text_col} AS text").filter("length(text) >= 3").distinct(),
        xxhash64("text"),
    )
    signatures_df = scratch.save(_with_signatures(distinct_df, threshold))
    banded_df = signatures_df.selectExpr(
        *_ENTRY_COLUMNS, "true AS leads", "explode(bands) AS bucket"
    )

    skewed_buckets_df = scratch.save(
        banded_df.groupBy("bucket").count().filter(col("count") > crowded_bucket)
    )
    if not skewed_buckets_df.isEmpty():
        split_df = _split_by_rare_trigrams(
            splittable_join(banded_df, skewed_buckets_df, ["bucket"], "left_semi"),
            threshold,
            scratch,
        )
        banded_df = splittable_join(
            banded_df, skewed_buckets_df, ["bucket"], "left_anti"
        ).unionByName(split_df)

    a_trigrams = _extract_trigrams("a")
    b_trigrams = _extract_trigrams("b")
    similarity = size(array_intersect(a_trigrams, b_trigrams)) / size(
        array_union(a_trigrams, b_trigrams)
    )
    return (
        repartition_for_parallelism(
            _generate_candidate_pairs(banded_df, threshold), "a", "b"
        )
        .distinct()
        .withColumn("similarity", prevent_inlining(similarity))
        .filter(col("similarity") >= threshold)
    )


def _extract_trigrams(text_col: str) -> Column:
    return array_distinct(regexp_extract_all(text_col, lit("(?s)(?=(...))."), 1))


def _with_signatures(df: DataFrame, threshold: float) -> DataFrame:
    num_bands = math.ceil(
        math.log(_MISS_RATE) / math.log(1 - threshold**_HASHES_PER_BAND)
    )
    min_hash = "array_min(transform(grams, g -> xxhash64(band, n, g)))"
    min_hashes = f"transform(sequence(1, {_HASHES_PER_BAND}), n -> {min_hash})"
    band_hashes = (
        f"transform(sequence(1, {num_bands}), band -> xxhash64({min_hashes})) AS bands"
    )
    set_bit = "(bits, g) -> bits | shiftleft(1L, g & 63)"
    bitmap_exprs = (
        f"aggregate(filter(grams, g -> pmod(shiftright(g, 6), {len(_BITMAP_COLUMNS)}) = {word}), 0L, {set_bit}) AS {name}"
        for word, name in enumerate(_BITMAP_COLUMNS)
    )
    hashed_df = df.withColumn(
        "grams", transform(_extract_trigrams("text"), lambda trigram: F.hash(trigram))
    )
    return hashed_df.selectExpr(
        "text", "size(grams) AS size", *bitmap_exprs, band_hashes
    )


def _split_by_rare_trigrams(
    banded_df: DataFrame, threshold: float, scratch: Scratch
) -> DataFrame:
    """Split buckets by prefix trigram. ``leads`` marks the shorter prefix on which a pair's smaller set must match."""
    trigrams_df = (
        banded_df.select("text", "size")
        .distinct()
        .withColumn("gram", explode(_extract_trigrams("text")))
    )
    frequency_window = Window.partitionBy("text").orderBy("count", "gram")
    # Fraction of the set remaining from this trigram onward, plus an epsilon for floating-point error.
    remaining_fraction = (
        col("size") - row_number().over(frequency_window) + 1.000001
    ) / col("size")
    prefixes_df = (
        splittable_join(trigrams_df, trigrams_df.groupBy("gram").count(), ["gram"])
        .withColumn("remaining", remaining_fraction)
        .filter(col("remaining") >= threshold)
        .select(
            "text",
            "gram",
            (col("remaining") >= 2 * threshold / (1 + threshold)).alias("leads"),
        )
    )
    split_df = repartition_for_parallelism(banded_df.drop("leads"), "text").join(
        scratch.save(prefixes_df).hint("merge"), "text"
    )
    return split_df.selectExpr(
        *_ENTRY_COLUMNS, "leads", "xxhash64(bucket, gram) AS bucket"
    )


def _generate_candidate_pairs(banded_df: DataFrame, threshold: float) -> DataFrame:
    smaller_sets_df, larger_sets_df = (
        df.selectExpr(
            "bucket", *(f"{name} AS {side}_{name}" for name in _ENTRY_COLUMNS)
        )
        for side, df in (("a", banded_df.filter("leads")), ("b", banded_df))
    )
    # Each differing bit implies at least one trigram in the symmetric difference of the two sets.
    hamming_distance = " + ".join(
        f"bit_count(a_{name} ^ b_{name})" for name in _BITMAP_COLUMNS
    )
    min_symmetric_diff = f"greatest({hamming_distance}, b_size - a_size)"
    # Spark's size estimate ignores the rows added by explode, so use a merge hint to prevent a broadcast join.
    return (
        splittable_join(larger_sets_df, smaller_sets_df.hint("merge"), ["bucket"])
        .filter(
            f"(a_size + b_size - {min_symmetric_diff}) / (a_size + b_size + {min_symmetric_diff}) >= {threshold}D"
        )
        .filter("a_size < b_size OR (a_size = b_size AND a_text < b_text)")
        .selectExpr("least(a_text, b_text) AS a", "greatest(a_text, b_text) AS b")
    )
