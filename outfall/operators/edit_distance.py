"""Similarity self-join that finds all texts in a block within edit distance two, without a cross join.

Two exact filters generate candidate pairs. A text split into three segments keeps at least one intact
after two edits (Li et al., "Pass-Join", VLDB 2011), so it is compared only with texts that contain one of
its segments near the same position. When a segment is too frequent for that to be cheap, its texts are
matched instead on their variants with up to two characters deleted (Bocek et al., "Fast Similarity
Search in Large Dictionaries", 2007). The number of variants depends only on text length.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from outfall.operators.joins import splittable_join
from outfall.operators.skew import repartition_for_parallelism
from outfall.sources.scratch import Scratch

MAX_EDITS = 2
SMALL_BUCKET_SIZE = 200
_SEGMENTS = MAX_EDITS + 1

# Positions to probe for the segments of a text that is shorter by `length_diff`. At least one intact segment
# has no more edits before it than there are segments before it, and likewise after it.
_PROBES = [
    (length_diff, segment, shift)
    for length_diff in range(MAX_EDITS + 1)
    for segment in range(_SEGMENTS)
    for shift in range(-segment, segment + 1)
    if abs(length_diff - shift) <= MAX_EDITS - segment
]
_OWN_SEGMENTS = [(0, segment, 0) for segment in range(_SEGMENTS)]


def find_similar_pairs(
    texts: DataFrame,
    block_keys: Sequence[str],
    text_column: str,
    scratch: Scratch,
    small_bucket_size: int = SMALL_BUCKET_SIZE,
) -> DataFrame:
    """Return one row per similar pair with its ``distance`` and both rows' columns, suffixed ``_a`` and ``_b``.

    ``texts`` must be deduplicated by block and text, and is scanned several times. The ``_a`` text sorts first.
    """
    entries = texts.selectExpr(
        "*",
        f"xxhash64({', '.join(block_keys)}) AS _block",
        f"length({text_column}) AS _size",
    )
    segments, probes = (
        _build_segment_keys(entries, text_column, positions)
        for positions in (_OWN_SEGMENTS, _PROBES)
    )
    hot_keys = scratch.save(
        probes.groupBy("_key")
        .count()
        .filter(f"count > {small_bucket_size}")
        .select("_key")
    )
    if hot_keys.isEmpty():
        candidates = _join_on_segment(segments, probes, text_column)
    else:
        skewed_buckets = scratch.save(
            _find_skewed_buckets(
                splittable_join(probes, hot_keys, ["_key"], "left_semi"), text_column
            )
        )
        segment_pairs = _join_on_segment(
            splittable_join(segments, skewed_buckets, ["_key"], "left_anti"),
            probes,
            text_column,
        )
        skewed_entries = (
            splittable_join(probes, skewed_buckets, ["_key"])
            .groupBy(*entries.columns)
            .agg(
                expr("min(same_start) + 1 AS first_place"),
                expr("_size - min(same_end) AS last_place"),
            )
        )
        candidates = segment_pairs.unionByName(
            _join_on_deletion_variant(scratch.save(skewed_entries), text_column)
        )

    ordered_pair_exprs = (
        f"if({text_column}_x < {text_column}_y, {name}_{lower}, {name}_{higher}) AS {name}_{side}"
        for side, lower, higher in (("a", "x", "y"), ("b", "y", "x"))
        for name in texts.columns
    )
    return (
        candidates.filter(" AND ".join(f"{name}_x = {name}_y" for name in block_keys))
        .selectExpr(
            *ordered_pair_exprs,
            f"levenshtein({text_column}_x, {text_column}_y, {MAX_EDITS}) AS distance",
        )
        .filter("distance > 0")
        .distinct()
    )


def _build_segment_keys(
    entries: DataFrame, text_column: str, positions: list[tuple[int, int, int]]
) -> DataFrame:
    start, end = (
        f"(_size - surplus) * {boundary} div {_SEGMENTS}"
        for boundary in ("segment", "(segment + 1)")
    )
    segment_expr = f"substring({text_column}, CAST({start} + shift + 1 AS int), CAST({end} - {start} AS int))"
    exploded = entries.selectExpr(
        "*",
        f"inline(array({', '.join(map(str, positions))})) AS (surplus, segment, shift)",
    )
    return exploded.selectExpr(
        f"xxhash64(_block, _size - surplus, segment, {segment_expr}) AS _key",
        *entries.columns,
    )


def _find_skewed_buckets(probes: DataFrame, text_column: str) -> DataFrame:
    """Return buckets with more texts than deletion variants per text, with their common prefix and suffix lengths.

    Deletions are only needed between the prefix and suffix, so long addresses differing only in unit number are cheap.
    """

    def common_prefix_length(column: str) -> str:
        matching_lengths = f"filter(sequence(0, min(_size)), n -> left(min({column}), n) = left(max({column}), n))"
        return f"size({matching_lengths}) - 1"

    prefix_length = common_prefix_length(text_column)
    suffix_length = common_prefix_length(f"reverse({text_column})")
    return (
        probes.groupBy("_key")
        .agg(
            expr(f"{prefix_length} AS same_start"),
            expr(f"least({suffix_length}, min(_size) - ({prefix_length})) AS same_end"),
            expr("max(_size) AS longest"),
            expr("count(*) AS texts"),
        )
        .filter("texts > pow(longest - same_start - same_end, 2) / 2")
    )


def _join_on_segment(
    segments: DataFrame, probes: DataFrame, text_column: str
) -> DataFrame:
    return _join_on_key(probes, segments).filter(
        f"_size_y < _size_x OR {text_column}_y < {text_column}_x"
    )


def _join_on_deletion_variant(skewed_entries: DataFrame, text_column: str) -> DataFrame:
    """Pair texts that share a deletion variant.

    Only two hashes are shuffled per variant. False candidates from hash collisions fail the later verification.
    """
    entries_with_id = skewed_entries.selectExpr(
        "*", f"xxhash64(_block, {text_column}) AS _id"
    )
    # A position past the end deletes nothing, which yields the variants with zero or one deletion.
    positions_expr = "explode(array_append(sequence(first_place, greatest(first_place, last_place)), _size + 1))"
    variants = (
        repartition_for_parallelism(entries_with_id, "_id")
        .selectExpr("*", f"{positions_expr} AS first")
        .selectExpr("*", f"{positions_expr} AS second")
        .filter("first < second OR second > _size")
        .selectExpr(
            f"xxhash64(_block, overlay(overlay({text_column}, '', second, 1), '', first, 1)) AS _key",
            "_id",
        )
        .distinct()
    )
    pairs = _join_on_key(variants, variants).filter("_id_x <= _id_y").distinct()
    for side in "xy":
        entries = _suffix_columns(
            entries_with_id.drop("first_place", "last_place"), side
        )
        pairs = splittable_join(pairs, entries, [f"_id_{side}"]).drop(f"_id_{side}")
    return pairs


def _join_on_key(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on ``_key`` with a merge hint to prevent a broadcast, as Spark's size estimate ignores exploded rows."""
    return splittable_join(
        _suffix_columns(left, "x"), _suffix_columns(right, "y").hint("merge"), ["_key"]
    ).drop("_key")


def _suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(
        *(name if name == "_key" else f"{name}_{suffix}" for name in df.columns)
    )
