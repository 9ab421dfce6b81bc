"""Detect benchmark contamination in documents with a size-partitioned MinHash containment search.

An item is contained in a document if the document has most of the item's word shingles. Their Jaccard similarity
is then still close to zero, so fixed-length signatures would rarely collide. Instead:

1. Items are partitioned by shingle count, in powers of two. Each partition uses the bottom-k MinHash
   signature length required for its maximum item size.
2. A document's signature holds its smallest shingle hashes, up to the largest value in the signatures of the
   partitions whose items it is long enough to contain.
3. Signatures are joined on their hash values. A document that contains an item can miss only a bounded number of the
   item's MinHash values, so pairs with fewer hits are pruned without false negatives.
4. The remaining candidate pairs are verified against the actual shingles.

Everything here runs in the JVM.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    broadcast,
    ceil,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    least,
    lit,
    log2,
    lower,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from outfall.llm.columns import indexes, let, words
from outfall.llm.stages import StagingTables
from outfall.operators.joins import filter_by_keys, fits_broadcast, splittable_join

COMMON_TO_ITEMS = 50

_TOKEN = r"[\p{L}\p{M}\p{N}]+"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8
) -> DataFrame:
    """Return the ``doc_id``, ``item_id`` pairs where the document has at least ``threshold`` of the item's shingles.

    Each pair appears once, with ``item_shingles``, ``shared_shingles`` and their ratio, ``containment``. Case and
    punctuation are ignored. An item shorter than a shingle must occur in full. Items without words and documents
    without words or an id never match. For rows with duplicate ids, the best match is kept. Other columns are
    ignored.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be in (0, 1] and a shingle must have a word"
        )
    staging = StagingTables(documents.sparkSession)
    documents = documents.select("doc_id", "text")
    items = staging.save(_build_item_signatures(benchmark, shingle_words, threshold))
    candidates = staging.save(
        _find_candidate_pairs(documents, staging.save(_build_inverted_index(items)))
    )

    candidate_docs = filter_by_keys(documents, candidates, ["doc_id"])
    candidate_items = splittable_join(candidates, items.drop("signature"), ["item_key"])
    width = col("width")
    doc_shingles = let(_tokens(), lambda tokens: _shingles(tokens, width))
    shared_count = F.size(array_intersect(doc_shingles, "shingles"))
    # Exploding a one-element array stops the filter from being pushed into the join and recomputing the shingles.
    verified_pairs = (
        splittable_join(candidate_items, candidate_docs, ["doc_id"])
        .withColumn("shared_shingles", explode(array(shared_count)))
        .filter("shared_shingles >= needed")
        .withColumn("containment", expr("shared_shingles / item_shingles"))
    )
    best_match = F.max(struct("containment", "item_shingles", "shared_shingles")).alias(
        "best"
    )
    return staging.save(
        verified_pairs.groupBy("doc_id", "item_id")
        .agg(best_match)
        .select("doc_id", "item_id", "best.*")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, preserving all columns."""
    matches = find_contamination(documents, benchmark, **options)
    return filter_by_keys(documents, matches, ["doc_id"], keep=False).select(
        documents["*"]
    )


def _build_item_signatures(
    benchmark: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Compute each item's shingles, size partition, signature and minimum number of signature hits for a match."""

    def build_shingle_struct(tokens: Column) -> Column:
        width = least(F.size(tokens), lit(shingle_words))
        return struct(
            width.alias("width"),
            array_distinct(_shingles(tokens, width)).alias("shingles"),
        )

    size = col("item_shingles")
    partition = col("size_partition")
    # Use twice the number of hashes that may be missing, so a few coincidental phrases do not produce a candidate.
    signature_length = (2 * ceil((1 - threshold) * F.pow(lit(2), partition)) + 1).cast(
        "int"
    )
    hashes = sort_array(transform("shingles", lambda shingle: xxhash64(shingle)))
    return (
        benchmark.select("item_id", inline(array(let(_tokens(), build_shingle_struct))))
        .filter("width > 0")
        .withColumns(
            {
                "item_key": xxhash64("item_id", "shingles"),
                "item_shingles": F.size("shingles"),
            }
        )
        .withColumns(
            {
                "size_partition": ceil(log2(size)),
                "needed": ceil(size * threshold - 1e-9),
            }
        )
        .withColumn("signature", F.slice(hashes, 1, signature_length))
        .withColumn("needed_hits", F.size("signature") - (size - col("needed")))
    )


def _build_inverted_index(items: DataFrame) -> DataFrame:
    """Return one row per item and signature hash (``minimum``), excluding hashes shared by many items.

    Frequent hashes come from a shared template and would pair all such items with every document that quotes it.
    They count as automatic hits instead, most frequent first, as long as the item still requires one actual hit.
    """
    item_columns = ["item_key", "width", "size_partition", "needed", "needed_hits"]
    postings = items.select(
        *item_columns, explode("signature").alias("minimum")
    ).distinct()
    with_counts = splittable_join(
        postings,
        postings.groupBy("minimum").agg(count("*").alias("items")),
        ["minimum"],
    )
    item_window = Window.partitionBy("item_key")
    is_prunable = row_number().over(
        item_window.orderBy(desc("items"), "minimum")
    ) < col("needed_hits")
    return (
        with_counts.withColumn(
            "granted", is_prunable & (col("items") > COMMON_TO_ITEMS)
        )
        .withColumn(
            "needed_hits", col("needed_hits") - count_if("granted").over(item_window)
        )
        .filter("NOT granted")
        .select(*item_columns, "minimum")
    )


def _find_candidate_pairs(documents: DataFrame, index: DataFrame) -> DataFrame:
    """Return the ``doc_id``, ``item_key`` pairs whose signatures share at least ``needed_hits`` hashes."""
    by_partition = index.groupBy("width", "size_partition")
    partitions = by_partition.agg(
        F.min("needed").alias("needed"), F.max("minimum").alias("ceiling")
    ).collect()
    signature = let(_tokens(), lambda tokens: _document_signature(tokens, partitions))
    doc_hashes = documents.select("doc_id", explode(signature).alias("minimum"))
    if fits_broadcast(index):
        hits = doc_hashes.join(broadcast(index), "minimum")
    else:
        hits = splittable_join(doc_hashes, index, ["minimum"])
    hit_counts = hits.groupBy("doc_id", "item_key", "needed_hits").count()
    return hit_counts.filter("count >= needed_hits").select("doc_id", "item_key")


def _document_signature(tokens: Column, partitions: Sequence[Row]) -> Column:
    def get_min_hashes(width: int) -> Column:
        size = F.size(tokens) - width + 1
        cutoffs = [
            when(size >= row.needed, lit(row.ceiling))
            for row in partitions
            if row.width == width
        ]
        hashes = transform(
            indexes(size),
            lambda start: xxhash64(
                concat_ws(" ", *(tokens[start + i] for i in range(width)))
            ),
        )
        return let(
            array_max(array(*cutoffs)),
            lambda cutoff: F.filter(hashes, lambda value: value <= cutoff),
        )

    signatures = [
        get_min_hashes(width) for width in sorted({row.width for row in partitions})
    ]
    return (
        array_distinct(concat(*signatures))
        if signatures
        else array().cast("array<bigint>")
    )


def _tokens() -> Column:
    return words(lower("text"), _TOKEN)


def _shingles(tokens: Column, width: Column) -> Column:
    def build_shingle(start: Column) -> Column:
        return array_join(transform(indexes(width), lambda i: tokens[start + i]), " ")

    return transform(indexes(F.size(tokens) - width + 1), build_shingle)
