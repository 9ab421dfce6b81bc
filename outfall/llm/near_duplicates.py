"""Near-duplicate document detection with b-bit MinHash.

Documents with identical shingle sets are deduplicated first. The rest are bucketed by LSH band, filtered by their
packed signatures, and linked only after an exact Jaccard comparison. The full set of pairs is never materialized:

1. Each document is compared with the most central document of each of its buckets, which connects most groups.
2. In a bucket that still contains several groups, every document outside the largest group is compared with all the
   others, so no edge is lost. In skewed buckets, documents that provably cannot match are pruned first.

Both passes split their buckets into tiles of bounded size, and a tile emits only edges that merge two groups.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import cache
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    least,
    posexplode,
    struct,
)

from outfall.llm.batches import TokenizedTexts, combine_hashes, split_batches
from outfall.llm.minhash import BitMinHash
from outfall.llm.stages import StagingTables
from outfall.operators.graph import connected_components
from outfall.operators.joins import filter_by_keys, splittable_join
from outfall.operators.skew import repartition_for_parallelism

SLICE_SHINGLES = 400_000
"""Approximate maximum number of shingles per bucket slice. Each tile pairs two slices."""

_TILE_KEYS = ["bucket", "band", "probe_slice", "other_slice"]


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    permutations: int = 192,
    bits: int = 2,
    slice_documents: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the group's minimum id) and a ``kept`` flag per document.

    Two documents match if the Jaccard similarity of their word shingle sets, after ASCII lowercasing, is at least
    ``threshold``. A text shorter than ``shingle_words`` is a single shingle; a null or blank text has none and never
    matches. The false negative rate for a pair exactly at the threshold is about one in a million. Rows that share
    an id must be exact duplicates, and each is returned. Rows with a null id and any extra columns are ignored.
    """
    minhash = BitMinHash(threshold, permutations, bits)
    documents = documents.select(col("doc_id").cast("long"), "text").filter(
        "doc_id IS NOT NULL"
    )
    with StagingTables(documents.sparkSession) as staging:
        sketches = staging.save(_compute_sketches(documents, minhash, shingle_words))
        canonical_ids = (
            sketches.filter("n_shingles > 0")
            .groupBy("fingerprint")
            .agg(F.min("doc_id").alias("original"))
        )
        unique_sketches = sketches.join(
            canonical_ids.selectExpr("original AS doc_id"), "doc_id", "left_semi"
        )
        members = staging.save(_find_bucket_members(unique_sketches))
        texts = filter_by_keys(
            documents, members.select("doc_id").distinct(), ["doc_id"]
        )
        candidates = staging.save(
            texts.join(
                sketches.select("doc_id", "n_shingles", "signature", "bands"), "doc_id"
            )
        )

        def find_edges(assignments: DataFrame) -> DataFrame:
            tiled = _assign_tiles(assignments, slice_documents)
            filtered = _filter_candidate_members(
                tiled.join(candidates.select("doc_id", "signature", "bands"), "doc_id"),
                minhash,
            )
            return _verify_candidate_pairs(
                filtered.join(candidates, "doc_id"), minhash, shingle_words, threshold
            )

        groups = staging.save(
            connected_components(
                find_edges(staging.save(_rebucket_by_leader(members))), staging
            )
        )
        unresolved = staging.save(_assign_probes_outside_largest_group(members, groups))
        skewed_buckets = staging.save(_find_skewed_buckets(unresolved, slice_documents))
        if not skewed_buckets.isEmpty():
            unresolved = staging.save(
                _prune_unmatchable_members(
                    unresolved, skewed_buckets, candidates, shingle_words, threshold
                )
            )
        new_edges = staging.save(find_edges(unresolved))
        if not new_edges.isEmpty():
            known_edges = groups.selectExpr(
                "node AS a", "component AS b", "component AS block"
            )
            groups = staging.save(
                connected_components(known_edges.union(new_edges), staging)
            )
        return StagingTables(documents.sparkSession).save(
            _assign_component_ids(sketches, canonical_ids, groups)
        )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep the lowest-id document of each group from :func:`find_near_duplicate_groups`, with all its columns."""
    duplicates = find_near_duplicate_groups(documents, **options).filter("NOT kept")
    return filter_by_keys(documents, duplicates, ["doc_id"], keep=False).select(
        documents["*"]
    )


def _compute_sketches(
    documents: DataFrame, minhash: BitMinHash, shingle_words: int
) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = _hash_shingles(batch["text"], shingle_words)
            min_hashes = np.stack(
                [minhash.minima(shingles) for shingles in shingle_sets]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                    "fingerprint": [
                        blake2b(shingles, digest_size=16).digest()
                        for shingles in shingle_sets
                    ],
                    "signature": [
                        packed.tobytes() for packed in minhash.pack(min_hashes)
                    ],
                    "bands": list(minhash.band_keys(min_hashes)),
                }
            )

    schema = "doc_id long, n_shingles long, fingerprint binary, signature binary, bands array<long>"
    return documents.mapInArrow(sketch_batches, schema)


def _hash_shingles(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    tokenized = TokenizedTexts(pc.ascii_lower(texts))
    ngram_hashes = tokenized.gram_hashes(shingle_words)
    shingle_sets = []
    for start, count in zip(tokenized.starts, tokenized.counts):
        if 0 < count < shingle_words:
            shingle_sets.append(
                combine_hashes(tokenized.hashes[start : start + count, None])
            )
        else:
            ordered = np.sort(
                ngram_hashes[start : start + max(0, count - shingle_words + 1)]
            )
            shingle_sets.append(
                np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
            )
    return shingle_sets


def _find_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of each LSH ``bucket`` with more than one document, along with the bucket's ``size``."""
    entries = sketches.select(
        "doc_id", "n_shingles", posexplode("bands").alias("band", "bucket")
    )
    bucket_sizes = entries.groupBy("bucket").agg(F.count("*").alias("size"))
    return splittable_join(entries, bucket_sizes.filter("size > 1"), ["bucket"])


def _rebucket_by_leader(members: DataFrame) -> DataFrame:
    """Merge buckets that share a leader into one bucket, with the leader as its probe.

    A bucket's leader is the member with the most collisions across all bands. Among edited copies this is the
    original, which is similar to more of the copies than they are to each other.
    """
    with_collisions = members.withColumn(
        "company", F.sum(col("size") - 1).over(Window.partitionBy("doc_id"))
    )
    leaders = with_collisions.groupBy("bucket").agg(
        expr("min(struct(-company, doc_id)).doc_id AS leader")
    )
    rebucketed = splittable_join(members, leaders, ["bucket"]).selectExpr(
        "leader AS bucket", "doc_id", "n_shingles"
    )
    return rebucketed.distinct().selectExpr(
        "*", "0 AS band", "doc_id AS group", "doc_id = bucket AS is_probe"
    )


def _assign_probes_outside_largest_group(
    members: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return the members of multi-group buckets, marking those outside the bucket's largest group as probes."""
    grouped = splittable_join(
        members, groups.toDF("doc_id", "group"), ["doc_id"], "left"
    ).selectExpr(
        "bucket", "band", "doc_id", "n_shingles", "coalesce(group, doc_id) AS group"
    )
    largest = F.max(struct("count", "group"))["group"].alias("largest")
    bucket_stats = (
        grouped.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(largest, F.count("*").alias("groups"))
    )
    unresolved = splittable_join(grouped, bucket_stats.filter("groups > 1"), ["bucket"])
    return unresolved.withColumn("is_probe", expr("group <> largest")).drop(
        "largest", "groups"
    )


def _find_skewed_buckets(members: DataFrame, slice_documents: int) -> DataFrame:
    """Return buckets with more than ``slice_documents`` probes, with their minimum shingle count as ``smallest``."""
    bucket_stats = members.groupBy("bucket").agg(
        count_if("is_probe").alias("probes"), F.min("n_shingles").alias("smallest")
    )
    return bucket_stats.filter(col("probes") > slice_documents).drop("probes")


def _prune_unmatchable_members(
    members: DataFrame,
    skewed_buckets: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    threshold: float,
) -> DataFrame:
    """Remove members of skewed buckets that have too many exclusive shingles to reach the similarity threshold.

    A shingle found in no other member of a skewed bucket adds to every union and to no intersection. This empties
    buckets caused only by shared boilerplate, at the cost of one count over their members' shingles.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = _hash_shingles(batch["text"], shingle_words)
            doc_ids = np.repeat(
                batch["doc_id"].to_numpy(), list(map(len, shingle_sets))
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "shingle": np.concatenate(shingle_sets).view(np.int64),
                }
            )

    skewed_texts = texts.join(
        splittable_join(members, skewed_buckets, ["bucket"], "left_semi"),
        "doc_id",
        "left_semi",
    )
    shingles = skewed_texts.select("doc_id", "text").mapInArrow(
        explode_shingles, "doc_id long, shingle long"
    )
    doc_id_ranges = shingles.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")
    )
    exclusive_counts = (
        doc_id_ranges.filter("doc_id = last")
        .groupBy("doc_id")
        .agg(F.count("*").alias("own"))
    )
    max_similarity = expr("(n_shingles - own) / greatest(n_shingles, smallest + own)")
    with_stats = splittable_join(members, skewed_buckets, ["bucket"], "left").join(
        exclusive_counts, "doc_id", "left"
    )
    can_match = expr("smallest IS NULL OR own IS NULL") | (
        max_similarity > threshold - 1e-9
    )
    return with_stats.filter(can_match).select(members.columns)


def _assign_tiles(members: DataFrame, slice_documents: int) -> DataFrame:
    """Replicate each bucket's members into tiles so that every probe is paired with every other member once.

    Probes and non-probes are sliced separately, probes first. A tile pairs a probe slice with itself or a later slice.
    """
    load_sql = (
        f"greatest(1 / {slice_documents}, least(1, n_shingles / {SLICE_SHINGLES}))"
    )
    slice_counts = members.groupBy("bucket").agg(
        expr(f"ceil(sum(if(is_probe, {load_sql}, 0))) AS probe_slices"),
        expr(f"ceil(sum(if(is_probe, 0, {load_sql}))) AS other_slices"),
    )
    slice_sql = "if(is_probe, pmod(xxhash64(doc_id), probe_slices), probe_slices + pmod(xxhash64(doc_id), other_slices))"
    partners_sql = "sequence(0L, probe_slices + if(is_probe, other_slices, 0) - 1)"
    return (
        splittable_join(members, slice_counts, ["bucket"])
        .selectExpr(
            "bucket",
            "band",
            "doc_id",
            "group",
            f"{slice_sql} AS slice",
            f"explode({partners_sql}) AS partner",
        )
        .withColumns(
            {
                "probe_slice": least("slice", "partner"),
                "other_slice": greatest("slice", "partner"),
            }
        )
        .select(*_TILE_KEYS, "doc_id", "group", "slice")
    )


def _filter_candidate_members(tiled: DataFrame, minhash: BitMinHash) -> DataFrame:
    """Keep the tile members that appear in a candidate pair, so only their texts need to be fetched."""
    output_schema = tiled.drop("signature", "bands").schema
    output_columns = output_schema.fieldNames()

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles, schema in _iter_complete_tiles(batches):
            candidates = [
                tile[row]
                for tile in tiles
                for row in np.unique(_find_candidate_pairs(tile, minhash))
            ]
            yield pa.RecordBatch.from_pylist(
                candidates, pa.schema(map(schema.field, output_columns))
            )

    return _repartition_by_tile(tiled).mapInArrow(filter_batches, output_schema)


def _verify_candidate_pairs(
    tiled: DataFrame, minhash: BitMinHash, shingle_words: int, threshold: float
) -> DataFrame:
    """Verify candidate pairs by exact Jaccard similarity and emit an edge for each match that merges two groups."""
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()

    def find_merge_edges(tile: list[dict]) -> Iterator[tuple[int, int]]:
        shingle_ids: dict[tuple, int] = {}

        @cache
        def get_shingles(row: int) -> frozenset[int]:
            tokens = tile[row]["text"].encode().lower().split()
            shingles = zip(
                *(tokens[shift:] for shift in range(min(shingle_words, len(tokens))))
            )
            return frozenset(
                [
                    shingle_ids.setdefault(shingle, len(shingle_ids))
                    for shingle in shingles
                ]
            )

        groups = [member["group"] for member in tile]
        for left, right in _find_candidate_pairs(tile, minhash).tolist():
            if groups[left] != groups[right]:
                overlap = len(get_shingles(left) & get_shingles(right))
                if denominator * overlap >= numerator * (
                    len(get_shingles(left)) + len(get_shingles(right)) - overlap
                ):
                    low, high = sorted((groups[left], groups[right]))
                    groups = [low if group == high else group for group in groups]
        yield from {
            (member["group"], group)
            for member, group in zip(tile, groups)
            if member["group"] != group
        }

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles, _ in _iter_complete_tiles(batches):
            a, b = (
                np.array(
                    [edge for tile in tiles for edge in find_merge_edges(tile)],
                    np.int64,
                )
                .reshape(-1, 2)
                .T
            )
            yield pa.record_batch({"a": a, "b": b, "block": b})

    return _repartition_by_tile(tiled).mapInArrow(
        verify_batches, "a long, b long, block long"
    )


def _find_candidate_pairs(tile: list[dict], minhash: BitMinHash) -> np.ndarray:
    """Return the row indices of a tile's cross-group pairs whose estimated similarity reaches the cutoff.

    Pairs that also collide in an earlier band are skipped, since that band's tile handles them.
    """
    signatures = np.frombuffer(
        b"".join(member["signature"] for member in tile), np.uint64
    ).reshape(len(tile), -1)
    groups, slices = np.array([(member["group"], member["slice"]) for member in tile]).T
    probes, others = (
        np.flatnonzero(slices == tile[0][side])
        for side in ("probe_slice", "other_slice")
    )
    is_similar = (
        minhash.estimate(signatures[probes, None], signatures[others]) >= minhash.cutoff
    )
    if tile[0]["probe_slice"] == tile[0]["other_slice"]:
        is_similar &= probes[:, None] < others
    probe_indices, other_indices = np.nonzero(
        is_similar & (groups[probes, None] != groups[others])
    )
    pairs = np.stack([probes[probe_indices], others[other_indices]], axis=1)
    if len(pairs):
        for band_keys in np.array(
            [member["bands"][: member["band"]] for member in tile], np.int64
        ).T:
            pairs = pairs[band_keys[pairs[:, 0]] != band_keys[pairs[:, 1]]]
    return pairs


def _repartition_by_tile(tiled: DataFrame) -> DataFrame:
    return repartition_for_parallelism(tiled, *_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS
    )


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[list[dict]], pa.Schema]]:
    """Regroup sorted batches into lists of complete tiles, buffering the last tile in case it spans batches."""
    pending: list[dict] = []
    for batch in batches:
        for sub_batch in (
            split_batches([batch]) if "text" in batch.schema.names else [batch]
        ):
            *tiles, pending = (
                list(rows)
                for _, rows in groupby(
                    pending + sub_batch.to_pylist(), itemgetter(*_TILE_KEYS)
                )
            )
            yield tiles, batch.schema
    if pending:
        yield [pending], batch.schema


def _assign_component_ids(
    sketches: DataFrame, canonical_ids: DataFrame, groups: DataFrame
) -> DataFrame:
    min_ids = groups.groupBy("component").agg(F.min("node").alias("smallest"))
    node_labels = splittable_join(groups, min_ids, ["component"]).selectExpr(
        "node AS original", "smallest"
    )
    fingerprint_labels = canonical_ids.join(node_labels, "original", "left")
    labelled = splittable_join(
        sketches.select("doc_id", "n_shingles", "fingerprint"),
        fingerprint_labels,
        ["fingerprint"],
        "left",
    )
    component_id = coalesce("smallest", "original", "doc_id")
    is_representative = component_id == col("doc_id")
    return labelled.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_representative.alias("kept"),
    )
