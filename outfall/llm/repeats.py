"""Cross-document substring deduplication using seed-and-extend matching.

Winnowing (Schleimer et al., 2003) selects the word n-gram with the smallest hash in each window as the window's
*anchor*, so identical windows always share an anchor. Each occurrence of an anchor is joined only to its first
occurrence, avoiding an all-pairs join. Each seed match is extended left and right while the words are equal, and
overlapping or adjacent matches are merged into maximal repeats. A window that diverges from the first occurrence
may still duplicate another later occurrence, so these few windows are compared with each other.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    col,
    collect_list,
    expr,
    inline,
    lead,
    reverse,
    row_number,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from outfall.llm.batches import TokenizedTexts, split_batches, concat_ranges
from outfall.llm.columns import WORD
from outfall.llm.stages import StagingTables
from outfall.operators.joins import salted_join

_SPACED_WORD = re.compile(rf"{WORD}[\x20\x09-\x0D]*")
_REPEAT_SCHEMA = "struct<start: int, end: int, earlier_doc_id: bigint>"


def remove_repeats(documents: DataFrame, *, min_words: int = 13) -> DataFrame:
    """Remove every span of at least ``min_words`` words that also occurs in a document with a smaller ``doc_id``.

    Returns ``doc_id``, the remaining ``text``, ``n_words`` before removal, ``n_removed``, and ``repeats``: zero-based
    word ranges from ``start`` to ``end`` (exclusive), each with an earlier document that contains its beginning.
    Words are matched exactly against the original input and are removed together with their trailing whitespace.
    Null text stays null and has zero words. Repeats within a single document are kept. Rows that share an ID are
    treated as duplicates and have the same spans removed. Rows with a null ID keep their text unchanged, and other
    columns are ignored.
    """
    if min_words < 1:
        raise ValueError("a repeat must have at least one word")
    anchor_words = max(1, min_words // 2)
    documents = documents.select(col("doc_id").cast("long"), "text")
    docs_with_id = documents.filter("doc_id IS NOT NULL")
    with StagingTables(documents.sparkSession) as staging:
        anchors = staging.save(
            _find_shared_anchors(docs_with_id, anchor_words, min_words)
        )
        seeds = staging.save(
            _extract_anchor_contexts(
                docs_with_id.join(anchors, "doc_id"), anchor_words, min_words
            )
        )
        extended = staging.save(_extend_seed_matches(seeds, anchor_words, min_words))
        matches = extended.filter(
            f"end - start >= {min_words} AND earlier_doc_id < doc_id"
        ).drop("departures")
        by_document = matches.unionByName(
            _match_divergent_windows(extended, min_words)
        ).groupBy("doc_id")
        matches_agg = collect_list(struct("start", "end", "earlier_doc_id")).alias(
            "matches"
        )
        doc_matches = StagingTables(documents.sparkSession).save(
            by_document.agg(matches_agg)
        )
    schema = f"doc_id long, text string, n_words long, n_removed long, repeats array<{_REPEAT_SCHEMA}>"
    return documents.join(doc_matches, "doc_id", "left").mapInArrow(
        _remove_repeats_from_batches, schema
    )


def winnow(
    tokenized: TokenizedTexts, anchor_words: int, min_words: int
) -> dict[str, np.ndarray]:
    """Select anchors by winnowing and return each one's ``anchor`` hash, ``text`` index and word ``position``.

    ``before`` and ``after`` count the words on each side of the anchor covered by the windows that selected it.
    """
    max_offset = min_words - anchor_words
    hashes = tokenized.gram_hashes(anchor_words)
    starts = concat_ranges(
        tokenized.starts, np.maximum(tokenized.counts - min_words + 1, 0)
    )
    selected = (
        starts + sliding_window_view(hashes, max_offset + 1).argmin(axis=1)[starts]
        if len(starts)
        else starts
    )
    word_indices, first_windows, window_counts = np.unique(
        selected, return_index=True, return_counts=True
    )
    text_indices = np.searchsorted(tokenized.starts, word_indices, side="right") - 1
    before = word_indices - starts[first_windows]
    return {
        "anchor": hashes[word_indices].view(np.int64),
        "text": text_indices,
        "position": (word_indices - tokenized.starts[text_indices]).astype(np.int32),
        "before": before,
        "after": max_offset - before + window_counts - 1,
    }


def _find_shared_anchors(
    documents: DataFrame, anchor_words: int, min_words: int
) -> DataFrame:
    """Return the positions of non-unique anchors per document, split by occurrence into ``firsts`` and ``laters``.

    Only the first occurrence of an anchor in each batch is partitioned by anchor. The rest are already known to be
    later occurrences and get a pseudorandom key, so common passages do not cause partition skew.
    """

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for chunk in split_batches([batch]):
                winnowed = winnow(
                    TokenizedTexts(chunk["text"]), anchor_words, min_words
                )
                parts.append(
                    (
                        winnowed["position"],
                        chunk["doc_id"].to_numpy()[winnowed["text"]],
                        winnowed["anchor"],
                    )
                )
            columns = list(map(np.concatenate, zip(*parts)))
            order = np.lexsort(columns)
            position, doc_id, anchor = (column[order] for column in columns)
            _, first_indices, counts = np.unique(
                anchor, return_index=True, return_counts=True
            )
            frequency = np.zeros(len(anchor), np.int32)
            frequency[first_indices] = counts
            yield pa.record_batch(
                {
                    "anchor": anchor,
                    "doc_id": doc_id,
                    "position": position,
                    "stands_for": frequency,
                }
            )

    occurrences = documents.mapInArrow(
        extract_anchors, "anchor long, doc_id long, position int, stands_for int"
    )
    rekeyed = occurrences.withColumn(
        "anchor", expr("if(stands_for > 0, anchor, xxhash64(doc_id, position))")
    )
    anchor_window = Window.partitionBy("anchor").orderBy("doc_id", "position")
    is_later = (col("stands_for") == 0) | (row_number().over(anchor_window) > 1)
    is_followed = (col("stands_for") > 1) | lead("position").over(
        anchor_window
    ).isNotNull()
    return (
        rekeyed.withColumns({"is_later": is_later, "is_followed": is_followed})
        .filter("is_later OR is_followed")
        .groupBy("doc_id")
        .agg(
            expr("collect_list(position) FILTER (WHERE NOT is_later) AS firsts"),
            expr("collect_list(position) FILTER (WHERE is_later) AS laters"),
        )
    )


def _extract_anchor_contexts(
    documents: DataFrame, anchor_words: int, min_words: int
) -> DataFrame:
    """Return one row per shared anchor occurrence, with the words its windows cover ``before`` and ``after`` it."""

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            tokenized = TokenizedTexts(chunk["text"])
            winnowed = winnow(tokenized, anchor_words, min_words)
            for column in ("firsts", "laters"):
                shared_keys = (
                    chunk[column].value_parent_indices().to_numpy() << 32
                    | chunk[column].flatten().to_numpy()
                )
                mask = np.isin(
                    winnowed["text"] << 32 | winnowed["position"], shared_keys
                )
                anchors, text_indices, positions, before, after = (
                    values[mask] for values in winnowed.values()
                )
                word_indices = tokenized.starts[text_indices] + positions
                yield pa.record_batch(
                    {
                        "anchor": anchors,
                        "doc_id": chunk["doc_id"].take(text_indices),
                        "position": positions,
                        "before": tokenized.phrases(word_indices - before, before),
                        "after": tokenized.phrases(word_indices + anchor_words, after),
                        "is_first": np.full(len(word_indices), column == "firsts"),
                    }
                )

    schema = "anchor long, doc_id long, position int, before string, after string, is_first boolean"
    return documents.mapInArrow(extract_contexts, schema)


def _extend_seed_matches(
    seeds: DataFrame, anchor_words: int, min_words: int
) -> DataFrame:
    """Join each later occurrence to the first and extend the match to the word range from ``start`` to ``end``.

    ``departures`` lists the occurrence's windows that the match does not fully cover, with a hash of their words.
    """
    max_offset = min_words - anchor_words
    first_occurrences = seeds.filter("is_first").selectExpr(
        "anchor",
        "doc_id AS earlier_doc_id",
        "before AS earlier_before",
        "after AS earlier_after",
    )
    pairs = salted_join(
        seeds.filter("NOT is_first").drop("is_first"), first_occurrences, ["anchor"]
    )
    word_arrays = {
        name: _split(col(name))
        for name in ("before", "after", "earlier_before", "earlier_after")
    }
    left = col("left")
    right = col("right")
    position = col("position")

    def fingerprint_window(offset: Column) -> Column:
        context = F.slice(reverse("before"), 1, offset), F.slice(
            "after", 1, max_offset - offset
        )
        return struct(
            "anchor",
            xxhash64(offset, *context).alias("flanks"),
            (position - offset).alias("start"),
        )

    offsets = sequence(max_offset - size("after"), size("before"))
    divergent_offsets = F.filter(
        offsets, lambda offset: (offset > left) | (max_offset - offset > right)
    )
    return (
        pairs.withColumns(word_arrays)
        .withColumn(
            "left", _common_prefix_length(reverse("before"), reverse("earlier_before"))
        )
        .withColumn("right", _common_prefix_length(col("after"), col("earlier_after")))
        .select(
            "doc_id",
            (position - left).alias("start"),
            (position + anchor_words + right).alias("end"),
            "earlier_doc_id",
            transform(divergent_offsets, fingerprint_window).alias("departures"),
        )
    )


def _split(phrase: Column) -> Column:
    return when(phrase != "", split(phrase, " ")).otherwise(array())


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the number of leading words that two arrays have in common."""
    is_equal = zip_with(
        left, right, lambda left_word, right_word: left_word.eqNullSafe(right_word)
    )
    return (array_position(array_append(is_equal, False), False) - 1).cast("int")


def _match_divergent_windows(extended: DataFrame, min_words: int) -> DataFrame:
    """Return divergent windows that also occur in an earlier document, where the same window diverges too."""
    windows = extended.select("doc_id", inline("departures"))
    keys = ["anchor", "flanks"]
    earliest = windows.groupBy(*keys).agg(
        F.min("doc_id").alias("earlier_doc_id"), F.max("doc_id").alias("last")
    )
    matched = salted_join(
        windows, earliest.filter("earlier_doc_id < last"), keys
    ).filter("earlier_doc_id < doc_id")
    return matched.selectExpr(
        "doc_id", "start", f"start + {min_words} AS end", "earlier_doc_id"
    )


def _remove_repeats_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge each document's matches into maximal repeats and remove them from its text."""
    for chunk in split_batches(batches):
        texts, repeats = chunk["text"].to_pylist(), [[] for _ in range(len(chunk))]
        n_words = [
            len(text.split())
            for text in chunk["text"].fill_null("").cast(pa.binary()).to_pylist()
        ]
        for i in np.flatnonzero(chunk["matches"].is_valid()):
            repeats[i] = [
                repeat
                for repeat in _merge_matches(chunk["matches"][i].values)
                if repeat[1] <= n_words[i]
            ]
            texts[i] = _remove_spans(texts[i], repeats[i]) if repeats[i] else texts[i]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": pa.array(texts, pa.string()),
                "n_words": pa.array(n_words, pa.int64()),
                "n_removed": pa.array(
                    [sum(end - start for start, end, _ in spans) for spans in repeats],
                    pa.int64(),
                ),
                "repeats": pa.array(repeats, chunk["matches"].type),
            }
        )


def _remove_spans(text: str, repeats: list[tuple[int, int, int]]) -> str:
    words, (starts, ends, _) = _SPACED_WORD.findall(text), zip(*repeats)
    retained_segments = (
        "".join(words[start:end]) for start, end in zip((0, *ends), (*starts, None))
    )
    return text[: _SPACED_WORD.search(text).start()] + "".join(retained_segments)


def _merge_matches(matches: pa.StructArray) -> list[tuple[int, int, int]]:
    starts, ends, earlier_ids = (field.to_numpy() for field in matches.flatten())
    order = np.lexsort((earlier_ids, starts))
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    earlier_ids = earlier_ids[order]
    is_new = np.concatenate([[True], starts[1:] > max_ends[:-1]])
    return list(
        zip(
            starts[is_new].tolist(),
            max_ends[np.roll(is_new, -1)].tolist(),
            earlier_ids[is_new].tolist(),
        )
    )
