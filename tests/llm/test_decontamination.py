"""Tests for shingle containment search against a brute-force reference."""

import re
from fractions import Fraction

import pytest

from outfall.llm.decontamination import drop_contaminated, find_contamination
from outfall.operators.joins import BROADCAST_KEYS_SETTING
from outfall.session import overriding
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_words,
    generate_sentence,
    with_clashing_columns,
)

ITEMS = [generate_words(size, size + 4) for size in (1, 5, 10, 16, 17, 25, 50, 130)]
ITEM_TEXTS = [
    *map(" ".join, ITEMS),
    " ".join(ITEMS[2]),
    "Rare short item",
    None,
    "",
    "?!",
]


def find_contained_items(texts, threshold):
    def get_shingles(words, width):
        return set(zip(*(words[offset:] for offset in range(width))))

    for item_id, item in enumerate(ITEM_TEXTS):
        item_words = re.findall(r"\w+", (item or "").lower())
        item_shingles = get_shingles(item_words, width := min(5, len(item_words)))
        for doc_id, text in enumerate(texts):
            shared_count = len(
                item_shingles
                & get_shingles(re.findall(r"\w+", (text or "").lower()), width)
            )
            if item_shingles and shared_count >= Fraction(str(threshold)) * len(
                item_shingles
            ):
                yield doc_id, item_id, len(item_shingles), shared_count


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(
        2 * list(enumerate(ITEM_TEXTS)), "item_id long, text string"
    )


@pytest.mark.parametrize(
    ("threshold", "broadcast_keys", "common"), [(0.8, "100000", 50), (0.5, "0", 1)]
)
def test_pairs_match_brute_force(
    spark, benchmark, monkeypatch, threshold, broadcast_keys, common
):
    monkeypatch.setattr("outfall.llm.decontamination.COMMON_TO_ITEMS", common)
    texts = [
        *EDGE_CASE_TEXTS,
        "a RARE, short item!",
        f"{generate_sentence(0, 40_000)} {ITEM_TEXTS[1]}",
    ]
    for item in ITEMS:
        variants = [item[:end] for end in range(len(item), len(item) // 2, -1)][:30]
        variants += [replace_random_words(item, seed, 1) for seed in range(5)]
        variants += [[*item[:12], *generate_words(7, 500), *item[8:]]]
        texts += [
            f"{generate_sentence(1000, 30)} {', '.join(variant).upper()}."
            for variant in variants
        ]
    docs_df = with_clashing_columns(
        documents(spark, texts), "item_id", "width", "shingles"
    )
    with overriding(
        spark,
        {
            BROADCAST_KEYS_SETTING: broadcast_keys,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        result_df = find_contamination(
            docs_df.union(docs_df), benchmark, threshold=threshold
        )
    pairs = result_df.select(
        "doc_id", "item_id", "item_shingles", "shared_shingles"
    ).collect()
    assert sorted(pairs) == sorted(find_contained_items(texts, threshold))


def test_only_contaminated_documents_are_dropped(spark, benchmark):
    docs_df = with_clashing_columns(
        documents(spark, [None, ITEM_TEXTS[3], generate_sentence(99, 80)]),
        "containment",
    )
    assert sorted(drop_contaminated(docs_df, benchmark).collect()) == [
        (0, None, "clash"),
        (2, generate_sentence(99, 80), "clash"),
    ]


def test_empty_inputs_return_no_pairs(spark, benchmark):
    assert find_contamination(documents(spark, []), benchmark).collect() == []
    assert (
        find_contamination(documents(spark, ITEM_TEXTS), benchmark.limit(0)).collect()
        == []
    )
