"""Tests for near-duplicate grouping against a brute-force reference."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from outfall.llm.minhash import MAX_FALSE_NEGATIVE_RATE, BitMinHash
from outfall.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_groups
from outfall.session import overriding
from tests import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_words,
    generate_sentence,
    with_clashing_columns,
)


def groups(texts, shingle_size, threshold):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        set(zip(*(words[offset:] for offset in range(min(shingle_size, len(words))))))
        for words in tokenized
    ]
    edges = [
        (a, b)
        for (a, shingles_a), (b, shingles_b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(shingles_a & shingles_b))
        and overlap
        >= Fraction(str(threshold)) * (len(shingles_a) + len(shingles_b) - overlap)
    ]
    components = brute_force.find_connected_components(
        range(len(texts)), brute_force.build_adjacency(edges)
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for group in components
        for doc_id in group
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "slice_documents"), [(3, 0.85, 512), (5, 0.8, 8)]
)
def test_groups_match_brute_force(spark, width, threshold, slice_documents):
    base_words = generate_words(1, 150)
    chain_words = generate_words(2, 400)
    long_doc_words = generate_words(3, 30_000)
    distinct_words = [f"w{i}" for i in range(19 + width)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\nWords",
        "É",
        "é",
        " ".join(long_doc_words),
        " ".join(replace_random_words(long_doc_words, 1, 50)),
    ]
    # Add a cluster where only some pairs match, a transitive chain, and set sizes on either side of the threshold.
    texts += [
        " ".join(replace_random_words(base_words, seed, 2 + seed % 4))
        for seed in range(90)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        " ".join(distinct_words),
        " ".join(distinct_words[round(20 * (1 - threshold)) :]),
        " ".join(distinct_words[:-5]),
    ]
    random.Random(4).shuffle(texts)
    docs_df = with_clashing_columns(
        documents(spark, texts), "kept", "bucket", "n_shingles"
    )
    options = {
        "shingle_words": width,
        "threshold": threshold,
        "slice_documents": slice_documents,
    }
    with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        result_df = find_near_duplicate_groups(docs_df.union(docs_df), **options)
    assert sorted(result_df.collect()) == sorted(2 * groups(texts, width, threshold))


def test_deduplication_keeps_first_document_per_group_and_preserves_columns(spark):
    docs_df = with_clashing_columns(
        documents(
            spark, [generate_sentence(1, 99), None, generate_sentence(1, 100), None]
        ),
        "kept",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 1, 3]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
@pytest.mark.parametrize("shared", [0, 100, 170])
def test_jaccard_estimates_correct_for_random_collisions(bits, shared):
    minhash = BitMinHash(0.85, bits=bits)
    estimates = []
    for union in np.random.default_rng(5).integers(
        1 << 64, size=(200, 200), dtype=np.uint64
    ):
        num_exclusive = (200 - shared) // 2
        minima = np.stack(
            [
                minhash.minima(union[num_exclusive:]),
                minhash.minima(union[:-num_exclusive]),
            ]
        )
        estimates.append(minhash.estimate(*minhash.pack(minima)))
    assert np.mean(estimates) == pytest.approx(shared / 200, abs=0.02)
    assert min(estimates) > minhash.cutoff or shared < 170
    assert (1 - 0.85**minhash.band_rows) ** minhash.bands <= MAX_FALSE_NEGATIVE_RATE
