"""Tests for the convolutional quality classifier. Low-quality texts are deliberately corrupted test data."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from outfall.llm.batches import PAD, byte_chunks
from outfall.llm.quality import (
    QualityNetwork,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    generate_sentence,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, label int"


def generate_low_quality_text(seed, num_words):
    words = generate_words(seed, num_words)
    repeated = [word for word in words[: num_words // 20] for _ in range(20)]
    return [" | ".join(words), "!! ".join(words).upper(), " ".join(repeated)][seed % 3]


TEXTS = [
    (
        generate_low_quality_text(doc_id, 60 + doc_id)
        if doc_id % 4 == 0
        else generate_sentence(doc_id, 10 + doc_id)
    )
    for doc_id in range(300)
]


@pytest.fixture(scope="module")
def network(spark):
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)] + [
        (200, None),
        (300, 1),
        (9999, 0),
    ]
    docs_df = with_clashing_columns(documents(spark, [*TEXTS, None]), "label", "rank")
    return fit_quality_model(
        docs_df.union(docs_df),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        max_examples=150,
        steps=100,
    )


@given(st.lists(st.none() | st.text(), min_size=1))
def test_chunks_cover_every_byte(texts):
    chunks, doc_indices = byte_chunks(pa.array(texts, pa.string()), 8, 3)
    for doc_index, text in enumerate(texts):
        first_chunk, *remaining_chunks = chunks[doc_indices == doc_index]
        symbols = np.concatenate(
            [first_chunk, *(chunk[3:] for chunk in remaining_chunks)]
        )
        assert symbols[symbols != PAD].tolist() == list((text or "").encode())


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    untrained_model = QualityNetwork(rng)
    untrained_model.weights["output"] += 0.3
    corpus.assert_gradients_match_finite_differences(
        untrained_model, rng.integers(90, 99, (3, 2, 40)), np.array([0, 1, 1])
    )


def test_classifies_held_out_documents(spark, network):
    filtered_df = drop_low_quality(
        documents(spark, TEXTS).filter("doc_id > 200"), network, 0.3
    )
    assert {row.doc_id for row in filtered_df.collect()} == {
        doc_id for doc_id in range(201, 300) if doc_id % 4
    }


def test_scoring_uses_full_text_and_handles_edge_cases(spark, network):
    texts = [
        f"{generate_sentence(1, 2000)} {generate_low_quality_text(1, 40_000)}",
        f"{generate_low_quality_text(1, 2000)} {generate_sentence(1, 40_000)}",
        *EDGE_CASE_TEXTS,
    ]
    scored = collect_by_id(
        score_quality(with_clashing_columns(documents(spark, texts), "score"), network)
    )
    assert scored[0].score < 0.3 < scored[1].score
    assert scored[2].score == pytest.approx(scored[3].score)
    assert all(0 <= row.score <= 1 for row in scored.values())


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = documents(spark, ["some text", None])
    untrained_model = fit_quality_model(
        docs_df, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert [row.score for row in score_quality(docs_df, untrained_model).collect()] == [
        0.5,
        0.5,
    ]
    assert score_quality(docs_df.limit(0), untrained_model).collect() == []
