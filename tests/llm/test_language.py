"""Tests for RNN language identification, using three synthetic languages."""

import numpy as np
import pyarrow as pa
import pytest

from outfall.llm.batches import PAD, byte_chunks
from outfall.llm.language import LanguageNetwork, fit_language_model, identify_languages
from tests.llm import corpus
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_sentence,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, lang string"
# The first two languages use the same letters, so only character order distinguishes them.
SYLLABLES = {"aa": "ta ne ri so lu", "bb": "at en ir os ul", "cc": "ßü žo éç ña"}


def generate_text(lang, seed, size):
    return generate_sentence(seed, size, syllables=SYLLABLES[lang])


@pytest.fixture(scope="module")
def network(spark):
    langs = ["aa"] * 200 + ["bb"] * 30 + ["cc"] * 5
    rows = [
        (doc_id, generate_text(lang, doc_id, 50), lang)
        for doc_id, lang in enumerate(langs)
    ]
    rows += [rows[0], (900, None, "xx"), (901, "12 34", "yy"), (902, "text", None)]
    return fit_language_model(
        with_clashing_columns(spark.createDataFrame(rows, SCHEMA), "label"),
        max_examples=60,
        steps=60,
    )


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(1)
    segments = rng.integers(90, 99, (4, 12))
    segments[0, 7:] = PAD
    corpus.assert_gradients_match_finite_differences(
        LanguageNetwork("abc", rng), segments, np.array([0, 1, 2, 1])
    )


def test_identifies_language_of_held_out_documents(spark, network):
    langs = list(SYLLABLES) * 20
    texts = [generate_text(lang, seed, 8) for seed, lang in enumerate(langs, 1000)]
    predictions = collect_by_id(identify_languages(documents(spark, texts), network))
    assert network.languages == list(SYLLABLES)
    assert [predictions[doc_id].lang_pred for doc_id in range(60)] == langs
    assert all(
        row.score == row.lang_scores[row.lang_pred] <= 1 for row in predictions.values()
    )


def test_labels_each_position_in_mixed_language_text(network):
    text = generate_text("aa", 1, 50)[:128] + generate_text("bb", 2, 50)[:100]
    segments, _ = byte_chunks(pa.array([text]), 64)
    labels = network.label_positions(segments).argmax(axis=0).T.ravel()[: len(text)]
    assert np.mean(labels == [0] * 128 + [1] * 100) > 0.95


def test_scores_full_text_and_marks_text_without_letters_undetermined(spark, network):
    texts = [
        f"{generate_text('aa', 1, 5000)} {generate_text('bb', 2, 30_000)}",
        None,
        "",
        "12 + 3 🌲",
    ]
    docs_df = with_clashing_columns(
        documents(spark, texts), "lang_pred", "score", "lang_scores"
    )
    predictions = (
        identify_languages(docs_df, network).select("lang_pred", "score").collect()
    )
    assert predictions == [("bb", pytest.approx(6 / 7, abs=0.05)), *[("und", 0)] * 3]


def test_predicts_undetermined_without_training_data(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    untrained_model = fit_language_model(empty_df)
    assert (
        identify_languages(documents(spark, ["text"]), untrained_model)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(empty_df, untrained_model).collect() == []
