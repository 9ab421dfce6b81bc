"""Tests for lexicon matching and toxicity scoring. The insults and surrounding sentences are synthetic."""

import random
from string import ascii_lowercase

import pytest
from hypothesis import given
from hypothesis import strategies as st

from outfall.llm.automaton import LexiconAutomaton, allowed_edits
from outfall.llm.toxicity import (
    TermFinder,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    generate_sentence,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, label int"


def prefix_edit_distances(term, word):
    """Return the Levenshtein distance from ``term`` to each prefix of ``word``."""
    row = list(range(len(word) + 1))
    for term_char in term:
        prev_row, row = row, [row[0] + 1]
        for index, word_char in enumerate(word):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[index + 1] + 1,
                    prev_row[index] + (term_char != word_char),
                )
            )
    return row


@given(
    st.lists(st.from_regex(r"[ab]{1,11}\*?", fullmatch=True), max_size=6),
    st.lists(st.text("abc", min_size=1)),
)
def test_automaton_matches_brute_force(terms, words):
    automaton = LexiconAutomaton(terms)
    for word in words:
        distances = [
            (
                min(prefix_edit_distances(term[:-1], word))
                if term[-1] == "*"
                else prefix_edit_distances(term, word)[-1]
            )
            for term in terms
        ]
        matches = [
            (distance, index)
            for index, distance in enumerate(distances)
            if distance <= allowed_edits(terms[index])
        ]
        assert automaton.match(word) == min(matches, default=None)


@pytest.mark.parametrize(
    ("text", "is_toxic"),
    [
        ("You idiot.", True),
        ("you are an 1d10t", True),
        ("you stuuuuupid morron", True),
        ('He said "you idiot" and left.', False),
        ("> you stupid person\nPlease keep it civil.", False),
        ("The word moron was once a medical term.", False),
        ("You are not stupid.", False),
        ("A calm remark.", False),
        ("you idoit", True),
        ("you i.d.i.o.t", True),
        ("you m o r o n", True),
        ("you id\u200bi\xadot", True),
        ("you m\u043er\u043en", True),
        ("you ｉｄｉｏｔ", True),
        ("Your batch hit a hitch, so ditch your pitch and run the batch again.", False),
        ("you b1tch", True),
    ],
)
def test_distinguishes_abuse_from_quotations_and_benign_text(text, is_toxic):
    model = ToxicityModel()
    assert (
        model.probability(text, TermFinder(model.terms).hits(text)) >= 0.5
    ) == is_toxic


def test_learns_terms_and_stems_and_detects_them_in_held_out_documents(spark):
    rng, texts = random.Random(1), []
    for doc_id in range(400):
        insults = (
            ["grobnik", f"zarg{rng.choice('bcdfg')}{generate_words(doc_id, 1)[0]}"]
            if doc_id % 4 == 0
            else []
        )
        texts.append(
            " ".join(
                generate_words(doc_id, 60) + 2 * rng.sample(insults, len(insults) // 2)
            )
        )
    extra_texts = [
        f"{generate_sentence(1, 50_000)} grobnick GR0BNIK",
        generate_sentence(2, 50_000),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = with_clashing_columns(
        documents(spark, texts + extra_texts), "score", "terms", "label"
    )
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)] + [
        (300, None),
        (402, 1),
        (9999, 1),
    ]
    model = fit_toxicity_model(
        docs_df.union(docs_df),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        seed_terms=(),
    )
    assert sorted(model.terms) == ["grobnik", "zarg*"]
    scored = collect_by_id(score_toxicity(docs_df, model))
    assert {doc_id for doc_id, row in scored.items() if row.score >= 0.5} == set(
        range(0, 401, 4)
    )
    assert scored[400].terms == ["grobnik"]


def test_does_not_learn_benign_words_from_duplicated_toxic_text(spark):
    benign_words = [f"{first}{second}rare" for first in "bcdf" for second in "ghjk"]
    texts = [
        f"{' '.join(benign_words)} grobnik {generate_sentence(seed, 1)}"
        for seed in range(30)
    ]
    texts += [
        generate_sentence(seed, 60) + " grobnik" * (seed < 30) for seed in range(300)
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id < 60)) for doc_id in range(len(texts))], LABELS_SCHEMA
    )
    assert fit_toxicity_model(
        documents(spark, texts), labels_df, seed_terms=()
    ).terms == ["grobnik"]


@pytest.mark.parametrize(("copies", "shuffled"), [(200, False), (60, True)])
def test_learns_insults_despite_long_duplicated_text(spark, copies, shuffled):
    """Shuffled copies are not near-duplicates, so all their words rank above the insults as candidate terms."""
    rng = random.Random(2)
    insults = ["grobnik", "zargle"]
    words = ["".join(rng.choices(ascii_lowercase, k=8)) for _ in range(5000)] + [
        "grobnik"
    ]
    variants = [
        rng.sample(words, len(words)) if shuffled else words[:i] + words[i + 1 :]
        for i in range(copies)
    ]
    toxic_texts = [
        *map(" ".join, variants),
        *(f"{generate_sentence(seed, 60)} {insults[seed % 2]}" for seed in range(80)),
    ]
    benign_texts = [
        generate_sentence(seed, 60 if seed % 2 else 8000)
        for seed in range(100, 100 + 2 * copies)
    ]
    labels_df = spark.createDataFrame(
        list(enumerate([1] * len(toxic_texts) + [0] * len(benign_texts))), LABELS_SCHEMA
    )
    model = fit_toxicity_model(
        documents(spark, toxic_texts + benign_texts), labels_df, seed_terms=()
    )
    assert sorted(model.terms) == insults
    held_out_texts = [
        f"{generate_sentence(-1000, 60)} {suffix}"
        for suffix in (*insults, " ".join(words[:100]))
    ]
    scored = score_toxicity(documents(spark, held_out_texts), model).collect()
    assert [row.score >= 0.5 for row in scored] == [True, True, False]


def test_near_duplicates_count_once_and_max_terms_counts_only_predictive_terms(
    spark, caplog
):
    toxic_texts = [f"{generate_sentence(1000, 100)} harmless {i}" for i in range(100)]
    toxic_texts += [
        f"{generate_sentence(seed, 60)} {word}"
        for seed, word in enumerate(["idiot"] * 50 + ["grobnik"] * 40)
    ]
    toxic_texts += [f"{generate_sentence(seed, 60)} zargle" for seed in range(100, 120)]
    texts = toxic_texts + [generate_sentence(seed, 60) for seed in range(200, 800)]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))],
        LABELS_SCHEMA,
    )
    model = fit_toxicity_model(
        documents(spark, texts), labels_df, seed_terms=["idiot"], max_terms=1
    )
    assert model.terms == ["idiot", "grobnik"]
    assert "2 terms are useful" in caplog.text


def test_falls_back_to_seed_terms_without_labels(spark):
    docs_df = documents(spark, ["you imbecile", None])
    model = fit_toxicity_model(docs_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert [row.score >= 0.5 for row in score_toxicity(docs_df, model).collect()] == [
        True,
        False,
    ]
    assert score_toxicity(docs_df.limit(0), model).collect() == []
