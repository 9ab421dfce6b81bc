"""Tests for repeated-passage removal against a brute-force reference."""

import random

import pytest

from outfall.llm.repeats import remove_repeats
from outfall.operators.skew import SKEW_THRESHOLD_SETTING
from outfall.session import overriding
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_words,
    split,
    with_clashing_columns,
)


def remove_repeated_spans(texts, ngram_size):
    seen = set()
    for words in map(split, texts):
        ngrams = list(zip(*(words[offset:] for offset in range(ngram_size))))
        removed_indices = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(ngram_size)
        }
        seen.update(ngrams)
        yield len(words), len(removed_indices), [
            word for index, word in enumerate(words) if index not in removed_indices
        ]


@pytest.mark.parametrize(
    ("width", "batch_rows"), [(13, "10000"), (13, "3"), (4, "7"), (1, "50")]
)
def test_repeat_removal_matches_brute_force(spark, width, batch_rows):
    rng = random.Random(width)
    passage = generate_words(1, 80)
    texts = [
        *EDGE_CASE_TEXTS,
        "same " * 40,
        "same " * 13,
        "same " * 12,
        " ".join(generate_words(2, 30_000) + passage),
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(70))) for _ in range(120)]
    texts += [
        "\n".join(
            generate_words(seed, 9)
            + replace_random_words(passage, seed % 9, 3)[seed % 30 :]
        )
        for seed in range(60)
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    rows = rng.sample(rows, len(rows)) + rows[:20]
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
        SKEW_THRESHOLD_SETTING: "60",
    }
    with overriding(spark, settings):
        docs_df = with_clashing_columns(
            spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "matches", "start"
        )
        actual = remove_repeats(docs_df, min_words=width).collect()
    expected = list(remove_repeated_spans(texts, width))
    assert sorted(
        (row.doc_id, row.n_words, row.n_removed, split(row.text)) for row in actual
    ) == sorted((doc_id, *expected[doc_id]) for doc_id, _ in rows)


def test_reports_repeat_as_single_span_and_preserves_remaining_whitespace(spark):
    passage = " ".join(generate_words(3, 60))
    rows_by_id = collect_by_id(
        remove_repeats(
            documents(
                spark,
                [None, f"{passage} {passage}", f"  Head\n\n{passage}\nfoot\tnote\n"],
            )
        )
    )
    assert (rows_by_id[0].text, rows_by_id[1].n_removed) == (None, 0)
    assert (rows_by_id[2].text, rows_by_id[2].repeats) == (
        "  Head\n\nfoot\tnote\n",
        [(1, 61, 1)],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_handles_null_and_duplicate_ids(spark):
    passage = " ".join(generate_words(4, 40))
    rows = [(1, passage), (None, passage), (2, passage), (2, "short"), (2, None)]
    result_df = remove_repeats(spark.createDataFrame(rows, DOCUMENTS_SCHEMA)).select(
        "doc_id", "text"
    )
    assert set(result_df.collect()) == {
        (1, passage),
        (None, passage),
        (2, ""),
        (2, "short"),
        (2, None),
    }
