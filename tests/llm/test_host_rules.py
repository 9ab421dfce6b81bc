"""Tests for document quality rules and host-level filtering."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from outfall.llm.host_rules import fit_beta_prior, host_name, evaluate_quality_by_host
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_sentence,
    split,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, source string"


def compute_text_metrics(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "x\n\nx\n \nx \nx",
        generate_sentence(1, 60_000),
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "#é ", "\n", "\t"], k=rng.randrange(60)))
        for _ in range(80)
    ]
    docs_df = spark.createDataFrame(
        [(doc_id, text, None) for doc_id, text in enumerate(texts)], SCHEMA
    )
    result_df = evaluate_quality_by_host(
        with_clashing_columns(docs_df.union(docs_df), "host", "n_words", "kept")
    )
    metrics_df = result_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert sorted(metrics_df.collect()) == sorted(
        2 * [(doc_id, *compute_text_metrics(text)) for doc_id, text in enumerate(texts)]
    )
    assert evaluate_quality_by_host(docs_df.limit(0)).collect() == []


def test_host_filter_drops_valid_documents_from_spam_host_but_not_small_sample_host(
    spark,
):
    hosts = {f"good{host_index}.example": (40, 4) for host_index in range(30)}
    hosts |= {"spam.example": (40, 38), "tiny.example": (3, 2)}
    rows = [
        (
            1000 * host_index + doc_index,
            (
                "short"
                if doc_index >= size - failures
                else generate_sentence(doc_index, 60)
            ),
            host,
        )
        for host_index, (host, (size, failures)) in enumerate(hosts.items())
        for doc_index in range(size)
    ]
    results = collect_by_id(
        evaluate_quality_by_host(
            spark.createDataFrame([*rows, (-1, generate_sentence(0, 60), None)], SCHEMA)
        )
    )
    assert [results[doc_id].kept for doc_id in (0, 39, 30_000, 31_000, -1)] == [
        True,
        False,
        False,
        True,
        True,
    ]
    assert not results[30_000].base_failed
    assert results[39].failed_rules == ["too_short"]
    assert 0.1 < results[31_000].host_failure_rate < 0.5


def test_fit_beta_prior_recovers_distribution_parameters(spark):
    rng = random.Random(2)
    sizes = [rng.randrange(5, 200) for _ in range(3000)]
    hosts = [(size, rng.binomialvariate(size, rng.betavariate(3, 9))) for size in sizes]
    assert fit_beta_prior(
        spark.createDataFrame(hosts, "documents long, failures long")
    ) == pytest.approx((3, 9), rel=0.1)


def test_extracts_host_from_url(spark):
    expected_hosts = {
        "HTTPS://me@WWW.Example.org:8080/a?b": "example.org",
        "src1": "src1",
        "/path": None,
        " ": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_hosts], "url string")
    assert (
        dict(urls_df.select("url", host_name(col("url"))).collect()) == expected_hosts
    )
