"""Tests for source mixing with Pfair scheduling."""

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from outfall.llm.mixing import (
    mix_sources,
    build_pfair_schedule,
    temperature_weights,
    compute_integer_quotas,
)
from outfall.session import SHUFFLE_PARTITIONS, overriding
from tests.llm.corpus import with_clashing_columns

SIZES = {"web": 400, "books": 25, None: 9, "unwanted": 4}
WEIGHTS = {"web": 0.5, "books": 0.3, None: 0.2, "unwanted": 0}


@pytest.fixture
def corpus(spark):
    sources = [source for source, size in SIZES.items() for _ in range(size)]
    rows = [(doc_id // 2 * 2, None, source) for doc_id, source in enumerate(sources)]
    return with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, text string, source string"),
        "slot",
        "rank",
    )


@given(st.lists(st.integers(1, 40), min_size=1, max_size=12))
def test_pfair_schedule_keeps_lag_below_one_block(quotas):
    period = sum(quotas)
    schedule = build_pfair_schedule(quotas)
    assert sorted(slot for source_slots in schedule for slot in source_slots) == list(
        range(period)
    )
    for quota, source_slots in zip(quotas, schedule):
        assert all(
            abs(period * sum(slot < end for slot in source_slots) - quota * end)
            < period
            for end in range(period + 1)
        )


def test_weights_convert_to_smallest_integer_quotas():
    assert compute_integer_quotas([0.5, 0.3, 0.2], 10_000) == [5, 3, 2]
    assert compute_integer_quotas([1 / 3, 2 / 3], 10_000) == [1, 2]
    assert compute_integer_quotas([1, 1e-12], 100) == [100, 1]


def test_mix_is_proportional_at_every_prefix_and_covers_all_documents(corpus):
    mixed_rows = (
        mix_sources(corpus, WEIGHTS | {"absent": 0.7}, block_documents=3)
        .orderBy("position")
        .collect()
    )
    assert [row.position for row in mixed_rows] == list(range(len(mixed_rows)))
    assert all(
        row.release <= row.slot < row.deadline and row.rank == "clash"
        for row in mixed_rows
    )
    assert all(row.weight == WEIGHTS[row.source] for row in mixed_rows)
    block_counts = Counter()
    for num_slots, row in enumerate(mixed_rows[::3], 1):
        block_counts[row.source] += 1
        assert all(
            abs(block_counts[source] - Fraction(str(weight)) * num_slots) < 1
            for source, weight in WEIGHTS.items()
        )
    assert Counter(row.source for row in mixed_rows if row.epoch == 0) == {
        "web": 400,
        "books": 25,
        None: 9,
    }
    book_ids = [row.doc_id for row in mixed_rows if row.source == "books"]
    assert book_ids[:25] == book_ids[25:50] != sorted(book_ids[:25])


def test_slot_limit_returns_prefix_regardless_of_partitioning(spark, corpus):
    full_mix = mix_sources(corpus, WEIGHTS).orderBy("position").collect()
    with overriding(spark, {SHUFFLE_PARTITIONS: "3"}):
        assert (
            mix_sources(corpus.repartition(5), WEIGHTS, slots=17)
            .orderBy("position")
            .collect()
            == full_mix[:68]
        )


def test_mix_is_proportional_when_sources_outnumber_period_slots(spark, monkeypatch):
    monkeypatch.setattr("outfall.llm.mixing.EPOCHS_PER_RUN", 2)
    source_expr = "CASE WHEN id < 8000 THEN 'large' WHEN id < 20000 THEN id || '' ELSE 'mid' || floor(sqrt(id - 20000)) END"
    corpus = spark.range(24_000).selectExpr("id AS doc_id", f"{source_expr} AS source")
    weights_df = temperature_weights(corpus, 0.9)
    mixed_pdf = (
        mix_sources(corpus, weights_df, block_documents=1, resolution=5000)
        .orderBy("position")
        .toPandas()
    )
    assert list(mixed_pdf.position) == list(range(len(mixed_pdf)))
    assert sorted(mixed_pdf.doc_id[mixed_pdf.epoch == 0]) == list(range(24_000))
    assert mixed_pdf.epoch.iloc[-1] == 0 and mixed_pdf.epoch.max() == 2
    assert (mixed_pdf.epoch == mixed_pdf.groupby("doc_id").cumcount()).all()
    assert (mixed_pdf.block == mixed_pdf.groupby("source").cumcount()).all()
    assert (
        (mixed_pdf.release <= mixed_pdf.slot) & (mixed_pdf.slot < mixed_pdf.deadline)
    ).all()
    lag = mixed_pdf.weight * mixed_pdf.slot - mixed_pdf.block
    lead = mixed_pdf.block + 1 - mixed_pdf.weight * (mixed_pdf.slot + 1)
    assert lag.max() < 1 and lead.max() < 1
    target_weights = weights_df.toPandas().set_index("source").weight
    assert len(target_weights) > 12_000
    assert (
        mixed_pdf.groupby("source").weight.first()
        - target_weights / target_weights.sum()
    ).abs().sum() < 0.01


def test_weights_table_accepts_nulls_and_duplicate_sources(spark, corpus):
    rows = [("web", 1.0), ("web", 5.0), ("books", 3.0), (None, 2.0), ("unwanted", None)]
    weights_df = spark.createDataFrame(rows, "source string, weight double")
    mixed_rows = mix_sources(corpus, weights_df, block_documents=1, slots=10).collect()
    assert Counter(row.source for row in mixed_rows) == {"web": 5, "books": 3, None: 2}


def test_temperature_weights_empty_input_and_negative_weights(corpus):
    assert dict(temperature_weights(corpus).collect()) == {
        "web": 20,
        "books": 5,
        None: 3,
        "unwanted": 2,
    }
    assert mix_sources(corpus.limit(0), {}).collect() == []
    assert mix_sources(corpus.limit(0), WEIGHTS, slots=5).collect() == []
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(corpus, {"web": -1})
