"""Tests for the corpus jobs and pipeline, run on the sample tables."""

import re
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from outfall.llm import queries
from tests.llm.corpus import collect_by_id
from tests.support import to_multiset

TABLES = ("documents", "labels", "benchmark", "pages")


def table(data_dir, name):
    return pq.read_table(data_dir / f"{name}.parquet")


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize(
    "job", [queries.host_quality_verdicts, queries.repeated_passages]
)
def test_job_matches_reference_sql(spark, sample, job):
    with duckdb.connect() as connection:
        connection.register("documents", table(sample, "documents"))
        expected = connection.sql(
            Path(queries.__file__).with_name(f"{job.__name__}.sql").read_text()
        )
        result_df = job(spark, sample)
        assert result_df.columns == expected.columns
        assert to_multiset(result_df) == to_multiset(expected.fetchall())


@pytest.mark.parametrize(
    ("job", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_predicts_held_out_labels(spark, sample, job, label):
    scored = collect_by_id(job(spark, sample))
    assert all(
        row.held_out == (assign_fold(doc_id, 5) == 0) for doc_id, row in scored.items()
    )
    held_out = [
        row
        for row in table(sample, "labels").to_pylist()
        if scored[row["doc_id"]].held_out
    ]
    for label_value in (0, 1):
        is_correct = [
            scored[row["doc_id"]].predicted == label_value
            for row in held_out
            if row[label] == label_value
        ]
        assert sum(is_correct) >= 0.8 * len(is_correct) > 0
    assert all(
        assign_fold(row.doc_id, 5)
        for row in queries.training_labels(spark, sample, label).collect()
    )


def test_predicts_held_out_languages_without_label_leakage(spark, sample, tmp_path):
    rows = table(sample, "documents").to_pylist()
    masked_rows = [
        row | {"lang": "xx"} if assign_fold(row["doc_id"], 4) == 2 else row
        for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(masked_rows), tmp_path / "documents.parquet")
    predictions = collect_by_id(queries.document_languages(spark, tmp_path))
    is_correct = [
        predictions[row["doc_id"]].lang_pred == row["lang"]
        for row in rows
        if predictions[row["doc_id"]].held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0


def test_each_pipeline_stage_produces_expected_output(spark, sample, tmp_path):
    docs_df = spark.read.parquet(f"{sample}/documents.parquet")
    input_dtypes = docs_df.dtypes
    docs_by_stage = {"input": collect_by_id(docs_df)}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, str(sample)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs_df.dtypes == input_dtypes or name == "mixing"
        docs_by_stage[name] = collect_by_id(docs_df)

    is_correct = [
        (row["doc_id"] in docs_by_stage["quality"]) == row["quality"]
        for row in table(sample, "labels").to_pylist()
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)
    assert len({row.text for row in docs_by_stage["near_duplicates"].values()}) == len(
        docs_by_stage["near_duplicates"]
    )
    benchmark_texts = table(sample, "benchmark")["text"].to_pylist()
    contaminated_ids = {
        doc_id
        for doc_id, row in docs_by_stage["near_duplicates"].items()
        if any(text in row.text for text in benchmark_texts)
    }
    assert contaminated_ids
    assert (
        docs_by_stage["decontamination"].keys()
        == docs_by_stage["near_duplicates"].keys() - contaminated_ids
    )
    decontaminated_docs = docs_by_stage["decontamination"].items()
    card_numbers = [
        (doc_id, number)
        for doc_id, row in decontaminated_docs
        for number in re.findall(r"\b\d{16}\b", row.text)
    ]
    assert card_numbers
    assert all(
        number not in docs_by_stage["mixing"][doc_id].text
        for doc_id, number in card_numbers
    )
    assert docs_by_stage["mixing"].keys() == docs_by_stage["decontamination"].keys()


def test_pipeline_accepts_empty_tables(spark, sample, tmp_path):
    for name in TABLES:
        pq.write_table(table(sample, name).slice(0, 0), tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
