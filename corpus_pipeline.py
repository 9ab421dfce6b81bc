"""From raw documents to a training order: quality filter, de-duplication, decontamination, pseudonyms and mixing.

Each stage takes the output of the previous stage and the directory that contains ``labels`` and ``benchmark``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from outfall.llm.decontamination import drop_contaminated
from outfall.llm.mixing import mix_sources, temperature_weights
from outfall.llm.near_duplicates import drop_near_duplicates
from outfall.llm.pseudonyms import pseudonymize
from outfall.llm.quality import drop_low_quality, fit_quality_model
from outfall.llm.queries import QUALITY_THRESHOLD, get_pseudonym_key, training_labels
from outfall.llm.stages import StagingTables
from outfall.session import get_session
from outfall.sources.stored import Output, overwrite_table
from outfall.sources.tables import read_raw_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and use it to drop low-quality documents."""
    return drop_low_quality(
        docs,
        fit_quality_model(docs, training_labels(spark, sf_dir, "quality")),
        QUALITY_THRESHOLD,
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (five-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, read_raw_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymize PII and recompute ``n_chars``."""
    pseudonymized_df = pseudonymize(docs, get_pseudonym_key(spark), spans=None)
    return pseudonymized_df.withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document its positions in the training order, weighting sources by the square root of their size."""
    return mix_sources(docs, temperature_weights(docs))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pseudonyms", hide_personal_data),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str, output: Output = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and write the result to ``training_corpus``.

    Intermediate results are materialized as staging tables in the shared directory and deleted at the end.
    """
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    docs = read_raw_table(spark, sf_dir, "documents")
    with StagingTables(spark) as staging:
        for stage in intermediate_stages:
            docs = staging.save(stage(spark, docs, sf_dir))
        return overwrite_table(
            final_stage(spark, docs, sf_dir), output, "training_corpus"
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "input",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="folder for the table training_corpus")
    folders = parser.parse_args()
    run(get_session("corpus pipeline"), folders.input, folders.output)
