"""Jobs that run the corpus operators on a directory of tables, with parameters suited to a training corpus.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from outfall.llm.columns import words
from outfall.llm.decontamination import find_contamination
from outfall.llm.host_rules import evaluate_quality_by_host
from outfall.llm.language import fit_language_model, identify_languages
from outfall.llm.mixing import mix_sources, temperature_weights
from outfall.llm.near_duplicates import find_near_duplicate_groups
from outfall.llm.pseudonyms import pseudonymize
from outfall.llm.quality import fit_quality_model, score_quality
from outfall.llm.repeats import remove_repeats
from outfall.llm.templates import extract_main_text
from outfall.llm.toxicity import fit_toxicity_model, score_toxicity
from outfall.sources.tables import Source, read_raw_table

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
# Spark redacts the value of any config key that contains "secret".
KEY_SETTING = "spark.outfall.pseudonymSecret"

log = logging.getLogger(__name__)


def pseudonymized_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Return each text with its PII replaced by format-preserving pseudonyms, along with their spans."""
    pseudonymized = pseudonymize(_load_texts(spark, source), get_pseudonym_key(spark))
    return pseudonymized.select(
        "doc_id",
        "text",
        size("pseudonyms").cast("long").alias("n_replaced"),
        "pseudonyms",
    )


def host_quality_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's quality metrics and whether the document and its host pass the quality rules."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = evaluate_quality_by_host(read_raw_table(spark, source, "documents"))
    return evaluated.select(
        "doc_id",
        *metric_columns,
        "base_failed",
        "kept",
        "host",
        "host_failure_rate",
        "host_kept"
    )


def benchmark_leaks(spark: SparkSession, source: Source) -> DataFrame:
    """Find (document, benchmark item) pairs where the document has at least 80% of the item's five-word shingles."""
    return find_contamination(
        _load_texts(spark, source), read_raw_table(spark, source, "benchmark")
    )


def repeated_passages(spark: SparkSession, source: Source) -> DataFrame:
    """Count the words removed per document by deduplicating passages of 13 or more words seen in earlier documents."""
    remaining_text = array_join(words("text"), " ")
    deduplicated = remove_repeats(_load_texts(spark, source), min_words=13)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each document's toxicity. 20% of the labels are held out for evaluation."""
    documents = _load_texts(spark, source)
    model = fit_toxicity_model(documents, training_labels(spark, source, "toxic"))
    return _select_predictions(score_toxicity(documents, model), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Predict the probability that each document is high quality. 20% of the labels are held out for evaluation."""
    documents = _load_texts(spark, source)
    network = fit_quality_model(documents, training_labels(spark, source, "quality"))
    return _select_predictions(score_quality(documents, network), QUALITY_THRESHOLD)


def document_languages(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each document's most likely language. 25% of the documents are held out for evaluation."""
    documents = read_raw_table(spark, source, "documents")
    is_held_out = _assign_fold(4) == 2
    predictions = identify_languages(
        documents.select("doc_id", "text"),
        fit_language_model(documents.filter(~is_held_out)),
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def training_order(spark: SparkSession, source: Source) -> DataFrame:
    """Order the documents for training, weighting each source by the square root of its size."""
    documents = read_raw_table(spark, source, "documents").select("doc_id", "source")
    return mix_sources(documents, temperature_weights(documents))


def page_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_raw_table(spark, source, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def duplicate_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.85 on three-word shingles."""
    return find_near_duplicate_groups(
        _load_texts(spark, source), shingle_words=3, threshold=0.85
    )


def training_labels(
    spark: SparkSession, source: Source, label_column: str
) -> DataFrame:
    """Load ``label_column`` from the labels table as ``label``, excluding the 20% holdout set."""
    return (
        read_raw_table(spark, source, "labels")
        .filter(_assign_fold(5) != 0)
        .select("doc_id", col(label_column).alias("label"))
    )


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the key from the session config, or warn and fall back to a public key suitable only for testing."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set; anyone can reverse pseudonyms made with the trial key",
            KEY_SETTING,
        )
    return (key or "trial key").encode()


def _load_texts(spark: SparkSession, source: Source) -> DataFrame:
    return read_raw_table(spark, source, "documents").select("doc_id", "text")


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        (_assign_fold(5) == 0).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
