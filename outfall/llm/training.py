"""Shared training utilities for the classifiers: bounded sampling of labelled texts and an optimiser."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, map_from_arrays

from outfall.llm.batches import byte_chunks, split_batches
from outfall.llm.columns import hash_fraction

Weights = dict[str, np.ndarray]


def balanced_sample(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` rows of ``doc_id``, ``text`` and ``label``, balancing classes where possible.

    ``labels`` has ``doc_id`` and ``label``; null labels and empty texts are dropped. Sampling is deterministic in
    the ids. The labels are sampled and then broadcast to avoid shuffling the text.
    """
    labels = labels.select("doc_id", "label").dropna()
    sizes = dict(labels.groupBy("label").count().collect())
    class_size = (
        map_from_arrays(lit(list(sizes)), lit(list(sizes.values())))[col("label")]
        if sizes
        else 0
    )
    # Hash fraction times class size approximates a row's rank within its class.
    ranked = labels.withColumn("rank", hash_fraction("doc_id") * class_size).filter(
        col("rank") < 2 * max_examples
    )
    sampled = ranked.orderBy("rank", "doc_id", "label").limit(max_examples).drop("rank")
    return (
        documents.select("doc_id", "text")
        .filter(col("text") != "")
        .join(broadcast(sampled), "doc_id")
    )


def collect_sample_chunks(
    sample: DataFrame, chunks_per_text: int, chunk_size: int, overlap: int = 0
) -> tuple[np.ndarray, list]:
    """Collect evenly spaced byte chunks and the label of each sampled text to the driver.

    The chunk array has shape (texts, ``chunks_per_text``, ``chunk_size``) regardless of text length.
    """

    def extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            chunks, row_indices = byte_chunks(batch["text"], chunk_size, overlap)
            _, offsets, counts = np.unique(
                row_indices, return_index=True, return_counts=True
            )
            chunk_indices = offsets[:, None] + (
                counts[:, None] * (np.arange(chunks_per_text) + 0.5) / chunks_per_text
            ).astype(np.int64)
            packed = pa.array(
                [text_chunks.tobytes() for text_chunks in chunks[chunk_indices]],
                pa.binary(),
            )
            yield batch.select(["doc_id", "label"]).append_column("chunks", packed)

    chunked = sample.mapInArrow(
        extract_chunks,
        f"{sample.select('doc_id', 'label').schema.toDDL()}, chunks binary",
    )
    deduplicated = chunked.groupBy("doc_id", "label").agg(
        F.min("chunks").alias("chunks")
    )
    rows = sorted(deduplicated.collect())
    chunks = np.frombuffer(b"".join(row.chunks for row in rows), np.int16).reshape(
        -1, chunks_per_text, chunk_size
    )
    return chunks, [row.label for row in rows]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with a learning rate that decays linearly to zero over ``steps``."""

    def __init__(self, weights: Weights, learning_rate: float, steps: int):
        self._weights = weights
        self._rate = learning_rate
        self._steps = steps
        self._taken = 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        """Run one optimisation step, updating the weights in place."""
        learning_rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._taken)) + 1e-8
            self._weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._taken) / denominator
            )
