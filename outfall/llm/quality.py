"""A quality classifier: a convolutional network over the bytes of whole documents.

A text is cut into overlapping chunks. Learned filters slide over each chunk's byte embeddings and are
max-pooled; a hidden layer turns the pooled values into the chunk's log-odds, and the mean over all chunks,
weighted by their bytes, gives the document's probability of being good.
"""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from outfall.llm.batches import PAD, blocks, byte_chunks, split_batches
from outfall.llm.training import (
    Adam,
    Weights,
    balanced_sample,
    collect_sample_chunks,
    sigmoid,
)

CHUNK_BYTES = 256
CHUNK_OVERLAP = 16
FILTER_BYTES = 8
FILTERS = 32
EMBEDDING = 6
HIDDEN = 16
REPEAT_LOOKBACK_BYTES = 32

_VOCAB_SIZE = 2 * (PAD + 1)
_CHUNK_BATCH_SIZE = 1024
_CHUNKS_IN_CACHE = 16
_TEXTS_PER_STEP = 24

log = logging.getLogger(__name__)


class QualityNetwork:
    """The network's weights with its forward and backward pass. Untrained, it gives every text 0.5."""

    def __init__(self, random: np.random.Generator):
        def normal(*shape: int, scale: float) -> np.ndarray:
            return random.normal(0, scale, shape).astype(np.float32)

        self.weights: Weights = {
            "embedding": normal(_VOCAB_SIZE, EMBEDDING, scale=0.1),
            "filters": normal(
                FILTER_BYTES * EMBEDDING,
                FILTERS,
                scale=(FILTER_BYTES * EMBEDDING) ** -0.5,
            ),
            "hidden": normal(FILTERS, HIDDEN, scale=FILTERS**-0.5),
            "hidden_bias": normal(HIDDEN, scale=0),
            "output": normal(HIDDEN, scale=0),
            "output_bias": normal(1, scale=0),
        }

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Each text's probability of being good, from all of its bytes."""
        chunks, owners = byte_chunks(texts, CHUNK_BYTES, CHUNK_OVERLAP)
        odds = np.concatenate(
            [self._chunk_odds(slab) for slab in blocks(chunks, _CHUNK_BATCH_SIZE)]
        )
        sizes = _chunk_lengths(chunks)
        return sigmoid(np.bincount(owners, odds * sizes) / np.bincount(owners, sizes))

    def loss_and_gradients(
        self, chunks: np.ndarray, labels: np.ndarray
    ) -> tuple[float, Weights]:
        """The mean cross-entropy of texts given as (texts, chunks, bytes), and its gradients."""
        weights = self.weights
        flat = chunks.reshape(-1, chunks.shape[-1])
        symbols = _encode_chunks(flat)
        windows, responses = self._convolve(symbols)
        rows = np.arange(len(flat))[:, None]
        peaks = responses.argmax(axis=1)
        pooled = responses[rows, peaks, np.arange(FILTERS)]
        hidden, chunk_odds = self._head(pooled)
        shares = _chunk_lengths(chunks) / _chunk_lengths(chunks).sum(
            axis=1, keepdims=True
        )
        odds = (chunk_odds.reshape(shares.shape) * shares).sum(axis=1)

        d_odds = (
            (((sigmoid(odds) - labels) / len(labels))[:, None] * shares)
            .ravel()
            .astype(hidden.dtype)
        )
        d_hidden = np.outer(d_odds, weights["output"]) * (1 - hidden**2)
        d_pooled = d_hidden @ weights["hidden"].T
        # Only the window at which a filter peaked takes part in that filter's gradient.
        peak_symbols = sliding_window_view(symbols, FILTER_BYTES, axis=1)[
            rows, peaks
        ].ravel()
        d_windows = (d_pooled[:, :, None] * weights["filters"].T).reshape(-1, EMBEDDING)
        gradients = {
            "embedding": np.stack(
                [
                    np.bincount(peak_symbols, column, _VOCAB_SIZE)
                    for column in d_windows.T
                ],
                axis=1,
            ),
            "filters": np.einsum("cfw,cf->wf", windows[rows, peaks], d_pooled),
            "hidden": pooled.T @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0),
            "output": hidden.T @ d_odds,
            "output_bias": d_odds.sum(keepdims=True),
        }
        return float(np.mean(np.logaddexp(0, odds) - labels * odds)), gradients

    def _chunk_odds(self, chunks: np.ndarray) -> np.ndarray:
        pooled = [
            self._convolve(block)[1].max(axis=1)
            for block in blocks(_encode_chunks(chunks), _CHUNKS_IN_CACHE)
        ]
        return self._head(np.concatenate(pooled))[1]

    def _convolve(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        embedded = (
            self.weights["embedding"].take(symbols, axis=0).reshape(len(symbols), -1)
        )
        windows = np.ascontiguousarray(
            sliding_window_view(embedded, FILTER_BYTES * EMBEDDING, axis=1)[
                :, ::EMBEDDING
            ]
        )
        return windows, windows @ self.weights["filters"]

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(pooled @ self.weights["hidden"] + self.weights["hidden_bias"])
        return hidden, hidden @ self.weights["output"] + self.weights["output_bias"]


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 4000,
    chunks_per_example: int = 4,
    steps: int = 400,
    seed: int = 0,
) -> QualityNetwork:
    """Train on the documents that ``labels`` (``doc_id``, ``label``) marks as good (1) or bad (0).

    Training sees ``chunks_per_example`` chunks of at most ``max_examples`` documents, 8 MB by default, and the
    two classes equally often. Unless both occur, the network stays untrained.
    """
    sample = balanced_sample(documents, labels, max_examples)
    chunks, marks = collect_sample_chunks(
        sample, chunks_per_example, CHUNK_BYTES, CHUNK_OVERLAP
    )
    random, marks = np.random.default_rng(seed), np.array(marks, np.float32)
    network = QualityNetwork(random)
    classes = [np.flatnonzero(marks == label) for label in (0, 1)]
    if not all(map(len, classes)):
        log.warning(
            "no examples of good or of bad documents; every text will score 0.5"
        )
        return network
    optimiser = Adam(network.weights, 0.01, steps)
    for _ in range(steps):
        batch = np.concatenate(
            [random.choice(rows, _TEXTS_PER_STEP // 2) for rows in classes]
        )
        optimiser.step(network.loss_and_gradients(chunks[batch], marks[batch])[1])
    return network


def score_quality(documents: DataFrame, network: QualityNetwork) -> DataFrame:
    """Add each ``text``'s probability of being good as ``score``, replacing a column of that name.

    A null text scores as an empty one. Rows are scored one by one, without a shuffle, so repeated rows stay.
    """
    return documents.withColumn("score", _predict_probability(network))


def drop_low_quality(
    documents: DataFrame, network: QualityNetwork, threshold: float
) -> DataFrame:
    """The documents, with all their columns, that score ``threshold`` or more."""
    return documents.filter(_predict_probability(network) >= threshold)


def _predict_probability(network: QualityNetwork) -> Column:
    @arrow_udf("double")
    def probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for piece in split_batches(
            pa.record_batch({"text": texts}) for texts in batches
        ):
            yield pa.array(network.probabilities(piece["text"]))

    # A deterministic function would be run a second time for a filter on its result.
    return probability.asNondeterministic()("text")


def _encode_chunks(chunks: np.ndarray) -> np.ndarray:
    """Give a byte a second embedding where it ends four bytes that also occur shortly before.

    Narrow filters can then tell a word repeated over and over from prose, whichever word it is.
    """
    wide = chunks.astype(np.uint8).T.astype(np.uint32, order="C")
    quads = wide[3:] | wide[2:-1] << 8 | wide[1:-2] << 16 | wide[:-3] << 24
    echoes = np.zeros(wide.shape, bool)
    for distance in range(1, min(REPEAT_LOOKBACK_BYTES + 1, len(quads))):
        echoes[3 + distance :] |= quads[distance:] == quads[:-distance]
    return chunks + np.int16(PAD + 1) * (echoes.T & (chunks != PAD))


def _chunk_lengths(chunks: np.ndarray) -> np.ndarray:
    return np.maximum(1, (chunks != PAD).sum(axis=-1))
