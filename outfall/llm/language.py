"""Language identification with a byte-level bidirectional GRU (Cho et al., 2014).

Texts are split into segments so that a task can batch many of them into one matrix multiplication. One GRU
processes each segment forwards and another backwards. Their hidden states give per-byte language probabilities,
which are mean-pooled into document-level probabilities.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrow_udf,
    col,
    element_at,
    lit,
    map_from_arrays,
    when,
)

from outfall.llm.batches import PAD, blocks, byte_chunks, split_batches
from outfall.llm.training import Adam, Weights, balanced_sample, collect_sample_chunks

UNDETERMINED = "und"
SEGMENT_BYTES = 64
HIDDEN = 16

_SEGMENT_BATCH_SIZE = 512
_SEGMENTS_PER_STEP = 96
_DIRECTIONS = (slice(None), slice(None, None, -1))
_UPDATE, _RESET, _CANDIDATE = range(3)


class LanguageNetwork:
    """A bidirectional GRU classifier with its forward pass and backpropagation through time.

    Byte and hidden state arrays have shape (position, segment, ...).
    """

    def __init__(self, languages: Sequence[str], rng: np.random.Generator):
        def sample_normal(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        self.languages = list(languages)
        self.weights: Weights = {
            "input": sample_normal(2, 3, PAD + 1, HIDDEN, scale=0.3),
            "recurrent": sample_normal(2, 3, HIDDEN, HIDDEN, scale=HIDDEN**-0.5),
            "output": sample_normal(2, len(languages), HIDDEN, scale=0.1),
            "output_bias": sample_normal(len(languages), scale=0),
        }
        # Padding saturates the update gate, so it leaves the hidden state unchanged and receives no gradient.
        self.weights["input"][:, _UPDATE, PAD] = 100

    def label_positions(self, segments: np.ndarray) -> np.ndarray:
        """Return per-byte probabilities of shape (language, position, segment) for (segment, position) input."""
        byte_ids = np.ascontiguousarray(segments.T, np.intp)
        states = [
            self._read(direction, byte_ids[order])[0][1:]
            for direction, order in enumerate(_DIRECTIONS)
        ]
        return self._probabilities(states) * (byte_ids != PAD)

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Mean-pool the per-byte probabilities into shape (text, language). Empty texts get zeros."""
        segments, text_indices = byte_chunks(texts, SEGMENT_BYTES)
        batch_probabilities = (
            self.label_positions(batch)
            for batch in blocks(segments, _SEGMENT_BATCH_SIZE)
        )
        segment_sums = np.concatenate(
            [probabilities.sum(axis=1) for probabilities in batch_probabilities], axis=1
        )
        text_sums = np.stack(
            [
                np.bincount(text_indices, language_sums)
                for language_sums in segment_sums
            ],
            axis=1,
        )
        return text_sums / np.maximum(text_sums.sum(axis=1, keepdims=True), 1e-9)

    def loss_and_gradients(
        self, segments: np.ndarray, labels: np.ndarray
    ) -> tuple[float, Weights]:
        """Return the mean per-byte cross-entropy and its gradients, using each segment's label for all its bytes."""
        byte_ids = np.ascontiguousarray(segments.T, np.intp)
        passes = [
            self._read(direction, byte_ids[order], remember=True)
            for direction, order in enumerate(_DIRECTIONS)
        ]
        probabilities = self._probabilities([states[1:] for states, _ in passes])
        targets = (np.arange(len(self.languages))[:, None] == labels)[:, None, :]
        loss_weights = ((byte_ids != PAD) / (byte_ids != PAD).sum()).astype(
            probabilities.dtype
        )
        d_logits = (probabilities - targets) * loss_weights

        gradients = {
            name: np.zeros_like(values) for name, values in self.weights.items()
        }
        gradients["output_bias"] = d_logits.sum(axis=(1, 2))
        for direction, (order, (states, cache)) in enumerate(zip(_DIRECTIONS, passes)):
            gradients["output"][direction] = np.tensordot(
                d_logits[:, order], states[1:], 2
            )
            d_states = np.tensordot(
                d_logits[:, order], self.weights["output"][direction], (0, 0)
            )
            d_input, d_recurrent = self._unroll(
                direction, byte_ids[order], states, cache, d_states
            )
            gradients["input"][direction], gradients["recurrent"][direction] = (
                d_input,
                d_recurrent,
            )
        return (
            float(
                -(
                    np.log((probabilities * targets).sum(axis=0) + 1e-30) * loss_weights
                ).sum()
            ),
            gradients,
        )

    def _read(
        self, direction: int, byte_ids: np.ndarray, remember: bool = False
    ) -> tuple[np.ndarray, list]:
        """Return one direction's initial and per-byte hidden states, plus cached activations if ``remember`` is set."""
        input_weights = self.weights["input"][direction]
        recurrent_weights = self.weights["recurrent"][direction]
        states = np.zeros(
            (len(byte_ids) + 1, byte_ids.shape[1], HIDDEN), input_weights.dtype
        )
        cache = []
        for position, step_bytes in enumerate(byte_ids):
            gates = input_weights.take(step_bytes, axis=1)
            hidden_proj = states[position] @ recurrent_weights
            sigmoid_gates = gates[:_CANDIDATE]
            candidate = gates[_CANDIDATE]
            state = states[position + 1]
            # The update and reset gates use (1 + tanh(x)) / 2, which equals sigmoid(2x).
            sigmoid_gates += hidden_proj[:_CANDIDATE]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
            np.tanh(candidate, out=candidate)
            np.subtract(states[position], candidate, out=state)
            state *= gates[_UPDATE]
            state += candidate
            if remember:
                cache.append((*gates, hidden_proj[_CANDIDATE]))
        return states, cache

    def _unroll(
        self,
        direction: int,
        byte_ids: np.ndarray,
        states: np.ndarray,
        cache: list,
        d_states: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time for one direction and return its input and recurrent weight gradients."""
        recurrent_transposed = (
            self.weights["recurrent"][direction].transpose(0, 2, 1).copy()
        )
        d_inputs, d_hidden_proj = np.empty((2, 3, *d_states.shape), states.dtype)
        d_state = np.zeros_like(states[0])
        for position in reversed(range(len(byte_ids))):
            update, reset, candidate, hidden_proj = cache[position]
            d_state = d_state + d_states[position]
            d_gates = d_inputs[:, position]
            d_candidate = d_state * (1 - update)
            d_gates[_CANDIDATE] = d_candidate * (1 - candidate**2)
            d_gates[_UPDATE] = d_candidate * (states[position] - candidate) * 2 * update
            d_gates[_RESET] = (
                d_gates[_CANDIDATE] * hidden_proj * 2 * reset * (1 - reset)
            )
            d_hidden_proj[:, position] = d_gates
            d_hidden_proj[_CANDIDATE, position] *= reset
            d_state = d_state * update + (
                d_hidden_proj[:, position] @ recurrent_transposed
            ).sum(axis=0)
        flat_indices = (byte_ids[:, :, None] * HIDDEN + np.arange(HIDDEN)).ravel()
        d_input_weights = np.stack(
            [
                np.bincount(flat_indices, d_gate.ravel(), (PAD + 1) * HIDDEN)
                for d_gate in d_inputs
            ]
        )
        return d_input_weights.reshape(3, -1, HIDDEN), states[:-1].reshape(
            -1, HIDDEN
        ).T @ d_hidden_proj.reshape(3, -1, HIDDEN)

    def _probabilities(self, states: Sequence[np.ndarray]) -> np.ndarray:
        logits = self.weights["output_bias"][:, None, None]
        for output_weights, hidden, order in zip(
            self.weights["output"], states, _DIRECTIONS
        ):
            logits = (
                logits
                + (output_weights @ hidden.reshape(-1, HIDDEN).T).reshape(
                    -1, *hidden.shape[:2]
                )[:, order]
            )
        exp_logits = np.exp(logits - logits.max(axis=0))
        return exp_logits / exp_logits.sum(axis=0)


def fit_language_model(
    documents: DataFrame,
    *,
    max_examples: int = 8000,
    segments_per_example: int = 12,
    steps: int = 400,
    seed: int = 0
) -> LanguageNetwork:
    """Train a classifier on the labelled documents (``doc_id``, ``text``, ``lang``) that contain at least one letter.

    Training samples ``segments_per_example`` segments from each of at most ``max_examples`` documents (12 MB by
    default), with languages balanced. If there are no examples, the network's only class is ``und``.
    """
    labels_df = documents.select("doc_id", col("lang").alias("label"))
    sample_df = balanced_sample(
        documents.filter(_has_letter()), labels_df, max_examples
    )
    segments, sample_labels = collect_sample_chunks(
        sample_df, segments_per_example, SEGMENT_BYTES
    )
    languages, class_ids = np.unique(
        np.array(sample_labels or [UNDETERMINED], object), return_inverse=True
    )
    rng = np.random.default_rng(seed)
    network = LanguageNetwork(languages, rng)
    if len(languages) == 1:
        return network
    optimiser = Adam(network.weights, 0.03, steps)
    sampling_probabilities = 1 / (len(languages) * np.bincount(class_ids)[class_ids])
    for batch_indices in rng.choice(
        len(class_ids), (steps, _SEGMENTS_PER_STEP), p=sampling_probabilities
    ):
        batch = segments[
            batch_indices, rng.integers(segments_per_example, size=len(batch_indices))
        ]
        optimiser.step(network.loss_and_gradients(batch, class_ids[batch_indices])[1])
    return network


def identify_languages(documents: DataFrame, network: LanguageNetwork) -> DataFrame:
    """Add per-language probabilities as ``lang_scores``, and the top prediction as ``lang_pred`` with its ``score``.

    Existing columns with these names are replaced. Text that is null or contains no letters gets ``und`` with a
    score of 0. Ties are broken alphabetically. No shuffle is required, and duplicate rows are preserved.
    """

    @arrow_udf("array<double>")
    def predict_scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches(
            pa.record_batch({"text": texts}) for texts in batches
        ):
            yield pa.array(network.pool(batch["text"]).tolist())

    languages = lit(network.languages)
    scores = col("lang_scores")
    max_score = array_max(scores)
    top_language = element_at(languages, array_position(scores, max_score).cast("int"))
    scored_df = documents.withColumn(
        "lang_scores",
        predict_scores.asNondeterministic()(when(_has_letter(), col("text"))),
    )
    return scored_df.withColumns(
        {
            "lang_pred": when(max_score > 0, top_language).otherwise(UNDETERMINED),
            "score": max_score,
            "lang_scores": map_from_arrays(languages, scores),
        }
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")
