"""Vectorized tokenization, hashing and byte chunking of texts in Arrow batches."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

TARGET_BATCH_BYTES = 2 << 20
PAD = 256
"""Padding token for chunk positions past the end of the text."""

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``TARGET_BATCH_BYTES`` of text to bound per-task memory usage."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        starts = np.unique(
            (np.cumsum(sizes) - sizes) // TARGET_BATCH_BYTES, return_index=True
        )[1]
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def blocks(rows: np.ndarray, size: int) -> list[np.ndarray]:
    """Split an array into consecutive blocks of at most ``size`` rows."""
    return np.split(rows, range(size, len(rows), size))


def offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + count - 1``."""
    bounds = offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def combine_hashes(hash_arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Combine same-shape arrays of 64-bit hashes element-wise into an order-sensitive hash."""
    combined = np.uint64(0)
    for hashes in hash_arrays:
        combined = (combined ^ hashes) * _ODD_MULTIPLIER
        combined ^= combined >> np.uint64(32)
    return combined


class TokenizedTexts:
    """The tokens of several texts in one flat array; text ``i`` has ``counts[i]`` tokens at offset ``starts[i]``.

    Texts are split on ASCII whitespace. A null text has no tokens.
    """

    def __init__(self, texts: pa.Array):
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        is_non_empty = pc.not_equal(token_lists.flatten(), "")
        self.values = token_lists.flatten().filter(is_non_empty)
        self.counts = np.bincount(
            pc.list_parent_indices(token_lists).filter(is_non_empty),
            minlength=len(texts),
        )
        self.starts = offsets(self.counts)[:-1]
        encoded = self.values.dictionary_encode()
        vocab_hashes = pd.util.hash_array(
            encoded.dictionary.to_numpy(zero_copy_only=False), categorize=False
        )
        self.hashes = vocab_hashes[encoded.indices.to_numpy()]

    def gram_hashes(self, width: int) -> np.ndarray:
        """Hash the n-gram of ``width`` tokens at each position; hashes that cross the end of a text are invalid."""
        padded = np.concatenate([self.hashes, np.zeros(width, np.uint64)])
        return combine_hashes(
            padded[shift : shift + len(self.hashes)] for shift in range(width)
        )

    def phrases(self, starts: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join the tokens of each ``(start, count)`` span with single spaces."""
        spans = pa.ListArray.from_arrays(
            offsets(counts).astype(np.int32),
            self.values.take(concat_ranges(starts, counts)),
        )
        return pc.binary_join(spans, pa.scalar(" ", self.values.type))


def byte_chunks(
    texts: pa.Array, size: int, overlap: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Split whole texts into padded chunks of ``size`` UTF-8 bytes; return the chunks and each chunk's text index.

    Adjacent chunks share ``overlap`` bytes. A null or empty text produces one chunk of ``PAD``.
    """
    encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
    stride = size - overlap
    chunk_counts = np.maximum(1, -((overlap - lengths) // stride))
    text_idx = np.repeat(np.arange(len(encoded)), chunk_counts)
    starts = concat_ranges(0, chunk_counts) * stride
    buffer = np.frombuffer(b"".join([*encoded, bytes(size)]), np.uint8)
    chunks = np.lib.stride_tricks.sliding_window_view(buffer, size)[
        offsets(lengths)[text_idx] + starts
    ].astype(np.int16)
    chunks[np.arange(size) >= (lengths[text_idx] - starts)[:, None]] = PAD
    return chunks, text_idx
