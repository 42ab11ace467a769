"""Helpers for processing text within a task: size-bounded row batching and word hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rxmart.operators.reshape import create_literal_df
from rxmart.session import derive_session

_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def with_small_arrow_batches(df: DataFrame) -> DataFrame:
    """Rebind ``df`` to a derived session that caps Arrow batches at a few megabytes.

    Each task holds several off-heap copies of a batch, and small executors have little off-heap
    memory. The caller's session is not modified.
    """
    session = derive_session(df.sparkSession, {_BATCH_BYTES_SETTING: str(4 << 20)})
    return create_literal_df(session, [], df.schema).union(df)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, converting a small slice at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 256).columns)
            )


def batch_by_bytes(
    rows: Iterable[tuple], target_bytes: int = 2 << 20
) -> Iterator[list[tuple]]:
    """Yield batches of about ``target_bytes`` to bound memory. Each row's last field is bytes."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row[-1]) + 64
        if batch_bytes >= target_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def word_hashes(texts: Sequence[bytes]) -> list[np.ndarray]:
    """Return each text's 64-bit word hashes, vectorized across all texts in 8-byte chunks."""
    joined = b" ".join([b"", *texts, b" " * 8])
    data = np.frombuffer(joined, np.uint8)
    in_word = (data != ord(" ")) & (data - ord("\t") > ord("\r") - ord("\t"))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))

    def hash_at(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = uint64_view[positions] & _BYTE_MASKS.take(remaining, mode="clip")
        return mix64(chunks + remaining.view(np.uint64) * _GOLDEN_RATIO)

    hashes = hash_at(starts, lengths)
    long = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long] - 1) // 8
    idx = np.repeat(long, extra_chunks)
    splits = extra_chunks.cumsum() - extra_chunks
    offsets = 8 * (np.arange(1, len(idx) + 1) - np.repeat(splits, extra_chunks))
    hashes[long] += np.add.reduceat(
        hash_at(starts[idx] + offsets, lengths[idx] - offsets), splits
    )
    ends = starts.searchsorted(np.cumsum([len(text) + 1 for text in texts])).tolist()
    return [hashes[start:end] for start, end in zip([0, *ends], ends)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values using the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash each n-gram of word hashes. The result is empty if there are fewer than ``n`` words."""
    if not 0 < n <= len(words):
        return words[:0]
    factors = mix64(np.arange(1, n + 1, dtype=np.uint64)) | 1
    return mix64(np.correlate(words, factors))


def shingle_sets(texts: Sequence[bytes], n: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct hashes of each text's ``n``-word shingles, ignoring ASCII case.

    A text with fewer than ``n`` words forms a single shingle, and a text with no words has none.
    """
    for words in word_hashes([text.lower() for text in texts]):
        shingles = np.sort(ngram_hashes(words, min(n, len(words))))
        yield np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )
