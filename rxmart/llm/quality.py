"""Text quality classifier based on a small byte-level convolutional network.

Each text is split into overlapping chunks that cover all of it. Learned filters are convolved over
each chunk and max-pooled. The chunk features are averaged, weighted by length, and a dense layer
maps them to one probability. The network is tokenizer-free and language-agnostic, and has about
25,000 weights.

The filters are too narrow to detect repeated words, so they also take a *repeat distance* (echo)
as input: the offset at which the same byte n-gram next occurs.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, xxhash64

from rxmart.llm.adam import Adam
from rxmart.llm.columns import utf8
from rxmart.llm.words import batch_by_bytes
from rxmart.scratch import stage

FILTERS = 32
FILTER_BYTES = 3
CHUNK_STRIDE = 128
HIDDEN_UNITS = 8
ECHO_BYTES, LONGEST_ECHO = 6, 24

# A filter's input offsets in a chunk row, relative to its position: bytes, then repeat distance.
_TAPS = (*range(FILTER_BYTES), CHUNK_STRIDE + FILTER_BYTES - 1)

_CHUNK_BATCH_SIZE = 16
_REPEAT_CHUNK_BATCH_SIZE = 256
_TRAIN_BATCH_SIZE = 32
_LEARNING_RATE = 0.02
_FILTER_WEIGHT_DECAY = 0.01


class _Chunks(NamedTuple):
    """Chunk bytes and repeat distances, chunk counts per text, and each chunk's length weight."""

    content: np.ndarray
    counts: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> _Chunks:
        """Split texts into chunks overlapping by the filter lookahead, covering each position once."""
        chunk_size = CHUNK_STRIDE + LONGEST_ECHO + ECHO_BYTES - 1
        content, weights = [], []
        for text in texts:
            length = max(len(text), 1)
            remaining = np.arange(length, 0, -CHUNK_STRIDE)
            padded = text.ljust((len(remaining) - 1) * CHUNK_STRIDE + chunk_size, b"\0")
            content.append(
                np.ndarray(
                    (len(remaining), chunk_size), np.uint8, padded, 0, (CHUNK_STRIDE, 1)
                )
            )
            weights.append(np.minimum(remaining, CHUNK_STRIDE) / length)
        counts = np.array([len(text_weights) for text_weights in weights])
        splits = range(_REPEAT_CHUNK_BATCH_SIZE, counts.sum(), _REPEAT_CHUNK_BATCH_SIZE)
        content = [
            _with_repeat_distances(batch)
            for batch in np.split(np.concatenate(content), splits)
        ]
        return cls(np.concatenate(content), counts, np.concatenate(weights)[:, None])

    def average(self, features: np.ndarray) -> np.ndarray:
        """Return the length-weighted mean of the chunk features for each text."""
        return np.add.reduceat(
            features * self.shares, self.counts.cumsum() - self.counts
        )


def _with_repeat_distances(chunks: np.ndarray) -> np.ndarray:
    """Return each chunk's bytes, then each n-gram's distance to its next occurrence (0 if none)."""
    num_ngrams = CHUNK_STRIDE + LONGEST_ECHO
    ngrams = np.zeros((len(chunks), num_ngrams), np.uint64)
    for offset in range(ECHO_BYTES):
        ngrams = ngrams << 8 | chunks[:, offset : offset + num_ngrams]
    current = ngrams[:, :CHUNK_STRIDE]
    distances = np.zeros((len(chunks), CHUNK_STRIDE), np.uint8)
    for distance in range(LONGEST_ECHO, 0, -1):
        distances[current == ngrams[:, distance : distance + CHUNK_STRIDE]] = distance
    is_padding = current == 0
    distances[is_padding] = 0
    return np.hstack([chunks[:, : _TAPS[-1]], distances])


class QualityModel(NamedTuple):
    """Network weights. ``filters`` is indexed by tap, input value and filter."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> QualityModel:
        """Initialize a model that scores every text as 0.5."""
        return cls(
            rng.normal(0, 0.05, (len(_TAPS), 256, FILTERS)).astype(np.float32),
            rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN_UNITS)),
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.zeros(1),
        )

    def score(self, text_col: str = "text") -> Column:
        """Return the probability that the full text is high quality. Null is scored as empty."""

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            batches = batch_by_bytes((text.as_py(),) for text in texts)
            scores = [
                self.probabilities([text for (text,) in rows]) for rows in batches
            ]
            return pa.array(np.concatenate([np.empty(0), *scores]))

        return quality(utf8(text_col))

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Score a batch of texts in the current process."""
        chunks = _Chunks.of(texts)
        pooled = np.concatenate(
            [batch.max(axis=0) for batch in self._responses(chunks)]
        )
        return self._combine(chunks, pooled)[-1]

    def gradients(self, texts: Sequence[bytes], labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean logistic loss with respect to each weight array."""
        chunks = _Chunks.of(texts)
        maxima = [
            (batch.max(axis=0), batch.argmax(axis=0))
            for batch in self._responses(chunks)
        ]
        pooled, max_indices = map(np.concatenate, zip(*maxima))
        features, activations, probabilities = self._combine(chunks, pooled)

        grad_logits = (probabilities - labels) / len(texts)
        grad_hidden = np.outer(grad_logits, self.output) * (1 - activations**2)
        grad_pooled = np.repeat(grad_hidden @ self.hidden.T, chunks.counts, axis=0)
        grad_pooled *= chunks.shares * (pooled > 0)
        grad_filters = np.zeros(self.filters.shape)
        for tap, grad_tap in zip(_TAPS, grad_filters):
            inputs = np.take_along_axis(chunks.content, max_indices + tap, axis=1)
            np.add.at(grad_tap, (inputs, np.arange(FILTERS)), grad_pooled)
        grad_hidden_params = [features.T @ grad_hidden, grad_hidden.sum(axis=0)]
        return [
            grad_filters,
            *grad_hidden_params,
            grad_logits @ activations,
            grad_logits.sum(keepdims=True),
        ]

    def _responses(self, chunks: _Chunks):
        """Yield convolution outputs per batch of chunks, indexed by position, chunk and filter."""
        for start in range(0, len(chunks.content), _CHUNK_BATCH_SIZE):
            batch = chunks.content[start : start + _CHUNK_BATCH_SIZE].T.astype(
                np.intp, order="C"
            )
            responses = self.filters[0].take(batch[:CHUNK_STRIDE], axis=0)
            for tap, tap_weights in zip(_TAPS[1:], self.filters[1:]):
                responses += tap_weights.take(batch[tap : tap + CHUNK_STRIDE], axis=0)
            yield responses

    def _combine(self, chunks: _Chunks, pooled: np.ndarray) -> tuple[np.ndarray, ...]:
        features = chunks.average(np.maximum(pooled, 0))
        activations = np.tanh(features @ self.hidden + self.hidden_bias)
        return (
            features,
            activations,
            1 / (1 + np.exp(-(activations @ self.output + self.output_bias))),
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    max_bytes: int = 32 << 20,
    steps: int = 300,
    seed: int = 0,
) -> QualityModel:
    """Train on the texts in ``docs`` whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``.

    The model is fitted on a hash-based sample of whole texts, capped at ``max_rows`` and
    ``max_bytes``; only that sample is collected to the driver. Other labels and null ids are
    ignored, duplicate rows count once, and conflicting labels are averaged. With no training
    examples, every text scores 0.5. Training is deterministic for the same rows and ``seed``.
    """
    texts, targets = _sample_training_data(docs, labels, max_rows, max_bytes, seed)
    rng = np.random.default_rng(seed)
    model = QualityModel.untrained(rng)
    optimizer = Adam(model)
    for step in range(steps if texts else 0):
        batch_indices = rng.integers(len(texts), size=_TRAIN_BATCH_SIZE)
        gradients = model.gradients(
            [texts[i] for i in batch_indices], targets[batch_indices]
        )
        gradients[0] += _FILTER_WEIGHT_DECAY * model.filters
        optimizer.step(gradients, _LEARNING_RATE * (1 - step / steps))
    return model


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> tuple[list[bytes], np.ndarray]:
    sample_order = [xxhash64(lit(seed), "doc_id"), "doc_id"]
    sampled_labels = (
        labels.where(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sample_order)
        .limit(max_rows)
    )
    examples = docs.select("doc_id", utf8("text").alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = stage(
        examples.where(F.length("text") <= max_bytes).distinct(), "examples"
    )
    cumulative_bytes = F.sum(F.length("text")).over(Window.orderBy(*sample_order))
    within_budget = examples.select("doc_id", cumulative_bytes.alias("bytes")).where(
        col("bytes") <= max_bytes
    )
    rows = sorted(
        examples.join(broadcast(within_budget), "doc_id", "left_semi").toLocalIterator()
    )
    return [bytes(row["text"]) for row in rows], np.array(
        [row["label"] for row in rows]
    )
