"""Neural network that predicts a masked token from its left and right context.

Each window position has its own embedding table, and the summed embeddings feed a hidden layer. The
output is a two-level hierarchical softmax (Goodman, "Classes for fast maximum entropy training",
2001): tokens are arranged in a square grid, and the network predicts the row, then the column
within that row. This gives a normalized distribution for the cost of two small softmaxes.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np

_MAX_SAFE_LOGIT = 60


class Windows(NamedTuple):
    """Target ``tokens``, each with a row of surrounding ``context`` tokens."""

    tokens: np.ndarray
    context: np.ndarray

    def take(self, indices: np.ndarray) -> Windows:
        """Return the windows at the given indices."""
        return Windows(self.tokens.take(indices), self.context.take(indices, axis=0))


class WindowNetwork(NamedTuple):
    """Weights of the masked-token prediction network.

    The last embedding at each position is the padding token that marks a text boundary. The hidden
    layer has an extra unit fixed at 1, so the last weight of each output is its bias.
    """

    embeddings: np.ndarray
    row_weights: np.ndarray
    column_weights: np.ndarray

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, reach: int, units: int, seed: int
    ) -> WindowNetwork:
        """Initialize a network with ``reach`` context tokens per side and unigram output biases."""
        grid_size = math.isqrt(len(counts))
        grid = counts.reshape(grid_size, grid_size) + 0.5
        rng = np.random.default_rng(seed)

        def init_output_weights(counts: np.ndarray) -> np.ndarray:
            bias = np.log(counts / counts.sum(axis=-1, keepdims=True))[..., None]
            return np.concatenate(
                [rng.normal(0, 0.1, (*counts.shape, units)), bias], axis=-1
            )

        embeddings = rng.normal(0, 0.05, (2 * reach, len(counts) + 1, units))
        weights = (
            embeddings,
            init_output_weights(grid.sum(axis=1)),
            init_output_weights(grid),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def flattened(self) -> np.ndarray:
        """Return all weights as a single flat array."""
        return np.concatenate([array.ravel() for array in self])

    def with_weights(self, flat: np.ndarray) -> WindowNetwork:
        """Return a network of the same shape with a copy of the given flattened weights."""
        chunks = np.split(
            flat.astype(np.float32), np.cumsum([array.size for array in self])
        )
        return WindowNetwork(
            *(chunk.reshape(array.shape) for chunk, array in zip(chunks, self))
        )

    def windows(self, texts: Sequence[np.ndarray]) -> Windows:
        """Build a context window for every token, in order. Windows never cross text boundaries."""
        radius = len(self.embeddings) // 2
        pad_token = self.embeddings.shape[1] - 1
        padding = np.full(radius, pad_token)
        chunks = [padding, *(chunk for text in texts for chunk in (text, padding))]
        stream = np.concatenate(chunks, dtype=np.int32)
        positions = np.flatnonzero(stream != pad_token)
        context = [
            stream.take(positions + shift)
            for shift in range(-radius, radius + 1)
            if shift
        ]
        return Windows(stream.take(positions), np.stack(context, axis=1))

    def log_probabilities(self, windows: Windows) -> np.ndarray:
        """Return the natural log-probability of each target token."""
        order = np.argsort(windows.tokens)
        rows, columns, _, row_scores, column_scores = self._forward(windows.take(order))
        window_idx = np.arange(len(order))
        probs = column_scores[columns, window_idx].astype(float) / column_scores.sum(
            axis=0
        )
        probs *= row_scores[rows, window_idx] / row_scores.sum(axis=0)
        result = np.empty(len(order))
        result[order] = np.log(np.maximum(probs, np.finfo(np.float32).tiny))
        return result

    def gradients(self, windows: Windows) -> list[np.ndarray]:
        """Return the gradient of the total negative log-likelihood for each weight array."""
        windows = windows.take(np.argsort(windows.tokens))
        rows, columns, hidden, d_row_logits, d_column_logits = self._forward(windows)
        for d_logits, targets in ((d_row_logits, rows), (d_column_logits, columns)):
            d_logits *= 1 / d_logits.sum(axis=0)
            d_logits[targets, np.arange(len(targets))] -= 1

        d_hidden = np.zeros_like(hidden)
        d_column_weights = np.zeros_like(self.column_weights)
        for row, group in _group_slices(rows):
            d_logits = d_column_logits[:, group]
            np.matmul(d_logits.T, self.column_weights[row], out=d_hidden[group])
            np.matmul(d_logits, hidden[group], out=d_column_weights[row])
        d_sums = d_row_logits.T @ self.row_weights[:, :-1]
        d_sums += d_hidden[:, :-1]
        d_sums *= 1 - np.square(hidden[:, :-1])

        d_embeddings = np.zeros_like(self.embeddings)
        flat_idx = np.arange(d_embeddings[0].size).reshape(d_embeddings[0].shape)
        for d_table, context_tokens in zip(d_embeddings, windows.context.T):
            np.add.at(
                d_table.ravel(),
                flat_idx.take(context_tokens, axis=0).ravel(),
                d_sums.ravel(),
            )
        return [d_embeddings, d_row_logits @ hidden, d_column_weights]

    def _forward(self, windows: Windows) -> tuple[np.ndarray, ...]:
        """Return target rows and columns, hidden activations, and both levels' unnormalized scores.

        Windows must be sorted by token so that those in the same grid row can share one matmul.
        """
        grid_size, hidden_size = self.row_weights.shape
        rows, columns = np.divmod(windows.tokens, grid_size)
        context_embeddings = map(
            partial(np.take, axis=0), self.embeddings, windows.context.T
        )
        sums = reduce(operator.iadd, context_embeddings)
        hidden = np.ones((len(rows), hidden_size), sums.dtype)
        hidden[:, :-1] = np.tanh(sums, out=sums)
        row_scores = _stable_exp(self.row_weights @ hidden.T)
        column_logits = np.empty((grid_size, len(columns)), sums.dtype)
        for row, group in _group_slices(rows):
            np.matmul(
                self.column_weights[row], hidden[group].T, out=column_logits[:, group]
            )
        return rows, columns, hidden, row_scores, _stable_exp(column_logits)


def _group_slices(sorted_values: np.ndarray) -> Iterator[tuple[int, slice]]:
    start = 0
    for value, count in enumerate(np.bincount(sorted_values).tolist()):
        if count:
            yield value, slice(start, start + count)
            start += count


def _stable_exp(logits: np.ndarray) -> np.ndarray:
    """Exponentiate in place, first subtracting each column's maximum if overflow is possible."""
    if logits.max(initial=0) > _MAX_SAFE_LOGIT:
        logits -= logits.max(axis=0)
    return np.exp(logits, out=logits)
