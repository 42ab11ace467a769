"""Item co-occurrence counts, computed without exploding each basket into pairs."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rxmart.operators.aggregation import sum_by


def cooccurrence_counts(
    df: DataFrame, column: str, tile_size: int = 1024, baskets_per_block: int = 200_000
) -> DataFrame:
    """Count the ``baskets`` containing each pair of items, where ``item_a <= item_b``.

    ``column`` is an array of distinct strings. An item paired with itself gives its own count.

    With baskets as the rows of a binary matrix X, the counts are the entries of ``X.T @ X``. Each
    task multiplies tiles of ``tile_size`` baskets by ``tile_size`` items, so its memory and compute
    cost do not depend on basket size. Two item tiles are multiplied only over the baskets with
    items in both. Each task emits one partial count per pair and block.
    """

    def count_block(baskets: pa.ListArray) -> Iterator[pa.RecordBatch]:
        entries = baskets.flatten()
        items = entries.unique().sort()
        basket_ids = pc.list_parent_indices(baskets).to_numpy()
        tile_ids, tile_offsets = np.divmod(
            pc.index_in(entries, items).to_numpy(), tile_size
        )
        tiles = [
            np.flatnonzero(tile_ids == i) for i in range(-(-len(items) // tile_size))
        ]
        tile_baskets = [np.unique(basket_ids[indices]) for indices in tiles]

        def iter_tiles(i: int, ids: np.ndarray) -> Iterator[np.ndarray]:
            indices = tiles[i][np.isin(basket_ids[tiles[i]], ids)]
            rows = ids.searchsorted(basket_ids[indices])
            cols = tile_offsets[indices]
            for start in range(0, len(ids), tile_size):
                chunk = slice(*np.searchsorted(rows, [start, start + tile_size]))
                shape = min(tile_size, len(ids) - start), min(
                    tile_size, len(items) - i * tile_size
                )
                matrix = np.zeros(shape, np.float32)
                matrix[rows[chunk] - start, cols[chunk]] = 1
                yield matrix

        for left, right in combinations_with_replacement(range(len(tiles)), 2):
            shared = np.intersect1d(
                tile_baskets[left], tile_baskets[right], assume_unique=True
            )
            if not len(shared):
                continue
            if left == right:
                counts = np.triu(sum(x.T @ x for x in iter_tiles(left, shared)))
            else:
                counts = sum(
                    x.T @ y
                    for x, y in zip(iter_tiles(left, shared), iter_tiles(right, shared))
                )
            a, b = np.nonzero(counts)
            pairs = [
                items.take(a + left * tile_size),
                items.take(b + right * tile_size),
            ]
            yield pa.RecordBatch.from_arrays(
                [*pairs, counts[a, b].astype(np.int64)], ["item_a", "item_b", "baskets"]
            )

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = []
        for batch in batches:
            block.append(batch.column(0))
            if sum(map(len, block)) >= baskets_per_block:
                yield from count_block(pa.concat_arrays(block))
                block = []
        if block:
            yield from count_block(pa.concat_arrays(block))

    if baskets_per_block > 2**23:
        raise ValueError("larger blocks can't be counted exactly in 32-bit floats")
    partial_df = df.select(column).mapInArrow(
        count_pairs, "item_a string, item_b string, baskets long"
    )
    return sum_by(partial_df, ["item_a", "item_b"], ["baskets"])
