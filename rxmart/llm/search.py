"""Exact top-k inner product search using MaxScore (Turtle and Flood, 1995).

The corpus is partitioned into shards and the queries into blocks, both of bounded size, and each
task runs one query block against one shard's inverted index. Every query term has an upper bound on
its score contribution. The lowest-impact terms, whose bounds sum to less than the current k-th best
score, are non-essential: their posting lists are not traversed, only probed for the remaining
candidates. The per-shard results are then merged for each query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    exists,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from rxmart.operators.aggregation import dedupe_by_key
from rxmart.operators.ranking import top_n_per_group
from rxmart.scratch import stage_and_observe


def top_k_search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    skip_own: bool = False,
    postings_per_task: int = 1 << 20,
) -> DataFrame:
    """Return the top ``k`` inner products per ``query_id`` as ``rank``, ``vec_id`` and ``score``.

    Both DataFrames have a ``vec_id`` and equal-length arrays of distinct ``terms`` and their
    ``weights``, all integers. Weights may be negative, and missing terms have weight 0, so an empty
    vector scores 0 against everything. Ranks start at 1 and ties go to the smaller id. With
    ``skip_own``, a query's own id is excluded from its results.

    Rows containing any null are dropped. Rows are deduplicated by id, keeping the first when ordered
    by terms and weights. Weights that could overflow a 64-bit score raise an error.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    corpus, num_shards = _stage_vectors(corpus, postings_per_task)
    queries, num_blocks = _stage_vectors(queries, postings_per_task)
    num_blocks = max(
        num_blocks,
        math.ceil(corpus.sparkSession.sparkContext.defaultParallelism / num_shards),
    )

    def assign_tiles(
        vectors: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        assigned = vectors.withColumn(
            partition_col, pmod(xxhash64("vec_id"), lit(num_partitions))
        )
        assigned = assigned.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        tile = col("shard").cast("long") * num_blocks + col("block")
        return assigned.select(
            tile.alias("tile"),
            lit(partition_col == "block").alias("is_query"),
            *vectors,
        )

    def search_tile(tile: pa.Table) -> pa.Table:
        index = _InvertedIndex(tile.filter(~tile["is_query"].to_numpy()))
        results = [np.empty((3, 0), np.int64)]
        for query_id, terms, weights in _SparseVectors(tile.filter(tile["is_query"])):
            ids, scores = index.best(terms, weights, k + skip_own)
            hits = np.stack([np.full(len(ids), query_id), ids, scores])
            results.append(hits[:, ids != query_id] if skip_own else hits)
        return pa.table(
            list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
        )

    tiles = assign_tiles(corpus, "shard", num_shards, "block", num_blocks).union(
        assign_tiles(queries, "block", num_blocks, "shard", num_shards)
    )
    hits = tiles.groupBy("tile").applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    ranked = top_n_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _stage_vectors(vectors: DataFrame, postings_per_task: int) -> tuple[DataFrame, int]:
    """Stage the valid, deduplicated vectors and return them with the required partition count."""
    array_cols = [col(name).cast("array<long>") for name in ("terms", "weights")]
    valid = vectors.select(col("vec_id").cast("long"), *array_cols).dropna()
    valid = valid.where(~exists(concat("terms", "weights"), isnull))
    valid = dedupe_by_key(valid, ["vec_id"])
    staged, num_postings = stage_and_observe(valid, "vectors", F.sum(size("terms") + 1))
    return staged, max(1, math.ceil((num_postings or 0) / postings_per_task))


class _SparseVectors:
    """Sparse vectors in compressed sparse row (CSR) format, sorted by id."""

    def __init__(self, table: pa.Table) -> None:
        table = table.sort_by("vec_id")
        terms = table["terms"].combine_chunks()
        weights = table["weights"].combine_chunks()
        if not terms.value_lengths().equals(weights.value_lengths()):
            raise ValueError("each vector needs as many weights as terms")
        self.ids = table["vec_id"].to_numpy()
        self.offsets = np.append(0, terms.value_lengths().to_numpy().cumsum())
        self.terms = terms.flatten().to_numpy()
        self.weights = weights.flatten().to_numpy()

    def __getitem__(self, row: int) -> tuple[int, np.ndarray, np.ndarray]:
        row_slice = slice(self.offsets[row], self.offsets[row + 1])
        return self.ids[row], self.terms[row_slice], self.weights[row_slice]


class _Postings:
    """Posting list for one term: ascending row indices and the term's weight in each row."""

    def __init__(self, rows: np.ndarray, weights: np.ndarray, shard_size: int) -> None:
        self.rows = rows
        self.weights = weights
        self.is_in_all = len(rows) == shard_size
        self.lowest = min(int(weights.min()), 0)
        self.highest = max(int(weights.max()), 0)

    def bound(self, query_weight: int) -> int:
        """Return the upper bound on this term's score contribution."""
        return max(query_weight * self.lowest, query_weight * self.highest)

    def traverse(self, scores: np.ndarray, query_weight: int) -> None:
        """Add this term's contribution to the score of every row that contains it."""
        scores[slice(None) if self.is_in_all else self.rows] += (
            query_weight * self.weights
        )

    def probe(self, rows: np.ndarray) -> np.ndarray:
        """Look up this term's weight in each of ``rows``, returning 0 where it is absent."""
        if self.is_in_all:
            return self.weights[rows]
        indices = np.minimum(self.rows.searchsorted(rows), len(self.rows) - 1)
        return np.where(self.rows[indices] == rows, self.weights[indices], 0)


class _InvertedIndex:
    """In-memory inverted index over sparse vectors."""

    def __init__(self, table: pa.Table) -> None:
        self._vectors = vectors = _SparseVectors(table)
        rows = np.repeat(np.arange(len(table)), np.diff(vectors.offsets))
        term_order = np.argsort(vectors.terms, kind="stable")
        terms, starts = np.unique(vectors.terms[term_order], return_index=True)
        self._postings = {
            term: _Postings(rows[indices], vectors.weights[indices], len(table))
            for term, indices in zip(terms.tolist(), np.split(term_order, starts[1:]))
        }

    def best(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` rows for a query."""
        query = dict(zip(terms.tolist(), weights.tolist()))
        posting_lists = [
            (self._postings[term], query[term])
            for term in query
            if term in self._postings
        ]
        if (
            sum(
                abs(query_weight) * (postings.highest - postings.lowest)
                for postings, query_weight in posting_lists
            )
            >= 2**63
        ):
            raise OverflowError("these weights could give scores beyond 64 bits")
        posting_lists.sort(key=lambda entry: entry[0].bound(entry[1]))
        remaining_bound = sum(
            postings.bound(query_weight) for postings, query_weight in posting_lists
        )
        scores = np.zeros(len(self._vectors.ids), np.int64)

        def traverse_until_below(cutoff: float) -> None:
            nonlocal remaining_bound
            while posting_lists and remaining_bound >= cutoff:
                postings, query_weight = posting_lists.pop()
                postings.traverse(scores, query_weight)
                remaining_bound -= postings.bound(query_weight)

        # After the highest-impact terms, fully score the top rows to set the pruning threshold.
        traverse_until_below(remaining_bound / 2)
        top_rows = (
            np.argpartition(scores, -k)[-k:] if len(scores) > k else range(len(scores))
        )
        threshold = min((self._score(row, query) for row in top_rows), default=0)
        traverse_until_below(threshold)

        rows = np.flatnonzero(scores >= threshold - remaining_bound)
        scores = scores[rows]
        for postings, query_weight in reversed(posting_lists):
            scores += query_weight * postings.probe(rows)
            remaining_bound -= postings.bound(query_weight)
            candidates = np.flatnonzero(scores >= threshold - remaining_bound)
            rows, scores = rows[candidates], scores[candidates]
        top_k = np.argsort(-scores, kind="stable")[:k]
        return self._vectors.ids[rows[top_k]], scores[top_k]

    def _score(self, row: int, query: dict[int, int]) -> int:
        _, terms, weights = self._vectors[row]
        return sum(
            query.get(term, 0) * weight
            for term, weight in zip(terms.tolist(), weights.tolist())
        )
