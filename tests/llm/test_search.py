"""Tests for MaxScore top-k search against brute-force pairwise scoring."""

import random

import numpy as np
import pyarrow as pa
import pytest

from rxmart.llm import jobs, search
from tests.llm.support import table, with_clashing_columns
from tests.support import assert_rows

SCHEMA = "vec_id long, terms array<long>, weights array<long>"


@pytest.mark.parametrize("kind", ["dense", "sparse"])
def test_result_matches_brute_force(spark, kind):
    rng = random.Random(kind)
    vectors = {}
    for vec_id in range(-50, 350):
        sparse_terms = rng.sample(range(60), rng.randrange(6))
        terms = range(12) if kind == "dense" else sparse_terms
        vectors[vec_id] = {term: rng.randint(-3, 4) for term in terms}
    vectors.update(dict.fromkeys(range(0, 350, 3), vectors[1]))

    expected = []
    for query_id in range(-50, 350, 10):
        scores = [
            (
                -sum(
                    weight * candidate.get(term, 0)
                    for term, weight in vectors[query_id].items()
                ),
                vec_id,
            )
            for vec_id, candidate in vectors.items()
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, v, -s)
            for rank, (s, v) in enumerate(sorted(scores)[:7], start=1)
        ]
    corpus = table(
        spark,
        SCHEMA,
        [(n, list(vector), list(vector.values())) for n, vector in vectors.items()],
    )
    queries = corpus.where("vec_id % 10 = 0")
    assert_rows(
        search.top_k_search(queries, corpus, 7, True, postings_per_task=400), *expected
    )


def test_low_impact_term_postings_are_not_traversed(monkeypatch):
    rows = [
        {"vec_id": n, "terms": [0, 1 + n % 100], "weights": [1, 50]}
        for n in range(1000)
    ]
    traversed_sizes = []
    original_traverse = search._Postings.traverse

    def traverse_spy(postings, scores, factor):
        traversed_sizes.append(len(postings.rows))
        original_traverse(postings, scores, factor)

    monkeypatch.setattr(search._Postings, "traverse", traverse_spy)
    ids, scores = search._InvertedIndex(pa.Table.from_pylist(rows)).best(
        np.array([0, 8]), np.array([1, 1]), 3
    )
    assert (list(ids), list(scores), traversed_sizes) == ([7, 107, 207], [51] * 3, [10])


def test_handles_edge_cases(spark):
    rows = [
        (1, [0], [2]),
        (1, [0], [2]),
        (None, [0], [9]),
        (2, None, [9]),
        (3, [0], [None]),
    ]
    rows += [(4, [], []), (5, list(range(20_000)), [-1] * 20_000)]
    corpus = with_clashing_columns(table(spark, SCHEMA, rows))
    result = search.top_k_search(corpus.where("vec_id < 4"), corpus, 5)
    assert_rows(result, (1, 1, 1, 4), (1, 2, 4, 0), (1, 3, 5, -2))


def test_excludes_non_finite_vectors(spark, tmp_path):
    rows = [
        (0, [1, -0.001]),
        (1, [0.5, 0.5]),
        (50, None),
        (100, [None, 1]),
        (150, [float("nan"), 1]),
    ]
    rows += [(2, [float("inf"), 1]), (3, [1, float("-inf")])]
    embeddings = table(spark, "vec_id long, embedding array<float>", rows)
    embeddings.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert_rows(jobs.nearest_vectors(spark, str(tmp_path)), (0, 1, 1, 256 * 128 - 128))
