"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rxmart.llm.jaccard import JaccardJoin, drop_near_duplicates
from rxmart.llm.partenum import PartEnum
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_near_duplicate,
    prose,
    table,
    with_clashing_columns,
    words,
)
from tests.support import assert_rows, collect_rows
from tests.support import settings as session_settings


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width, 0) + 1)
        if tokens
    }


def brute_force_similar_pairs(sets, percent):
    pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    ]
    return [pair for pair in pairs if pair[3] and 100 * pair[2] >= percent * pair[3]]


def make_clustered_texts():
    """Generate near-threshold clusters, a transitive chain, shared boilerplate and short texts."""
    rng = random.Random(1)
    texts = []
    for size, copies in [
        (8, 12),
        (33, 30),
        (66, 3),
        (67, 60),
        (130, 80),
        (258, 2),
        (520, 25),
    ]:
        base = words(size, size)
        texts += [
            make_near_duplicate(base, rng.randrange(2 + size // 22), rng)
            for _ in range(copies)
        ]
    chain = words(400, "chain")
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        f"{prose(80, 'licence')} {prose(length, length)}" for length in range(1, 45)
    ]
    texts += [
        "a",
        "A",
        "a b",
        "a\tB\n",
        "b a",
        "a b c d",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "percent", "is_large"), [(4, 85, False), (5, 80, True)]
)
def test_components_and_pairs_equal_brute_force(
    spark, request, width, percent, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    texts = dict(enumerate(make_clustered_texts(), start=-20))
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    pairs = brute_force_similar_pairs(shingle_sets, percent)
    components = {doc_id: {doc_id} for doc_id in texts}
    for a, b, *_ in pairs:
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )

    # Split each signature bucket across many Arrow batches, as happens with a large corpus.
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1}):
        join = JaccardJoin(
            table(spark, DOCUMENTS_SCHEMA, list(texts.items())), width, percent
        )
    assert_rows(
        join.components(),
        *[(n, len(shingle_sets[n]), min(components[n])) for n in texts],
    )
    first_ids = {text: doc_id for doc_id, text in reversed(texts.items())}
    assert_rows(
        join.members(), *[(doc_id, first_ids[text]) for doc_id, text in texts.items()]
    )
    assert_rows(
        join.links(),
        *[pair for pair in pairs if set(pair[:2]) <= set(first_ids.values())],
    )


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.integers(1, 3000), st.integers(40, 100), st.floats(0, 1), st.integers(0, 2**32)
)
def test_sets_at_the_threshold_share_enough_signatures(overlap, percent, split, seed):
    extra = overlap * 100 // percent - overlap
    features = np.random.default_rng(seed).integers(
        2**64, size=overlap + extra, dtype=np.uint64
    )
    left = features[: overlap + int(extra * split)]
    right = features[int(extra * split) :]
    scheme = PartEnum(percent)
    band = max(len(left), len(right)).bit_length()
    num_shared = np.sum(scheme.signatures(left, band) == scheme.signatures(right, band))
    for size in (len(left), len(right)):
        assert band in scheme.bands(size)
        assert num_shared >= scheme.least_shared(size, band) >= 1


def test_handles_edge_case_rows(spark):
    long_doc = prose(200_000, "long")
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, long_doc),
        (6, f"{long_doc} end"),
        (None, long_doc),
    ]
    rows += [
        (7, "same row"),
        (7, "same row"),
        (8, "SAME  row"),
        (9, "one text"),
        (9, "or another"),
    ]
    docs_df = with_clashing_columns(table(spark, DOCUMENTS_SCHEMA, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id"), *[(n,) for n, _ in rows if n not in (6, 8)]
    )


def test_comparison_count_is_linear_in_cluster_size(spark, monkeypatch):
    comparisons = []
    original_verify = JaccardJoin._verify

    def verify_spy(join, candidates_df):
        comparisons.extend(
            len(ids) for (ids,) in collect_rows(candidates_df, "partners")
        )
        return original_verify(join, candidates_df)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    rows = [(n, f"{prose(300, 'base')} tail{n}") for n in range(1000)]
    components_df = JaccardJoin(table(spark, DOCUMENTS_SCHEMA, rows)).components()
    assert_rows(components_df.select("component_id").distinct(), (0,))
    assert sum(comparisons) < 5 * len(rows)
