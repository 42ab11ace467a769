"""Tests for benchmark containment search, checked against a brute-force comparison."""

import random

from rxmart.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_benchmark_matches,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_near_duplicate,
    prose,
    table,
    with_clashing_columns,
    words,
)
from tests.support import assert_rows

ITEMS_SCHEMA = "item_id long, text string"


def shingles(text):
    tokens = text.split()
    return {tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)}


def test_matches_equal_brute_force(spark, either_path):
    rng = random.Random(0)
    items = [words(size, size) for size in (5, 6, 9, 14, 20, 21, 36, 37, 68, 69, 200)]
    docs = []
    for i in range(300):
        quotes = [
            make_near_duplicate(item, 1 + len(item) // 14, rng)
            for item in rng.sample(items, 2)
        ]
        docs.append(f"{quotes[0]} {prose(rng.randrange(400), -i - 1)} {quotes[1]}")
    benchmark_shingles = [shingles(" ".join(item)) for item in items]
    containments = [
        (doc_id, item_id, len(doc_shingles & item_shingles) / len(item_shingles))
        for doc_id, doc_shingles in enumerate(map(shingles, docs))
        for item_id, item_shingles in enumerate(benchmark_shingles)
    ]
    assert sum(0.7 < containment < 0.8 for *_, containment in containments) > 20

    benchmark_df = table(
        spark, ITEMS_SCHEMA, [(n, " ".join(item)) for n, item in enumerate(items)]
    )
    matches_df = find_benchmark_matches(
        table(spark, DOCUMENTS_SCHEMA, list(enumerate(docs))), benchmark_df
    )
    assert_rows(matches_df, *[row for row in containments if row[2] >= 0.8])


def test_handles_edge_case_rows_and_short_items(spark):
    question = "What is the café's price of 12 eggs in May?"
    items = [
        (1, question),
        (1, question),
        (2, None),
        (3, ""),
        (4, "Yes."),
        (5, "name three moons"),
    ]
    long_doc = f"{prose(100_000, 1)}\nWHAT is the CAFÉ’s price,\nof 12 eggs -- in may {prose(99, 2)}"
    rows = [
        (1, None),
        (2, ""),
        (None, question),
        (3, long_doc),
        (4, "Yes, name three"),
        (5, "moons"),
    ]
    rows += [(6, f"Name three moons! {question}")] * 2
    docs_df = with_clashing_columns(table(spark, DOCUMENTS_SCHEMA, rows))
    matches_df = find_benchmark_matches(
        docs_df, with_clashing_columns(table(spark, ITEMS_SCHEMA, items))
    )

    clean_ids = [None, 1, 2, 4, 5]
    assert_rows(
        contamination_report(docs_df, matches_df),
        (3, True, 1, 1, 1.0),
        *[(6, True, 2, 1, 1.0)] * 2,
        *[(doc_id, False, 0, None, 0.0) for doc_id in clean_ids],
    )
    clean_df = drop_contaminated(docs_df, matches_df)
    assert clean_df.columns == docs_df.columns
    assert_rows(clean_df.select("doc_id"), *zip(clean_ids))


def test_detects_benchmark_dump_and_ignores_shared_template(spark):
    items = [
        (n, f"which of the following is true of {prose(20, n)}") for n in range(2000)
    ]
    rows = [
        (0, "\n".join(text for _, text in items)),
        (1, "Which of the following is true of cats?"),
    ]
    matches_df = find_benchmark_matches(
        table(spark, DOCUMENTS_SCHEMA, rows), table(spark, ITEMS_SCHEMA, items)
    )
    assert_rows(matches_df, *[(0, item_id, 1.0) for item_id, _ in items])
