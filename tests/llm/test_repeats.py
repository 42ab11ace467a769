"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random

import pytest

from rxmart.llm.repeats import remove_duplicate_spans
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_near_duplicate,
    prose,
    table,
    with_clashing_columns,
    words,
)
from tests.support import assert_rows, collect_rows


def brute_force(texts, width):
    seen, results = set(), []
    for text in texts:
        tokens = text.split()
        windows = [
            tuple(tokens[pos : pos + width]) for pos in range(len(tokens) - width + 1)
        ]
        removed = {
            pos + i
            for pos, window in enumerate(windows)
            if window in seen
            for i in range(width)
        }
        results.append(
            (
                len(tokens),
                len(removed),
                [word for pos, word in enumerate(tokens) if pos not in removed],
            )
        )
        seen.update(windows)
    return results


def make_overlapping_texts(width):
    """Generate overlapping excerpts, near-duplicates and texts with two or three distinct words."""
    rng = random.Random(width)
    source = words(12 * width, "source")
    texts = []
    for i in range(120):
        start = rng.randrange(10 * width)
        length = rng.randrange(width // 2, 2 * width)
        excerpt = " ".join(source[start : start + length])
        texts.append(f"{prose(rng.randrange(width), i)} {excerpt} " * (1 + i % 2))
    texts += [
        make_near_duplicate(words(5 * width, "copied"), 4, rng) for _ in range(40)
    ]
    for _ in range(60):
        count = rng.randrange(4 * width)
        texts.append(" ".join(rng.choices("ab", [width, 2], k=count)))
    texts += [
        "x y z " * repeats for repeats in (width // 3, 2 * width, width, 3 * width)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "is_large"), [(50, False), (7, True)])
def test_result_matches_brute_force(spark, request, width, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    texts = make_overlapping_texts(width)
    result = remove_duplicate_spans(
        table(spark, DOCUMENTS_SCHEMA, list(enumerate(texts))), width
    )
    rows = sorted(collect_rows(result, "doc_id", "n_words", "n_removed", "text"))
    assert [
        (n_words, n_removed, text.split()) for _, n_words, n_removed, text in rows
    ] == brute_force(texts, width)


def test_handles_edge_cases_and_whitespace(spark):
    passage = prose(50, "passage")
    long_text = prose(150_000, "long")
    prefix = passage.rpartition(" ")[0]
    cases = [
        (None, passage, passage, 50, []),
        (1, None, None, 0, []),
        (2, "", "", 0, []),
        (3, f"{passage}\n{passage}", f"{passage}\n{passage}", 100, []),
        (
            4,
            f" é\t\tb\n{passage.replace(' ', '  ')} c\n\nd ",
            " é\t\tb\nc\n\nd ",
            54,
            [(2, 52)],
        ),
        (5, f"{prefix} other", f"{prefix} other", 50, []),
        (6, passage.upper(), passage.upper(), 50, []),
        (7, f"start\n{passage}\n", "start", 51, [(1, 51)]),
        (7, f"start\n{passage}\n", "start", 51, [(1, 51)]),
        (7, "another text under this id", "another text under this id", 5, []),
        (8, long_text, long_text, 150_000, []),
        (9, long_text, "", 150_000, [(0, 150_000)]),
    ]
    docs = with_clashing_columns(
        table(spark, DOCUMENTS_SCHEMA, [case[:2] for case in cases])
    )
    result = remove_duplicate_spans(docs).selectExpr(
        "doc_id", "text", "n_words", "string(removed)", "version"
    )
    to_braces = str.maketrans("()", "{}")
    expected = [
        (doc_id, text, n_words, str(spans).translate(to_braces), "x")
        for doc_id, _, text, n_words, spans in cases
    ]
    assert_rows(result, *expected)
