"""Tests for source mixing by weighted fair queueing."""

import random

import pytest
from pyspark.sql.functions import length

from rxmart.llm.mixing import cyclic_weights, measure_documents, plan_mix
from tests.llm.support import prose, table, with_clashing_columns
from tests.support import assert_rows, collect_rows

SCHEMA = "doc_id long, text string, source string"


def corpus():
    """Return rows for sources of 6,000, 300, 1,000 and 4,700 words, with weights 1, 2, 3 and 1."""
    sources = ["B"] * 600 + ["a"] * 30 + ["é"] * 100 + [None] * 470
    return [(n, "word " * (5, 15)[n % 2], source) for n, source in enumerate(sources)]


def test_redistributes_unused_budget_of_capped_sources(spark, either_path):
    docs_df = table(spark, SCHEMA, corpus())
    sizes_df = measure_documents(docs_df)
    mix = plan_mix(sizes_df, cyclic_weights(sizes_df))
    usage = mix.usage().toPandas().fillna({"source": "none"})
    targets = {"B": 4050, "a": 900, "é": 3000, "none": 4050}

    assert dict(usage.groupby("source").target.max()) == pytest.approx(targets)
    assert dict(usage.groupby("source").taken.sum()) == pytest.approx(targets, abs=15)
    epoch_counts = (usage.taken / usage["size"]).groupby(usage.source).agg(set)
    assert dict(epoch_counts) == {"B": {0, 1}, "a": {3}, "é": {3}, "none": {0, 1}}

    stream = mix.stream(docs_df).toPandas().fillna({"source": "none"})
    stream["size"] = stream.text.str.count("word")
    assert list(stream.position) == list(stream["size"].cumsum() - stream["size"])
    assert stream.position.max() < 12_000 <= stream["size"].sum()
    first_third = stream[stream.position < 4000].groupby("source")["size"].sum()
    assert dict(first_third * 3) == pytest.approx(targets, abs=60)
    assert not stream[stream.source == "B"].doc_id.is_monotonic_increasing


def test_plan_depends_on_seed_not_row_order(spark):
    weights_df = table(
        spark, "source string, weight double", [("B", 1), (None, 3), ("a", 0), ("z", 9)]
    )

    def build_schedule(rows, seed):
        mix = plan_mix(
            measure_documents(table(spark, SCHEMA, rows)), weights_df, 2000, seed=seed
        )
        return sorted(collect_rows(mix.schedule, "position", "doc_id"))

    rows = corpus()
    schedule = build_schedule(rows, 0)
    assert (
        schedule
        == build_schedule(random.Random(0).sample(rows, len(rows)), 0)
        != build_schedule(rows, 1)
    )
    assert {rows[doc_id][2] for _, doc_id in schedule} == {"B", None}


def test_long_documents_do_not_starve_their_source(spark):
    rows = [(n, "word " * 10, ("books", "notes")[n % 2]) for n in range(400)]
    rows += [(n, "word " * 5000, "books") for n in range(400, 440)]
    weights_df = table(
        spark, "source string, weight double", [("books", 1), ("notes", 1)]
    )
    mix = plan_mix(
        measure_documents(table(spark, SCHEMA, rows)), weights_df, budget=2000
    )
    assert_rows(
        mix.usage().groupBy("source").sum("taken"), ("books", 1000), ("notes", 1000)
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "s"),
        (2, "\t ", "blank"),
        (None, "no id", "s"),
        (3, prose(100_000, 0), "s"),
    ]
    rows += [(4, "a\xa0b c", "s"), (4, "a\xa0b c", "s"), (4, "short", "s")]
    docs_df = with_clashing_columns(table(spark, SCHEMA, rows))
    sizes_df = measure_documents(docs_df)
    mix = plan_mix(sizes_df, cyclic_weights(sizes_df))
    assert_rows(
        mix.usage().drop("source"),
        (1, 0, 100_002, 100_002.0, 0),
        (2, 0, 0, 0.0, 0),
        (3, 100_000, 100_002, 100_002.0, 100_000),
        (4, 2, 100_002, 100_002.0, 2),
    )
    stream_df = mix.stream(docs_df).select("doc_id", length("text"), "epoch", "size")
    assert_rows(stream_df, (3, len(rows[3][1]), 0, "x"), (4, 5, 0, "x"))
