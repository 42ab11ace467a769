"""Substring deduplication: remove spans found in an earlier document, using seed-and-extend.

Each window of ``min_words`` words selects an anchor: the n-gram of half that length with the
smallest hash (winnowing; Schleimer, Wilkerson and Aiken, 2003). Identical windows select the same
anchor, so every duplicate span contains a seed. For each of its anchors, a document is joined only
to the earliest document with that anchor, and each seed is extended in both directions to a maximal
match.

Two later documents may share a longer match with each other than with the earliest one. Windows
that were seeded but not matched, a few at each end of a span, are therefore used as seeds in a
second pass. These need no extension, and the result is exact up to 64-bit hash collisions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_max,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    flatten,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from rxmart.llm.columns import WHITE_SPACE, utf8, word_count
from rxmart.llm.pairing import Document, compare_by_shard, shard_count, build_probes
from rxmart.llm.words import batch_by_bytes, iter_rows, ngram_hashes, word_hashes
from rxmart.operators.joins import join_summary, stage_lookup
from rxmart.scratch import stage, stage_and_observe

_WINDOW_BATCH_SIZE = 1 << 16


def remove_duplicate_spans(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every span of at least ``min_words`` words that also occurs in a smaller ``doc_id``.

    All rows are returned, with the spans removed from ``text`` and other columns unchanged.
    ``n_words`` is the original word count, ``n_removed`` is the number of words removed, and
    ``removed`` lists the maximal removed spans as word offsets ``start`` (0-based) and ``end``
    (exclusive). These three overwrite input columns of the same name. Whitespace between the
    remaining words is preserved.

    Duplicates are detected against the original input, and repeats within one document are kept. A
    null text stays null and has zero words. Rows with a null ``doc_id`` are excluded from matching.
    Rows that share a ``doc_id`` are processed independently and not matched against each other.
    """
    spans = _merge_spans(find_duplicate_spans(docs, min_words))
    spans = stage_lookup(spans, "stretches", entries=size("removed"))
    base_docs = docs.drop("n_words", "n_removed", "removed")
    join_condition = [
        base_docs["doc_id"] == spans["doc_id"],
        xxhash64("text") == spans["version"],
    ]
    with_spans = base_docs.join(spans, join_condition, "left").select(
        base_docs["*"], coalesce(spans["removed"], array()).alias("removed")
    )
    with_counts = with_spans.withColumns(
        {
            "n_words": word_count("text"),
            "n_removed": expr(
                "aggregate(removed, 0L, (sum, s) -> sum + s.end - s.start)"
            ),
        }
    )
    deduped_text = when(size("removed") > 0, _remove_spans(col("text"), col("removed")))
    return with_counts.withColumn("text", coalesce(deduped_text, "text"))


def find_duplicate_spans(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Find spans of at least ``min_words`` words that together cover all duplicate windows.

    Words ``start`` to ``end`` (exclusive) of ``doc_id`` also occur in ``earlier_id``. ``version``
    is a hash of the text that distinguishes rows with the same id.
    """
    if min_words < 1:
        raise ValueError(f"min_words must be positive, not {min_words}")
    texts = docs.where("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("version"),
        utf8("text").alias("text"),
    )
    pairs, total_bytes = _pair_with_earliest_docs(texts.drop("version"), min_words)
    num_shards = shard_count(docs.sparkSession, total_bytes)
    extended = compare_by_shard(
        build_probes(pairs, num_shards),
        texts.select("doc_id", struct("version", "text").alias("content")),
        num_shards,
        lambda content: _WinnowedText(
            *word_hashes([content["text"]]), min_words, content["version"]
        ),
        partial(_extend_seeds, min_words=min_words),
        "doc_id long, version long, earlier_id long, repeats array<struct<start: long, end: long>>,"
        " unmatched array<struct<start: long, anchor: long, words: long>>",
    )
    extended = stage(extended, "repeats")

    unmatched = extended.select("doc_id", "version", inline("unmatched"))
    boundary_matches = _with_earliest_doc(unmatched, ["anchor", "words"]).where(
        "earlier_id < doc_id"
    )
    return extended.select("doc_id", "version", "earlier_id", inline("repeats")).union(
        boundary_matches.select(
            "doc_id", "version", "earlier_id", "start", col("start") + min_words
        )
    )


class _WinnowedText:
    """A text's word hashes and seeds. Each seed covers a range of consecutive windows."""

    def __init__(
        self, words: np.ndarray, min_words: int, version: int | None = None
    ) -> None:
        self.version = version
        self.words = words
        self.window_count = max(len(self.words) - min_words + 1, 0)
        anchor_words = (min_words + 1) // 2
        ngrams = ngram_hashes(self.words, anchor_words).view(np.int64)
        anchor_positions = np.arange(self.window_count)
        for start in range(0, self.window_count, _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            anchor_positions[batch] += sliding_window_view(
                ngrams, min_words - anchor_words + 1
            )[batch].argmin(1)
        self.first_windows = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
        self.positions = anchor_positions[self.first_windows]
        self.anchors = ngrams[self.positions]


def _pair_with_earliest_docs(
    texts: DataFrame, min_words: int
) -> tuple[DataFrame, int | None]:
    """Pair each document ``b`` with the earliest document ``a`` for each of its shared anchors.

    If the earliest document contains a shared anchor more than once, it is paired with itself.
    """

    def winnow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_by_bytes(iter_rows(batches)):
            rows = []
            for (doc_id, text), words in zip(
                batch, word_hashes([text for _, text in batch])
            ):
                anchors, counts = np.unique(
                    _WinnowedText(words, min_words).anchors, return_counts=True
                )
                rows.append((doc_id, len(text), anchors, counts))
            columns = [pa.array(column) for column in zip(*rows)]
            yield pa.record_batch(columns, ["doc_id", "bytes", "anchor", "places"])

    schema = "doc_id long, bytes long, anchor array<long>, places array<long>"
    winnowed, total_bytes = stage_and_observe(
        texts.mapInArrow(winnow, schema), "seeds", F.sum("bytes")
    )
    seeds = winnowed.select("doc_id", inline(arrays_zip("anchor", "places")))
    joined = _with_earliest_doc(seeds, ["anchor"]).where(
        "earlier_id < doc_id OR places > 1"
    )
    return joined.selectExpr("earlier_id AS a", "doc_id AS b"), total_bytes


def _with_earliest_doc(seeds: DataFrame, key_cols: list[str]) -> DataFrame:
    """Keep seeds that occur in multiple documents, and add the smallest id as ``earlier_id``."""
    id_ranges = seeds.groupBy(*key_cols).agg(
        F.min("doc_id").alias("earlier_id"), F.max("doc_id").alias("last_id")
    )
    return join_summary(
        seeds, id_ranges.where("earlier_id < last_id").drop("last_id"), key_cols
    )


def _extend_seeds(
    visitor: Document, partners: list[Document], min_words: int
) -> Iterator[tuple]:
    """Yield each partner's maximal matches with ``visitor`` and its unmatched seeded windows."""
    earlier_id, earlier = visitor
    if not earlier.window_count:
        return
    anchors, first_indices, counts = np.unique(
        earlier.anchors, return_index=True, return_counts=True
    )
    for doc_id, later in partners:
        bounds = np.append(later.first_windows, later.window_count)
        anchor_indices = np.minimum(
            anchors.searchsorted(later.anchors), len(anchors) - 1
        )
        is_seed = anchors[anchor_indices] == later.anchors
        is_matched = np.zeros(later.window_count, bool)
        spans = []
        if doc_id == earlier_id:
            # Extension only uses an anchor's first occurrence, so the others must be emitted too.
            is_seed &= counts[anchor_indices] > 1
        else:
            for seed in np.flatnonzero(is_seed):
                if is_matched[bounds[seed] : bounds[seed + 1]].all():
                    continue
                later_pos = int(later.positions[seed])
                earlier_pos = earlier.positions[first_indices[anchor_indices[seed]]]
                start = later_pos - _common_prefix_length(
                    later.words[:later_pos][::-1], earlier.words[:earlier_pos][::-1]
                )
                end = later_pos + _common_prefix_length(
                    later.words[later_pos:], earlier.words[earlier_pos:]
                )
                if end - start >= min_words:
                    spans.append((start, end))
                    is_matched[start : end - min_words + 1] = True

        seed_by_window = np.repeat(np.arange(len(is_seed)), np.diff(bounds))
        remaining = np.flatnonzero(is_seed[seed_by_window] & ~is_matched)
        unmatched = []
        if len(remaining):
            window_hashes = ngram_hashes(
                later.words[remaining[0] : remaining[-1] + min_words], min_words
            )
            columns = (
                remaining,
                later.anchors[seed_by_window[remaining]],
                window_hashes.view(np.int64)[remaining - remaining[0]],
            )
            unmatched = list(zip(*(column.tolist() for column in columns)))
        yield doc_id, later.version, earlier_id, spans, unmatched


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the common prefix length of two arrays, in time proportional to that length."""
    limit, start = min(len(left), len(right)), 0
    while start < limit:
        end = min(4 * start + 256, limit)
        mismatches = left[start:end] != right[start:end]
        if mismatches.any():
            return start + int(mismatches.argmax())
        start = end
    return limit


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent spans into the sorted array ``removed``."""
    window = Window.partitionBy("doc_id", "version").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("stretch", count_if("after_gap").over(window))
        .groupBy("doc_id", "version", "stretch")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "words"
            )
        )
        .groupBy("doc_id", "version")
        .agg(sort_array(collect_list("words")).alias("removed"))
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove word spans with their trailing whitespace (leading, for a span that ends the text)."""

    def rebuild_text(words: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(words))
        segments = zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        leading_whitespace = regexp_extract(text, f"[{WHITE_SPACE}]*", 0)
        result = concat(leading_whitespace, array_join(flatten(segments), ""))
        is_suffix_removed = array_max(starts) == size(words)
        return when(is_suffix_removed, rtrim(result, lit(WHITE_SPACE))).otherwise(
            result
        )

    # Bind the words to a lambda argument so the text is split once rather than once per span.
    spaced_words = regexp_extract_all(
        text, lit(f"[^{WHITE_SPACE}]+[{WHITE_SPACE}]*"), 0
    )
    return transform(array(spaced_words), rebuild_text)[0]
