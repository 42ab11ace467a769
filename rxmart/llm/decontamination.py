"""Benchmark decontamination: find short items in long documents with MinHash containment search.

The Jaccard similarity between a question and a book that quotes it is near zero, so only the item
is sketched, using its smallest shingle hashes. The fraction of the sketch found in a document
estimates the item's containment. Items are partitioned by size, as in LSH Ensemble (Zhu et al.,
2016). Each partition's sketch size exceeds the number of missing shingles allowed for its largest
item, so there are no false negatives. Documents probe only with hashes small enough to appear in a
sketch. Candidates are verified against the actual shingles. Only Spark built-in functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    lower,
    regexp_extract_all,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from rxmart.operators.joins import join_skewed, join_summary, stage_lookup
from rxmart.operators.projection import with_column_evaluated_once
from rxmart.scratch import stage

# Hashes added to the minimum sketch size, so a common phrase alone doesn't produce a candidate.
_EXTRA_SKETCH_HASHES = 4


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 5,
    percent: int = 80,
    min_words: int = 3,
) -> DataFrame:
    """Return the ``(doc_id, item_id)`` pairs with at least ``percent`` % containment.

    ``containment`` is the fraction of the item's shingles found in the document. Text is lowercased
    and tokenized into runs of letters, marks and digits, so punctuation and layout are ignored.
    Items with fewer than ``width`` words must match in full. Items with fewer than ``min_words``
    are too short to indicate leakage and never match, nor do null texts or rows with a null
    ``doc_id``. Rows with the same id are matched separately, and the highest containment is kept.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be from 1 to 100, not {percent}")
    shingles = stage(_item_shingles(benchmark, width, percent, min_words), "shingles")
    sketches = stage(_build_sketches(shingles), "sketches")
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text")

    # Collects at most ``width`` rows, and only one unless some items are shorter than a shingle.
    cutoffs = sketches.groupBy("width").agg(F.max("hash")).collect() or [(width, 0)]
    match_dfs = []
    for shingle_width, cutoff in cutoffs:
        width_filter = col("width") == shingle_width
        candidates = _find_candidates(
            texts, sketches.where(width_filter), shingle_width, cutoff
        )
        match_dfs.append(
            _verify(texts, candidates, shingles.where(width_filter), shingle_width)
        )
    matches = reduce(DataFrame.union, match_dfs).groupBy("doc_id", "item_id")
    return matches.agg(F.max("containment").alias("containment"))


def contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Flag whether each row's ``doc_id`` is ``contaminated`` per ``find_benchmark_matches``.

    ``n_items`` is the number of matched items, and ``item_id`` is the one with the highest
    ``containment``, with ties broken by smallest id. Clean documents get a null ``item_id`` and a
    containment of 0.
    """
    top_item = F.min(struct(-col("containment"), "item_id"))["item_id"]
    doc_summary = matches.groupBy("doc_id").agg(
        count("*").alias("n_items"),
        top_item.alias("item_id"),
        F.max("containment").alias("highest"),
    )
    return (
        docs.select("doc_id")
        .join(doc_summary, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "nvl(n_items, 0) AS n_items",
            "item_id",
            "nvl(highest, 0D) AS containment",
        )
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` was matched by ``find_benchmark_matches``, keeping all columns."""
    contaminated_ids = stage_lookup(matches.select("doc_id").distinct(), "leaked")
    return docs.join(contaminated_ids, "doc_id", "left_anti")


def _tokenize(text_col: str) -> Column:
    return regexp_extract_all(lower(text_col), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _explode_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Explode ``text`` into one row per ``width``-word shingle (``run``) with its ``hash``."""
    n_shingles = greatest(F.size("words") - width + 1, lit(0))
    ngrams = arrays_zip(
        *[F.slice("words", 1 + i, n_shingles).alias(f"w{i}") for i in range(width)]
    )
    exploded = texts.withColumn("words", _tokenize("text")).withColumn(
        "run", explode(ngrams)
    )
    return exploded.drop("text", "words").withColumn("hash", xxhash64("run"))


def _item_shingles(
    benchmark: DataFrame, width: int, percent: int, min_words: int
) -> DataFrame:
    """Return each distinct ``item``'s shingles, shingle count and allowed misses (``may_lack``)."""

    def get_max_missing(size: Column) -> Column:
        return floor(size.cast("long") * (100 - percent) / 100)

    shingle_width = least(F.size("words"), lit(width))
    starts = sequence(lit(1), F.size("words") - shingle_width + 1)
    ngrams = array_distinct(
        transform(starts, lambda start: F.slice("words", start, shingle_width))
    )
    size_upper_bound = F.pow(lit(2), ceil(log2(F.size("runs"))))
    items = benchmark.select("item_id", _tokenize("text").alias("words")).distinct()
    items = items.where(F.size("words") >= max(min_words, 1))
    shingles = with_column_evaluated_once(items, "runs", ngrams).select(
        "item_id",
        xxhash64("item_id", "words").alias("item"),
        shingle_width.alias("width"),
        F.size("runs").alias("size"),
        get_max_missing(F.size("runs")).alias("may_lack"),
        least(
            get_max_missing(size_upper_bound) + _EXTRA_SKETCH_HASHES, F.size("runs")
        ).alias("sketch_size"),
        "runs",
    )
    # An array of words has the same hash as the equivalent struct used for document shingles.
    shingles = shingles.withColumn("shingle", explode("runs")).drop("runs")
    return shingles.withColumn("hash", xxhash64("shingle"))


def _build_sketches(shingles: DataFrame) -> DataFrame:
    """Return each item's smallest hashes and the number of hits ``needed`` for a match.

    Shingles shared by many items rank last, so a question template doesn't pair all of those items
    with every document that uses the template.
    """
    with_counts = join_summary(shingles, shingles.groupBy("hash").count(), ["hash"])
    rank = row_number().over(Window.partitionBy("item").orderBy("count", "hash"))
    sketches = with_counts.withColumn("rank", rank).where("rank <= sketch_size")
    return sketches.selectExpr(
        "item", "width", "hash", "sketch_size - may_lack AS needed"
    )


def _find_candidates(
    texts: DataFrame, sketches: DataFrame, width: int, cutoff: int
) -> DataFrame:
    """Return the ``(doc_id, item)`` pairs with the required number of sketch hits."""
    probes = _explode_shingles(texts, width).where(col("hash") <= cutoff)
    hits = probes.join(stage_lookup(sketches, "sketches"), "hash")
    candidates = (
        hits.groupBy("doc_id", "item", "needed").count().where("count >= needed")
    )
    return stage(candidates.select("doc_id", "item"), "candidates")


def _verify(
    texts: DataFrame, candidates: DataFrame, shingles: DataFrame, width: int
) -> DataFrame:
    """Verify candidates by exact shingle overlap.

    Each document is shingled only once, even if it contains an entire benchmark.
    """
    candidate_docs = stage_lookup(candidates.select("doc_id").distinct(), "suspects")
    candidate_docs = texts.join(candidate_docs, "doc_id").withColumn(
        "version", xxhash64("text")
    )
    doc_shingles = (
        _explode_shingles(candidate_docs, width)
        .join(stage_lookup(shingles.select("hash").distinct(), "hashes"), "hash")
        .select("doc_id", "version", array("run.*").alias("shingle"))
        .distinct()
    )
    return (
        join_skewed(candidates, shingles, ["item"], "inner")
        .join(doc_shingles, ["doc_id", "shingle"])
        .groupBy("doc_id", "version", "item", "item_id", "size", "may_lack")
        .count()
        .where("size - count <= may_lack")
        .selectExpr("doc_id", "item_id", "count / size AS containment")
    )
