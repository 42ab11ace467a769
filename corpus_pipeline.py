"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes a Spark session, the previous stage's output, and the corpus directory, which also
holds the labels and the benchmark. Its result is written to Parquet and read back, so losing an
executor only recomputes part of one stage. All stages but the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from rxmart.llm.decontamination import drop_contaminated, find_benchmark_matches
from rxmart.llm.jaccard import drop_near_duplicates
from rxmart.llm.jobs import MIN_QUALITY_SCORE, read_table, training_labels
from rxmart.llm.mixing import cyclic_weights, measure_documents, plan_mix
from rxmart.llm.quality import train_quality_model
from rxmart.llm.repeats import remove_duplicate_spans
from rxmart.llm.words import with_small_arrow_batches
from rxmart.scratch import stage


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out rows that the quality classifier scores below the threshold.

    Null text is scored as an empty string, and duplicate rows get the same score. If there are no
    labels, all rows are kept.
    """
    model = train_quality_model(docs, training_labels(spark, sf_dir))
    return with_small_arrow_batches(docs).where(model.score() >= MIN_QUALITY_SCORE)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates at 80% Jaccard similarity of five-word shingles.

    Keeps all rows of the smallest id in each group, as well as rows with no words or a null id.
    """
    return drop_near_duplicates(with_small_arrow_batches(docs), width=5, percent=80)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 or more words that also occur under a smaller id, and update ``n_chars``.

    A document is dropped if all its words are removed. Rows with nothing removed pass through
    unchanged, including those with no words or a null id.
    """
    packed_docs = with_small_arrow_batches(docs).select(
        "doc_id", "text", struct("*").alias("row")
    )
    deduped = remove_duplicate_spans(packed_docs, min_words=50)
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("row.n_chars"))
    overrides = {"text": col("text"), "n_chars": n_chars}
    columns = [
        overrides.get(name, col("row")[name]).alias(name) for name in docs.columns
    ]
    return deduped.where("n_removed = 0 OR n_removed < n_words").select(columns)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop ids whose text contains 80% of a benchmark item. Rows with no text or id are kept."""
    return drop_contaminated(
        docs, find_benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order, with source weights cycling through 1, 2 and 3.

    The mix is the same length as its input and uses each document up to three times. Adds ``epoch``
    and ``position`` columns. Rows with no words or a null id are excluded, and duplicate rows count
    once.
    """
    doc_sizes = measure_documents(docs)
    return plan_mix(doc_sizes, cyclic_weights(doc_sizes)).stream(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a corpus directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
