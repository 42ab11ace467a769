"""Jobs that run each operator on a corpus, a folder of tables such as ``documents.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, floor, forall, sha2, transform

from rxmart.llm.aliases import extract_aliases
from rxmart.llm.chat import format_chats
from rxmart.llm.columns import normalize_whitespace
from rxmart.llm.decontamination import contamination_report, find_benchmark_matches
from rxmart.llm.html_text import extract_main_text
from rxmart.llm.jaccard import JaccardJoin
from rxmart.llm.likelihood import train_masked_model
from rxmart.llm.mixing import cyclic_weights, measure_documents, plan_mix
from rxmart.llm.quality import train_quality_model
from rxmart.llm.repeats import remove_duplicate_spans
from rxmart.llm.search import top_k_search
from rxmart.llm.url_filter import Rule, filter_urls, rule_table
from rxmart.llm.words import with_small_arrow_batches

# Minimum score to classify a document as good. Set low so that borderline documents are kept.
MIN_QUALITY_SCORE = 0.3

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the corpus folder."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` falls in the 20% held-out test split."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quality labels for the training split."""
    labels = read_table(spark, folder, "labels").where(~is_held_out())
    return labels.select("doc_id", col("quality").alias("label"))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Format conversations as ChatML, dropping any that are duplicated within a longer one."""
    return format_chats(read_table(spark, folder, "conversations"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document usage for a mix whose source weights cycle through 1, 2 and 3."""
    sizes = measure_documents(read_table(spark, folder, "documents"))
    return plan_mix(sizes, cyclic_weights(sizes)).usage()


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = read_table(spark, folder, "documents")
    model = train_quality_model(docs, training_labels(spark, folder))
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity on four-word shingles."""
    return JaccardJoin(
        read_table(spark, folder, "documents"), width=4, percent=85
    ).components()


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Mark each page as allowed or blocked using ``URL_RULES`` and the aliases the pages declare."""
    pages = read_table(spark, folder, "pages")
    return filter_urls(pages, rule_table(spark, URL_RULES), extract_aliases(pages))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate spans of 50+ words; return word counts and a hash of the remaining text."""
    deduplicated = remove_duplicate_spans(
        read_table(spark, folder, "documents"), min_words=50
    )
    digest = sha2(normalize_whitespace("text"), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 5 neighbors of every 50th embedding, quantizing components to steps of 1/256."""
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    vectors = read_table(spark, folder, "embeddings").where(is_finite)
    vectors = vectors.select(
        "vec_id",
        transform("embedding", lambda _, dimension: dimension).alias("terms"),
        transform("embedding", lambda x: floor(256 * x.cast("double"))).alias(
            "weights"
        ),
    )
    return top_k_search(vectors.where("vec_id % 50 = 0"), vectors, k=5, skip_own=True)


def pseudo_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a model trained on the whole corpus."""
    docs = read_table(spark, folder, "documents")
    return train_masked_model(with_small_arrow_batches(docs)).score_corpus()


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", "n_chars")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains a benchmark item."""
    docs = read_table(spark, folder, "documents")
    return contamination_report(
        docs, find_benchmark_matches(docs, read_table(spark, folder, "benchmark"))
    )


JOBS = (
    page_texts,
    url_verdicts,
    quality_scores,
    pseudo_likelihoods,
    near_copy_groups,
    repeated_passages,
    benchmark_leaks,
    source_mix,
    chat_texts,
    nearest_vectors,
)
