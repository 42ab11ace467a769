"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is its
source's cumulative word count divided by that source's target. When sorted by finish time, every
prefix of the stream has the target proportions, so it can be truncated at any budget.

A long document that would finish beyond its source's target would cause head-of-line blocking and
starve the source, so it is deferred to the end of its epoch, after the shorter documents.

Only ids and sizes are sorted, using range partitioning, so no source is processed by a single task
and neither sources nor documents are collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from rxmart.llm.columns import word_count
from rxmart.operators.joins import join_skewed, stage_lookup
from rxmart.operators.ordered import OrderedGroups, number_rows, sum_after, sum_before
from rxmart.scratch import stage

# A document is considered long if its size exceeds this fraction of its source's target.
_LONG_DOC_FRACTION = 0.01


def measure_documents(docs: DataFrame) -> DataFrame:
    """Stage each ``doc_id`` with its ``source`` and its ``size`` in words.

    Null texts have size 0, and a null source is treated as a separate source. Rows with a null id
    are ignored. Rows with the same id are deduplicated, keeping the longest; ``version`` is a hash
    that identifies the retained row.
    """
    doc_stats = struct(
        word_count("text").alias("size"),
        "source",
        xxhash64("text", "source").alias("version"),
    )
    rows = docs.where("doc_id IS NOT NULL").select("doc_id", doc_stats.alias("row"))
    deduplicated = rows.groupBy("doc_id").agg(F.max("row").alias("row"))
    return stage(deduplicated.select("doc_id", "row.*"), "sizes")


def cyclic_weights(sizes: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    ranked = number_rows(
        sizes.select("source").distinct(), [isnull("source"), "source"], "rank"
    )
    weight = lit([float(weight) for weight in cycle])[
        (col("rank") % len(cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


@dataclass(frozen=True)
class Mix:
    """A data mixing plan.

    ``schedule`` has one row per document occurrence: ``doc_id``, ``size``, ``epoch`` (zero-based)
    and ``position``, its word offset in the mix.
    """

    documents: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return each document with its source's size and ``target``, and the word count ``taken``."""
        usage_counts = self.schedule.groupBy("doc_id").agg(count("*").alias("uses"))
        return self.documents.join(usage_counts, "doc_id", "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * nvl(uses, 0) AS taken",
            "source",
        )

    def stream(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` in schedule order, one per occurrence.

        Adds ``epoch`` and ``position``, overwriting any input columns with those names.
        """
        schedule = stage_lookup(self.schedule.drop("size"), "schedule")
        rows = docs.drop("epoch", "position")
        join_condition = [
            rows["doc_id"] == schedule["doc_id"],
            xxhash64("text", "source") == schedule["version"],
        ]
        joined = rows.join(schedule, join_condition).select(
            struct(rows["*"]).alias("row"), "epoch", "position"
        )
        row_number = F.row_number().over(
            Window.partitionBy("position").orderBy("epoch")
        )
        return (
            joined.repartitionByRange("position")
            .withColumn("copy", row_number)
            .where("copy = 1")
            .sortWithinPartitions("position")
            .select("row.*", "epoch", "position")
        )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``budget`` words, defaulting to the total word count of all documents.

    ``sizes`` comes from ``measure_documents``, and ``weights`` has ``source`` and ``weight``
    columns. Sources without a positive weight are excluded. Each document is used at most
    ``max_epochs`` times; any resulting shortfall is redistributed to the other sources by weight.
    Documents are never split, so a source may fall short of its target, either by at most 1% or by
    less than the shortest document remaining in its epoch. Empty documents are never selected. The
    plan depends only on the input rows and ``seed``.
    """
    # Wrap the source in a struct to get a null-safe join key.
    keyed = sizes.withColumn("queue", struct("source"))
    if budget is None:
        budget = sizes.agg(F.sum("size")).first()[0] or 0
    targets = stage(_allocate_budget(keyed, weights, budget, max_epochs), "targets")
    documents = stage(join_skewed(keyed, targets, ["queue"]).drop("queue"), "sizes")

    doc_epochs = (
        documents.where("size > 0 AND target > 0")
        .withColumn("epoch", explode(lit(list(range(max_epochs)))))
        .select("doc_id", "version", "size", "source", "target", "epoch")
    )
    is_blocking = (col("finish") > 1) & (
        col("size") > _LONG_DOC_FRACTION * col("target")
    )
    initial_order = _with_virtual_finish_time(doc_epochs, lit(0), seed)
    final_order = _with_virtual_finish_time(
        initial_order, when(is_blocking, col("size")).otherwise(0), seed
    ).select(
        "doc_id",
        "version",
        "size",
        "epoch",
        struct("finish", "doc_id", "epoch").alias("finish"),
    )
    merged = OrderedGroups.sliced(final_order, [], "finish").with_running(
        position=sum_before("size")
    )
    return Mix(documents, merged.rows.where(col("position") < budget).drop("finish"))


def _with_virtual_finish_time(
    doc_epochs: DataFrame, delay: Column, seed: int
) -> DataFrame:
    """Add the virtual ``finish`` time, ordering each source by epoch, ``delay`` and a seeded hash."""
    sort_key = struct("epoch", delay, xxhash64(lit(seed), "epoch", "doc_id"), "doc_id")
    queues = OrderedGroups.sliced(
        doc_epochs.withColumn("place", sort_key), ["source"], "place"
    )
    with_offsets = queues.with_running(sent=sum_before("size")).rows
    return with_offsets.withColumn("finish", expr("(sent + size) / target")).drop(
        "place", "sent"
    )


def _allocate_budget(
    sizes: DataFrame, weights: DataFrame, budget: int, max_epochs: int
) -> DataFrame:
    """Return each ``queue`` with its ``source_size`` and a ``target`` allocated by water-filling.

    The target is the source's weight times a common fill level, capped at its supply. Sources are
    exhausted in order of supply / weight. Assuming that all earlier sources are exhausted gives a
    lower bound on the level, which is exact for the first source that is not exhausted.
    """
    weights = weights.groupBy(struct("source").alias("queue")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    sources = sources.join(weights.where("weight > 0"), "queue", "left")
    sources = stage(
        sources.withColumn("supply", col("source_size") * max_epochs), "sources"
    )

    exhaustion_order = struct(col("supply") / col("weight"), "queue")
    weighted_sources = sources.where("weight IS NOT NULL").withColumn(
        "dry_at", exhaustion_order
    )
    running_totals = OrderedGroups.of(weighted_sources, [], "dry_at").with_running(
        spent=sum_before("supply"), others=sum_after("weight")
    )
    candidate_level = (budget - col("spent")) / (col("weight") + col("others"))
    fill_level = running_totals.rows.agg(F.max(candidate_level)).first()[0] or 0.0
    target = least(col("supply"), coalesce("weight", lit(0.0)) * fill_level)
    return sources.select("queue", "source_size", target.alias("target"))
