"""Pairwise comparison of large values without shuffling a copy of each value for every pair.

Documents are hash-partitioned into shards of bounded size. A document *probes* each shard that
contains any of its candidates, once, and is compared with them there. A document with millions of
candidates is therefore spread across all tasks, at the cost of one copy per shard.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxmart.llm.words import iter_rows
from rxmart.operators.joins import stage_lookup
from rxmart.operators.skew import shuffle_partitions
from rxmart.scratch import stage

SHARD_BYTES = 32 << 20

# A document's id and preprocessed content.
Document = tuple[int, Any]


def shard_count(spark: SparkSession, total_bytes: int | None) -> int:
    """Return a shard count that uses every core and averages at most ``SHARD_BYTES`` per shard."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil((total_bytes or 0) / SHARD_BYTES),
    )


def shard_of(id_col: str, num_shards: int) -> Column:
    """Return the ``shard`` that a build-side document hashes to."""
    return pmod(xxhash64(id_col), lit(num_shards)).cast("int").alias("shard")


def build_probes(pairs: DataFrame, num_shards: int) -> DataFrame:
    """Group pairs ``(a, b)`` into probes ``(doc_id, shard, partners)``, one per ``a`` and shard."""
    return pairs.groupBy(col("a").alias("doc_id"), shard_of("b", num_shards)).agg(
        collect_set("b").alias("partners")
    )


def compare_by_shard(
    probes: DataFrame,
    contents: DataFrame,
    num_shards: int,
    preprocess: Callable[[Any], Any],
    compare: Callable[[Document, list[Document]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Return the rows produced by ``compare(document, candidates)`` for each probe.

    ``contents`` has ``doc_id`` and ``content``. A task keeps one shard in memory at a time and
    streams the probe documents against it. Each build-side document is preprocessed once,
    regardless of how many probes reference it.
    """
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def iter_results(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, rows in groupby(iter_rows(batches), itemgetter(0)):
            docs_by_id = defaultdict(list)
            for _, doc_id, partner_ids, content in rows:
                document = doc_id, preprocess(content)
                if partner_ids is None:
                    docs_by_id[doc_id].append(document)
                else:
                    candidates = [
                        doc
                        for partner_id in partner_ids
                        for doc in docs_by_id[partner_id]
                    ]
                    yield from compare(document, candidates)

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = iter_results(batches)
        while rows := list(islice(results, 2048)):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    probes = stage(probes, "visits")
    build_side = probes.select(explode("partners").alias("doc_id"), "shard").distinct()
    routes = stage_lookup(
        probes.unionByName(build_side, allowMissingColumns=True),
        "routes",
        entries=coalesce(array_size("partners"), lit(1)),
    )
    return (
        contents.join(routes, "doc_id")
        .select("shard", "doc_id", "partners", "content")
        .repartitionById(
            min(num_shards, shuffle_partitions(probes.sparkSession)), "shard"
        )
        .sortWithinPartitions("shard", col("partners").isNotNull())
        .mapInArrow(compare_partition, schema)
    )
