"""Exact Jaccard similarity join on word shingles, and near-duplicate clustering.

Exact duplicates are collapsed to one representative, and representatives are matched on their
PartEnum signatures. Most similar pairs share rare signatures. Documents in a large near-duplicate
cluster have only frequent ones, so each is first compared with a single hub, and then only with
members that it is not yet connected to and that its signatures don't rule out. A large cluster
therefore costs a few comparisons per member, with no loss of connectivity.

Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    length,
    size,
    struct,
)

from rxmart.llm.columns import fingerprint, utf8
from rxmart.llm.pairing import (
    Document,
    compare_by_shard,
    shard_count,
    shard_of,
    build_probes,
)
from rxmart.llm.partenum import PartEnum, rarest_signatures, count_signature_matches
from rxmart.llm.words import batch_by_bytes, iter_rows, shingle_sets
from rxmart.operators.components import connected_components
from rxmart.operators.joins import join_skewed, join_summary, stage_lookup
from rxmart.scratch import stage, stage_and_observe


class JaccardJoin:
    """Links documents with at least ``percent`` % Jaccard similarity on ``width``-word shingles.

    ASCII letters are lowercased. A text shorter than ``width`` words is a single shingle; null or
    blank texts have no shingles and match nothing. Rows with a null ``doc_id`` are ignored. Rows
    with the same id are deduplicated, keeping the text with the smallest fingerprint.

    The constructor eagerly runs candidate generation, which ``links`` and ``components`` share.
    """

    def __init__(self, docs: DataFrame, width: int = 5, percent: int = 80) -> None:
        scheme = PartEnum(percent)
        self._percent = percent
        texts, self._copies, total_bytes = _dedupe_texts(docs)

        match_counts = stage(
            count_signature_matches(texts, total_bytes, scheme, width), "tallies"
        )
        thresholds = match_counts.where("partner IS NULL")
        self._sizes = thresholds.selectExpr(
            "doc_id AS representative", "size"
        ).distinct()
        self._pairs = stage(_candidate_pairs(match_counts, thresholds), "pairs")
        dense_ids = thresholds.where("tally <= 0").select("doc_id")

        candidate_ids = dense_ids.union(
            self._pairs.select(explode(array("a", "b")))
        ).distinct()
        sets = _packed_shingle_sets(
            texts.join(stage_lookup(candidate_ids, "wanted"), "doc_id"), width
        )
        self._sets, set_bytes = stage_and_observe(
            sets, "sets", F.sum(length("content"))
        )
        self._shards = shard_count(docs.sparkSession, set_bytes)
        dense_sets = self._sets.join(
            stage_lookup(dense_ids, "crowded"), "doc_id", "left_semi"
        )
        self._postings = stage(rarest_signatures(dense_sets, scheme), "postings")

    def members(self) -> DataFrame:
        """Map each ``doc_id`` to its ``representative``, the smallest id with the same text."""
        return self._copies

    def links(self) -> DataFrame:
        """Return all similar representative pairs ``a < b`` with ``intersection`` and ``union`` sizes.

        The output is quadratic in cluster size; ``components`` avoids enumerating all pairs.
        """
        singletons = self._postings.withColumn("component", col("doc_id"))
        probes = build_probes(self._pairs, self._shards).unionByName(
            self._visits_across(singletons)
        )
        return self._verify(probes).distinct()

    def components(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and its cluster's smallest id, ``component_id``."""
        hub_pairs = self._postings.where("hub != doc_id").selectExpr(
            "hub AS a", "doc_id AS b"
        )
        edges = stage(
            self._verify(build_probes(self._pairs.union(hub_pairs), self._shards)),
            "links",
        )
        clusters = stage(connected_components(edges), "groups")

        postings = self._postings.join(
            clusters.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        postings = postings.withColumn("component", coalesce("component", "doc_id"))
        probes, n_probes = stage_and_observe(
            self._visits_across(postings), "visits", count("*")
        )
        if n_probes:
            clusters = connected_components(edges.union(self._verify(probes)))

        assignments = self._sizes.join(
            clusters, col("representative") == col("node"), "left"
        )
        return join_skewed(
            self._copies, stage(assignments, "groups"), ["representative"]
        ).selectExpr(
            "doc_id",
            "coalesce(size, 0) AS n_shingles",
            "if(size IS NULL, doc_id, coalesce(component, representative)) AS component_id",
        )

    def _visits_across(self, postings: DataFrame) -> DataFrame:
        """Build probes for documents that share a signature but differ in ``component``.

        The largest component for each signature doesn't probe, so its internal pairs are never
        generated. Targets with the same size and unique shingle count are pruned together if those
        values, plus the differences implied by the probe's rarer signatures, put the pair beyond
        the maximum distance.
        """
        component_sizes = postings.groupBy("signature", "component").count()
        largest = F.max(struct("count", "component"))["component"]
        shared_signatures = component_sizes.groupBy("signature").agg(
            largest.alias("largest"), count("*").alias("kinds")
        )
        shared_signatures = shared_signatures.where("kinds > 1").drop("kinds")
        unresolved = stage(
            join_summary(postings, shared_signatures, ["signature"]), "postings"
        )

        size_key = struct("size", "unique").alias("host")
        targets = unresolved.groupBy(
            "signature", shard_of("doc_id", self._shards), size_key
        ).agg(collect_list(struct("doc_id", "component")).alias("hosts"))
        candidates = expr(
            "filter(hosts, h -> h.component = largest OR h.component > component)"
        )
        size_diff = "abs((size - unique) - (host.size - host.unique))"
        min_distance = f"unique + host.unique + greatest(before, {size_diff})"
        max_distance = (
            f"(size + host.size) * {100 - self._percent} div {100 + self._percent}"
        )
        probe_postings = unresolved.where("component != largest")
        return (
            join_skewed(probe_postings, stage(targets, "hosts"), ["signature"], "inner")
            .where(f"{min_distance} <= {max_distance}")
            .select("doc_id", "shard", candidates["doc_id"].alias("partners"))
            .where(size("partners") > 0)
            .groupBy("doc_id", "shard")
            .agg(array_distinct(flatten(collect_set("partners"))).alias("partners"))
        )

    def _verify(self, probes: DataFrame) -> DataFrame:
        percent = self._percent

        def find_similar_pairs(
            probe: Document, candidates: list[Document]
        ) -> Iterator[tuple]:
            probe_id, hashes = probe
            for other_id, other_hashes in candidates:
                overlap = int(
                    np.sum(
                        hashes.take(hashes.searchsorted(other_hashes), mode="clip")
                        == other_hashes
                    )
                )
                union_size = len(hashes) + len(other_hashes) - overlap
                if 100 * overlap >= percent * union_size:
                    yield min(probe_id, other_id), max(
                        probe_id, other_id
                    ), overlap, union_size

        schema = "a long, b long, intersection long, union long"
        unpack = partial(np.frombuffer, dtype=np.uint64)
        return compare_by_shard(
            probes, self._sets, self._shards, unpack, find_similar_pairs, schema
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the rows with the smallest ``doc_id`` in each cluster, preserving all columns.

    Rows with no words or a null id belong to no cluster and are kept.
    """
    clusters = JaccardJoin(docs, width, percent).components()
    duplicate_ids = clusters.where("doc_id != component_id").select("doc_id")
    return docs.join(stage_lookup(duplicate_ids, "copies"), "doc_id", "left_anti")


def _dedupe_texts(docs: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Return the representative texts, the id-to-representative mapping and total text bytes."""
    rows = docs.where("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"),
        utf8("text").alias("text"),
        fingerprint("text").alias("print"),
    )
    fingerprints = rows.select("doc_id", "print", length("text").alias("bytes"))
    fingerprints, total_bytes = stage_and_observe(
        fingerprints, "prints", F.sum("bytes")
    )
    doc_fingerprints = stage(
        fingerprints.groupBy("doc_id").agg(F.min("print").alias("print")), "prints"
    )
    representatives = stage(
        doc_fingerprints.groupBy("print").agg(F.min("doc_id").alias("doc_id")), "prints"
    )

    id_mapping = join_skewed(
        doc_fingerprints,
        representatives.withColumnRenamed("doc_id", "representative"),
        ["print"],
    )
    join_keys = ["doc_id", "print"]
    duplicates = stage_lookup(
        fingerprints.select(join_keys).join(representatives, join_keys, "left_anti"),
        "copies",
    )
    texts = rows.join(duplicates, join_keys, "left_anti").select("doc_id", "text")
    return texts, id_mapping.select("doc_id", "representative"), total_bytes or 0


def _candidate_pairs(match_counts: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return the pairs ``(a, b)`` whose shared rare signatures meet both documents' thresholds."""
    pairs = match_counts.where("partner > doc_id").selectExpr(
        "doc_id a", "partner b", "band", "tally"
    )
    for side in "ab":
        side_thresholds = thresholds.selectExpr(
            f"doc_id AS {side}", "band", "tally AS need"
        )
        pairs = (
            pairs.join(side_thresholds, [side, "band"])
            .where("tally >= need")
            .drop("need")
        )
    return pairs.select("a", "b").distinct()


def _packed_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return one row per ``doc_id``, with its packed shingle hashes as ``content``."""

    def pack_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batch_by_bytes(iter_rows(batches)):
            doc_ids, contents = zip(*rows)
            packed = [hashes.tobytes() for hashes in shingle_sets(contents, width)]
            yield pa.record_batch(
                [pa.array(doc_ids), pa.array(packed)], ["doc_id", "content"]
            )

    return texts.distinct().mapInArrow(pack_shingles, "doc_id long, content binary")
