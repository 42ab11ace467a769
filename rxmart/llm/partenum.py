"""PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins", 2006).

Sets are banded by size in powers of two, and a pair is compared in the band of the larger set.
Within a band, the Jaccard threshold bounds the pair's Hamming distance. The feature domain is
partitioned into groups of three parts, and each two-part subset of a group is hashed into a
signature. A group with one differing feature still has a matching signature, so it takes two
differences to eliminate a group, and there are more groups than a similar pair can eliminate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    posexplode,
    row_number,
    when,
)

from rxmart.llm.words import batch_by_bytes, iter_rows, mix64, shingle_sets
from rxmart.operators.joins import join_summary
from rxmart.operators.skew import max_salt_buckets
from rxmart.scratch import stage

PARTS = 3

# Using more groups than the minimum lets a set ignore some signatures, such as boilerplate ones.
_GROUP_SURPLUS = 1.2

# Signatures above this document frequency are common. Affects how pairs are found, not the result.
_MAX_RARE_DOC_FREQUENCY = 8

# Bytes of input text per bucket, which yields about a million signatures.
_BUCKET_BYTES = 8 << 20

_TALLY_COLUMNS = ("doc_id", "band", "size", "tally", "partner")


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for a Jaccard similarity threshold of ``percent`` / 100."""

    percent: int

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError(f"percent must be from 1 to 100, not {self.percent}")

    def bands(self, size: int) -> range:
        """Return the bands of a set and of any larger similar set. The empty set has no bands."""
        return range(
            max(size.bit_length(), 1), (size * 100 // self.percent).bit_length() + 1
        )

    def distance(self, size: int, band: int) -> int:
        """Return the maximum Hamming distance between a set and a similar set in ``band``."""
        max_partner_size = min(2**band - 1, size * 100 // self.percent)
        return (size + max_partner_size) * (100 - self.percent) // (100 + self.percent)

    def groups(self, band: int) -> int:
        """Return the number of groups the feature domain is partitioned into for ``band``."""
        return math.ceil(_GROUP_SURPLUS * (self.distance(2**band - 1, band) // 2 + 1))

    def least_shared(self, size: int, band: int) -> int:
        """Return the minimum number of signatures a set shares with any similar set in ``band``.

        The first difference in a group changes all but one signature; the second changes the last.
        """
        num_groups = self.groups(band)
        distance = self.distance(size, band)
        return PARTS * num_groups - (PARTS - 2) * min(num_groups, distance) - distance

    def signatures(self, features: np.ndarray, band: int) -> np.ndarray:
        """Compute signatures for a set of feature hashes, ``PARTS`` per group, in group order."""
        parts = np.zeros(self.groups(band) * PARTS, np.uint64)
        np.add.at(parts, (features % len(parts)).view(np.int64), features)
        by_group = parts.reshape(-1, PARTS)
        subsets = (by_group.sum(axis=1, keepdims=True) - by_group).ravel()
        return mix64(subsets + np.arange(len(parts), dtype=np.uint64) + (band << 56))


def count_signature_matches(
    texts: DataFrame, total_bytes: int, scheme: PartEnum, shingle_size: int
) -> DataFrame:
    """Count signature matches between all ``(doc_id, text)`` rows, shuffling signatures once.

    Each ``doc_id`` and ``band`` has one threshold row with a null ``partner``. It carries the set's
    ``size``, and its ``tally`` is the number of rare signatures a similar set must share, assuming
    all common signatures match. The other rows have a ``partner`` with a higher id, and their
    ``tally`` is the number of rare signatures the pair actually shares.

    Signatures are shuffled in arrays, truncated to a bucket plus 32 bits; a hash collision can only
    add a candidate. Both map and reduce tasks keep only as many copies of a signature as are needed
    to classify it as common.
    """
    num_buckets = max(
        max_salt_buckets(texts.sparkSession), math.ceil(total_bytes / _BUCKET_BYTES)
    )

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batch_by_bytes(iter_rows(batches)):
            set_metadata, signatures = [], []
            doc_ids, contents = zip(*batch)
            for doc_id, features in zip(doc_ids, shingle_sets(contents, shingle_size)):
                size = len(features)
                for band in scheme.bands(size):
                    set_metadata.append(
                        (doc_id, band, size, scheme.least_shared(size, band))
                    )
                    signatures.append(scheme.signatures(features, band))
            if set_metadata:
                yield _partition_signatures(
                    np.array(set_metadata, np.int64), signatures, num_buckets
                )

    bucketed = texts.mapInArrow(
        compute_signatures,
        "bucket long, codes array<int>, holders array<long>, bands array<byte>,"
        " sets array<struct<doc_id: long, band: long, size: long, tally: long>>",
    )
    schema = ", ".join(f"{name} long" for name in _TALLY_COLUMNS)
    matched = bucketed.groupBy("bucket").applyInArrow(_match_bucket, schema)
    # Duplicate input rows each emit a threshold, so take the max rather than the sum.
    is_threshold_row = col("size").isNotNull()
    threshold = coalesce(F.max(when(is_threshold_row, col("tally"))), lit(0))
    tally_delta = F.sum(when(is_threshold_row, 0).otherwise(col("tally")))
    return matched.groupBy("doc_id", "band", "partner").agg(
        F.max("size").alias("size"), (threshold + tally_delta).alias("tally")
    )


def _partition_signatures(
    set_metadata: np.ndarray, signatures: list[np.ndarray], num_buckets: int
) -> pa.RecordBatch:
    """Return one row per bucket, with the signatures and match thresholds assigned to it."""
    doc_ids, bands, sizes, thresholds = set_metadata.T
    set_indices = np.repeat(
        np.arange(len(set_metadata)), [len(sigs) for sigs in signatures]
    )
    hashes = np.concatenate(signatures)

    excess = _excess_duplicate_indices(hashes)
    thresholds = thresholds - np.bincount(
        set_indices[excess], minlength=len(set_metadata)
    )
    hashes = np.delete(hashes, excess)
    set_indices = np.delete(set_indices, excess)

    signature_buckets = (hashes >> 32).view(np.int64) % num_buckets
    doc_buckets = doc_ids % num_buckets
    used_buckets = np.union1d(signature_buckets, doc_buckets)

    def group_by_bucket(bucket_ids: np.ndarray, *columns: pa.Array) -> list[pa.Array]:
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(num_buckets)), kind="stable"
        )
        offsets = np.append(
            np.searchsorted(bucket_ids[order], used_buckets), len(bucket_ids)
        )
        return [
            pa.ListArray.from_arrays(offsets, column.take(order)) for column in columns
        ]

    signature_columns = (
        hashes.astype(np.int32),
        doc_ids[set_indices],
        bands[set_indices].astype(np.int8),
    )
    threshold_rows = pa.StructArray.from_arrays(
        [doc_ids, bands, sizes, thresholds], ["doc_id", "band", "size", "tally"]
    )
    return pa.record_batch(
        [
            used_buckets,
            *group_by_bucket(signature_buckets, *map(pa.array, signature_columns)),
            *group_by_bucket(doc_buckets, threshold_rows),
        ],
        ["bucket", "codes", "holders", "bands", "sets"],
    )


def _excess_duplicate_indices(values: np.ndarray) -> np.ndarray:
    """Return the indices of duplicates beyond those needed to classify a value as common."""
    order = np.argsort(values)
    sorted_values = values[order]
    max_copies = _MAX_RARE_DOC_FREQUENCY + 1
    return order[max_copies:][sorted_values[max_copies:] == sorted_values[:-max_copies]]


def _match_bucket(bucket: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decrement thresholds for common signatures, and increment pair counts for rare ones."""

    def build_batch(**columns) -> pa.RecordBatch:
        nulls = pa.nulls(len(columns["doc_id"]), pa.int64())
        return pa.record_batch(
            {name: columns.get(name, nulls) for name in _TALLY_COLUMNS}
        )

    def build_delta_batch(
        keys: np.ndarray, delta: int, **id_columns: np.ndarray
    ) -> pa.RecordBatch:
        return build_batch(
            **id_columns, band=keys & 0xFF, tally=np.full(len(keys), delta)
        )

    keys = doc_ids = np.empty(0, np.int64)
    for batch in bucket:
        excess = _excess_duplicate_indices(keys)
        yield build_delta_batch(keys[excess], -1, doc_id=doc_ids[excess])
        yield build_batch(
            **dict(zip(_TALLY_COLUMNS, batch["sets"].flatten().flatten()))
        )
        codes, bands, new_ids = (
            batch[n].flatten().to_numpy() for n in ("codes", "bands", "holders")
        )
        keys = np.append(np.delete(keys, excess), codes.astype(np.int64) << 8 | bands)
        doc_ids = np.append(np.delete(doc_ids, excess), new_ids)

    order = np.argsort(keys)
    keys, doc_ids = keys[order], doc_ids[order]
    counts = np.unique(keys, return_counts=True)[1]
    is_common = np.repeat(counts > _MAX_RARE_DOC_FREQUENCY, counts)
    yield build_delta_batch(keys[is_common], -1, doc_id=doc_ids[is_common])
    keys, doc_ids = keys[~is_common], doc_ids[~is_common]
    for offset in range(1, _MAX_RARE_DOC_FREQUENCY):
        indices = np.flatnonzero(keys[offset:] == keys[:-offset])
        pair_ids = doc_ids[indices], doc_ids[indices + offset]
        yield build_delta_batch(
            keys[indices],
            1,
            doc_id=np.minimum(*pair_ids),
            partner=np.maximum(*pair_ids),
        )


def rarest_signatures(feature_sets: DataFrame, scheme: PartEnum) -> DataFrame:
    """Prefix-filter each document's signatures so that any two similar sets still share one.

    ``feature_sets`` has ``doc_id`` and the packed feature hashes as ``content``. Of a set's
    ``size`` features, ``unique`` occur in no other set. These can never match, so they are counted
    but excluded from the signatures. Signatures are kept in ascending order of frequency until
    mismatching all of them would exceed the remaining distance budget. ``before`` is the number of
    differences needed to mismatch all rarer signatures, and ``hub`` is the smallest ``doc_id`` with
    the signature.
    """

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batch_by_bytes(iter_rows(batches)):
            rows = []
            for doc_id, unique, content in batch:
                features = np.frombuffer(content, np.uint64)
                shared_features = features[
                    ~np.isin(features.view(np.int64), unique or [])
                ]
                size = len(features)
                unique = len(features) - len(shared_features)
                for band in scheme.bands(size):
                    signatures = scheme.signatures(shared_features, band).view(np.int64)
                    rows.append(
                        (
                            doc_id,
                            band,
                            size,
                            unique,
                            scheme.distance(size, band),
                            signatures,
                        )
                    )
            yield pa.record_batch(
                [pa.array(column) for column in zip(*rows)],
                [*metadata_cols, "signatures"],
            )

    metadata_cols = ("doc_id", "band", "size", "unique", "distance")
    with_signatures = (
        feature_sets.join(_unique_features(feature_sets), "doc_id", "left")
        .select("doc_id", "unique", "content")
        .mapInArrow(
            compute_signatures,
            ", ".join(
                [*(f"{name} long" for name in metadata_cols), "signatures array<long>"]
            ),
        )
    )
    exploded = stage(with_signatures.where("unique <= distance"), "signatures").select(
        *metadata_cols, posexplode("signatures").alias("place", "signature")
    )
    signature_stats = exploded.groupBy("signature").agg(
        count("*").alias("holders"), F.min("doc_id").alias("hub")
    )
    set_window = Window.partitionBy("doc_id", "band").orderBy("holders", "signature")
    group_window = set_window.partitionBy("doc_id", "band", floor(col("place") / PARTS))
    # Mismatching a group's first signature takes one difference, and its last takes another.
    differences = row_number().over(group_window).isin(1, PARTS).cast("int")
    return (
        join_summary(exploded, signature_stats, ["signature"])
        .repartition("doc_id")
        .withColumn("differences", differences)
        .withColumn(
            "before", F.sum("differences").over(set_window) - col("differences")
        )
        .where("unique + before <= distance AND holders > 1")
        .select("signature", "doc_id", "hub", "size", "unique", "before")
    )


def _unique_features(feature_sets: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with the array ``unique`` of features that occur in no other set."""

    def unpack_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_by_bytes(iter_rows(batches)):
            doc_ids, contents = zip(*batch)
            features = pa.array(
                [np.frombuffer(content, np.int64) for content in contents]
            )
            yield pa.record_batch([pa.array(doc_ids), features], ["doc_id", "features"])

    return (
        feature_sets.mapInArrow(unpack_features, "doc_id long, features array<long>")
        .select("doc_id", explode("features").alias("feature"))
        .groupBy("feature")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("holders"))
        .where("holders = 1")
        .groupBy("doc_id")
        .agg(collect_list("feature").alias("unique"))
    )
