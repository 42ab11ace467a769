"""Distributed vocabulary table holding the count and token ID of every word in a corpus.

A token is a word class (Brown et al., 1992), so P(word) = P(token) * P(word | token). The most
frequent words each get their own class, and the rest are bucketed by document frequency.

Documents are joined to the vocabulary in batches. Each batch looks up its distinct words once, and
words in the same hash range are packed into one row, which is far cheaper than one row per word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
)

from rxmart.llm.columns import utf8
from rxmart.llm.words import batch_by_bytes, iter_rows, word_hashes
from rxmart.operators.skew import rows_per_task, shuffle_partitions
from rxmart.scratch import stage, stage_and_observe

_BATCH_BYTES = 4 << 20
# Each vocabulary hash range is replicated per salt, so limit it to a fraction of a task's rows.
_RANGES_PER_TASK = 8


@dataclass(frozen=True)
class DocumentBatches:
    """Staged documents, batched into ``rows`` that each cover a few megabytes of text.

    Each row holds its documents' ``doc_ids`` and ``lengths``, their sorted distinct word hashes
    (``words``), and the index into ``words`` of every word occurrence (``places``). ``entries`` is
    the total number of hashes across all rows.
    """

    rows: DataFrame
    entries: int

    @classmethod
    def of(cls, docs: DataFrame) -> DocumentBatches:
        """Build batches from the ``doc_id`` and ``text`` columns. IDs may be null or duplicated."""

        def index_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for doc_batch in batch_by_bytes(iter_rows(batches), _BATCH_BYTES):
                doc_ids, texts = zip(*doc_batch)
                hashes = word_hashes(texts)
                words, indices = np.unique(
                    np.concatenate(hashes).view("i8"), return_inverse=True
                )
                yield pa.record_batch(
                    {
                        "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                        "lengths": [[len(doc_hashes) for doc_hashes in hashes]],
                        "entries": [len(words)],
                        "words": [_compress_ints(words)],
                        "places": [_compress_ints(indices)],
                    }
                )

        texts = docs.select(col("doc_id").cast("long"), utf8("text").alias("text"))
        rows = texts.mapInArrow(
            index_documents,
            "doc_ids array<long>, lengths array<long>, entries long, words binary, places binary",
        ).withColumn("portion", monotonically_increasing_id())
        rows, n_entries = stage_and_observe(rows, "portions", F.sum("entries"))
        return cls(rows, n_entries or 0)


@dataclass(frozen=True)
class Vocabulary:
    """``words`` holds the hash, ``count``, ``documents`` and ``token`` of all ``n_words`` words.

    ``counts`` holds each token's frequency. The last token is reserved for out-of-vocabulary words.
    """

    words: DataFrame
    n_words: int
    counts: np.ndarray

    @property
    def token_type(self) -> np.dtype:
        """The dtype of the token IDs in an encoded document."""
        return np.min_scalar_type(len(self.counts))

    def encode(self, doc_batches: DocumentBatches, counted: bool = False) -> DataFrame:
        """Encode and stage each document as ``doc_id``, binary ``tokens`` and ``log_share``.

        ``log_share`` sums log(word count / token count) over the document's words, with
        out-of-vocabulary words contributing zero. Set ``counted`` if the vocabulary was built from
        these documents: each document's repeat occurrences are then subtracted from both counts, so
        it cannot inflate the probability of its own words.
        """
        token_counts = np.maximum(self.counts, 1)
        token_type = self.token_type

        def encode_batch(doc_batch: pa.Table, lookups: pa.Table) -> pa.Table:
            (row,), lookups = doc_batch.to_pylist(), lookups.sort_by("range")
            tokens = _decompress_all(lookups["tokens"])
            counts = _decompress_all(lookups["counts"])
            indices = _decompress_ints(row["places"])
            lengths = row["lengths"]
            encoded_docs = np.split(
                tokens.astype(token_type)[indices], np.cumsum(lengths)[:-1]
            )
            doc_idx, word_idx, term_freq = _count_term_frequencies(lengths, indices)
            word_freq = np.maximum(counts[word_idx], 1)
            token_freq = token_counts[tokens[word_idx]]
            if counted:
                _, group_idx = np.unique(
                    doc_idx << 32 | tokens[word_idx], return_inverse=True
                )
                word_freq -= term_freq - 1
                token_freq -= np.bincount(group_idx, term_freq - 1)[group_idx]
            log_shares = term_freq * np.log(word_freq / token_freq)
            return pa.table(
                {
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "log_share": np.bincount(doc_idx, log_shares, len(lengths)).astype(
                        float
                    ),
                    "tokens": pa.array(
                        [doc.tobytes() for doc in encoded_docs], pa.binary()
                    ),
                }
            )

        # A fixed partition count keeps the staged layout, and therefore training, deterministic.
        n_partitions = shuffle_partitions(doc_batches.rows.sparkSession)
        layouts = doc_batches.rows.select("portion", "doc_ids", "lengths", "places")
        layouts, lookups = (
            df.repartition(n_partitions, "portion").groupBy("portion")
            for df in (layouts, self._look_up(doc_batches))
        )
        schema = "doc_id long, log_share double, tokens binary"
        return stage(
            layouts.cogroup(lookups).applyInArrow(encode_batch, schema), "tokens"
        )

    def _look_up(self, doc_batches: DocumentBatches) -> DataFrame:
        """Look up ``tokens`` and ``counts`` for each batch's words, one row per hash ``range``.

        The number of ranges scales with vocabulary size and the number of salts with text volume,
        so each group looks up about ``spark.rxmart.rowsPerTask`` words regardless of skew.
        """
        limit = rows_per_task(doc_batches.rows.sparkSession)
        bits = max(1, (_RANGES_PER_TASK * self.n_words // limit).bit_length())
        shift = 64 - bits
        n_salts = max(1, math.ceil(doc_batches.entries / (limit << bits)))

        def split_by_range(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch_id, packed in iter_rows(batches):
                words = _decompress_ints(packed)
                ranges, starts = np.unique(words >> shift, return_index=True)
                chunks = [
                    _compress_ints(chunk) for chunk in np.split(words, starts[1:])
                ]
                columns = [[batch_id] * len(ranges), ranges, chunks]
                yield pa.record_batch(columns, ["portion", "range", "words"])

        def probe(keys: pa.Table, vocab: pa.Table) -> pa.Table:
            chunks = [_decompress_ints(chunk) for chunk in keys["words"].to_pylist()]
            idx = pc.index_in(
                pa.chunked_array(chunks, pa.int64()), vocab["word"].combine_chunks()
            )
            ends = np.cumsum([len(chunk) for chunk in chunks], dtype=int)

            def gather(name: str, default: int) -> pa.Array:
                values = vocab[name].take(idx).fill_null(default).to_numpy()
                return pa.array(
                    map(_compress_ints, np.split(values, ends)[:-1]), pa.binary()
                )

            columns = [
                keys["portion"],
                keys["range"],
                gather("token", oov_id),
                gather("count", 0),
            ]
            return pa.table(columns, ["portion", "range", "tokens", "counts"])

        oov_id = len(self.counts) - 1
        keys = doc_batches.rows.where("entries > 0").select("portion", "words")
        keys = keys.mapInArrow(split_by_range, "portion long, range long, words binary")
        keys = keys.withColumn("salt", pmod(F.hash("portion"), lit(n_salts)))
        vocab = self.words.withColumn("range", shiftright("word", shift))
        vocab = vocab.withColumn("salt", explode(sequence(lit(0), lit(n_salts - 1))))
        grouped = keys.groupBy("range", "salt").cogroup(vocab.groupBy("range", "salt"))
        return grouped.applyInArrow(
            probe, "portion long, range long, tokens binary, counts binary"
        )


def build_vocabulary(
    doc_batches: DocumentBatches, size: int, shared: int
) -> Vocabulary:
    """Count all words, without pruning, and map each to one of ``size`` tokens.

    The ``size - shared`` most frequent words get dedicated tokens, with ties broken by hash. The
    rest go into equal-width buckets of log document frequency. Bucketing by raw count would put the
    words of a repetitive document in the same class, where they would predict each other.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lengths, *packed in iter_rows(batches):
            words, indices = map(_decompress_ints, packed)
            _, word_idx, _ = _count_term_frequencies(lengths, indices)
            columns = [words, np.bincount(indices), np.bincount(word_idx)]
            yield pa.record_batch(columns, ["word", "count", "documents"])

    words = doc_batches.rows.select("lengths", "words", "places")
    words = words.mapInArrow(count_words, "word long, count long, documents long")
    words = words.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in ("count", "documents"))
    )
    words, n_words = stage_and_observe(words, "words", count("*"))

    top = words.orderBy(desc("count"), "word").take(size - shared)
    dedicated = {
        "word": np.array([row["word"] for row in top], "i8"),
        "token": np.arange(len(top)),
    }
    dedicated = words.sparkSession.createDataFrame(pa.table(dedicated))
    upper_bound = 1 + (top[-1]["count"] if top else 1)
    bucket_token = len(top) + floor(
        (shared - 1) * log("documents") / math.log(upper_bound)
    )
    words = words.join(broadcast(dedicated), "word", "left")
    words = words.withColumn("token", coalesce("token", bucket_token))

    counts = np.zeros(size)
    for token, occurrences in words.groupBy("token").agg(F.sum("count")).collect():
        counts[token] = occurrences
    return Vocabulary(words, n_words, counts)


def _count_term_frequencies(
    lengths: list[int], indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the document index, word index and count of each distinct (document, word) pair."""
    doc_idx = np.repeat(np.arange(len(lengths)), lengths)
    pairs, term_freq = np.unique(doc_idx << 32 | indices, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, term_freq


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress integers with zstd, byte-shuffling first because high-order bytes tend to repeat."""
    planes = (
        np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8).T.tobytes()
    )
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _decompress_ints(packed: bytes) -> np.ndarray:
    planes = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd")
    return (
        np.stack(np.frombuffer(planes, np.uint8).reshape(8, -1), axis=1)
        .ravel()
        .view("<i8")
    )


def _decompress_all(chunks: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate(
        [np.empty(0, np.int64), *map(_decompress_ints, chunks.to_pylist())]
    )
