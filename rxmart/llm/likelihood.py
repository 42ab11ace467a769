"""Score documents by masked pseudo-likelihood (Salazar et al., 2020).

Each word is masked in turn and predicted from its left and right context by a ``WindowNetwork``.
The sum of these conditional log-probabilities is high for text that resembles the corpus. The
network predicts the word's token, and the ``Vocabulary``, which stores all word counts, gives the
word's probability within that token.

The model is trained on the full corpus with iterative parameter mixing (McDonald, Hall and Mann,
2010): each task trains a replica on its partition, Spark averages the replicas, and the next split
of the corpus starts from that average. Only the fixed-size network is collected to the driver.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import exp, lit, pmod, try_divide, xxhash64

from rxmart.llm.adam import Adam
from rxmart.llm.vocabulary import DocumentBatches, Vocabulary, build_vocabulary
from rxmart.llm.window_network import WindowNetwork, Windows
from rxmart.llm.words import batch_by_bytes, iter_rows

_BATCH_SIZE = 4096
_LEARNING_RATE = 0.03
_WEIGHTS_PER_CHUNK = 1024


@dataclass(frozen=True)
class MaskedModel:
    """A masked language model: vocabulary, token prediction network and encoded training corpus."""

    vocabulary: Vocabulary
    network: WindowNetwork
    corpus: DataFrame

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``log_likelihood`` and ``perplexity`` for each row.

        Words mapped to the same token split its probability in proportion to their counts, and
        out-of-vocabulary words get the probability of the unknown token. Null or blank texts have
        no words, a log-likelihood of 0 and a null perplexity. All rows are kept regardless of id.
        """
        return self._score(self.vocabulary.encode(DocumentBatches.of(docs)))

    def score_corpus(self) -> DataFrame:
        """Like ``score``, but for the training documents.

        When computing within-token probabilities for a document, its own words each count once.
        """
        return self._score(self.corpus)

    def _score(self, encoded: DataFrame) -> DataFrame:
        network = self.network
        token_type = self.vocabulary.token_type

        def score_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in batch_by_bytes(iter_rows(batches)):
                windows, lengths = _build_windows(network, rows, token_type)
                log_probs = np.empty(len(windows.tokens))
                for start in range(0, len(log_probs), _BATCH_SIZE):
                    indices = np.arange(start, min(start + _BATCH_SIZE, len(log_probs)))
                    log_probs[indices] = network.log_probabilities(
                        windows.take(indices)
                    )
                sums = np.bincount(
                    np.repeat(range(len(lengths)), lengths), log_probs, len(lengths)
                )
                doc_ids, log_shares, _ = zip(*rows)
                columns = [
                    pa.array(doc_ids, pa.int64()),
                    pa.array(lengths),
                    sums + log_shares,
                ]
                yield pa.record_batch(columns, ["doc_id", "n_words", "log_likelihood"])

        texts = encoded.select("doc_id", "log_share", "tokens")
        scored = texts.mapInArrow(
            score_texts, "doc_id long, n_words long, log_likelihood double"
        )
        return scored.withColumn(
            "perplexity", exp(-try_divide("log_likelihood", "n_words"))
        )

    def trained_on(self, texts: DataFrame, seed: int) -> MaskedModel:
        """Train one replica per partition of encoded texts and average them, weighted by word count."""
        initial_network = self.network
        token_type = self.vocabulary.token_type

        def train_replica(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            network = initial_network.with_weights(initial_network.flattened())
            optimizer = Adam(network)
            rng = np.random.default_rng(seed)
            n_words = 0
            for rows in batch_by_bytes(iter_rows(batches)):
                windows, _ = _build_windows(network, rows, token_type)
                indices = rng.permutation(len(windows.tokens))
                for start in range(0, len(indices), _BATCH_SIZE):
                    minibatch = windows.take(indices[start : start + _BATCH_SIZE])
                    optimizer.step(network.gradients(minibatch), _LEARNING_RATE)
                n_words += len(indices)
            if n_words:
                weights = network.flattened()
                starts = range(0, len(weights), _WEIGHTS_PER_CHUNK)
                yield _pieces(
                    starts, [n_words] * len(starts), np.split(weights, starts[1:])
                )

        schema = "start long, words long, weights array<float>"
        replicas = texts.mapInArrow(train_replica, schema)
        chunks = sorted(
            replicas.repartition("start").mapInArrow(_average_weights, schema).collect()
        )
        if not chunks:
            return self
        weights = np.concatenate([chunk["weights"] for chunk in chunks])
        return replace(self, network=self.network.with_weights(weights))


def train_masked_model(
    docs: DataFrame,
    side: int = 64,
    context_size: int = 2,
    hidden_units: int = 16,
    epochs: int = 1,
    rounds_per_epoch: int = 3,
    seed: int = 0,
) -> MaskedModel:
    """Train on the ``text`` of ``docs`` for ``epochs`` epochs, without deduplicating rows.

    The vocabulary maps every word to one of ``side`` squared tokens. The network sees
    ``context_size`` words on each side and has ``hidden_units`` hidden units. Replicas are averaged
    ``rounds_per_epoch`` times per epoch, so the weights depend on the partitioning but are otherwise
    deterministic. If the corpus has no words, the token distribution stays roughly uniform.
    """
    if "doc_id" not in map(str.lower, docs.columns):
        docs = docs.withColumn("doc_id", lit(None))
    doc_batches = DocumentBatches.of(docs)
    vocabulary = build_vocabulary(doc_batches, side * side, shared=side)
    network = WindowNetwork.from_counts(
        vocabulary.counts, context_size, hidden_units, seed
    )
    model = MaskedModel(
        vocabulary, network, vocabulary.encode(doc_batches, counted=True)
    )
    texts = model.corpus.select("tokens")
    for step in range(epochs * rounds_per_epoch):
        split_id = pmod(
            xxhash64(lit(seed + step // rounds_per_epoch), "tokens"),
            lit(rounds_per_epoch),
        )
        model = model.trained_on(
            texts.where(split_id == step % rounds_per_epoch), seed + step
        )
    return model


def _build_windows(
    network: WindowNetwork, rows: list[tuple], token_type: np.dtype
) -> tuple[Windows, list[int]]:
    texts = [np.frombuffer(row[-1], token_type) for row in rows]
    return network.windows(texts), [len(text) for text in texts]


def _pieces(starts, word_counts, weights) -> pa.RecordBatch:
    columns = [
        pa.array(starts),
        pa.array(word_counts),
        pa.array(weights, pa.list_(pa.float32())),
    ]
    return pa.record_batch(columns, ["start", "words", "weights"])


def _average_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Average each weight chunk across replicas, keeping only running sums in memory."""
    weighted_sums = defaultdict(float)
    word_counts = Counter()
    for batch in batches:
        for start, n_words, weights in zip(*batch.columns):
            weighted_sums[
                start.as_py()
            ] += n_words.as_py() * weights.values.to_numpy().astype(float)
            word_counts[start.as_py()] += n_words.as_py()
    if word_counts:
        means = [
            (weighted_sums[start] / n_words).astype(np.float32)
            for start, n_words in word_counts.items()
        ]
        yield _pieces(list(word_counts), list(word_counts.values()), means)
