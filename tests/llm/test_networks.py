"""Tests for the quality classifier and masked language model: gradients, training, edge cases."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from rxmart.llm import quality
from rxmart.llm.likelihood import train_masked_model
from rxmart.llm.quality import QualityModel, train_quality_model
from rxmart.llm.vocabulary import DocumentBatches, build_vocabulary
from rxmart.llm.window_network import WindowNetwork, Windows
from rxmart.llm.words import word_hashes
from tests.llm.support import DOCUMENTS_SCHEMA, prose, table, with_clashing_columns
from tests.support import assert_rows, collect_rows

LABELS_SCHEMA = "doc_id long, label int"


def assert_gradients(weights, gradients, loss):
    """Check each gradient against a finite difference of the loss in a random direction."""
    rng, epsilon = np.random.default_rng(0), 1e-7
    for array, gradient in zip(weights, gradients, strict=True):
        direction = rng.normal(size=array.shape)
        base_loss = loss()
        array += epsilon * direction
        slope = (loss() - base_loss) / epsilon
        array -= epsilon * direction
        assert np.sum(gradient * direction) == pytest.approx(slope, rel=1e-2, abs=1e-5)


def test_quality_gradients():
    rng = np.random.default_rng(1)
    initial_model = QualityModel.untrained(rng)
    model = QualityModel(*(rng.normal(0, 0.1, array.shape) for array in initial_model))
    texts = [rng.bytes(size) for size in (0, 3, 128, 129, 5000)]
    labels = np.arange(5) % 2

    def loss():
        probs = model.probabilities(texts)
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    assert_gradients(model, model.gradients(texts, labels), loss)


def test_window_gradients_and_probability_normalization():
    initial_network = WindowNetwork.from_counts(
        np.arange(16.0), reach=2, units=5, seed=0
    )
    network = WindowNetwork(*(array.astype(float) * 3 for array in initial_network))
    windows = network.windows(
        [np.random.default_rng(n).integers(16, size=n) for n in (0, 1, 40)]
    )
    gradients = network.gradients(windows)
    assert_gradients(
        network, gradients, lambda: -network.log_probabilities(windows).sum()
    )

    all_token_windows = Windows(
        np.arange(16), np.repeat(windows.context[9:10], 16, axis=0)
    )
    assert np.exp(network.log_probabilities(all_token_windows)).sum() == pytest.approx(
        1
    )


def test_quality_model_scores_full_text_and_handles_edge_cases(spark):
    # Generate synthetic, deliberately corrupted text for the negative class.
    def corrupted_text(count, seed):
        return prose(count, seed).replace(" ", "$$ ")

    rows = [(n, (corrupted_text, prose)[n % 2](20 + n, n)) for n in range(60)]
    rows += [(60, None), (None, "no id"), rows[0]]
    labels = [(n, n % 2) for n in range(60)] + [
        (0, 0),
        (60, None),
        (None, 1),
        (999, 1),
        (1, 7),
    ]
    docs = table(spark, DOCUMENTS_SCHEMA, rows)
    labels = table(spark, LABELS_SCHEMA, labels)
    model = train_quality_model(*map(with_clashing_columns, (docs, labels)), steps=60)
    retrained_model = train_quality_model(docs.repartition(5), labels, steps=60)
    assert all(map(np.array_equal, model, retrained_model))

    unseen = [
        prose(300, "a") + corrupted_text(400_000, "b"),
        corrupted_text(300, "a") + prose(400_000, "b"),
        None,
        "",
    ]
    scored = table(spark, DOCUMENTS_SCHEMA, list(enumerate(unseen))).select(
        "doc_id", model.score()
    )
    bad, good, null, empty = (score for _, score in sorted(collect_rows(scored)))
    assert bad < 0.1 and good > 0.9 and 0 <= null <= 1 and null == pytest.approx(empty)


def test_repeat_distances_match_brute_force_across_chunks():
    rng = random.Random(0)
    texts = [bytes(rng.choices(b"ab", k=size)) for size in (0, 5, 128, 129, 40_000)]
    chunks = quality._Chunks.of(texts)
    rows = np.split(
        chunks.content[:, -quality.CHUNK_STRIDE :], chunks.counts.cumsum()[:-1]
    )
    for text, distances in zip(texts, rows):
        expected = np.zeros(distances.size)
        for offset in range(len(text) - quality.ECHO_BYTES):
            lookahead = text[
                offset : offset + quality.LONGEST_ECHO + quality.ECHO_BYTES
            ]
            expected[offset] = max(
                lookahead.find(lookahead[: quality.ECHO_BYTES], 1), 0
            )
        assert np.array_equal(distances.ravel(), expected)


def test_quality_model_detects_repeated_words(spark):
    # Generate synthetic text, deliberately corrupted by repeating each word.
    def repeated_text(count, seed):
        return " ".join(f"{word} {word}" for word in prose(count // 2, seed).split())

    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, (repeated_text, prose)[n % 2](60, n)) for n in range(200)],
    )
    labels = table(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(100)])
    score = train_quality_model(docs, labels, steps=100).score()
    predictions = collect_rows(docs.where("doc_id >= 100").select("doc_id", score))
    assert all(round(score) == doc_id % 2 for doc_id, score in predictions)


def test_training_sample_respects_row_and_byte_limits(spark):
    docs = table(spark, DOCUMENTS_SCHEMA, [(n, "x" * 100) for n in range(50)])
    labels = table(spark, LABELS_SCHEMA, [(n, 1) for n in range(500)])
    assert (
        len(
            quality._sample_training_data(
                docs, labels, max_rows=20, max_bytes=10**6, seed=0
            )[0]
        )
        == 20
    )
    assert (
        len(
            quality._sample_training_data(
                docs, labels, max_rows=20, max_bytes=750, seed=0
            )[0]
        )
        == 7
    )


def test_quality_score_is_one_half_without_labels(spark):
    docs = table(spark, DOCUMENTS_SCHEMA, [(1, "text")])
    assert_rows(
        docs.select(train_quality_model(docs, table(spark, LABELS_SCHEMA, [])).score()),
        (0.5,),
    )


def test_language_model_uses_bidirectional_context(spark):
    rng = random.Random(0)

    def make_sentence(num_pairs):
        return [
            word
            for n in rng.choices(range(20), k=num_pairs)
            for word in (f"<{n}", f"{n}>")
        ]

    corpus = table(
        spark, DOCUMENTS_SCHEMA, [(n, " ".join(make_sentence(500))) for n in range(900)]
    )
    model = train_masked_model(corpus, side=8)
    assert model.vocabulary.counts.sum() == 900_000

    held_out = make_sentence(300)
    unseen = [held_out, rng.sample(held_out, 600), prose(600, 0).split()]
    docs = table(
        spark, DOCUMENTS_SCHEMA, [(n, " ".join(text)) for n, text in enumerate(unseen)]
    )
    fluent, shuffled, out_of_vocab = (
        row[-1] for row in sorted(collect_rows(model.score(docs)))
    )
    # With one-sided context, every other word would have probability 1/20.
    assert fluent < math.sqrt(20) / 2
    assert 30 < shuffled < out_of_vocab


def test_rare_word_probabilities_are_proportional_to_counts(spark):
    # 40 words map to 16 tokens, so most words share a token. Word n occurs n times.
    corpus = table(
        spark, DOCUMENTS_SCHEMA, [(n, f"w{n}") for n in range(1, 41) for _ in range(n)]
    )
    docs = table(spark, DOCUMENTS_SCHEMA, [(n, f"w{n}") for n in range(41)])
    scored = train_masked_model(corpus.select("text"), side=4).score(docs)
    probs = dict(collect_rows(scored.selectExpr("doc_id", "exp(log_likelihood)")))
    assert probs[2] / probs[1] == pytest.approx(2)
    assert probs[28] / probs[10] == pytest.approx(2.8)
    assert probs[0] < probs[1]
    assert sum(probs.values()) == pytest.approx(1, abs=1e-5)


def test_repeats_within_document_increase_word_count_but_not_frequency_class(spark):
    texts = ["once", "echo " * 8, *["spread"] * 8, *[prose(12, 0)] * 9]
    docs = table(spark, DOCUMENTS_SCHEMA, list(enumerate(texts)))
    rare_words = build_vocabulary(
        DocumentBatches.of(docs), size=16, shared=4
    ).words.where("count < 9")
    assert_rows(
        rare_words.select("count", "documents", "token"),
        (1, 1, 12),
        (8, 1, 12),
        (8, 8, 14),
    )


def test_context_predicts_word_frequency_class(spark):
    texts = [f"a once{n}" for n in range(60_000)] + [
        f"b often{n % 100}" for n in range(60_000)
    ]
    texts += [f"c{n % 10}" for n in range(20_000)]
    model = train_masked_model(
        table(spark, DOCUMENTS_SCHEMA, list(enumerate(texts))), side=4, epochs=4
    )
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        list(enumerate(["a once0", "a often0", "b once0", "b often0"])),
    )
    scored = sorted(collect_rows(model.score(docs), "doc_id", "log_likelihood"))
    a_once, a_often, b_once, b_often = (score for _, score in scored)
    assert a_once > b_once + 2 and b_often > a_often + 2

    last_row = Windows(np.arange(12, 16), np.zeros((4, 4), int))
    assert np.ptp(model.network.log_probabilities(last_row)) > 1


def test_language_model_scores_match_per_word_sum(spark, either_path):
    rng = random.Random(0)
    vocab_words = [f"w{n}" for n in range(30)]
    weights = [1 / (n + 1) for n in range(30)]
    texts = [rng.choices(vocab_words, weights, k=10 * n) for n in range(30)]
    docs = table(
        spark, DOCUMENTS_SCHEMA, [(n, " ".join(text)) for n, text in enumerate(texts)]
    )
    # Each partition is one batch; this many batches look up enough words to require salting.
    model = train_masked_model(docs.repartition(30), side=4)

    counts = Counter(word for text in texts for word in text)
    hashes = word_hashes([" ".join(vocab_words).encode()])[0].view(np.int64)
    word_by_hash = dict(zip(hashes.tolist(), vocab_words))
    vocab_rows = collect_rows(model.vocabulary.words, "word", "count", "token")
    assert {
        word_by_hash[word_hash]: count for word_hash, count, _ in vocab_rows
    } == counts
    tokens = {word_by_hash[word_hash]: token for word_hash, _, token in vocab_rows}

    def compute_expected_score(text, in_corpus):
        word_counts = (
            counts - Counter(text) + Counter(set(text)) if in_corpus else counts
        )
        token_counts = Counter(tokens[word] for word in word_counts.elements())
        windows = model.network.windows(
            [np.array([tokens[word] for word in text], int)]
        )
        within_token_log_prob = sum(
            math.log(word_counts[word] / token_counts[tokens[word]]) for word in text
        )
        return model.network.log_probabilities(windows).sum() + within_token_log_prob

    for scored, in_corpus in ((model.score_corpus(), True), (model.score(docs), False)):
        expected = {
            n: compute_expected_score(text, in_corpus) for n, text in enumerate(texts)
        }
        assert dict(collect_rows(scored, "doc_id", "log_likelihood")) == pytest.approx(
            expected
        )


def test_language_model_scores_with_empty_vocabulary(spark):
    model = train_masked_model(
        table(spark, DOCUMENTS_SCHEMA, [(1, None), (2, " ")]), side=4
    )
    assert_rows(model.score_corpus(), (1, 0, 0, None), (2, 0, 0, None))
    scored = model.score(table(spark, DOCUMENTS_SCHEMA, [(1, "a b c")]))
    assert scored.first()["perplexity"] == pytest.approx(16, rel=0.2)


def test_language_model_handles_edge_cases(spark):
    rows = [
        (1, None),
        (2, " "),
        (None, "é"),
        (3, "a b"),
        (3, "a b"),
        (4, prose(400_000, 0)),
    ]
    docs = with_clashing_columns(table(spark, DOCUMENTS_SCHEMA, rows))
    result = train_masked_model(docs).score(docs)
    assert_rows(
        result.selectExpr(
            "doc_id", "n_words", "sign(log_likelihood)", "perplexity between 1 and 1e9"
        ),
        *[(doc_id, 0, 0, None) for doc_id in (1, 2)],
        *[
            (doc_id, n, -1, True)
            for doc_id, n in [(None, 1), (3, 2), (3, 2), (4, 400_000)]
        ],
    )
