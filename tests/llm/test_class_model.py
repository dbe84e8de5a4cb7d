from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from batchstar.llm import class_model, word_classes, word_lists
from batchstar.llm.class_model import score_texts, train_class_model
from batchstar.llm.queries import class_model_scores
from batchstar.llm.texts import text_bytes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    collect_column,
    make_documents,
    lower_words,
    make_numbered_documents,
    generate_text,
)
from tests.support import collect_rows

END_TOKEN = " end"
PARTS_OF_SPEECH = [
    [f"{part}{i}" for i in range(12)] for part in ("art", "noun", "verb")
]


def tokenize_text(text):
    return [*lower_words(text), END_TOKEN]


def generate_sentences(seed, count):
    rng = random.Random(seed)
    return " ".join(rng.choice(part) for _ in range(count) for part in PARTS_OF_SPEECH)


def get_word_classes(model, words):
    hashes = class_model._tokenize(
        text_bytes(pa.array([" ".join(words)]))
    ).values.tolist()
    class_by_hash = dict(collect_rows(model.vocabulary, "word", "class"))
    bucket_classes = model.bundle_classes
    return {
        w: class_by_hash.get(h, bucket_classes[h % len(bucket_classes)])
        for w, h in zip([*words, END_TOKEN], hashes)
    }


def test_query_counts_are_exact_and_scores_beat_unigram_baseline(
    spark, sample_dir, sample_docs
):
    held_out = [zlib.crc32(str(doc["doc_id"]).encode()) % 7 == 2 for doc in sample_docs]
    tokenized_docs = [tokenize_text(doc["text"]) for doc in sample_docs]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized_docs, held_out)
        if not is_held_out
        for token in tokens
    )
    total = counts.total()
    rows = collect_by_id(class_model_scores(spark, sample_dir))
    for row, tokens, is_held_out in zip(rows, tokenized_docs, held_out, strict=True):
        assert (row["held_out"], row["n_tokens"], row["train_tokens"]) == (
            is_held_out,
            len(tokens),
            total,
        )
        assert row["n_known"] == sum(token in counts for token in tokens)
        probabilities = [
            (counts[token] + 1) / (total + len(counts) + 1) for token in tokens
        ]
        assert row["base_score"] == pytest.approx(
            sum(map(math.log10, probabilities)), rel=1e-10
        )
    assert (
        np.mean([row["score"] > row["base_score"] for row in rows if row["held_out"]])
        > 0.85
    )


def test_scores_match_reference_model_including_non_broadcast_words(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(class_model, "SHIPPED_WORDS", 30)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed % 9, 300) for seed in range(10)),
    ]
    model = train_class_model(
        make_numbered_documents(spark, train_texts), n_classes=5, passes=2
    )
    texts = [*train_texts, generate_text(99, 50_000), "never seen"]
    class_by_word = get_word_classes(
        model, sorted({word for text in texts for word in lower_words(text)})
    )

    counts = Counter(token for text in train_texts for token in tokenize_text(text))
    class_bigrams = Counter(
        p
        for text in train_texts
        for p in pairwise(map(class_by_word.get, [END_TOKEN, *tokenize_text(text)]))
    )
    class_sizes = Counter(model.bundle_classes)
    for token, count in counts.items():
        class_sizes[class_by_word[token]] += count + 1
    outgoing_counts = {a: sum(class_bigrams[a, b] for b in range(5)) for a in range(5)}

    def compute_log_prob(prev_token, token):
        a = class_by_word[prev_token]
        b = class_by_word[token]
        transition = (
            class_bigrams[a, b] + 5 * class_sizes[b] / class_sizes.total()
        ) / (outgoing_counts[a] + 5)
        return math.log10(transition * (counts[token] + 1) / class_sizes[b])

    for row, text in zip(
        collect_by_id(score_texts(make_numbered_documents(spark, texts), model)),
        texts,
        strict=True,
    ):
        expected = sum(
            compute_log_prob(*pair)
            for pair in pairwise([END_TOKEN, *tokenize_text(text)])
        )
        assert row["score"] == pytest.approx(expected, rel=1e-10)
        assert row["perplexity"] == pytest.approx(
            10 ** (-expected / len(tokenize_text(text)))
        )
        assert row["n_known"] == sum(token in counts for token in tokenize_text(text))


def test_clustering_recovers_parts_of_speech(spark):
    docs = make_numbered_documents(
        spark, [generate_sentences(seed, 40) for seed in range(50)]
    )
    model = train_class_model(docs, n_classes=7)
    class_by_word = get_word_classes(model, sum(PARTS_OF_SPEECH, []))
    classes_per_part = [
        {class_by_word[word] for word in part} for part in PARTS_OF_SPEECH
    ]
    assert sum(map(len, classes_per_part)) == len(set().union(*classes_per_part))
    grammatical_text = generate_sentences(100, 40)
    scored_df = score_texts(
        make_numbered_documents(
            spark, [grammatical_text, " ".join(reversed(grammatical_text.split()))]
        ),
        model,
    )
    forward_perplexity, reversed_perplexity = collect_column(scored_df, "perplexity")
    assert forward_perplexity < 14 and reversed_perplexity > 500


def test_many_words_with_same_suffix_are_clustered_by_context(spark):
    words_by_prefix = {
        prefix: [f"{prefix}{i}ing" for i in range(2000)] for prefix in "ab"
    }
    texts = [
        f"{prefix}-left {word} {prefix}-right"
        for prefix in words_by_prefix
        for word in words_by_prefix[prefix]
    ]
    model = train_class_model(make_numbered_documents(spark, texts * 4), n_classes=16)
    swapped_texts = [
        f"{a}-left {word} {a}-right"
        for a, b in ("ba", "ab")
        for word in words_by_prefix[b]
    ]
    scores = collect_column(
        score_texts(make_numbered_documents(spark, texts + swapped_texts), model),
        "score",
    )
    original_scores, swapped_scores = np.reshape(scores, (2, -1))
    assert (original_scores > swapped_scores + 1).all()


def test_classes_are_independent_of_partitioning(spark, monkeypatch):
    docs = make_numbered_documents(
        spark, [generate_text(seed, 200) for seed in range(30)]
    )
    baseline_model = train_class_model(docs, n_classes=5, passes=2)
    monkeypatch.setattr(class_model, "SHIPPED_WORDS", 20)
    monkeypatch.setattr(word_classes, "_BLOCK_TOKENS", 1000)
    repartitioned_model = train_class_model(docs.repartition(5), n_classes=5, passes=2)
    assert collect_rows(repartitioned_model.vocabulary) == collect_rows(
        baseline_model.vocabulary
    )
    assert np.array_equal(repartitioned_model.transitions, baseline_model.transitions)


def test_scores_are_independent_of_batch_size_range_size_and_partial_sums(
    spark, monkeypatch
):
    train_texts = [generate_text(seed % 9, 200) for seed in range(30)]
    train_df = make_numbered_documents(spark, train_texts)
    eval_df = make_numbered_documents(
        spark, [*train_texts, *EDGE_CASE_TEXTS, generate_text(99, 500)]
    )
    baseline_rows = collect_by_id(
        score_texts(eval_df, train_class_model(train_df, n_classes=5, passes=2))
    )
    monkeypatch.setattr(class_model, "SHIPPED_WORDS", 20)
    monkeypatch.setattr(class_model, "_LOOKED_UP_TOGETHER", 100)
    monkeypatch.setattr(word_lists, "_RANGE_WORDS", 50)
    monkeypatch.setattr(word_classes, "_BLOCK_TOKENS", 200)
    monkeypatch.setattr(word_classes, "_SUMMED_TOGETHER", 1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    try:
        small_batch_rows = collect_by_id(
            score_texts(eval_df, train_class_model(train_df, n_classes=5, passes=2))
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for name in ("n_tokens", "n_known", "base_score", "score"):
        expected = pytest.approx([row[name] for row in baseline_rows], rel=1e-12)
        assert [row[name] for row in small_batch_rows] == expected


def test_supports_more_than_256_classes(spark, monkeypatch):
    monkeypatch.setattr(class_model, "SHIPPED_WORDS", 20)
    monkeypatch.setattr(word_classes, "_BLOCK_TOKENS", 300)
    words = [f"w{i}" for i in range(299)]
    docs = make_numbered_documents(spark, [" ".join(words)] * 3)
    model = train_class_model(docs, n_classes=300, passes=1)
    class_sequence = [
        *map(get_word_classes(model, words).get, [END_TOKEN, *words, END_TOKEN])
    ]
    assert len(set(class_sequence)) == 300
    class_score = sum(
        model.transitions[a, b] - model.class_sizes[b]
        for a, b in pairwise(class_sequence)
    )
    expected = class_score + 300 * math.log10(4)
    assert collect_column(score_texts(docs, model), "score") == pytest.approx(
        [expected] * 3, rel=1e-10
    )
    assert (
        model.transitions.argmax(1)[class_sequence[:-1]].tolist() == class_sequence[1:]
    )


def test_training_reads_each_text_once(spark):
    read_count = spark.sparkContext.accumulator(0)

    def record_read(text):
        read_count.add(1)
        return text

    docs = make_numbered_documents(
        spark, [generate_sentences(seed, 5) for seed in range(12)]
    )
    model = train_class_model(
        docs.select(F.udf(record_read)("text").alias("text")), passes=1
    )
    assert (model.n_tokens, read_count.value) == (12 * 16, 12)


def test_log_terms_are_reused_for_words_with_same_class_neighbours(monkeypatch):
    n_words = 2000
    n_classes = 64
    n_log_n = word_classes._n_log_n
    input_sizes = []
    classes = np.arange(n_words) % n_classes
    neighbour_counts = 3 * np.eye(n_classes)[classes]

    def spy_n_log_n(counts):
        input_sizes.append(counts.size)
        return n_log_n(counts)

    monkeypatch.setattr(word_classes, "_n_log_n", spy_n_log_n)
    word_classes._compute_likelihood_gains(
        np.full((n_classes, n_classes), 500.0),
        classes,
        neighbour_counts,
        neighbour_counts,
        np.zeros(n_words),
    )
    assert sum(input_sizes) < n_words * n_classes / 2


def test_reassignment_gain_equals_log_likelihood_change():
    rng = np.random.default_rng(1)
    bigrams = rng.integers(0, 9, (8, 8)).astype(float)
    classes = np.arange(8) % 3

    def count_class_bigrams_after_move(word, word_class):
        membership = np.eye(3)[np.where(np.arange(8) == word, word_class, classes)]
        return membership.T @ bigrams @ membership

    self_bigrams = bigrams.diagonal()
    successor_counts, predecessor_counts = (
        (b - np.diag(self_bigrams)) @ np.eye(3)[classes] for b in (bigrams, bigrams.T)
    )
    gains = word_classes._compute_likelihood_gains(
        count_class_bigrams_after_move(0, 0),
        classes,
        successor_counts,
        predecessor_counts,
        self_bigrams,
    )
    for word in range(8):
        log_likelihoods = np.array(
            [
                word_classes.log_likelihood(count_class_bigrams_after_move(word, c))
                for c in range(3)
            ]
        )
        assert gains[word] - gains[word, 0] == pytest.approx(
            log_likelihoods - log_likelihoods[0]
        )


def test_sparse_context_gains_are_exact_and_call_count_is_independent_of_class_count(
    monkeypatch,
):
    rng = np.random.default_rng(2)
    n_log_n = word_classes._n_log_n
    call_counts = Counter()
    bigrams = rng.integers(1, 300, (80, 80)) * (rng.random((80, 80)) < 0.05).astype(
        float
    )
    self_bigrams = bigrams.diagonal()
    off_diagonal = bigrams - np.diag(self_bigrams)

    def count_class_bigrams(classes):
        membership = np.eye(n_classes)[classes]
        return membership.T @ bigrams @ membership

    def spy_n_log_n(counts):
        call_counts[n_classes] += 1
        return n_log_n(counts)

    for n_classes in (4, 40):
        classes = np.arange(80) % n_classes
        successor_counts, predecessor_counts = (
            matrix @ np.eye(n_classes)[classes]
            for matrix in (off_diagonal, off_diagonal.T)
        )
        with monkeypatch.context() as patch:
            patch.setattr(word_classes, "_n_log_n", spy_n_log_n)
            gains = word_classes._compute_likelihood_gains(
                count_class_bigrams(classes),
                classes,
                successor_counts,
                predecessor_counts,
                self_bigrams,
            )
        for word in range(0, 80, 9):
            assignments = [
                np.where(np.arange(80) == word, c, classes) for c in range(n_classes)
            ]
            log_likelihoods = np.array(
                [
                    word_classes.log_likelihood(count_class_bigrams(a))
                    for a in assignments
                ]
            )
            assert gains[word] - gains[word, 0] == pytest.approx(
                log_likelihoods - log_likelihoods[0], abs=1e-7
            )
    assert call_counts[40] == call_counts[4]


def test_model_trained_on_empty_input_scores_null_and_duplicate_rows(spark):
    model = train_class_model(make_documents(spark, []), passes=1)
    scored_df = score_texts(
        make_documents(spark, [(None, None), (1, "a b"), (1, "a b")]), model
    )
    metrics = collect_rows(scored_df, "doc_id", "n_tokens", "n_known", "base_score")
    assert metrics == [(1, 3, 0, 0.0), (1, 3, 0, 0.0), (None, 1, 0, 0.0)]
    assert all(-20 < score < 0 for score in collect_column(scored_df, "score"))
