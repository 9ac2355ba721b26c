"""Tests for the log-frequency Bloom filter, interpolated n-gram model and exact unigram baseline."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokewind.llm import bloom, language_model
from spokewind.llm.bloom import LogFrequencyFilter, dequantise_counts, build_shard
from spokewind.llm.jobs import language_model_scores
from spokewind.llm.language_model import (
    MAX_INTERPOLATION_WEIGHT,
    HALF_WEIGHT_COUNT,
    fit_ngram_model,
    with_log_probability,
)
from spokewind.llm.unigrams import count_words, with_unigram_score
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_column, documents, random_text

TRAINING_TEXTS = [
    *(random_text(80, seed, vocabulary=30) for seed in range(20)),
    "A a É é",
    "A a É é",
    None,
]
SCORING_TEXTS = [
    *TRAINING_TEXTS,
    random_text(50, 99, vocabulary=60),
    "x" * 10_000,
    *EDGE_CASE_TEXTS,
]
END_TOKEN = b" "


def tokenize(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END_TOKEN]


def score_by_brute_force(text: str | None, order: int) -> float:
    def extract_ngrams(tokens: list[bytes]) -> list[list[tuple]]:
        padded = [END_TOKEN, *tokens]
        ends = range(2, len(padded) + 1)
        return [
            [tuple(padded[e - n : e]) for n in range(1, min(order, e) + 1)]
            for e in ends
        ]

    counts = Counter(
        g
        for doc in TRAINING_TEXTS
        for ngrams in extract_ngrams(tokenize(doc))
        for g in ngrams
    )
    total = sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1

    def estimate_count(ngram: tuple) -> float:
        return dequantise_counts(counts[ngram].bit_length())

    score = 0.0
    for unigram, *higher_order_ngrams in extract_ngrams(tokenize(text)):
        prob = (estimate_count(unigram) + 1) / total
        for ngram in higher_order_ngrams:
            if context_count := estimate_count(ngram[:-1]):
                weight = (
                    MAX_INTERPOLATION_WEIGHT
                    * context_count
                    / (context_count + HALF_WEIGHT_COUNT)
                )
                prob = (
                    weight * estimate_count(ngram) / context_count + (1 - weight) * prob
                )
        score += math.log10(prob)
    return score


def test_bloom_filter_rarely_overestimates_and_never_underestimates():
    rng = np.random.default_rng(2)
    keys, absent_keys = rng.integers(0, 2**64, (2, 50_000), np.uint64)
    counts = rng.zipf(1.8, len(keys))
    bloom_filter = LogFrequencyFilter.of_one_shard(build_shard(keys, counts))
    errors = bloom_filter.levels(keys) - np.array(
        [int(count).bit_length() for count in counts]
    )
    assert errors.min() == 0 and (errors > 0).mean() < 0.02
    assert (bloom_filter.levels(absent_keys) > 0).mean() < 0.02


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_brute_force_with_and_without_broadcast(spark, monkeypatch, order):
    monkeypatch.setattr(bloom, "BITS_PER_ENTRY", 4000)
    monkeypatch.setattr(language_model, "TEXT_BYTES_PER_SHARD", 500)
    model = fit_ngram_model(documents(spark, TRAINING_TEXTS), order)
    docs = documents(spark, SCORING_TEXTS)
    expected = pytest.approx(
        [score_by_brute_force(text, order) for text in SCORING_TEXTS]
    )
    assert model.shards > 10
    assert collect_column(with_log_probability(docs, model), "score") == expected
    assert (
        collect_column(with_log_probability(docs, model, broadcast_bytes=0), "score")
        == expected
    )


def test_unigram_baseline_is_exact_for_common_rare_and_unknown_words(spark):
    counts = Counter(token for text in TRAINING_TEXTS for token in tokenize(text))
    total = counts.total() + len(counts) + 1
    vocabulary = count_words(documents(spark, TRAINING_TEXTS))
    for row in with_unigram_score(
        documents(spark, SCORING_TEXTS), vocabulary, common_words=5
    ).collect():
        token_counts = [counts[token] for token in tokenize(row.text)]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.train_tokens == counts.total()
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 1) / total) for c in token_counts)
        )


def test_model_fit_on_empty_corpus_scores_zero(spark):
    model = fit_ngram_model(documents(spark, []))
    assert collect_column(
        with_log_probability(documents(spark, ["a b", None]), model), "score"
    ) == [0, 0]


def test_model_beats_baseline_on_held_out_documents(spark, medium_dir):
    held_out = language_model_scores(spark, medium_dir).filter("held_out")
    score, baseline = held_out.agg(F.sum("score"), F.sum("base_score")).first()
    assert baseline < score < 0
