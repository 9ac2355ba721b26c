"""Tests for the FM-index and repeated passage removal, checked against brute force."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokewind.llm.fm_index import FMIndex
from spokewind.llm.substrings import remove_repeated_passages
from spokewind.llm.wavelet import WaveletTree
from spokewind.llm.words import run_offsets
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    random_text,
    table,
)

RUNS = st.lists(st.text("abc", max_size=25), min_size=1, max_size=6)


def deduplicate_by_brute_force(texts: list[str | None], window_size: int) -> list[str]:
    tokenized = [(text or "").encode().split() for text in texts]
    ngrams = [
        [tuple(ws[i : i + window_size]) for i in range(len(ws) - window_size + 1)]
        for ws in tokenized
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    deduplicated = []
    for words, doc_ngrams in zip(tokenized, ngrams):
        removed = {
            i + n
            for i, ngram in enumerate(doc_ngrams)
            if counts[ngram] > 1
            for n in range(window_size)
        }
        deduplicated.append(
            b" ".join(word for i, word in enumerate(words) if i not in removed).decode()
        )
    return deduplicated


def test_wavelet_tree_rank_is_correct_and_size_is_near_entropy():
    rng = np.random.default_rng(1)
    symbols = np.unique(rng.zipf(1.5, 20_000), return_inverse=True)[1]
    tree = WaveletTree(symbols)
    query_symbols = rng.choice(symbols, 300)
    positions = rng.integers(0, len(symbols) + 1, (1, 300))
    expected = [
        (symbols[:pos] == symbol).sum()
        for symbol, pos in zip(query_symbols, positions[0])
    ]
    assert tree.rank(query_symbols, positions)[0].tolist() == expected

    entropy = -(tree.counts * np.log2(tree.counts / len(symbols))).sum()
    assert sum(64 * len(level.cells) for level in tree.levels) < entropy + len(symbols)


@settings(deadline=None, database=None)
@given(RUNS, RUNS, st.integers(1, 3))
def test_matching_statistics_are_longest_match_lengths(
    indexed_texts, queries, min_occurrences
):
    alphabet = sorted(set("".join(indexed_texts)))

    def encode(texts):
        symbols = [
            alphabet.index(c) + 1 if c in alphabet else 0 for c in "".join(texts)
        ]
        return np.array(symbols, np.int32), run_offsets(np.array(list(map(len, texts))))

    def longest_match_length(pattern: str) -> int:
        suffixes = [text[i:] for text in indexed_texts for i in range(len(text))]
        counts = (
            sum(s.startswith(pattern[: n + 1]) for s in suffixes)
            for n in range(len(pattern))
        )
        return sum(count >= min_occurrences for count in counts)

    index = FMIndex(*encode(indexed_texts))
    actual = index.matching_statistics(
        *encode(queries), np.full(len(queries), min_occurrences)
    )
    assert actual.tolist() == [
        longest_match_length(text[i:]) for text in queries for i in range(len(text))
    ]


def test_removes_only_repeats_of_at_least_window_size(spark):
    at_threshold = random_text(35, 1)
    too_short = random_text(34, 2)
    repeated = random_text(50, 3)
    rows = [
        (0, f"a {at_threshold} b {too_short}"),
        (1, f"{too_short} c\n\t{at_threshold.replace(' ', '  ')}"),
        (2, f"{repeated} between {repeated} end"),
        (3, at_threshold.upper()),
        (4, "la " * 35),
        (5, "di " * 20_000),
        *[(6, random_text(40, 4))] * 2,
        (7, "do " * 36 + "re mi " * 19),
    ]
    deduplicated_df = remove_repeated_passages(
        table(spark, rows, "doc_id bigint, text string")
    )
    actual = collect_sorted_rows(
        deduplicated_df.select("doc_id", "n_words", "n_removed", "repeats")
    )
    assert actual == [
        (0, 71, 35, [(1, 36)]),
        (1, 70, 35, [(35, 70)]),
        (2, 102, 100, [(0, 50), (51, 101)]),
        (3, 35, 0, []),
        (4, 35, 0, []),
        (5, 20_000, 20_000, [(0, 20_000)]),
        *[(6, 40, 40, [(0, 40)])] * 2,
        (7, 74, 74, [(0, 74)]),
    ]


@pytest.mark.parametrize("passages_per_anchor", [3, 1000])
def test_matches_brute_force_with_skewed_anchors_and_small_shards(
    spark, passages_per_anchor
):
    rng = random.Random(5)
    boilerplate = random_text(12, 6)
    texts = [random_text(rng.randrange(60), seed, vocabulary=3) for seed in range(40)]
    texts += [
        f"{random_text(9, seed)} {boilerplate} {random_text(9, -seed)}"
        for seed in range(7, 37)
    ] + EDGE_CASE_TEXTS
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    deduplicated_df = remove_repeated_passages(
        documents(session, texts), 8, 3, passages_per_anchor
    )
    assert collect_column(deduplicated_df, "kept_text") == deduplicate_by_brute_force(
        texts, 8
    )
