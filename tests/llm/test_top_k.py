"""Tests for the pruned top-k inner product search, checked against brute force."""

import math

import numpy as np
import pytest

from spokewind.llm import top_k
from spokewind.llm.top_k import quantise, top_inner_products
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import table

INTEGER_VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def test_matches_brute_force_with_multiple_blocks_ties_and_varied_norms(
    spark, monkeypatch
):
    monkeypatch.setattr(top_k, "LONGEST_FIRST", 8)
    monkeypatch.setattr(top_k, "_CANDIDATES_AT_ONCE", 16)
    rng = np.random.default_rng(4)
    samples = (
        rng.normal(size=(900, 12))
        * 0.7 ** np.arange(12)
        * rng.lognormal(2, 1, (900, 1))
    )
    vectors = np.rint(samples @ np.linalg.qr(rng.normal(size=(12, 12)))[0]).astype(int)
    vectors[::3], vectors[10] = vectors[np.abs(vectors).sum(axis=1).argmax()], 0
    df = table(spark, enumerate(vectors.tolist()), INTEGER_VECTOR_SCHEMA)

    expected = []
    for query_id in range(0, 900, 10):
        scores = (vectors @ vectors[query_id]).tolist()
        top_ids = sorted(
            set(range(900)) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:5]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    result_df = top_inner_products(
        df.filter("vec_id % 10 = 0"), df, 5, block_components=12 * 80
    )
    assert collect_sorted_rows(result_df) == expected


def test_skips_invalid_rows_and_pads_short_vectors(spark):
    valid_rows = [
        (0, [1.0, -0.3]),
        (1, [-1.0]),
        (2, []),
        (3, [0.5, 0.5, 9.0]),
        (3, [0.5, 0.5, 9.0]),
    ]
    invalid_rows = [
        (4, None),
        (5, [None]),
        (6, [math.nan]),
        (7, [-math.inf]),
        (None, [9.0]),
    ]
    df = table(spark, valid_rows + invalid_rows, "vec_id bigint, score array<float>")
    vectors_df = df.withColumn("vector", quantise("score", 4))
    result_df = top_inner_products(
        vectors_df.filter("vec_id in (0, 4, 5, 6)"), vectors_df, 5
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 3, 4),
        (0, 2, 2, 0),
        (0, 3, 1, -16),
    ]


def test_scores_float_vectors_as_doubles_and_handles_empty_candidates(spark):
    df = table(spark, [(0, [0.5]), (1, [0.25])], "vec_id bigint, vector array<double>")
    assert collect_sorted_rows(top_inner_products(df, df, 1)) == [
        (0, 1, 1, 0.125),
        (1, 1, 0, 0.125),
    ]
    assert top_inner_products(df, df.limit(0), 1).count() == 0


def test_rejects_vectors_whose_scores_could_overflow(spark):
    df = table(spark, [(0, [2**40])], INTEGER_VECTOR_SCHEMA)
    with pytest.raises(ValueError, match="64 bits"):
        top_inner_products(df, df, 1)
