"""Tests for the Pfair schedule's lag bound and the source mix built from it."""

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokewind.llm import mixing
from spokewind.llm.mixing import (
    MAX_PERIOD,
    mix_sources,
    pfair_period,
    to_integer_shares,
)
from tests.llm.corpus import table

SIZES = {"web": 300, "books": 41, None: 3, "unwanted": 5}
WEIGHTS = {"web": 0.5, "books": 0.3, None: 0.2, "absent": 7}


@pytest.fixture
def docs(spark):
    sources = [source for source, size in SIZES.items() for _ in range(size)]
    rows = [(n, None, source) for n, source in enumerate(sources)]
    return table(spark, rows, "doc_id bigint, text string, source string")


def collect_in_order(mixed_df) -> list:
    rows = sorted(mixed_df.collect(), key=lambda row: row.position)
    assert [row.position for row in rows] == list(range(len(rows)))
    return rows


def assert_within_one_block(rows: list, block_docs: int) -> None:
    block_counts = Counter()
    for slot, row in enumerate(rows[::block_docs]):
        assert {other.source for other in rows[slot * block_docs :][:block_docs]} == {
            row.source
        }
        assert row.release <= row.slot == slot < row.deadline
        assert row.target_weight == WEIGHTS[row.source]
        block_counts[row.source] += 1
        assert all(
            abs(block_counts[s] - WEIGHTS[s] * (slot + 1)) < 1
            for s in ("web", "books", None)
        )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_pfair_lag_stays_within_one_block(shares):
    schedule = pfair_period(shares)
    period = sum(shares)
    assert sorted(slot for source_slots in schedule for slot in source_slots) == list(
        range(period)
    )
    for share, source_slots in zip(shares, schedule):
        for t in range(period + 1):
            assert (
                abs(
                    sum(slot < t for slot in source_slots) - Fraction(share * t, period)
                )
                < 1
            )


def test_integer_shares_are_exact_within_max_period():
    assert to_integer_shares([0.1, 0.25, 0.65]) == [2, 5, 13]
    assert to_integer_shares([1, 1e-12]) == [MAX_PERIOD, 1]


def test_includes_every_document_and_upsamples_small_sources_evenly(docs, monkeypatch):
    monkeypatch.setattr(mixing, "EPOCHS_PER_TASK", 7)
    rows = collect_in_order(mix_sources(docs, WEIGHTS, block_docs=4))
    assert_within_one_block(rows, 4)
    for source in ("web", "books", None):
        samples, size = [
            (row.epoch, row.doc_id) for row in rows if row.source == source
        ], SIZES[source]
        assert len({doc_id for _, doc_id in samples[:size]}) == size
        assert samples == [
            (n // size, samples[n % size][1]) for n in range(len(samples))
        ]
    assert Counter(row.source for row in rows) == {"web": 300, "books": 180, None: 116}


def test_mix_without_repeats_stops_at_first_exhausted_source_regardless_of_partitioning(
    docs,
):
    rows = collect_in_order(mix_sources(docs, WEIGHTS, block_docs=1, repeat=False))
    assert_within_one_block(rows, 1)
    assert len({row.doc_id for row in rows}) == len(rows) >= 15
    assert (
        collect_in_order(
            mix_sources(docs.repartition(5), WEIGHTS, block_docs=1, repeat=False)
        )
        == rows
    )


def test_rejects_too_many_sources(docs, monkeypatch):
    monkeypatch.setattr(mixing, "MOST_SOURCES", 3)
    with pytest.raises(ValueError, match="group them"):
        mix_sources(docs, WEIGHTS)
