"""Tests that flat word arrays match plain Python string splitting."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokewind.llm.words import ALPHANUMERIC_BYTES, merged, slice_by_bytes, split_words

TEXTS = st.lists(st.text("aB é駅\t\n\x0b\x1f .\x00", max_size=40), max_size=6)


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
@settings(deadline=None, database=None)
@given(TEXTS)
def test_split_words_respects_text_boundaries_and_hashes_by_bytes(kind, texts):
    words = split_words(pa.array(["cut off", *texts], kind)[1:])
    expected = [text.encode().split() for text in texts]
    flat = [word for row in expected for word in row]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.strings().to_pylist() == flat
    assert (
        len(set(zip(flat, words.hashes())))
        == len(set(flat))
        == len(set(words.hashes()))
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_split_words_splits_on_punctuation_and_lowercases_only_ascii(texts):
    words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC_BYTES, lower=True)
    expected = re.findall(rb"[0-9a-z\x80-\xff]+", " ".join(texts).encode().lower())
    assert words.strings().to_pylist() == expected


@pytest.mark.parametrize("sizes", [[], [0], [3, 50, 0, 4, 4, 4, 4, 0]])
def test_slices_cover_every_text_once(sizes):
    slices = list(
        slice_by_bytes(pa.array(["x" * size for size in sizes], pa.string()), 8)
    )
    assert np.concatenate(
        [np.arange(len(sizes))[part] for part in slices]
    ).tolist() == [*range(len(sizes))]


def test_merges_adjacent_and_nested_spans():
    assert merged([(7, 9), (0, 5), (1, 2), (5, 6)]) == [(0, 6), (7, 9)]
