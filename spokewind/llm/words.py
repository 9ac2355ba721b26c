"""Vectorised word splitting and hashing on flat arrays, so tasks avoid per-word loops."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Lookup tables for bytes.translate that map word bytes to 1. Non-ASCII bytes are always word bytes.
NON_SPACE_BYTES = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC_BYTES = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

# Intermediate arrays are many times larger than the text; this size keeps them in the CPU cache.
SLICE_BYTES = 1 << 20

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``letters[edges[i]:edges[i + 1]]``; text ``t`` begins at word ``bounds[t]``."""

    letters: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.edges.astype(np.int32)),
            pa.py_buffer(self.letters),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.edges) - 1, buffers)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word from its eight-byte chunks."""
        padded = np.concatenate([self.letters, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.letters), "<u8", padded, strides=(1,))
        chunk_counts = (np.diff(self.edges) + 7) >> 3
        word_idx, chunk_idx = expand_runs(chunk_counts)
        start = self.edges[word_idx] + 8 * chunk_idx
        remaining = self.edges[word_idx + 1] - start
        chunks = uint64_view[start] & _LOW_BYTES[np.minimum(remaining, 8)]
        chunk_hashes = splitmix64(chunks + remaining.astype(np.uint64) * ODD_MULTIPLIER)
        return np.diff(run_offsets(chunk_hashes)[run_offsets(chunk_counts)])


def split_words(
    texts: pa.Array, word_bytes: bytes = NON_SPACE_BYTES, lower: bool = False
) -> Words:
    """Split non-null texts into maximal runs of ``word_bytes``. ``lower`` lowercases only A-Z."""
    offsets = _offsets(texts)
    raw = bytes(memoryview(texts.buffers()[2] or b"")[offsets[0] : offsets[-1]])
    offsets = offsets - offsets[0]
    in_word = np.frombuffer(raw.translate(word_bytes), bool)
    prev_in_word = np.zeros(len(raw) + 1, bool)
    prev_in_word[1:] = in_word
    prev_in_word[offsets] = False
    word_data = np.frombuffer(raw.lower() if lower else raw, np.uint8)[in_word]
    is_word_start = in_word & ~prev_in_word[:-1]
    word_offsets = np.append(np.flatnonzero(is_word_start[in_word]), len(word_data))
    return Words(
        word_data, word_offsets, np.searchsorted(np.flatnonzero(is_word_start), offsets)
    )


def slice_by_bytes(texts: pa.Array, size_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return one or more slices of roughly ``size_bytes`` each, without splitting any text."""
    split_points = (
        np.flatnonzero(np.diff(_offsets(texts)[:-1] // size_bytes)) + 1
    ).tolist()
    return map(slice, [0, *split_points], [*split_points, len(texts)])


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each window of ``length`` consecutive values, indexed by start position."""
    count = max(len(hashes) - length + 1, 0)
    ngrams = np.zeros(count, np.uint64)
    for offset in range(length):
        ngrams *= ODD_MULTIPLIER
        ngrams += hashes[offset : offset + count]
    return splitmix64(ngrams)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a permutation of 64-bit values with full avalanche."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def run_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run sizes to start offsets, followed by the end offset of the last run."""
    return np.insert(np.cumsum(sizes), 0, 0)


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run sizes into each element's run index and position within that run."""
    run_idx = np.repeat(np.arange(len(sizes)), sizes)
    return run_idx, np.arange(len(run_idx)) - run_offsets(sizes)[run_idx]


def group_into_lists(
    row_indices: np.ndarray, n_rows: int, values: pa.Array
) -> pa.ListArray:
    """Group values into one list for each of ``n_rows`` rows. Values must be sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)), values
    )


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort spans and merge those that are adjacent or overlapping."""
    disjoint = []
    for start, end in sorted(spans):
        if disjoint and start <= disjoint[-1][1]:
            disjoint[-1] = disjoint[-1][0], max(disjoint[-1][1], end)
        else:
            disjoint.append((start, end))
    return disjoint


def to_span_array(span_lists: list[list[tuple[int, int]]]) -> pa.Array:
    """Convert lists of spans to an Arrow array."""
    return pa.array(
        span_lists, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    )


def _offsets(texts: pa.Array) -> np.ndarray:
    dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], dtype, texts.offset + len(texts) + 1)
    return offsets[texts.offset :].astype(np.int64)
