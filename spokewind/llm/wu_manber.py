"""Vectorised Wu-Manber multi-pattern search (1994) over word ids."""

import numpy as np

from spokewind.llm.words import ODD_MULTIPLIER

BLOCK_WORDS = 2

# The text is split into segments of this length, and each vectorised step advances all of them.
_SEGMENT_WORDS = 256


class WuManber:
    """Matcher for distinct, equal-length patterns, given as the rows of a matrix."""

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self.block = min(BLOCK_WORDS, self.length)
        self.table_bits = min(max((4 * patterns.size).bit_length(), 12), 24)

        words = patterns.ravel()
        ends = np.arange(1, len(patterns) + 1) * self.length
        max_shift = self.length - self.block + 1
        self.shifts = np.full(
            1 << self.table_bits, max_shift, np.min_scalar_type(self.length)
        )
        for shift in reversed(range(max_shift)):
            self.shifts[self._block_before(words, ends - shift)] = shift

        buckets = self._bucket(words, ends)
        self.by_bucket = np.argsort(buckets)
        self.buckets = buckets[self.by_bucket]

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match, including overlapping ones."""
        ends = self._possible_ends(words)
        buckets = self._bucket(words, ends)
        cursors = np.searchsorted(self.buckets, buckets, "left")
        bucket_ends = np.searchsorted(self.buckets, buckets, "right")

        starts = ends - self.length
        matched_rows = np.full(len(ends), -1)
        pending = np.flatnonzero(cursors < bucket_ends)
        while len(pending):
            rows = self.by_bucket[cursors[pending]]
            windows = words[starts[pending, None] + np.arange(self.length)]
            is_match = (windows == self.patterns[rows]).all(axis=1)
            matched_rows[pending[is_match]] = rows[is_match]
            cursors[pending] += 1
            pending = pending[~is_match & (cursors[pending] < bucket_ends[pending])]
        return starts[matched_rows >= 0], matched_rows[matched_rows >= 0]

    def _possible_ends(self, words: np.ndarray) -> np.ndarray:
        """Return zero-shift positions, where the preceding block may be a pattern's suffix."""
        positions = np.arange(self.length, len(words) + 1, _SEGMENT_WORDS)
        stops = np.minimum(positions + _SEGMENT_WORDS, len(words) + 1)
        candidates = [positions[:0]]
        while len(positions):
            shift = self.shifts[self._block_before(words, positions)]
            candidates.append(positions[shift == 0])
            positions = positions + np.maximum(shift, 1)
            positions, stops = positions[positions < stops], stops[positions < stops]
        return np.concatenate(candidates)

    def _bucket(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Build bucket keys from the suffix hash (high bits) and the prefix hash (low bits)."""
        prefix_hash = self._block_before(words, ends - self.length + self.block)
        return self._block_before(words, ends) << self.table_bits | prefix_hash

    def _block_before(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(ends), np.uint64)
        for offset in range(1, self.block + 1):
            hashes = (hashes + words[ends - offset].astype(np.uint64)) * ODD_MULTIPLIER
        return (hashes >> 64 - self.table_bits).astype(np.int64)
