"""A per-shard FM-index for computing the matching statistics of query texts.

Texts are sequences of symbols numbered from 1, passed as one flat array with ``bounds`` offsets.
Matches are extended by backward search and shortened using the longest common prefix (LCP) array
(Ohlebusch, Gog and Kügel, 2010). The index stores neither the texts nor their suffix array.
"""

import numpy as np

from spokewind.llm.wavelet import WaveletTree
from spokewind.llm.words import run_offsets

# Terminates each indexed text and never matches. In a query text it represents an unknown symbol.
SEPARATOR = 0


class FMIndex:
    """A compressed full-text index over one or more texts."""

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray):
        text = np.insert(symbols, bounds[1:], SEPARATOR)
        suffix_array, lcp = _build_suffix_array(text)
        self.size = len(text)
        self.preceding = WaveletTree(text[suffix_array - 1])
        self.first_rows = run_offsets(self.preceding.counts)
        self.common = _RangeMinimumTree(lcp)

    def matching_statistics(
        self, symbols: np.ndarray, bounds: np.ndarray, min_counts: np.ndarray
    ) -> np.ndarray:
        """Return, for each position in text ``t``, the length of the longest substring starting
        there that occurs at least ``min_counts[t]`` times in the index. All texts are scanned
        together, right to left.
        """
        lengths = np.zeros(len(symbols), np.int32)
        text_idx = np.flatnonzero(np.diff(bounds))
        pos = bounds[text_idx + 1] - 1
        match_len = np.zeros(len(text_idx), np.int32)
        intervals = np.repeat([[0], [self.size]], len(text_idx), axis=1)
        while len(text_idx):
            symbol = symbols[pos]
            extended = self.first_rows[symbol] + self.preceding.rank(symbol, intervals)
            can_extend = (extended[1] - extended[0] >= min_counts[text_idx]) & (
                symbol != SEPARATOR
            )
            must_shorten = ~can_extend & (match_len > 0)
            intervals = np.where(can_extend, extended, intervals)
            match_len = match_len + can_extend
            intervals[:, must_shorten], match_len[must_shorten] = self._shortened(
                intervals[:, must_shorten]
            )
            lengths[pos] = match_len
            pos = pos - ~must_shorten
            active = pos >= bounds[text_idx]
            text_idx = text_idx[active]
            pos = pos[active]
            match_len = match_len[active]
            intervals = intervals[:, active]
        return lengths

    def _shortened(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval and length of each match's longest prefix that occurs more often."""
        length = self.common.at(intervals).max(axis=0)
        parents = np.repeat([[0], [self.size]], len(length), axis=1)
        nonempty = length > 0
        for side, step in enumerate((-1, 1)):
            parents[side, nonempty] = self.common.nearest_below(
                length[nonempty], intervals[side, nonempty], step
            )
        return parents, length


class _RangeMinimumTree:
    """A range-minimum segment tree over an array whose first and last values are zero."""

    def __init__(self, values: np.ndarray):
        self.leaves = 1 << len(values).bit_length()
        self.nodes = np.zeros(2 * self.leaves, np.min_scalar_type(values.max()))
        self.nodes[self.leaves : self.leaves + len(values)] = values
        width = self.leaves
        while width := width // 2:
            children = self.nodes[2 * width : 4 * width]
            self.nodes[width : 2 * width] = np.minimum(children[0::2], children[1::2])

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self.nodes[self.leaves + positions]

    def nearest_below(
        self, limits: np.ndarray, positions: np.ndarray, step: int
    ) -> np.ndarray:
        """From each position, find the first index in direction ``step`` valued below its limit."""
        node = self.leaves + positions
        near_child = int(step < 0)
        active = np.arange(len(node))
        while len(active := active[self.nodes[node[active]] >= limits[active]]):
            neighbour = node[active] + step
            node[active] = neighbour >> ((neighbour & 1) == near_child)
        active = np.arange(len(node))
        while len(active := active[node[active] < self.leaves]):
            child = 2 * node[active] + near_child
            node[active] = child ^ (self.nodes[child] >= limits[active])
        return node - self.leaves


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and LCP array by prefix doubling.

    Separators sort first and are treated as distinct. The LCP array has an extra trailing zero.
    """
    size = len(text)
    suffix_array = np.arange(size)
    rank = np.empty(size, np.int32)
    ranks = []
    tied, suffixes = np.arange(size), np.arange(size)
    keys = np.where(text == SEPARATOR, suffixes - size, text)
    while len(tied):
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        suffixes = suffixes[sort_order]
        is_first = np.append(True, keys[1:] != keys[:-1])
        suffix_array[tied], rank[suffixes] = suffixes, np.maximum.accumulate(
            tied * is_first
        )
        still_tied = ~(is_first & np.append(is_first[1:], True))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes].astype(np.int64) * size + rank[suffixes + 2 ** len(ranks)]
        ranks.append(rank.copy())

    prev_pos = suffix_array[:-1].copy()
    curr_pos = suffix_array[1:].copy()
    for power in reversed(range(len(ranks) - 1)):
        match_len = (ranks[power][prev_pos] == ranks[power][curr_pos]) * 2**power
        prev_pos += match_len
        curr_pos += match_len
    return suffix_array, np.pad(curr_pos - suffix_array[1:], 1)
