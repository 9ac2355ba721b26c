"""A compressed symbol sequence that supports batched rank queries."""

import numpy as np

from spokewind.llm.words import run_offsets

_LOW_BITS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """A frequency-shaped wavelet tree that stores a symbol in at most its entropy plus one bit.

    The nodes of each level share one bit vector in wavelet matrix order (Claude, Navarro
    and Ordóñez, 2015), so no pointers are needed. Every symbol up to the maximum must occur.
    """

    def __init__(self, symbols: np.ndarray):
        self.counts = np.bincount(symbols)
        self.depths = np.maximum(
            np.ceil(np.log2(len(symbols) / self.counts)), 1
        ).astype(np.uint8)
        self.codes = _assign_codes(self.depths)

        self.levels = []
        codes = self.codes[symbols]
        for level in range(self.depths.max()):
            bits = (codes >> level & 1).astype(bool)
            self.levels.append(_BitVector(bits))
            next_level_size = self.counts[self.depths > level + 1].sum()
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])[
                :next_level_size
            ]

        alphabet = np.arange(len(self.counts))
        self.leaf_starts = self._at_leaves(
            alphabet, np.zeros((1, len(alphabet)), np.int64)
        )[0]

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbols[i]`` before each of ``positions[:, i]``."""
        return self._at_leaves(symbols, positions) - self.leaf_starts[symbols]

    def _at_leaves(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        depth_order = np.argsort(self.depths[symbols], kind="stable")
        symbols = symbols[depth_order]
        positions = positions.take(depth_order, axis=1)
        codes = self.codes[symbols]
        active_starts = np.searchsorted(
            self.depths[symbols], np.arange(len(self.levels)), "right"
        )
        for level, (bits, start) in enumerate(zip(self.levels, active_starts)):
            active = positions[:, start:]
            ones = bits.ones_before(active)
            active[:] = np.where(
                codes[start:] >> level & 1, bits.zeros + ones, active - ones
            )
        leaf_positions = np.empty_like(positions)
        leaf_positions[:, depth_order] = positions
        return leaf_positions


class _BitVector:
    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.cells = np.zeros(len(bits) // 64 + 1, "<u8")
        self.cells.view(np.uint8)[: len(packed)] = packed
        self.totals = run_offsets(np.bitwise_count(self.cells)).astype(np.int32)
        self.zeros = len(bits) - int(self.totals[-1])

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        cell_idx = positions >> 6
        masked_bits = self.cells.take(cell_idx) & _LOW_BITS.take(positions & 63)
        return self.totals.take(cell_idx) + np.bitwise_count(masked_bits)


def _assign_codes(depths: np.ndarray) -> np.ndarray:
    """Assign root-to-leaf prefix codes, lowest bit first, so leaves come last in their level."""
    codes = np.zeros(len(depths), np.int32)
    nodes = np.zeros(1, np.int32)
    for level in range(depths.max()):
        nodes = np.concatenate([nodes, nodes | 1 << level])
        leaves = np.flatnonzero(depths == level + 1)
        nodes, codes[leaves] = np.split(nodes, [len(nodes) - len(leaves)])
    return codes
