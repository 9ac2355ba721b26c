"""Log-frequency Bloom filter (Talbot and Osborne, 2007): approximate counts without storing keys.

A count ``c`` is quantised to level ``1 + floor(log2 c)``, and its key is inserted at every level up
to that one. A lookup probes successive levels until the first miss. It never underestimates the
level, and overestimates it by one in about 1% of lookups.
"""

from dataclasses import dataclass

import numpy as np

from spokewind.llm.words import ODD_MULTIPLIER, splitmix64

BITS_PER_ENTRY = 12
BITS_PER_PROBE = 5
LEVELS = 63

# Representative count for each level: the geometric mean of its minimum and maximum counts.
_LEVEL_COUNTS = np.array(
    [0.0, *(np.sqrt(2.0**n * (2.0 ** (n + 1) - 1)) for n in range(LEVELS))]
)
_LEVEL_SALTS = np.arange(1, LEVELS + 1, dtype=np.uint64) * ODD_MULTIPLIER


@dataclass(frozen=True)
class LogFrequencyFilter:
    """Sharded log-frequency Bloom filter.

    Shard ``s`` occupies ``sizes[s]`` elements of ``cells``, starting at offset ``starts[s]``. Each
    probe reads one cell.
    """

    cells: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_one_shard(cls, cells: np.ndarray) -> "LogFrequencyFilter":
        """Create a filter for looking up the keys of a single shard."""
        return cls(cells, np.zeros(1, np.int64), np.full(1, len(cells), np.uint64))

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return the quantised count of each key."""
        shard_ids = assign_shards(keys, len(self.starts))
        starts = self.starts[shard_ids]
        sizes = self.sizes[shard_ids]
        levels = np.zeros(len(keys), np.uint8)
        active_idx = np.arange(len(keys))
        for level in range(LEVELS):
            cell_idx, masks = _probe(keys[active_idx], level, sizes[active_idx])
            active_idx = active_idx[
                self.cells[starts[active_idx] + cell_idx] & masks == masks
            ]
            if not len(active_idx):
                break
            levels[active_idx] = level + 1
        return levels


def build_shard(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a shard's cell array from distinct keys and their counts."""
    levels = np.frexp(counts)[1]
    cells = np.zeros(int(levels.sum()) * BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level in range(levels.max(initial=0)):
        keys = keys[levels > level]
        levels = levels[levels > level]
        np.bitwise_or.at(cells, *_probe(keys, level, np.uint64(len(cells))))
    return cells


def dequantise_counts(levels: np.ndarray) -> np.ndarray:
    """Convert quantised levels back to approximate counts."""
    return _LEVEL_COUNTS[levels]


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition keys into equal-width shards, so sorted keys are also sorted by shard."""
    return ((keys >> 32) * np.uint64(num_shards) >> 32).view(np.int64)


def _probe(
    keys: np.ndarray, level: int, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hashes = splitmix64(keys + _LEVEL_SALTS[level])
    masks = np.zeros(len(keys), np.uint64)
    for bit in range(BITS_PER_PROBE):
        masks |= np.uint64(1) << (hashes >> 6 * bit & 63)
    return ((hashes >> 32) * sizes >> 32).view(np.int64), masks
