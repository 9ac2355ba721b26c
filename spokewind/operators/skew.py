"""Data skew detection ahead of a shuffle."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A group of up to this many rows is never worth splitting.
SMALL_GROUP_ROWS = 50_000

# A task can sort or group this many narrow rows with low memory usage.
ROWS_PER_TASK = 500_000

_BUCKETS = 1024
_MIN_SPLITS = 8


class SkewStats(NamedTuple):
    """The estimated row count of a key's largest group, and the row limit per task."""

    largest_group: int
    fair_share: int

    @property
    def is_hot(self) -> bool:
        """Whether the largest group alone would overload its task."""
        return self.largest_group > self.fair_share


def estimate_skew(rows: DataFrame, *key: str | Column) -> SkewStats:
    """Estimate the size of a key's largest group without grouping by the key.

    Rows are counted in a fixed number of hash buckets, which bounds each task's shuffle output.
    Ordinary keys fill the buckets evenly; a hot key raises its bucket's count by its group size.
    """
    row_count, largest_group = _estimate_row_counts(rows, *key)
    return SkewStats(largest_group, fair_share(rows, row_count))


def balanced_partition_count(
    rows: DataFrame, *key: str | Column, collapsing: bool = False
) -> int | None:
    """Return a partition count that bounds the rows per task, or None if the key is skewed.

    Spark sizes tasks by compressed bytes, which is a poor proxy for these rows' memory usage.
    Set ``collapsing`` when each group is aggregated into one row. Such groups need no buffering,
    so they may be as large as one core's share of the rows. In that mode, None is also returned
    if all rows fit in one task, since repartitioning would gain nothing.
    """
    row_count, largest_group = _estimate_row_counts(rows, *key)
    if collapsing and row_count <= ROWS_PER_TASK:
        return None
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(row_count / ROWS_PER_TASK), cores)
    skew_threshold = row_count / max(
        cores if collapsing else num_partitions, _MIN_SPLITS
    )
    return (
        None
        if largest_group > max(skew_threshold, SMALL_GROUP_ROWS)
        else num_partitions
    )


def fair_share(rows: DataFrame, row_count: int) -> int:
    """Return the maximum number of rows one task should receive out of ``row_count``."""
    return max(math.ceil(row_count / shuffle_partitions(rows)), SMALL_GROUP_ROWS)


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_row_counts(rows: DataFrame, *key: str | Column) -> tuple[int, int]:
    """Return the total row count and the estimated size of the key's largest group."""
    buckets = rows.groupBy(F.pmod(F.xxhash64(*key), F.lit(_BUCKETS))).count()
    counts = [count for _, count in buckets.collect()]
    return sum(counts), max(counts, default=0) - sum(counts) // _BUCKETS
