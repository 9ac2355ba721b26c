"""Deterministic partitioning and ordering of training data."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from spokewind.sources.scratch import materialize

EXAMPLES_PER_TASK = 100_000

# Floating-point sums vary slightly with summation order; round features to remove that noise.
FEATURE_DIGITS = 9


def repartition_deterministically(
    df: DataFrame, key_columns: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition and sort by a unique key, so seeded training samples the same rows every run."""
    n_partitions = max(math.ceil(row_count / EXAMPLES_PER_TASK), 1)
    return materialize(
        df.repartition(n_partitions, *key_columns).sortWithinPartitions(*key_columns)
    )
