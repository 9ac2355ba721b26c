"""Iterative proportional fitting of a sparse matrix to target row and column totals."""

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewind.operators.joins import (
    SizedFrame,
    repartition_with_salt,
    lookup_join,
    measure,
)
from spokewind.sources.scratch import materialize


class Margin(NamedTuple):
    """One matrix dimension: its key columns and the column that holds its target total."""

    keys: Sequence[str]
    total: str


def fit_margins(
    cells: DataFrame, value: str, first: Margin, second: Margin, num_iterations: int
) -> DataFrame:
    """Run iterative proportional fitting, scaling ``value`` to ``first`` and ``second`` in turn.

    A fitted cell is its initial value times one factor per margin. Only the two factor vectors
    change, so the cells are materialized once and not reshuffled on each iteration. Factors too
    large to broadcast are joined to a cached copy of the cells, repartitioned once by their keys.
    """
    if num_iterations < 1:
        raise ValueError("fitting takes at least one pass")
    materialized = materialize(cells)
    salted_cache = {}

    def apply_factor(joined: DataFrame) -> DataFrame:
        return joined.withColumn(value, F.col(value) * F.col("_factor")).drop("_factor")

    def scale_cells(factors: SizedFrame, margin: Margin) -> DataFrame:
        if factors.fits_broadcast:
            return apply_factor(lookup_join(materialized, factors, margin.keys))
        if margin.total not in salted_cache:
            salted = repartition_with_salt(materialized, margin.keys)
            cached = salted.rows.sortWithinPartitions(*margin.keys, "_salt").persist()
            # Spark only uses a cached DataFrame's partitioning once the cache is populated.
            cached.count()
            salted_cache[margin.total] = replace(salted, rows=cached)
        return apply_factor(salted_cache[margin.total].join(factors.rows))

    def compute_factors(df: DataFrame, margin: Margin) -> SizedFrame:
        factor = F.max(margin.total) / F.sum(value)
        return measure(df.groupBy(*margin.keys).agg(factor.alias("_factor")))

    scaled_by_second = materialized
    try:
        for _ in range(num_iterations):
            first_factors = compute_factors(scaled_by_second, first)
            scaled_by_second = scale_cells(
                compute_factors(scale_cells(first_factors, first), second), second
            )
    finally:
        for entry in salted_cache.values():
            entry.rows.unpersist()
    counts = materialized.groupBy(*first.keys).count()
    fitted = apply_factor(
        lookup_join(scaled_by_second, first_factors, first.keys, key_counts=counts)
    )
    return fitted.select(*cells.columns)
