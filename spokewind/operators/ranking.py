"""Per-key row selection, ranking and prefix sums that avoid shuffling a whole group to one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_per(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return each key's last row by ``order``. Each task shuffles only one candidate per key."""
    return _extreme_row_per_key(rows, keys, order, F.max)


def first_per(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return each key's first row by ``order``. Each task shuffles only one candidate per key."""
    return _extreme_row_per_key(rows, keys, order, F.min)


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key with their 1-based ``rank``.

    Spark also applies the row number limit before the shuffle, so each task shuffles at most
    ``n`` rows per key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= n)


def with_prefix_sum(
    rows: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Add ``total_before``, the exclusive prefix sum of ``value_col`` for each key.

    Rows are ordered by ``bucket``, then by ``order``. Each bucket's running total is computed
    independently and then offset by the totals of the preceding buckets.
    """
    bucketed = rows.withColumn("_section", bucket)
    bucket_keys = [*keys, "_section"]
    bucket_running_total = F.sum("_total").over(
        Window.partitionBy(*keys).orderBy("_section")
    )
    offsets = (
        bucketed.groupBy(bucket_keys)
        .agg(F.sum(value_col).alias("_total"))
        .select(*bucket_keys, (bucket_running_total - F.col("_total")).alias("_shift"))
    )
    row_running_total = F.sum(value_col).over(
        Window.partitionBy(bucket_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return bucketed.join(offsets, bucket_keys).select(
        *rows.columns,
        (F.col("_shift") + row_running_total - F.col(value_col)).alias("total_before")
    )


def _extreme_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [name for name in rows.columns if name not in (*keys, *order)]
    aggregated = rows.groupBy(*keys).agg(
        agg_fn(F.struct(*order, *other_cols)).alias("_row")
    )
    return aggregated.select(*keys, "_row.*").select(*rows.columns)
