"""Equi-joins that handle key skew by broadcasting or salting."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, DataType, StringType, StructType

from spokewind.operators.skew import fair_share, shuffle_partitions, estimate_skew
from spokewind.sources.scratch import materialize_observing

# A table of hot keys up to this size is broadcast regardless of the session's threshold.
HOT_KEYS_BYTES = 1 << 20

# Salt buckets are hash partitioned, so it takes many small ones to balance the tasks.
SPLITS_PER_TASK = 8

_FIELD_BYTES = 8
_ROW_BYTES = 16


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame that is cheap to read, with its measured rather than estimated size."""

    rows: DataFrame
    row_count: int
    size_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        """Whether the rows are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
        return self.size_bytes <= _broadcast_threshold(self.rows.sparkSession)

    def for_join(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it fits, or else a sort-merge hint."""
        return self.rows.hint("broadcast" if self.fits_broadcast else "merge")


def measure(df: DataFrame) -> SizedFrame:
    """Materialize a DataFrame, measuring its row count and size in the same pass."""
    materialized, metrics = materialize_observing(
        df, count=F.count("*"), size=F.sum(row_bytes(df))
    )
    return SizedFrame(materialized, metrics["count"], metrics["size"] or 0)


def row_bytes(df: DataFrame) -> Column:
    """Return the approximate size of each row in bytes."""
    field_sizes = (
        _value_bytes(F.col(field.name), field.dataType) for field in df.schema
    )
    return sum(field_sizes, F.lit(_ROW_BYTES).cast("bigint"))


@dataclass(frozen=True)
class SaltedFacts:
    """Facts partitioned by join key and ``_salt``, with the salt bucket count per ``hot`` key."""

    rows: DataFrame
    on: Sequence[str]
    hot: SizedFrame

    def join(
        self, other: DataFrame, how: str = "inner", condition: Column | None = None
    ) -> DataFrame:
        """Perform an inner, left, semi or anti join, shuffling only ``other``."""
        replicated = _add_salt(
            other, self.on, self.hot, lambda n: F.explode(F.sequence(F.lit(0), n - 1))
        )
        return _join(self.rows, replicated, [*self.on, "_salt"], how, condition).drop(
            "_salt"
        )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame | SizedFrame,
    on: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join a fact table to a lookup table that has few rows per key but may have very many keys.

    A small lookup is broadcast to avoid shuffling the facts. Otherwise both sides are shuffled and
    hot keys are salted. Detecting those keys takes an extra scan of the facts, unless cheaper
    ``key_counts`` are provided for :func:`repartition_with_salt`.
    """
    sized_lookup = lookup if isinstance(lookup, SizedFrame) else measure(lookup)
    hinted_lookup = sized_lookup.for_join()
    if not sized_lookup.fits_broadcast:
        if key_counts is not None:
            return repartition_with_salt(facts, on, key_counts).join(
                hinted_lookup, how, condition
            )
        if (skew := estimate_skew(facts, *on)).is_hot:
            bucket_size = skew.fair_share / SPLITS_PER_TASK
            return salted_join(
                facts, hinted_lookup, on, how, condition, rows_per_share=bucket_size
            )
    return _join(facts, hinted_lookup, on, how, condition)


def salted_join(
    facts: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    *,
    rows_per_share: float,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting hot keys to spread them across tasks."""
    return repartition_with_salt(facts, on, rows_per_share=rows_per_share).join(
        other, how, condition
    )


def repartition_with_salt(
    facts: DataFrame,
    on: Sequence[str],
    key_counts: DataFrame | None = None,
    rows_per_share: float | None = None,
) -> SaltedFacts:
    """Repartition facts by join key, salting keys that have more than ``rows_per_share`` rows.

    ``key_counts`` holds each key's approximate row count as ``count`` and is computed if omitted.
    The salt is a hash of the whole row, so it is deterministic across task retries. Duplicate rows
    therefore land in the same partition; deduplicate first if there can be many.
    """
    counts = facts.groupBy(*on).count() if key_counts is None else key_counts
    if rows_per_share is None:
        counts, metrics = materialize_observing(counts, total=F.sum("count"))
        rows_per_share = fair_share(facts, metrics["total"] or 0) / SPLITS_PER_TASK
    aliased_keys = (F.col(key).alias(f"_hot_{key}") for key in on)
    bucket_counts = counts.select(
        *aliased_keys, F.ceil(F.col("count") / rows_per_share).alias("_shares")
    )
    hot_keys = measure(bucket_counts.filter(F.col("_shares") > 1))
    salted = _add_salt(
        facts, on, hot_keys, lambda n: F.pmod(F.xxhash64(*facts.columns), n)
    )
    # An explicit partition count stops AQE from coalescing buckets that are small in bytes but
    # produce many join matches.
    return SaltedFacts(
        salted.repartition(shuffle_partitions(facts), *on, "_salt"), on, hot_keys
    )


def broadcast_if_small(keys: SizedFrame) -> DataFrame:
    """Add a join hint to a key table, always broadcasting it if within ``HOT_KEYS_BYTES``."""
    return (
        F.broadcast(keys.rows) if keys.size_bytes <= HOT_KEYS_BYTES else keys.for_join()
    )


def _add_salt(
    df: DataFrame,
    on: Sequence[str],
    hot_keys: SizedFrame,
    salt_fn: Callable[[Column], Column],
) -> DataFrame:
    key_conditions = [F.col(key).eqNullSafe(F.col(f"_hot_{key}")) for key in on]
    num_buckets = F.coalesce("_shares", F.lit(1))
    joined = df.join(broadcast_if_small(hot_keys), key_conditions, "left")
    return joined.select(*df.columns, salt_fn(num_buckets).alias("_salt"))


def _join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    """Equi-join with an optional extra condition, keeping one copy of the join keys."""
    if condition is None:
        return left.join(right, list(on), how)
    right_keys = {key: f"_right_{key}" for key in on}
    key_conditions = [
        F.col(key) == F.col(right_key) for key, right_key in right_keys.items()
    ]
    joined = left.join(
        right.withColumnsRenamed(right_keys), [*key_conditions, condition], how
    )
    return joined.drop(*right_keys.values())


def _value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        field_sizes = (
            _value_bytes(value[field.name], field.dataType) for field in data_type
        )
        return sum(field_sizes, F.lit(2 * _FIELD_BYTES))
    if not isinstance(data_type, AtomicType):
        value = F.to_json(value)
    elif not isinstance(data_type, (StringType, BinaryType)):
        return F.lit(_FIELD_BYTES)
    return F.coalesce(F.octet_length(value), F.lit(0)) + 2 * _FIELD_BYTES


def _broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
