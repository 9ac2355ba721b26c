"""Table profiling: schema listings, column statistics and count rollups."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegralType,
    StringType,
    StructType,
)

from spokewind.operators import skew


def schema_rows(schema: StructType) -> Column:
    """Return an array of each column's 1-based ``ordinal``, ``column_name`` and ``data_type``."""
    return F.array(
        *(
            F.struct(
                F.lit(ordinal).alias("ordinal"),
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
            )
            for ordinal, field in enumerate(schema, start=1)
        )
    )


def sum_counts(counts: DataFrame) -> DataFrame:
    """Sum ``count``, grouping by all other columns."""
    keys = [name for name in counts.columns if name != "count"]
    return counts.groupBy(keys).agg(F.sum("count").alias("count"))


def roll_up_counts(
    counts: DataFrame, grouping_sets: Sequence[Sequence[str]]
) -> DataFrame:
    """Roll up ``count`` to each grouping set, identified by its 1-based ``level``.

    Columns outside a grouping set are null at that level. The input is scanned only once.
    """
    keys = [name for name in counts.columns if name != "count"]
    level = F.col("level")

    def mask_unused_key(name: str) -> Column:
        key_levels = [
            index
            for index, level_keys in enumerate(grouping_sets, 1)
            if name in level_keys
        ]
        return F.when(level.isin(key_levels), F.col(name)).alias(name)

    expanded = counts.withColumn(
        "level", F.explode(F.sequence(F.lit(1), F.lit(len(grouping_sets))))
    )
    return sum_counts(expanded.select(level, *map(mask_unused_key, keys), "count"))


def profile_columns(
    df: DataFrame, column_groups: Sequence[Sequence[str]] = ()
) -> DataFrame:
    """Compute exact row, null, distinct and most-frequent-value counts for every column.

    ``top_text`` is the mode of a string column, with ties broken by the smallest value. Values are
    partially aggregated before the shuffle, unless their estimated cardinality is too high for one
    task; those columns are repartitioned first. Each of the ``column_groups`` is pre-aggregated
    together, which is cheaper when its columns have few distinct combinations.
    """
    slot_types = {
        "text": "string",
        "whole": "bigint",
        "real": "double",
        "other": "string",
    }
    null_slots = {
        slot: F.lit(None).cast(dtype).alias(slot) for slot, dtype in slot_types.items()
    }

    def to_value_struct(name: str) -> Column:
        slot = _value_slot(df.schema[name].dataType)
        values = null_slots | {slot: F.col(name).cast(slot_types[slot]).alias(slot)}
        return F.struct(F.lit(df.columns.index(name)).alias("place"), *values.values())

    singleton_groups = [
        [name]
        for name in df.columns
        if not any(name in names for names in column_groups)
    ]
    high_cardinality_cols = _high_cardinality_columns(
        df, [name for (name,) in singleton_groups]
    )

    def count_values(names: Sequence[str]) -> DataFrame:
        values = df.select(*names)
        if high_cardinality_cols.issuperset(names) and (
            num_partitions := skew.balanced_partition_count(
                values, *names, collapsing=True
            )
        ):
            values = values.repartition(num_partitions, *names)
        counts = values.groupBy(*names).agg(F.count("*").alias("_count"))
        counts = counts.select(
            F.inline(F.array(*map(to_value_struct, names))),
            F.col("_count").alias("count"),
        )
        return sum_counts(counts) if len(names) > 1 else counts

    frequencies = reduce(
        lambda a, b: a.unionByName(b),
        map(count_values, [*column_groups, *singleton_groups]),
    )
    # Add a zero-count row per column so that an empty table still gets a profile.
    zero_counts = df.sparkSession.range(len(df.columns), numPartitions=1).select(
        F.col("id").cast("int").alias("place"), F.lit(0).cast("bigint").alias("count")
    )

    is_not_null = F.greatest(*(F.col(slot).isNotNull() for slot in slot_types))
    count = F.col("count")
    return (
        frequencies.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy(F.get(F.lit(df.columns), "place").alias("column_name"))
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(is_not_null, 0).otherwise(count)).alias("null_count"),
            F.count_if(is_not_null).alias("distinct_count"),
            F.max(F.when(is_not_null, count).otherwise(0)).alias("top_count"),
            F.min(F.when(is_not_null, F.struct(-count, "text"))).text.alias("top_text"),
        )
    )


def _high_cardinality_columns(df: DataFrame, names: Sequence[str]) -> set[str]:
    """Return the columns estimated to have more distinct values than one task should hold."""
    estimates = df.agg(*map(F.approx_count_distinct, names)).first() if names else ()
    return {name for name, count in zip(names, estimates) if count > skew.ROWS_PER_TASK}


def _value_slot(data_type) -> str:
    """Return the struct field for a data type. Numbers stay numeric for cheaper comparisons."""
    if isinstance(data_type, StringType):
        return "text"
    if isinstance(data_type, (IntegralType, BooleanType)):
        return "whole"
    return "real" if isinstance(data_type, DoubleType) else "other"
