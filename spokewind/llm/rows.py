"""Helpers to add columns to documents with any schema and to materialise intermediate results."""

import itertools
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from spokewind.llm.words import slice_by_bytes
from spokewind.operators.joins import SizedFrame, row_bytes
from spokewind.sources.scratch import resolve_output_folder

SPANS_TYPE = "array<struct<start: int, end: int>>"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialise(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a new Parquet table in the shared folder and read it back.

    This truncates the lineage, so shuffle file cleanup is enabled for the write.
    """
    spark = df.sparkSession
    path = resolve_output_folder(spark, None)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def materialise_lookup(df: DataFrame) -> SizedFrame:
    """Materialise the smaller side of a join and measure its size for the broadcast decision."""
    observation = Observation()
    size = F.coalesce(F.sum(row_bytes(df)), F.lit(0))
    table = materialise(
        df.observe(
            observation, F.count("*").alias("row_count"), size.alias("size_bytes")
        )
    )
    return SizedFrame(table, **observation.get)


def digest(text: Column) -> Column:
    """Return a 128-bit hash of the text for use as a join key."""
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def row_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a key that distinguishes rows with null or duplicate ids.

    Identical texts with different ids get different keys.
    """
    return digest(F.concat_ws(":", F.col("doc_id").cast("string"), F.xxhash64("text")))


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing = {name.lower() for name in df.columns}
    return next(
        name
        for n in itertools.count(1)
        if (name := "_" * n + base_name) not in existing
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns of the same name."""
    temp_name = unused_column_name(df, "record")
    with_struct = df.withColumn(temp_name, struct_col)
    fields = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, whose ``key`` column must hold unique :func:`row_key` values.

    Unmatched documents get nulls. The results are broadcast if their measured size is small enough.
    """
    key_col = unused_column_name(docs, "key")
    result_col = unused_column_name(docs, "found")
    result_struct = F.struct(*results.drop("key").columns)
    lookup = materialise_lookup(
        results.select(F.col("key").alias(key_col), result_struct.alias(result_col))
    )
    joined = docs.withColumn(key_col, row_key()).join(
        lookup.for_join(), key_col, "left"
    )
    return with_struct_fields(joined, F.col(result_col)).drop(key_col, result_col)


def map_text_batches(
    func: Callable[..., pa.Array],
    return_type: str,
    text: str | Column,
    *extra_cols: Column,
) -> Column:
    """Apply ``func`` as an Arrow UDF to size-bounded batches of ``text`` and ``extra_cols``.

    Null texts are passed as empty strings. Only these columns are transferred out of the JVM.
    """

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        texts, *extras = columns
        texts = texts.fill_null("") if texts.null_count else texts
        return pa.concat_arrays(
            [
                func(texts[chunk], *(extra[chunk] for extra in extras))
                for chunk in slice_by_bytes(texts)
            ]
        )

    # Mark the UDF as nondeterministic so that Spark does not re-evaluate it for a filter on it.
    udf = F.arrow_udf(apply_in_slices, return_type).asNondeterministic()
    return udf(
        (F.col(text) if isinstance(text, str) else text).cast("string"), *extra_cols
    )


def struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
