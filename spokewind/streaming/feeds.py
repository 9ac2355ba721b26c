"""Stream input tables in place so that live tables can catch up with them.

Spark's file source tracks processed files and picks up new ones, but does not detect rewritten or
deleted files. Each run therefore fingerprints the input files. After such a change, the query
starts a new pass over its inputs and rebuilds its tables.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewind.operators.joins import lookup_join, measure
from spokewind.operators.ranking import first_per
from spokewind.sources import files, tables
from spokewind.sources.changes import InputFingerprint, fingerprint_input_files
from spokewind.sources.text_files import stream_lines
from spokewind.streaming.running import get_pass_versions


def follow(
    spark: SparkSession,
    data_dir: str,
    inputs: Sequence[str],
    out_dir: str,
    table: str,
    num_batches: int,
    lookups: Sequence[str] = (),
) -> list[DataFrame]:
    """Return one stream per input. Call this before building the query that maintains ``table``.

    Each micro-batch reads whole files totaling about ``1 / num_batches`` of the input. ``lookups``
    names the lookup tables the query also reads; any change to them triggers a full rebuild.
    """
    if num_batches < 1:
        raise ValueError("there must be at least one load")
    pass_versions = get_pass_versions(spark, out_dir, table)
    metadata = pass_versions.notes() or {"number": 1, "stocks": {}}
    fingerprints, can_resume = {}, True
    for name in (*inputs, *lookups):
        previous = InputFingerprint(*metadata["stocks"].get(name, ()))
        current, is_append_only = fingerprint_input_files(
            spark, tables.resolve_table_location(spark, data_dir, name), previous
        )
        fingerprints[name] = list(current)
        can_resume &= (
            is_append_only
            if name in inputs
            else previous in (current, InputFingerprint())
        )
    if fingerprints != metadata["stocks"]:
        pass_versions.finish(
            pass_versions.begin(),
            number=metadata["number"] + (not can_resume),
            stocks=fingerprints,
        )
    return [_read_stream(spark, data_dir, name, num_batches) for name in inputs]


def with_headers(batch: DataFrame, stored_lines: DataFrame | None) -> DataFrame:
    """Add the stored header line of each file that started in a different batch."""
    if stored_lines is None:
        return batch
    first_line_numbers = batch.groupBy("file_name").agg(F.min("line_no").alias("first"))
    headerless_files = measure(
        first_line_numbers.filter(F.col("first") != 1).select("file_name")
    )
    if not headerless_files.row_count:
        return batch
    file_name = F.col("file_name")
    min_name, max_name = headerless_files.rows.agg(
        F.min(file_name), F.max(file_name)
    ).first()
    candidates = stored_lines.filter(file_name.between(min_name, max_name))
    matched_lines = lookup_join(candidates, headerless_files, ["file_name"], "semi")
    return batch.unionByName(first_per(matched_lines, ["file_name"], ["line_no"]))


def _read_stream(
    spark: SparkSession, data_dir: str, name: str, num_batches: int
) -> DataFrame:
    path = tables.resolve_table_location(spark, data_dir, name)
    options = {
        "maxBytesPerTrigger": max(
            math.ceil(files.size_bytes(spark, path) / num_batches), 1
        ),
        # By default, the file source skips files more than a week older than the newest one.
        "maxFileAge": "100000d",
    }
    if path != tables.table_path(data_dir, name):
        return stream_lines(spark, path, **options)
    # The file source treats a plain path as a directory, but a glob can also match a single file.
    pattern = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.options(**options)
        .schema(tables.SCHEMAS[name])
        .parquet(pattern)
    )
