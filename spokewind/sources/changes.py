"""Checksum-based change detection for job inputs."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class InputFingerprint(NamedTuple):
    """The latest modification time (epoch milliseconds) and checksum of a set of input files."""

    through: int = -1
    checksum: str = "0"


def fingerprint_input_files(
    spark: SparkSession, path: str, previous: InputFingerprint = InputFingerprint()
) -> tuple[InputFingerprint, bool]:
    """Return a path's fingerprint and whether changes since ``previous`` are append-only.

    The flag is false if a file was rewritten, moved or removed. Only file metadata is read.
    """
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    metadata_df = files_df.select(
        "path", "length", F.unix_millis("modificationTime").alias("written")
    )
    is_old = F.col("written") <= previous.through
    checksums = checksum(metadata_df.columns), checksum(metadata_df.columns, is_old)
    max_mtime, full_checksum, old_checksum = metadata_df.agg(
        F.coalesce(F.max("written"), F.lit(-1)), *checksums
    ).first()
    return InputFingerprint(max_mtime, full_checksum), old_checksum == previous.checksum


def file_modified_between(start_ms: int, end_ms: int) -> Column:
    """Match rows from files modified in ``(start_ms, end_ms]``. Other files are pruned."""
    mtime = F.col("_metadata.file_modification_time")
    return mtime.between(
        F.timestamp_millis(F.lit(start_ms + 1)), F.timestamp_millis(F.lit(end_ms))
    )


def fingerprint(df: DataFrame) -> str:
    """Compute a checksum of a DataFrame that is independent of row order."""
    return df.agg(checksum(df.columns)).first()[0]


def compute_file_checksums(lines_df: DataFrame) -> DataFrame:
    """Compute a content checksum (``mark``) per ``file_name`` without parsing the lines."""
    return lines_df.groupBy("file_name").agg(checksum(lines_df.columns).alias("mark"))


def checksum(columns: list[str], condition: Column | None = None) -> Column:
    """Build the aggregate used by :func:`fingerprint`, optionally filtered by ``condition``.

    ``xxhash64`` skips nulls, so a null indicator is also hashed for each column.
    """
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(38, 0)")
    total = F.sum(row_hash if condition is None else F.when(condition, row_hash))
    return F.coalesce(total.cast("string"), F.lit("0"))
