"""Table compaction: merge the small files left by incremental loads and split oversized ones."""

import itertools
import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokewind.sources.incremental import IncrementalTable, by_date
from spokewind.stations.formatting import FORMATTED_SCHEMA
from spokewind.stations.readings import STATION_KEY

TARGET_BYTES = 128 << 20


class PartitionFileStats(NamedTuple):
    """Data file statistics for one partition.

    ``small`` counts files under a quarter of the target size, and ``large`` those over twice it.
    """

    files: int
    size_bytes: int
    small: int
    large: int

    @property
    def needs_rewriting(self) -> bool:
        """Whether compaction is needed. One small file is allowed, as a partition may be small."""
        return self.small > 1 or self.large > 0


def get_partition_file_stats(
    table: IncrementalTable, target_bytes: int = TARGET_BYTES
) -> dict[str, PartitionFileStats]:
    """Return file statistics per partition from a Spark file listing, without opening any file."""
    if not table.parts():
        return {}
    listing = table.spark.read.format("binaryFile").load(
        table.folders(), recursiveFileLookup=True
    )
    size = F.col("length")
    partition_stats = listing.groupBy(
        F.regexp_extract("path", r"=([^/]*)/[^/]*\z", 1)
    ).agg(
        F.count("*"),
        F.sum(size),
        F.count_if(4 * size < target_bytes),
        F.count_if(size > 2 * target_bytes),
    )
    return {
        partition: PartitionFileStats(*stats)
        for partition, *stats in partition_stats.collect()
    }


def compact(table: IncrementalTable, target_bytes: int = TARGET_BYTES) -> list[str]:
    """Rewrite partitions that need it into files of about the target size; return their names.

    New files replace the old ones only after the row counts match, so an interruption loses no
    data. Merged rows compress better than their original size suggests; a partition that still
    misses the target is rewritten based on its new size. Only partitions that need multiple files
    are shuffled.
    """
    attempted = set()
    while True:
        partition_stats = get_partition_file_stats(table, target_bytes).items()
        sizes = {
            partition: stats.size_bytes
            for partition, stats in partition_stats
            if stats.needs_rewriting
        }
        planned = {
            (partition, math.ceil(size / target_bytes))
            for partition, size in sizes.items()
        }
        file_counts = dict(planned - attempted)
        if not file_counts:
            return sorted(dict(attempted))
        if single_file := sorted(
            partition for partition, count in file_counts.items() if count == 1
        ):
            table.merge_files(single_file)
        if multi_file := {
            partition: count for partition, count in file_counts.items() if count > 1
        }:
            table.rearrange(_repartition_by_file_count(table, multi_file), multi_file)
        attempted |= planned


def open_formatted_table(spark: SparkSession, out_dir: str) -> IncrementalTable:
    """Open the incremental table of formatted snapshots, partitioned by date."""
    schema = StructType.fromDDL(FORMATTED_SCHEMA)
    return IncrementalTable(
        spark, f"{out_dir}/formatted_loads", schema, by_date("date")
    )


def compact_formatted(
    table: IncrementalTable, target_bytes: int = TARGET_BYTES
) -> DataFrame:
    """Compact a table of formatted snapshots and return per-date statistics and file counts."""
    before = get_partition_file_stats(table)
    after = get_partition_file_stats(table) if compact(table, target_bytes) else before
    file_counts = table.spark.createDataFrame(
        [
            (partition, before[partition].files, after[partition].files)
            for partition in after
        ],
        "part string, files_before bigint, files_after bigint",
    )
    daily_stats = (
        table.read()
        .groupBy("date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(*STATION_KEY).alias("station_count"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
    )
    return daily_stats.join(file_counts, table.part == F.col("part")).drop("part")


def _repartition_by_file_count(
    table: IncrementalTable, file_counts: dict[str, int]
) -> DataFrame:
    """Read the given table partitions and repartition them into one task per output file."""
    df = table.read(file_counts)
    counts = list(file_counts.values())
    partition_index = (F.array_position(F.lit(list(file_counts)), table.part) - 1).cast(
        "int"
    )
    first_file_id = F.lit([0, *itertools.accumulate(counts)])[partition_index]
    file_id = first_file_id + F.pmod(
        F.xxhash64(*df.columns), F.lit(counts)[partition_index]
    )
    return df.repartitionById(sum(counts), file_id.cast("int"))
