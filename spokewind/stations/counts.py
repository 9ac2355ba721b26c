"""Snapshot count rollups, from country level down to station level."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewind.operators.describing import roll_up_counts, sum_counts
from spokewind.sources import tables
from spokewind.sources.outputs import VersionedOutput, write_delimited
from spokewind.sources.scratch import materialize, resolve_output_folder
from spokewind.stations.formatting import repair_company
from spokewind.threads import run_concurrently

# Grouping keys for the nine rollup levels, in output column order.
ROLLUP_KEYS = (
    ("country",),
    ("country", "company"),
    ("country", "contract_name", "company"),
    ("country", "contract_name", "name", "company"),
    ("country", "contract_name", "name", "company", "bonus"),
    ("country", "contract_name", "name", "company", "bonus", "banking"),
    ("country", "contract_name", "name", "company", "bonus", "banking", "status"),
    (
        "country",
        "contract_name",
        "name",
        "company",
        "bonus",
        "banking",
        "status",
        "bike_stands",
    ),
    ("country", "contract_name", "name", "company", "bonus", "banking", "bike_stands"),
)
LEVELS = range(1, len(ROLLUP_KEYS) + 1)
FINEST_KEYS = max(ROLLUP_KEYS, key=len)


def count_landed(raw_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count raw rows by ``keys``, which must include ``company``.

    Company names are cleaned after aggregation, once per group instead of once per row.
    """
    counts_df = raw_df.groupBy(*keys).count()
    return sum_counts(counts_df.withColumn("company", repair_company(F.col("company"))))


def rollup_counts(base_counts_df: DataFrame) -> DataFrame:
    """Roll up counts grouped by ``FINEST_KEYS`` into one table with all nine levels."""
    return materialize(roll_up_counts(base_counts_df, ROLLUP_KEYS))


def write_level(ladder: DataFrame, level: int, folder: str) -> int:
    """Export one rollup level's grouping keys and counts, and return the number of groups."""
    level_df = ladder.filter(F.col("level") == level).select(
        *ROLLUP_KEYS[level - 1], "count"
    )
    return write_delimited(level_df, folder)


def station_count_ladder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count snapshots at nine rollup levels in a single scan.

    Null keys form their own groups, so every level sums to the total row count. Exports
    ``count_1`` to ``count_9``, replacing earlier exports.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    rollup_df = rollup_counts(
        count_landed(tables.station_snapshots(spark, data_dir), FINEST_KEYS)
    )

    def export_level(level: int) -> None:
        VersionedOutput(spark, f"{out_dir}/count_{level}").replace(
            partial(write_level, rollup_df, level)
        )

    run_concurrently(spark, *(partial(export_level, level) for level in LEVELS))
    return rollup_df
