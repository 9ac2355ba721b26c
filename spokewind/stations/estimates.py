"""Approximate aggregates using fixed-size sketches that can be merged without the source rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewind.functions.evaluation import evaluate_once
from spokewind.functions.times import parse_epoch_millis
from spokewind.sources import tables
from spokewind.sources.outputs import VersionedOutput, read_table, write_table
from spokewind.sources.scratch import resolve_output_folder
from spokewind.stations.readings import fill_ratio, polls_with_duplicates, readings

# 2 ** 13 registers give a standard error of about 1%.
SKETCH_BITS = 13

# A quantile's rank error is at most the number of readings divided by this value.
QUANTILE_ACCURACY = 1_000


def daily_update_sketches(snapshots_df: DataFrame) -> DataFrame:
    """Build ``row_count`` and a HyperLogLog ``sketch`` of station updates per contract and date."""
    return (
        polls_with_duplicates(snapshots_df, "last_update")
        .withColumn(
            "update_time", evaluate_once(parse_epoch_millis(F.col("last_update")))
        )
        .filter(F.col("update_time").isNotNull())
        .groupBy("contract_name", F.col("timestamp").cast("date").alias("date"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("number", "update_time"), SKETCH_BITS).alias(
                "sketch"
            ),
        )
    )


def combine_sketches(sketches_df: DataFrame, *keys: str) -> DataFrame:
    """Merge daily sketches by ``keys``, returning ``row_count`` and ``approx_updates``."""
    return sketches_df.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_updates"),
    )


def approx_distinct_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct station updates per contract, both daily and overall (null ``date``).

    Writes the daily sketches to ``update_sketches``, so :func:`combine_sketches` can estimate
    any other date range without rescanning the snapshots.
    """
    daily_df = daily_update_sketches(tables.station_snapshots(spark, data_dir))
    output = VersionedOutput(
        spark, f"{resolve_output_folder(spark, out_dir)}/update_sketches"
    )
    stored_df = read_table(
        spark, output.replace(partial(write_table, daily_df)), daily_df.schema
    )
    return combine_sketches(stored_df, "contract_name", "date").unionByName(
        combine_sketches(stored_df, "contract_name"), allowMissingColumns=True
    )


def approx_fill_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p10, p50 and p90 station fill ratios per contract and hour of day."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    estimates = F.percentile_approx(
        fill_ratio(), list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        readings(tables.station_snapshots(spark, data_dir), "bike_stands")
        .groupBy("contract_name", F.hour("timestamp").alias("hour"))
        .agg(
            F.count("*").alias("reading_count"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )
