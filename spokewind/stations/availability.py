"""Station availability profiles, contract-level aggregates and anomaly detection."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewind.functions.times import floor_time, is_weekend, weekday_name
from spokewind.operators.joins import lookup_join
from spokewind.operators.ranking import last_per
from spokewind.operators.skew import balanced_partition_count
from spokewind.operators.statistics import with_median
from spokewind.sources import tables
from spokewind.sources.scratch import materialize
from spokewind.stations.readings import (
    POLL_ORDER,
    STATION_KEY,
    fill_ratio,
    is_empty,
    is_valid_reading,
    polls_with_duplicates,
    readings,
)

# Minimum readings per group, and the outlier threshold in median absolute deviations (MAD).
ANOMALY_MIN_READINGS = 8
ANOMALY_MAD_THRESHOLD = 4


def hourly_readings(snapshots_df: DataFrame, *columns: str) -> DataFrame:
    """Return the latest reading per station and clock hour, with an ``hour_start`` column."""
    polls_df = polls_with_duplicates(
        snapshots_df.filter(is_valid_reading()), "available_bikes", *columns
    )
    hourly_df = polls_df.withColumn("hour_start", floor_time(F.col("timestamp"), 60))
    return last_per(hourly_df, [*STATION_KEY, "hour_start"], POLL_ORDER).drop(
        *POLL_ORDER
    )


def station_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean bikes, mean fill ratio and empty/full rates by station, weekday and hour."""
    snapshots_df = tables.station_snapshots(spark, data_dir)
    date = F.col("timestamp").cast("date")
    return (
        readings(snapshots_df, "bike_stands", "available_bike_stands")
        .groupBy(
            *STATION_KEY,
            F.weekday(date).alias("day_dig"),
            F.hour("timestamp").alias("hour"),
            weekday_name(date).alias("day"),
        )
        .agg(
            F.count("*").alias("reading_count"),
            F.avg("available_bikes").alias("mean_bikes"),
            F.avg(fill_ratio()).alias("mean_fill"),
            _share(is_empty()).alias("empty_share"),
            _share(F.col("available_bike_stands") == 0).alias("full_share"),
        )
    )


def contract_fleet_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count docked bikes and estimate bikes in use per contract and hour.

    The daily maximum of docked bikes is a proxy for fleet size; ``bikes_out`` is that maximum
    minus the hour's docked bikes.
    """
    day_window = Window.partitionBy("contract_name", F.col("hour_start").cast("date"))
    return (
        hourly_readings(tables.station_snapshots(spark, data_dir), "bike_stands")
        .groupBy("contract_name", "hour_start")
        .agg(
            F.count("*").alias("station_count"),
            F.sum("available_bikes").alias("docked_bikes"),
            F.sum("bike_stands").alias("total_stands"),
        )
        .withColumn(
            "bikes_out", F.max("docked_bikes").over(day_window) - F.col("docked_bikes")
        )
    )


def station_feature_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an availability cube over contract, bonus, payment terminal and weekend.

    ``totalled`` is the grouping ID, with a bit (8, 4, 2, 1) set for each rolled-up dimension. It
    distinguishes subtotals from groups whose dimension value is null.
    """
    dimensions = ["contract_name", "bonus", "banking", "weekend"]
    # Pre-aggregate the readings, because the cube expands each input row into 16 grouping sets.
    aggregated_df = (
        readings(
            tables.station_snapshots(spark, data_dir), "bike_stands", "bonus", "banking"
        )
        .withColumn("weekend", is_weekend(F.col("timestamp")))
        .groupBy(dimensions)
        .agg(
            F.count("*").alias("readings"),
            F.sum(fill_ratio()).alias("fills"),
            F.count_if(is_empty()).alias("empties"),
        )
    )
    cube_df = aggregated_df.cube(dimensions).agg(
        F.grouping_id().cast("int").alias("totalled"),
        F.sum("readings").alias("reading_count"),
        (F.sum("fills") / F.sum("readings")).alias("mean_fill"),
        (F.sum("empties") / F.sum("readings")).alias("empty_share"),
    )
    return cube_df.select(
        "totalled", *dimensions, "reading_count", "mean_fill", "empty_share"
    )


def station_level_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier readings per station, hour and day type (weekday or weekend).

    ``usual_bikes`` is the median and ``spread`` is the median absolute deviation. Both are exact
    and robust to outliers. A single shuffle by group covers deduplication and both statistics.
    If skew would overload a task, the statistics are computed from a histogram instead.
    """
    timestamp = F.col("timestamp")
    bikes = F.col("available_bikes")
    group_keys = [*STATION_KEY, "hour", "weekend"]
    snapshots_df = tables.station_snapshots(spark, data_dir).filter(is_valid_reading())
    polls_df = polls_with_duplicates(snapshots_df, "available_bikes")
    time_columns = {"hour": F.hour(timestamp), "weekend": is_weekend(timestamp)}

    # Valid timestamp strings have the hour at a fixed offset, so the skew check needs no parsing.
    if num_partitions := balanced_partition_count(
        snapshots_df, *STATION_KEY, F.substring("collect_time", 12, 2)
    ):
        deduped_df = (
            polls_df.withColumns(time_columns)
            .repartition(num_partitions, *group_keys)
            .distinct()
        )
        outliers_df = _find_outliers(
            deduped_df.withColumn("count", F.lit(1)), group_keys
        )
    else:
        deduped_df = materialize(polls_df.distinct()).withColumns(time_columns)
        outlier_bins_df = _find_outliers(
            deduped_df.groupBy(*group_keys, bikes).count(), group_keys
        )
        outliers_df = lookup_join(
            deduped_df, outlier_bins_df, [*group_keys, "available_bikes"]
        )
    return outliers_df.select(
        "oid", *STATION_KEY, "timestamp", "available_bikes", "usual_bikes", "spread"
    )


def _find_outliers(df: DataFrame, group_keys: list[str]) -> DataFrame:
    """Return rows that exceed their group's MAD threshold, weighting each row by ``count``."""
    bikes = F.col("available_bikes")
    abs_deviation = F.abs(bikes - F.col("usual_bikes"))
    df = with_median(df, group_keys, bikes, "usual_bikes")
    df = df.withColumn("readings", F.sum("count").over(Window.partitionBy(group_keys)))
    df = df.filter(F.col("readings") >= ANOMALY_MIN_READINGS)
    df = with_median(df, group_keys, abs_deviation, "spread")
    return df.filter(
        abs_deviation > ANOMALY_MAD_THRESHOLD * F.greatest("spread", F.lit(1))
    )


def _share(condition: Column) -> Column:
    return F.count_if(condition) / F.count("*")
