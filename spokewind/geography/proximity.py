"""Station proximity jobs. All distances are great-circle distances in metres."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewind.operators.spatial import as_targets, nearest_within, pairs_within
from spokewind.sources import tables
from spokewind.sources.scratch import materialize
from spokewind.stations.availability import hourly_readings
from spokewind.stations.readings import (
    STATION_KEY,
    is_empty,
    has_valid_position,
    latest_station_positions,
)

WALK_RADIUS_M = 500.0
DETOUR_RADIUS_M = 1_000.0
SITE_RADIUS_M = 50_000.0

CELLS_PER_DEGREE = 100

CONTRACT_KEYS = ("contract_name",)


def station_neighbours(
    spark: SparkSession, data_dir: str, radius_m: float = WALK_RADIUS_M
) -> DataFrame:
    """Find all unique pairs of stations in the same contract within walking distance."""
    stations = materialize(
        latest_station_positions(tables.station_snapshots(spark, data_dir))
    )
    is_canonical = F.col("number") < F.col("other_number")
    pairs = pairs_within(
        stations,
        as_targets(stations, CONTRACT_KEYS),
        CONTRACT_KEYS,
        radius_m,
        is_canonical,
    )
    return pairs.select(*STATION_KEY, "other_number", "distance_m")


def station_grid_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate station and stand counts by 0.01-degree grid cell."""
    snapshots = tables.station_snapshots(spark, data_dir)
    cell_keys = (
        F.floor(F.col(axis) * CELLS_PER_DEGREE).cast("int").alias(f"cell_{axis}")
        for axis in ("lat", "lng")
    )
    return (
        latest_station_positions(snapshots, "bike_stands", "banking", "bonus")
        .groupBy(*cell_keys)
        .agg(
            F.count("*").alias("station_count"),
            F.count_distinct("contract_name").alias("contract_count"),
            F.sum(F.coalesce("bike_stands", F.lit(0))).alias("total_stands"),
            F.count_if("banking").alias("banking_count"),
            F.count_if("bonus").alias("bonus_count"),
        )
    )


def station_nearest_site(
    spark: SparkSession, data_dir: str, radius_m: float = SITE_RADIUS_M
) -> DataFrame:
    """Match each station to the nearest weather site in any city, or null if none is in range."""
    stations = materialize(
        latest_station_positions(tables.station_snapshots(spark, data_dir))
    )
    sites = (
        tables.weather_sites(spark, data_dir)
        .filter(has_valid_position())
        .select(
            "numer_sta",
            F.col("lat").alias("other_lat"),
            F.col("lng").alias("other_lng"),
        )
    )
    nearest = nearest_within(stations, sites, [], radius_m, tie="numer_sta")
    return nearest.select(*STATION_KEY, "numer_sta", "distance_m")


def empty_station_fallback(
    spark: SparkSession, data_dir: str, radius_m: float = DETOUR_RADIUS_M
) -> DataFrame:
    """For each station empty at the end of an hour, find the nearest one with a bike at that time.

    ``other_number``, ``distance_m`` and ``other_bikes`` are null if none is within ``radius_m``.
    """
    keys = ["contract_name", "hour_start"]
    snapshots = tables.station_snapshots(spark, data_dir).filter(has_valid_position())
    hourly = materialize(hourly_readings(snapshots, "lat", "lng"))
    non_empty = as_targets(hourly.filter(~is_empty()), keys)
    nearest = nearest_within(
        hourly.filter(is_empty()), non_empty, keys, radius_m, tie="other_number"
    )
    return nearest.select(
        *STATION_KEY,
        "hour_start",
        "other_number",
        "distance_m",
        F.col("other_available_bikes").alias("other_bikes"),
    )
