"""Assign nightly tours to trucks and check that they fit within each truck's shift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewind.functions.geo import distance_m
from spokewind.geography.rebalancing import (
    TOUR_BIKES,
    TRUCK_CAPACITY,
    station_rebalancing_plan,
)
from spokewind.operators.joins import lookup_join
from spokewind.operators.ranking import with_prefix_sum
from spokewind.sources import tables
from spokewind.sources.scratch import materialize
from spokewind.stations.readings import has_valid_position

# Straight-line urban travel speed, parking time per stop and handling time per bike.
METRES_PER_MINUTE = 300
MINUTES_PER_STOP = 3
MINUTES_PER_BIKE = 0.5

_TRUCK_SECTIONS = 64
_TOURS_PER_SECTION = 10_000


def assign_tours(stops: DataFrame, trucks: DataFrame, truck_bikes: int) -> DataFrame:
    """Assign each night's tours round-robin to the contract's eligible trucks.

    An eligible truck has a valid depot position, a shift and capacity of at least ``truck_bikes``.
    """
    is_available = has_valid_position() & (F.col("shift_minutes") > 0)
    eligible = trucks.filter(is_available & (F.col("capacity") >= truck_bikes))
    truck_bucket = F.pmod("truck_id", F.lit(_TRUCK_SECTIONS))
    fleet = with_prefix_sum(
        eligible.withColumn("one", F.lit(1)),
        ["contract_name"],
        truck_bucket,
        ["truck_id"],
        "one",
    ).withColumnRenamed("total_before", "turn")

    position = F.struct("lat", "lng")
    tours = stops.groupBy("contract_name", "night", "tour").agg(
        F.count("*").alias("stop_count"),
        F.sum(F.when(F.col("action") == "deliver", F.col("bikes"))).alias("bikes"),
        F.sum("leg_m").alias("tour_m"),
        F.min_by(position, "stop").alias("first"),
        F.max_by(position, "stop").alias("last"),
    )
    fleet_sizes = eligible.groupBy("contract_name").count()
    with_fleet_size = lookup_join(
        materialize(tours), fleet_sizes, ["contract_name"], "left"
    )
    with_truck_index = with_fleet_size.withColumn(
        "turn", (F.col("tour") - 1) % F.col("count")
    )

    depot = (F.col("lat"), F.col("lng"))
    endpoints = (F.col("first"), F.col("last"))
    total_m = F.col("tour_m") + sum(
        distance_m(*depot, point.lat, point.lng) for point in endpoints
    )
    service_minutes = MINUTES_PER_STOP * F.col(
        "stop_count"
    ) + 2 * MINUTES_PER_BIKE * F.col("bikes")
    with_duration = materialize(
        lookup_join(
            with_truck_index, fleet, ["contract_name", "turn"], "left"
        ).withColumn("minutes", total_m / METRES_PER_MINUTE + service_minutes)
    )
    tour_bucket = F.floor(F.col("tour") / _TOURS_PER_SECTION)
    scheduled = with_prefix_sum(
        with_duration, ["truck_id", "night"], tour_bucket, ["tour"], "minutes"
    )
    start = F.col("total_before")
    return scheduled.unionByName(
        with_duration.filter(F.isnull("truck_id")), allowMissingColumns=True
    ).select(
        *tours.drop("first", "last").columns,
        "truck_id",
        start.alias("start_minute"),
        "minutes",
        (start + F.col("minutes") <= F.col("shift_minutes"))
        .eqNullSafe(True)
        .alias("fits_shift"),
    )


def truck_tour_roster(
    spark: SparkSession,
    data_dir: str,
    truck_bikes: int = TRUCK_CAPACITY,
    tour_bikes: int = TOUR_BIKES,
) -> DataFrame:
    """Assign a truck to each rebalancing tour and flag tours that do not fit within its shift.

    ``minutes`` is the round-trip duration from the truck's depot, and ``start_minute`` is the
    offset from the start of the shift. If a contract has no truck with a depot, a shift and
    capacity for ``truck_bikes``, its tours are returned with a null truck and null times.
    """
    stops = station_rebalancing_plan(spark, data_dir, truck_bikes, tour_bikes)
    return assign_tours(stops, tables.depot_trucks(spark, data_dir), truck_bikes)
