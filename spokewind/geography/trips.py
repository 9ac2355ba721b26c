"""Origin-destination estimates. The feed does not record trips, and only some stations log them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewind.geography.proximity import CONTRACT_KEYS
from spokewind.operators.joins import lookup_join
from spokewind.operators.margins import Margin, fit_margins
from spokewind.operators.spatial import as_targets, pairs_within
from spokewind.sources import tables
from spokewind.sources.scratch import materialize
from spokewind.stations.readings import STATION_KEY, pairs, latest_station_positions

RIDE_RADIUS_M = 2_000.0

# Distance decay scale: trip likelihood falls by a factor of e over this distance.
DETERRENCE_M = 1_000.0

IPF_ITERATIONS = 10


def station_trip_matrix(
    spark: SparkSession, data_dir: str, radius_m: float = RIDE_RADIUS_M
) -> DataFrame:
    """Estimate the trips between nearby stations from their total pickups and returns.

    Uses a gravity model: the matrix is seeded with distance decay weights, then scaled to origin
    pickups and destination returns by iterative proportional fitting. Returns are matched exactly.
    """
    snapshots = tables.station_snapshots(spark, data_dir)
    flows = (
        pairs(snapshots)
        .groupBy(*STATION_KEY)
        .agg(F.sum("pickups").alias("pickups"), F.sum("returns").alias("returns"))
    )
    stations = materialize(
        latest_station_positions(snapshots).join(flows, list(STATION_KEY))
    )
    origins = stations.filter(F.col("pickups") > 0)
    destinations = as_targets(stations.filter(F.col("returns") > 0), CONTRACT_KEYS)
    is_other_station = F.col("number") != F.col("other_number")
    seed = pairs_within(
        origins, destinations, CONTRACT_KEYS, radius_m, is_other_station
    ).select(
        *CONTRACT_KEYS,
        F.col("number").alias("origin_number"),
        F.col("other_number").alias("destination_number"),
        F.exp(-F.col("distance_m") / DETERRENCE_M).alias("trips"),
        "pickups",
        "other_returns",
    )
    fitted = fit_margins(
        seed,
        "trips",
        Margin([*CONTRACT_KEYS, "origin_number"], "pickups"),
        Margin([*CONTRACT_KEYS, "destination_number"], "other_returns"),
        IPF_ITERATIONS,
    )
    return fitted.drop("pickups", "other_returns")


def trip_matrix_score(
    spark: SparkSession, data_dir: str, radius_m: float = RIDE_RADIUS_M
) -> DataFrame:
    """Score estimated trips against recorded trips for each station with a trip log.

    Round trips are excluded. ``covered_share`` is the fraction of recorded trips whose route is in
    the matrix. ``overlap`` is the histogram intersection of the two destination distributions: 1 if
    they are identical, and null if the station is missing from the matrix.
    """
    origin_keys = [*CONTRACT_KEYS, "origin_number"]
    route_keys = [*origin_keys, "destination_number"]
    recorded = (
        tables.station_trips(spark, data_dir)
        .dropna(subset=[*route_keys, "started_at"])
        .filter(F.col("origin_number") != F.col("destination_number"))
        .groupBy(route_keys)
        .agg(F.count_distinct("trip_id").alias("ridden"))
    )
    estimated = station_trip_matrix(spark, data_dir, radius_m)
    routes = materialize(recorded.join(estimated, route_keys, "full"))
    totals = routes.groupBy(origin_keys).agg(
        F.sum("ridden").alias("recorded_trips"),
        F.coalesce(F.sum("trips"), F.lit(0.0)).alias("estimated_trips"),
    )
    in_matrix = F.col("trips").isNotNull()
    recorded_share = F.coalesce("ridden", F.lit(0)) / F.col("recorded_trips")
    overlap = F.least(recorded_share, F.col("trips") / F.col("estimated_trips"))
    return (
        lookup_join(routes, totals.filter(F.col("recorded_trips") > 0), origin_keys)
        .groupBy(totals.columns)
        .agg(
            F.sum(F.when(in_matrix, recorded_share).otherwise(0.0)).alias(
                "covered_share"
            ),
            F.sum(F.when(in_matrix, overlap)).alias("overlap"),
        )
    )
