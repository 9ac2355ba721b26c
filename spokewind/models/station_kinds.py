"""Clustering of stations by their weekday fill ratio profiles."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewind.functions.times import is_weekend
from spokewind.models.layout import FEATURE_DIGITS, repartition_deterministically
from spokewind.operators.joins import measure
from spokewind.sources import tables
from spokewind.stations.readings import STATION_KEY, fill_ratio, readings
from spokewind.threads import run_concurrently

SLOT_HOURS = 4
SLOTS = {f"fill_{hour:02d}": hour for hour in range(0, 24, SLOT_HOURS)}

# k-means can converge to a poor local optimum, so keep the best of several restarts.
KMEANS_RESTARTS = 4


def fill_profiles(snapshots: DataFrame) -> DataFrame:
    """Compute the mean weekday fill ratio per four-hour slot for stations with all six slots."""
    hour = F.hour("timestamp")
    slot_means = (
        F.avg(F.when(hour.between(start, start + SLOT_HOURS - 1), fill_ratio())).alias(
            name
        )
        for name, start in SLOTS.items()
    )
    weekday_readings = readings(snapshots, "bike_stands").filter(
        ~is_weekend(F.col("timestamp"))
    )
    return weekday_readings.groupBy(*STATION_KEY).agg(*slot_means).dropna()


def station_profile_clusters(
    spark: SparkSession, data_dir: str, kinds: int = 4
) -> DataFrame:
    """Cluster the stations of all contracts with k-means, e.g. into residential and office areas.

    Produces ``kinds`` clusters unless there are fewer distinct profiles. The result is
    deterministic regardless of input partitioning.
    """
    profiles = measure(fill_profiles(tables.station_snapshots(spark, data_dir)))
    features = F.array(*(F.round(name, FEATURE_DIGITS) for name in SLOTS))
    num_clusters = len(profiles.rows.select(features).distinct().take(kinds))
    if num_clusters < 2:
        return profiles.rows.withColumn("cluster", F.lit(0))

    points = profiles.rows.withColumn("features", array_to_vector(features))
    points = repartition_deterministically(points, STATION_KEY, profiles.row_count)
    estimators = [
        KMeans(
            k=num_clusters,
            seed=seed,
            initSteps=num_clusters,
            maxIter=100,
            predictionCol="cluster",
        )
        for seed in range(KMEANS_RESTARTS)
    ]
    models = run_concurrently(
        spark, *(partial(estimator.fit, points) for estimator in estimators)
    )
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
    )
    return best_model.transform(points).drop("features")
