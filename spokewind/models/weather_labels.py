"""A classifier that predicts a day's calendar weather label from its observations."""

import datetime
import math

from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewind import defaults
from spokewind.models.layout import FEATURE_DIGITS, repartition_deterministically
from spokewind.sources import tables
from spokewind.sources.scratch import materialize
from spokewind.weather.calendar_files import calendar_entries, day_labels
from spokewind.weather.observations import SITE_DAY_KEY, parse_valid_reports

# Lower than any real measurement, so that a tree can split off missing values.
MISSING_SENTINEL = -1_000.0

# The maximum tree depth that Spark supports.
_MAX_DEPTH = 30


def day_features(reports: DataFrame) -> DataFrame:
    """Aggregate temperature, humidity, wind and rain into ``measures`` per site and date."""
    aggregates = [
        *(
            agg(name)
            for name in ("temperature", "humidite")
            for agg in (F.avg, F.min, F.max)
        ),
        F.max("temperature") - F.min("temperature"),
        *(agg(name) for name in ("ff", "rr1", "rr3") for agg in (F.avg, F.max)),
        F.avg((F.col("rr3") > 0).cast("int")),
    ]
    rounded = (F.round(expr, FEATURE_DIGITS) for expr in aggregates)
    imputed = (
        F.when(F.abs(expr) < math.inf, expr).otherwise(MISSING_SENTINEL)
        for expr in rounded
    )
    return reports.groupBy(*SITE_DAY_KEY).agg(F.array(*imputed).alias("measures"))


def weather_label_model(
    spark: SparkSession, data_dir: str, holdout_start: str = defaults.HOLDOUT_START
) -> DataFrame:
    """Predict a label for every observed day from ``holdout_start`` on, including unlabelled days.

    Trains a random forest on all earlier labelled days. ``weather`` holds the actual calendar
    label, for comparison. Predictions are null if there is no labelled training data.
    """
    days = materialize(
        day_features(parse_valid_reports(tables.weather_lines(spark, data_dir)))
        .join(day_labels(calendar_entries(spark, data_dir)), list(SITE_DAY_KEY), "left")
        .select(*SITE_DAY_KEY, "weather", array_to_vector("measures").alias("features"))
    )
    is_training = F.col("date") < datetime.date.fromisoformat(holdout_start)
    labelled = days.filter(is_training & F.col("weather").isNotNull())
    labels_by_frequency = (
        labelled.groupBy("weather").count().orderBy(F.desc("count"), "weather")
    )
    label_counts = dict(labels_by_frequency.collect())

    holdout = days.filter(~is_training)
    predicted = F.lit(None).cast("string")
    if label_counts:
        labels = F.lit(list(label_counts))
        training = labelled.withColumn(
            "label", F.array_position(labels, F.col("weather")) - 1
        )
        model = _fit_random_forest(
            training, len(label_counts), sum(label_counts.values())
        )
        holdout = model.transform(holdout)
        predicted = F.get(labels, F.col("prediction").cast("int"))
    return holdout.select(
        *SITE_DAY_KEY, "weather", predicted.alias("predicted_weather")
    )


def _fit_random_forest(training: DataFrame, num_classes: int, row_count: int) -> Model:
    # Declare at least three classes: a binary model keeps a reference to its SparkSession and
    # cannot be serialized to the executors.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(num_classes, 3)}}
    examples = repartition_deterministically(
        training, SITE_DAY_KEY, row_count
    ).withMetadata("label", label_metadata)
    # With many classes, trees need more bins and depth for each class to get a leaf.
    max_depth = min(max(7, num_classes // 2), _MAX_DEPTH)
    max_bins = max(32, 2 * num_classes)
    forest = RandomForestClassifier(
        numTrees=20, maxDepth=max_depth, maxBins=max_bins, minInstancesPerNode=3, seed=0
    )
    return forest.fit(examples)
