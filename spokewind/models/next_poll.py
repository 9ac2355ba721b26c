"""Models that predict a station's availability at its next poll.

Both models have two stages. Historical features are aggregated from the training pairs per station,
hour and day type, then a single small model learns their weights across all stations. The features
are shrunk towards "no change", which also covers stations not seen in training.
"""

import datetime
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewind import defaults
from spokewind.functions.times import interval_seconds, is_weekend
from spokewind.operators.joins import lookup_join
from spokewind.operators.skew import balanced_partition_count
from spokewind.sources import tables
from spokewind.sources.scratch import materialize, materialize_observing
from spokewind.stations.readings import STATION_KEY, is_empty, has_station_key, pairs

# Smoothing prior for the station features, as a pseudo-count of hours without change.
PRIOR_HOURS = 2.0

RIDGE_PENALTY = 1e-4


def build_examples(
    snapshots: DataFrame, holdout_start: str, num_partitions: int | None = None
) -> DataFrame:
    """Build one example per pair of polls: the earlier state, the outcome and ``is_training``."""
    previous = F.col("previous")
    poll_interval = F.col("timestamp") - previous.timestamp
    return pairs(snapshots, "bike_stands", tasks=num_partitions).select(
        "oid",
        *STATION_KEY,
        "timestamp",
        (F.col("date") < datetime.date.fromisoformat(holdout_start)).alias(
            "is_training"
        ),
        is_weekend(F.col("date")).alias("weekend"),
        F.hour(previous.timestamp + poll_interval / 2).alias("hour"),
        (interval_seconds(poll_interval) / 3600).alias("hours"),
        previous.available_bikes.alias("previous_bikes"),
        previous.bike_stands.alias("stands"),
        "available_bikes",
    )


def with_station_features(examples: DataFrame, by_station: bool = False) -> DataFrame:
    """Add features describing the station's typical behaviour over the poll interval.

    These are ``drift`` (expected change in bikes), ``pull`` (mean reversion), ``noise``
    (volatility) and ``empty_rate``. Training rows use leave-one-out aggregates, because target
    leakage would otherwise make the model overweight these features.

    Set ``by_station`` if the input is already partitioned by station, to aggregate with a window
    and avoid a shuffle. Otherwise the aggregates are joined back, which tolerates station skew.
    """
    slot_keys = [*STATION_KEY, "weekend", "hour"]
    bikes = F.col("previous_bikes")
    hours = F.col("hours")
    change = (F.col("available_bikes") - bikes).cast("double")
    terms = {
        "pairs": F.lit(1),
        "hours": hours,
        "bikes": bikes.cast("double"),
        "change": change,
        "squares": change * change,
        "empties": is_empty().cast("int"),
    }
    if by_station:
        slot_window = Window.partitionBy(slot_keys)
        training_terms = {
            f"sum_{name}": F.when(F.col("is_training"), term)
            for name, term in terms.items()
        }
        with_sums = examples.withColumns(
            {
                name: F.sum(expr).over(slot_window)
                for name, expr in training_terms.items()
            }
        )
    else:
        examples = materialize(examples)
        sums = (F.sum(term).alias(f"sum_{name}") for name, term in terms.items())
        with_sums = lookup_join(
            examples,
            examples.filter("is_training").groupBy(slot_keys).agg(*sums),
            slot_keys,
            "left",
        )

    def leave_one_out_sum(name: str) -> Column:
        row_term = F.when(F.col("is_training"), terms[name]).otherwise(0)
        return F.coalesce(F.col(f"sum_{name}") - row_term, F.lit(0.0))

    exposure = hours / (leave_one_out_sum("hours") + PRIOR_HOURS)
    smoothed_count = leave_one_out_sum("pairs") + PRIOR_HOURS
    return with_sums.select(
        *examples.columns,
        (leave_one_out_sum("change") * exposure).alias("drift"),
        (
            (leave_one_out_sum("bikes") - leave_one_out_sum("pairs") * bikes)
            / smoothed_count
            * hours
        ).alias("pull"),
        F.sqrt(leave_one_out_sum("squares") * exposure + 1).alias("noise"),
        (leave_one_out_sum("empties") / smoothed_count).alias("empty_rate"),
    )


def availability_forecast(
    spark: SparkSession, data_dir: str, holdout_start: str = defaults.HOLDOUT_START
) -> DataFrame:
    """Predict the docked bikes at every poll from ``holdout_start`` on, given the previous poll.

    Fits a ridge regression of the change on the station features, using only the earlier days.
    """
    bikes = F.col("previous_bikes")
    stands = F.col("stands")
    drift = F.col("drift")
    snapshots = tables.station_snapshots(spark, data_dir)
    examples, metrics = materialize_observing(
        _build_model_inputs(snapshots, holdout_start, ["stands", "drift", "pull"]),
        changes=F.count_if(F.col("is_training") & (F.col("available_bikes") != bikes)),
    )
    # Returns need free stands and pickups need bikes.
    headroom = F.when(drift > 0, stands - bikes).otherwise(bikes) / stands
    features = [drift, drift * headroom, F.col("pull")]

    predicted_change = F.lit(0.0)
    if metrics["changes"]:
        training = _training_set(examples, features, F.col("available_bikes") - bikes)
        predicted_change = _score(
            LinearRegression(regParam=RIDGE_PENALTY).fit(training), features
        )
    return examples.filter(~F.col("is_training")).select(
        "oid",
        *STATION_KEY,
        "timestamp",
        bikes,
        F.col("available_bikes").alias("actual_bikes"),
        F.least(F.greatest(bikes + predicted_change, F.lit(0.0)), stands).alias(
            "predicted_bikes"
        ),
    )


def empty_station_risk(
    spark: SparkSession, data_dir: str, holdout_start: str = defaults.HOLDOUT_START
) -> DataFrame:
    """Predict the probability that a non-empty station is empty at its next poll.

    Fits a logistic regression on the days before ``holdout_start`` and scores the rest. The main
    feature is the expected bike count's distance from zero, in units of the station's ``noise``.
    """
    bikes = F.col("previous_bikes")
    is_training = F.col("is_training")
    snapshots = tables.station_snapshots(spark, data_dir)
    input_cols = ["drift", "pull", "noise", "empty_rate"]
    examples, metrics = materialize_observing(
        _build_model_inputs(snapshots, holdout_start, input_cols, least_bikes=1),
        pairs=F.count_if(is_training),
        empties=F.count_if(is_training & is_empty()),
    )
    margin = F.asinh((bikes + F.col("drift")) / F.col("noise"))
    features = [
        margin,
        F.log(bikes),
        F.log("noise"),
        F.sqrt("empty_rate"),
        F.asinh("pull"),
    ]

    # Fall back to the smoothed base rate unless the training data contains both classes.
    risk = F.lit((metrics["empties"] + 0.5) / (metrics["pairs"] + 1))
    if 0 < metrics["empties"] < metrics["pairs"]:
        estimator = LogisticRegression(regParam=RIDGE_PENALTY, tol=1e-4)
        model = estimator.fit(_training_set(examples, features, is_empty()))
        risk = 1 / (1 + F.exp(-_score(model, features)))
    return examples.filter(~is_training).select(
        "oid",
        *STATION_KEY,
        "timestamp",
        is_empty().alias("ran_empty"),
        risk.alias("risk"),
    )


def _build_model_inputs(
    snapshots: DataFrame,
    holdout_start: str,
    input_cols: Sequence[str],
    least_bikes: int = 0,
) -> DataFrame:
    """Return the examples that start with at least ``least_bikes``, with their ``input_cols``.

    Needs a single shuffle unless the data is skewed by station. Identifier columns are null for
    training rows.
    """
    num_partitions = balanced_partition_count(
        snapshots.filter(has_station_key()), *STATION_KEY
    )
    examples = build_examples(snapshots, holdout_start, num_partitions).filter(
        F.col("previous_bikes") >= least_bikes
    )
    is_holdout = ~F.col("is_training")
    return with_station_features(
        examples, by_station=num_partitions is not None
    ).select(
        *(
            F.when(is_holdout, F.col(name)).alias(name)
            for name in ("oid", *STATION_KEY, "timestamp")
        ),
        "is_training",
        "previous_bikes",
        "available_bikes",
        *input_cols,
    )


def _training_set(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    return examples.filter("is_training").select(
        array_to_vector(F.array(*features)).alias("features"),
        label.cast("double").alias("label"),
    )


def _score(model, features: Sequence[Column]) -> Column:
    """Convert a fitted linear model to a column expression, to avoid building a vector per row."""
    weighted = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return sum(weighted, F.lit(float(model.intercept)))
