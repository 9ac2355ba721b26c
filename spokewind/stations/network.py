"""Identify new stations, retired stations and stations with broken stands."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewind.operators.joins import lookup_join
from spokewind.sources import tables
from spokewind.sources.scratch import materialize
from spokewind.stations.readings import (
    STATION_KEY,
    is_valid_reading,
    polls_with_duplicates,
)

# Number of days a station can go unpolled before it is considered absent.
GRACE_DAYS = 3


def station_lifecycle(
    spark: SparkSession, data_dir: str, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Return each station's first and last poll dates and whether it is new or retired.

    Both flags are relative to the contract's polled date range, so a collector that starts late
    or stops does not mark all of the contract's stations as new or retired.
    """
    date = F.col("timestamp").cast("date")
    first_date = F.col("first_date")
    last_date = F.col("last_date")
    stations = materialize(
        polls_with_duplicates(tables.station_snapshots(spark, data_dir))
        .groupBy(*STATION_KEY)
        .agg(F.min(date).alias("first_date"), F.max(date).alias("last_date"))
    )
    contracts = stations.groupBy("contract_name").agg(
        F.min(first_date).alias("contract_first"),
        F.max(last_date).alias("contract_last"),
    )
    return lookup_join(stations, contracts, ["contract_name"]).select(
        *stations.columns,
        (F.date_diff(first_date, "contract_first") > grace_days).alias("is_new"),
        (F.date_diff("contract_last", last_date) > grace_days).alias("is_retired"),
    )


def station_broken_stands(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates on which a station had broken stands all day, with each streak's start date.

    A stand is broken if it is reported as neither free nor occupied. ``broken_stands`` is the
    daily minimum, which filters out transient glitches. ``since`` is the first of the consecutive
    observed days with broken stands.
    """
    free_stands = F.col("available_bike_stands")
    unoccupied_stands = F.try_subtract("bike_stands", "available_bikes")
    valid_snapshots = tables.station_snapshots(spark, data_dir).filter(
        is_valid_reading() & free_stands.between(0, unoccupied_stands)
    )
    daily_counts = (
        polls_with_duplicates(
            valid_snapshots, (unoccupied_stands - free_stands).alias("broken")
        )
        .groupBy(*STATION_KEY, F.col("timestamp").cast("date").alias("date"))
        .agg(F.min("broken").alias("broken_stands"))
    )
    window = Window.partitionBy(*STATION_KEY).orderBy("date")
    broken_stands = F.col("broken_stands")
    return (
        daily_counts.withColumn(
            "onset", F.when(F.lag(broken_stands, 1, 0).over(window) == 0, F.col("date"))
        )
        .withColumn("since", F.max("onset").over(window))
        .filter(broken_stands > 0)
        .drop("onset")
    )
