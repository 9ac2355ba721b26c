"""Effects of weather on bike usage.

Usage is measured as pickups per pair of polls, so that missed polls do not understate a day's usage.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewind.functions.times import ceil_time, is_weekend, minutes
from spokewind.operators.joins import lookup_join
from spokewind.operators.statistics import correlation, fit_least_squares
from spokewind.sources import tables
from spokewind.stations.readings import STATION_KEY, pairs
from spokewind.stations.usage import daily_pickups
from spokewind.study.sites import CONTRACT_DAY, contract_sites, per_contract
from spokewind.weather.calendar_files import calendar_entries, day_labels
from spokewind.weather.observations import (
    REPORT_STEP_MINUTES,
    daily_means,
    last_sent,
    parse_valid_reports,
)

MIN_DAYS_FOR_CORRELATION = 3
MIN_DAYS_FOR_REGRESSION = 8

# Inclusive upper bound of each rain class, in mm per three hours; anything higher is heavy.
RAIN_CLASSES = {"dry": 0.0, "light": 1.0, "moderate": 5.0}


def usage_by_weather_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each contract's usage on rainy, clear and other days, split by weekday and weekend.

    ``relative_use`` is a label's usage divided by that of all labelled days of the same day type.
    """
    labels = per_contract(
        day_labels(calendar_entries(spark, data_dir)),
        tables.weather_sites(spark, data_dir),
    )
    day_type_window = Window.partitionBy("contract_name", "weekend")
    usage = F.col("pickups") / F.col("pair_count")
    baseline_usage = F.sum("pickups").over(day_type_window) / F.sum("pair_count").over(
        day_type_window
    )
    return (
        daily_pickups(tables.station_snapshots(spark, data_dir), ["contract_name"])
        .join(labels, list(CONTRACT_DAY))
        .groupBy("contract_name", is_weekend(F.col("date")).alias("weekend"), "weather")
        .agg(
            F.count("*").alias("day_count"),
            F.sum("pair_count").alias("pair_count"),
            F.sum("pickups").alias("pickups"),
        )
        .withColumns(
            {
                "pickups_per_pair": usage,
                "relative_use": F.try_divide(usage, baseline_usage),
            }
        )
        .drop("pickups")
    )


def usage_rain_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each contract's usage changes with rain intensity.

    Daily totals hide short showers, so this compares the three-hour periods between regular reports.
    ``dry_pickups`` is the expected pickup count at the usage rate of dry periods with the same hour
    and day type. Periods without a rainfall value or a dry baseline are excluded.
    """
    end = F.col("timestamp")
    reports = last_sent(
        parse_valid_reports(tables.weather_lines(spark, data_dir)), ["rr3"]
    )
    classes = (
        F.when(F.col("rr3") <= max_mm, name) for name, max_mm in RAIN_CLASSES.items()
    )
    periods = (
        pairs(tables.station_snapshots(spark, data_dir))
        .groupBy(
            "contract_name", ceil_time(end, REPORT_STEP_MINUTES).alias("timestamp")
        )
        .agg(F.count("*").alias("pair_count"), F.sum("pickups").alias("pickups"))
        .join(contract_sites(tables.weather_sites(spark, data_dir)), "contract_name")
        .join(reports.filter(F.isnotnull("rr3")), ["numer_sta", "timestamp"])
        .withColumn("rain", F.coalesce(*classes, F.lit("heavy")))
    )
    start = end - minutes(REPORT_STEP_MINUTES)
    baseline_window = Window.partitionBy(
        "contract_name", is_weekend(start), F.hour(start)
    )
    dry_pickups, dry_pairs = (
        F.sum(F.when(F.col("rain") == "dry", F.col(name))).over(baseline_window)
        for name in ("pickups", "pair_count")
    )
    return (
        periods.withColumn(
            "dry_pickups", F.col("pair_count") * (dry_pickups / dry_pairs)
        )
        .filter(F.isnotnull("dry_pickups"))
        .groupBy("contract_name", "rain")
        .agg(
            F.count("*").alias("period_count"),
            F.sum("pickups").alias("pickups"),
            F.sum("dry_pickups").alias("dry_pickups"),
        )
        .withColumn("relative_use", F.try_divide("pickups", "dry_pickups"))
    )


def station_weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each station's daily usage with the day's mean temperature and humidity."""
    return (
        _daily_usage_with_weather(spark, data_dir, STATION_KEY)
        .groupBy(*STATION_KEY)
        .agg(
            F.count("*").alias("day_count"),
            *(
                correlation("use", measure, MIN_DAYS_FOR_CORRELATION).alias(
                    f"{measure}_corr"
                )
                for measure in ("temperature", "humidity")
            ),
        )
    )


def usage_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each contract's daily usage on temperature, humidity and a weekend indicator."""
    days = _daily_usage_with_weather(spark, data_dir, ["contract_name"]).withColumn(
        "weekend", is_weekend(F.col("date")).cast("double")
    )
    coefficients = {
        name: f"{name}_coef" for name in ("temperature", "humidity", "weekend")
    }
    fit = fit_least_squares(
        days, ["contract_name"], "use", coefficients, MIN_DAYS_FOR_REGRESSION
    )
    return fit.withColumnRenamed("row_count", "day_count")


def _daily_usage_with_weather(
    spark: SparkSession, data_dir: str, keys: Sequence[str]
) -> DataFrame:
    """Return ``use``, ``temperature`` and ``humidity`` for each key and date that has all three."""
    reports = parse_valid_reports(tables.weather_lines(spark, data_dir))
    air_means = daily_means(reports, ["temperature", "humidite"]).select(
        "numer_sta",
        "date",
        F.col("avg_temperature").alias("temperature"),
        F.col("avg_humidite").alias("humidity"),
    )
    usage = daily_pickups(tables.station_snapshots(spark, data_dir), keys).select(
        *keys, "date", (F.col("pickups") / F.col("pair_count")).alias("use")
    )
    weather = per_contract(air_means.dropna(), tables.weather_sites(spark, data_dir))
    return lookup_join(usage, weather, CONTRACT_DAY)
