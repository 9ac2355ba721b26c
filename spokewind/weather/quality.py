"""Data quality checks within and across the weather sources."""

import datetime
import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewind import defaults
from spokewind.functions.times import date_series, parse_compact_time
from spokewind.operators.sequences import Timeline
from spokewind.sources import tables
from spokewind.sources.delimited import detect_file_layouts, split_lines
from spokewind.weather.calendar_files import calendar_entries, final_entries
from spokewind.weather.observations import (
    RAIN_FIELDS,
    REPORT_STEP_MINUTES,
    SITE_DAY_KEY,
    last_sent,
    has_site_id,
    parse_valid_reports,
)

# Physically plausible ranges for surface observations, in °C, as a fraction and in m/s.
PLAUSIBLE_RANGES = {"temperature": (-90, 60), "humidite": (0, 1), "ff": (0, 75)}


def weather_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repeated headers, ragged lines, invalid dates and duplicates per observation file.

    Headers, empty lines and reports add up to ``line_count``. A report can fail several checks.
    """
    lines = tables.weather_lines(spark, data_dir)
    fields = ("numer_sta", "date")
    line_counts = lines.groupBy("file_name", "line").count()
    is_report = F.col("is_record")
    count = F.col("count")
    field_diff = F.col("field_count") - F.col("header_field_count")

    def count_lines(condition: Column, weight: Column = count) -> Column:
        return F.sum(F.when(condition, weight).otherwise(0))

    return (
        split_lines(
            line_counts,
            detect_file_layouts(lines, "file_name", fields),
            "file_name",
            fields,
        )
        .groupBy("file_name")
        .agg(
            F.sum(count).alias("line_count"),
            count_lines(F.col("is_header")).alias("header_count"),
            count_lines(~F.col("is_header") & ~is_report).alias("empty_count"),
            count_lines(is_report).alias("report_count"),
            count_lines(is_report & (field_diff < 0)).alias("short_count"),
            count_lines(is_report & (field_diff > 0)).alias("long_count"),
            count_lines(is_report & parse_compact_time(F.col("date")).isNull()).alias(
                "bad_date_count"
            ),
            count_lines(is_report & ~has_site_id()).alias("no_site_count"),
            count_lines(is_report, count - 1).alias("copy_count"),
        )
    )


def weather_site_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports with missing or implausible measurements per site and month.

    A rain conflict means a shorter accumulation window has more rain than a longer one containing it.
    ``largest_step`` is the largest change in °C between reports at most three hours apart, which
    helps detect faulty sensors. Reports superseded by a correction are excluded.
    """
    null_checks = (F.isnull(measure) for measure in PLAUSIBLE_RANGES)
    out_of_range = (
        ~F.col(measure).between(*bounds) for measure, bounds in PLAUSIBLE_RANGES.items()
    )
    rain_pairs = itertools.combinations(map(F.col, RAIN_FIELDS), 2)
    rain_conflicts = (
        (shorter > 0) & (shorter > longer) for shorter, longer in rain_pairs
    )
    temperature_change = F.abs(F.col("temperature") - F.col("previous.temperature"))
    reports = last_sent(parse_valid_reports(tables.weather_lines(spark, data_dir)))
    return (
        Timeline.of_days(reports, ["numer_sta"], ["timestamp"])
        .with_previous(REPORT_STEP_MINUTES, "temperature")
        .groupBy(
            "numer_sta",
            F.trunc(F.col("timestamp").cast("date"), "MM").alias("month_start"),
        )
        .agg(
            F.count("*").alias("report_count"),
            F.count_if(F.greatest(*null_checks)).alias("incomplete_count"),
            F.count_if(F.greatest(*out_of_range)).alias("out_of_range_count"),
            F.count_if(F.greatest(*rain_conflicts)).alias("rain_conflict_count"),
            F.max(temperature_change).alias("largest_step"),
        )
    )


def weather_day_coverage(
    spark: SparkSession,
    data_dir: str,
    start: str = defaults.PERIOD_START,
    end: str = defaults.PERIOD_END,
) -> DataFrame:
    """Count reports, source files and calendar entries for every registered site and day.

    ``weather_mix`` drops days with a zero count and fans out days with more than one file or
    entry. ``end`` is exclusive.
    """
    days = date_series(
        datetime.date.fromisoformat(start), datetime.date.fromisoformat(end)
    )
    spine = tables.weather_sites(spark, data_dir).select(
        "numer_sta", F.explode(days).alias("date")
    )
    report_counts = (
        parse_valid_reports(tables.weather_lines(spark, data_dir))
        .groupBy(*SITE_DAY_KEY)
        .agg(
            F.count("*").alias("report_count"),
            F.count_distinct("file_name").alias("file_count"),
        )
    )
    entry_counts = (
        calendar_entries(spark, data_dir)
        .groupBy(*SITE_DAY_KEY)
        .agg(F.count("*").alias("entry_count"))
    )
    join_keys = list(SITE_DAY_KEY)
    return (
        spine.join(report_counts, join_keys, "left")
        .join(entry_counts, join_keys, "left")
        .fillna(0)
    )


def weather_source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute error of calendar versus observed highs and lows per site and month."""
    reports = last_sent(
        parse_valid_reports(tables.weather_lines(spark, data_dir)), ["temperature"]
    )
    observed = reports.groupBy(
        "numer_sta", F.col("timestamp").cast("date").alias("date")
    ).agg(F.max("temperature").alias("high"), F.min("temperature").alias("low"))
    high_error = F.abs(F.col("tempMax") - F.col("high"))
    low_error = F.abs(F.col("tempMin") - F.col("low"))
    return (
        observed.join(
            final_entries(calendar_entries(spark, data_dir)), list(SITE_DAY_KEY)
        )
        .dropna(subset=["high", "tempMax", "tempMin"])
        .groupBy("numer_sta", F.trunc("date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("day_count"),
            F.avg(high_error).alias("high_error"),
            F.avg(low_error).alias("low_error"),
            F.max(F.greatest(high_error, low_error)).alias("worst_error"),
        )
    )
