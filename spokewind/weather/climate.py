"""Time series and summaries of each site's observations, with corrections applied."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewind.functions.times import (
    floor_time,
    interval_seconds,
    minutes,
    period_number,
    period_start,
)
from spokewind.operators.skew import shuffle_partitions
from spokewind.sources import tables
from spokewind.weather.observations import (
    REPORT_STEP_MINUTES,
    last_sent,
    parse_valid_reports,
)

MAX_INTERPOLATION_GAP_MINUTES = 12 * 60

# A mistyped year can create a gap of millions of grid points, so generate them in chunks of this size.
_GRID_POINTS_PER_ARRAY = 10_000


def weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each site's temperature to a three-hour grid between its first and last observation.

    ``origin`` is ``observed``, ``interpolated`` between reports at most twelve hours apart, or
    ``missing`` for longer gaps, where linear interpolation would hide the daily cycle.
    """
    reports = last_sent(
        parse_valid_reports(tables.weather_lines(spark, data_dir)), ["temperature"]
    )
    observation = F.struct("timestamp", "temperature")
    # Only the first and last observation in a time bucket can be nearest to a grid point, which
    # limits a site's window to eight rows per day regardless of how often it reports.
    buckets = (
        reports.filter(F.col("temperature").isNotNull())
        .groupBy(
            "numer_sta",
            period_number(F.col("timestamp"), REPORT_STEP_MINUTES).alias("step"),
        )
        .agg(F.min(observation).alias("after"), F.max(observation).alias("last"))
    )
    site_window = Window.partitionBy("numer_sta").orderBy("step")
    step, chunk_start = F.col("step"), F.col("chunk")
    chunk_end = F.least(chunk_start + _GRID_POINTS_PER_ARRAY - 1, step)
    grid = (
        buckets.withColumn("before", F.lag("last").over(site_window))
        .withColumn("first_step", F.coalesce(F.lag(step).over(site_window) + 1, step))
        .withColumn(
            "chunk",
            F.explode(F.sequence("first_step", step, F.lit(_GRID_POINTS_PER_ARRAY))),
        )
        .repartition(shuffle_partitions(buckets), "numer_sta", chunk_start)
        .withColumn("each", F.explode(F.sequence(chunk_start, chunk_end)))
        .withColumn("mark", period_start(F.col("each"), REPORT_STEP_MINUTES))
    )

    grid_time = F.col("mark")
    before = F.col("before")
    after = F.col("after")
    gap = after.timestamp - before.timestamp
    is_observed = after.timestamp == grid_time
    can_interpolate = gap <= minutes(MAX_INTERPOLATION_GAP_MINUTES)
    fraction = interval_seconds(grid_time - before.timestamp) / interval_seconds(gap)
    interpolated = (
        before.temperature + (after.temperature - before.temperature) * fraction
    )
    return grid.filter(is_observed | before.isNotNull()).select(
        "numer_sta",
        grid_time,
        F.when(is_observed, after.temperature)
        .when(can_interpolate, interpolated)
        .alias("temperature"),
        F.when(is_observed, "observed")
        .when(can_interpolate, "interpolated")
        .otherwise("missing")
        .alias("origin"),
    )


def weather_monthly_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each site by month: temperature range, rainfall, wet days and longest wet spell.

    Rainfall sums only the reports on the regular three-hour grid, because the period of an
    off-schedule report overlaps its neighbours and would be double-counted.
    """
    lines = tables.weather_lines(spark, data_dir)
    time = F.col("timestamp")
    # A month's days fit in an integer bitmask, which allows partial aggregation before the shuffle.
    day_bit = F.call_function(
        "shiftleft", F.lit(1), F.dayofmonth(time.cast("date")) - 1
    )
    wet_day_mask = F.bit_or(F.when(F.col("rr3") > 0, day_bit).otherwise(0))
    is_on_grid = time == floor_time(time, REPORT_STEP_MINUTES)
    return (
        last_sent(parse_valid_reports(lines), ["temperature", "rr3"])
        .groupBy("numer_sta", F.trunc(time.cast("date"), "month").alias("month_start"))
        .agg(
            F.bit_count(F.bit_or(day_bit)).cast("bigint").alias("day_count"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            F.sum(F.when(is_on_grid, F.col("rr3"))).alias("rain_mm"),
            F.bit_count(wet_day_mask).cast("bigint").alias("wet_days"),
            _longest_run_of_bits(wet_day_mask)
            .cast("bigint")
            .alias("longest_wet_spell"),
        )
    )


def _longest_run_of_bits(bitmask: Column) -> Column:
    return F.array_max(
        F.transform(F.split(F.bin(bitmask), "0"), lambda ones: F.length(ones))
    )
