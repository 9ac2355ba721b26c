"""Station state history and the time spent in each state."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewind.functions.times import (
    ceil_time,
    interval_seconds,
    previous_microsecond,
    start_of_day,
    minutes,
)
from spokewind.sources import tables
from spokewind.sources.outputs import write_table
from spokewind.sources.scratch import resolve_output_folder
from spokewind.stations.readings import (
    MAX_READING_AGE_MINUTES,
    STATION_KEY,
    is_empty,
    has_valid_position,
    is_valid_reading,
    poll_timeline,
)

TRACKED_ATTRIBUTES = ("name", "banking", "bonus", "bike_stands", "lat", "lng")
OUTAGE_STATES = ("closed", "empty", "full")


def service_state() -> Column:
    """Classify a poll as ``closed``, ``empty``, ``full`` or ``ok``, in order of precedence."""
    return (
        F.when(F.col("status") == "CLOSED", "closed")
        .when(is_empty(), "empty")
        .when(F.col("available_bike_stands") == 0, "full")
        .otherwise("ok")
        .alias("state")
    )


def station_attribute_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 station table tracking name, flags, capacity and position.

    Each version is valid until the next begins; reverting to earlier values creates a new version.
    Polls with missing attributes are ignored. Writes ``station_history``.
    """
    complete_snapshots = (
        tables.station_snapshots(spark, data_dir)
        .filter(has_valid_position() & (F.col("bike_stands") > 0))
        .dropna(subset=TRACKED_ATTRIBUTES)
    )
    versions = poll_timeline(complete_snapshots, *TRACKED_ATTRIBUTES).runs(
        TRACKED_ATTRIBUTES
    )
    history = versions.select(
        *STATION_KEY,
        F.col("run").alias("version"),
        *TRACKED_ATTRIBUTES,
        F.col("first_time").alias("valid_from"),
        F.col("next_time").alias("valid_to"),
        "row_count",
    )
    return write_table(
        history, f"{resolve_output_folder(spark, out_dir)}/station_history"
    )


def station_outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the episodes in which a station was closed, empty or full, numbered per station.

    An episode ends when the state changes or the station is not polled for over 90 minutes.
    """
    states = poll_timeline(tables.station_snapshots(spark, data_dir), service_state())
    is_outage = F.col("state").isin(*OUTAGE_STATES)
    return states.runs(["state"], MAX_READING_AGE_MINUTES, keep=is_outage).select(
        *STATION_KEY,
        F.col("run").alias("episode"),
        "state",
        F.col("first_time").alias("first_seen"),
        F.col("last_time").alias("last_seen"),
        "row_count",
    )


def contract_service_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the observed, closed, empty and full station time per contract and day.

    A state lasts until the station's next poll, capped at 90 minutes. Weighting by duration avoids
    bias toward rush hours, when polling is more frequent than at night.
    """
    states = poll_timeline(tables.station_snapshots(spark, data_dir), service_state())
    start = F.col("timestamp")
    end = F.col("end")
    day_end = F.col("day_end")

    def build_segment(since: Column, until: Column) -> Column:
        return F.struct(
            since.cast("date").alias("date"),
            interval_seconds(until - since).alias("held"),
        )

    def sum_seconds_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("held")).otherwise(0))

    day_segments = F.array(
        build_segment(start, F.least(end, day_end)), build_segment(day_end, end)
    )
    return (
        states.with_next(MAX_READING_AGE_MINUTES)
        .withColumn(
            "end",
            F.coalesce("next.timestamp", start + minutes(MAX_READING_AGE_MINUTES)),
        )
        .withColumn("day_end", start_of_day(F.date_add(start.cast("date"), 1)))
        .select("contract_name", "state", F.inline(day_segments))
        .filter(F.col("held") > 0)
        .groupBy("contract_name", "date")
        .agg(
            F.sum("held").alias("observed_seconds"),
            *(
                sum_seconds_if(F.col("state") == state).alias(f"{state}_seconds")
                for state in OUTAGE_STATES
            ),
        )
    )


def station_regular_series(
    spark: SparkSession, data_dir: str, step_minutes: int = 30
) -> DataFrame:
    """Resample each station's available bikes to a fixed interval (30 minutes by default).

    Each grid point is forward-filled from the latest reading at or before it. Points whose latest
    reading is more than 90 minutes old are omitted rather than imputed.
    """
    snapshots = tables.station_snapshots(spark, data_dir).filter(is_valid_reading())
    timestamp = F.col("timestamp")
    valid_until = F.coalesce(
        previous_microsecond(F.col("next.timestamp")),
        timestamp + minutes(MAX_READING_AGE_MINUTES),
    )
    return (
        poll_timeline(snapshots, "available_bikes", "bike_stands")
        .with_next(MAX_READING_AGE_MINUTES)
        .withColumns(
            {"first_mark": ceil_time(timestamp, step_minutes), "until": valid_until}
        )
        .filter(F.col("first_mark") <= F.col("until"))
        .withColumn(
            "mark", F.explode(F.sequence("first_mark", "until", minutes(step_minutes)))
        )
        .select(
            *STATION_KEY,
            "mark",
            "available_bikes",
            "bike_stands",
            interval_seconds(F.col("mark") - timestamp).alias("age_seconds"),
        )
    )
