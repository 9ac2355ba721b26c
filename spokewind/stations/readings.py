"""Cleaned snapshot views shared by the analyses.

* A *station* is identified by ``contract_name`` and ``number``.
* A *poll* is a snapshot with a station key and a parseable timestamp.
* A *reading* is a poll of an open station whose bike count is within its capacity.
* A *pair* is two consecutive readings of a station, close enough in time to be compared.

Each view takes the columns its caller needs, so unused columns are not read or shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewind.functions.evaluation import evaluate_once
from spokewind.functions.geo import is_valid_position
from spokewind.functions.times import parse_fractional_time
from spokewind.operators.joins import measure
from spokewind.operators.key_filter import split_by_keys
from spokewind.operators.ranking import last_per
from spokewind.operators.sequences import Timeline, timeline
from spokewind.operators.skew import balanced_partition_count

STATION_KEY = ("contract_name", "number")
POLL_ORDER = ("timestamp", "oid")

# Stations are polled at least hourly, so a poll older than this is considered stale.
MAX_READING_AGE_MINUTES = 90


def has_station_key() -> Column:
    """Return whether both station key columns are non-null."""
    return F.col("contract_name").isNotNull() & F.col("number").isNotNull()


def is_valid_reading() -> Column:
    """Return whether a snapshot shows an open station with a plausible bike count."""
    stands = F.col("bike_stands")
    return (
        (F.col("status") == "OPEN")
        & (stands > 0)
        & F.col("available_bikes").between(0, stands)
    )


def has_valid_position() -> Column:
    """Return whether ``lat`` and ``lng`` are valid coordinates."""
    return is_valid_position(F.col("lat"), F.col("lng"))


def is_empty() -> Column:
    """Return whether a station has no available bikes."""
    return F.col("available_bikes") == 0


def fill_ratio() -> Column:
    """Return the fraction of a station's stands that hold a bike."""
    return F.col("available_bikes") / F.col("bike_stands")


def polls_with_duplicates(snapshots: DataFrame, *columns: str | Column) -> DataFrame:
    """Select each poll's ``oid``, station key, ``timestamp`` and ``columns``; keep duplicates."""
    timestamp = evaluate_once(parse_fractional_time(F.col("collect_time")))
    return (
        snapshots.filter(has_station_key())
        .select(
            F.col("_id").alias("oid"),
            *STATION_KEY,
            timestamp.alias("timestamp"),
            *columns
        )
        .filter(F.col("timestamp").isNotNull())
    )


def deduplicated_polls(snapshots: DataFrame, *columns: str | Column) -> DataFrame:
    """Return polls with duplicates removed.

    Duplicates are usually rare, so they are dropped after the shuffle, in size-bounded partitions.
    Map-side deduplication is used only for small tables or when one poll is heavily duplicated.
    """
    polls = polls_with_duplicates(snapshots, *columns)
    num_partitions = balanced_partition_count(snapshots, "_id", collapsing=True)
    return (
        polls.repartition(num_partitions, "oid") if num_partitions else polls
    ).distinct()


def readings(snapshots: DataFrame, *columns: str | Column) -> DataFrame:
    """Return deduplicated readings with ``available_bikes`` and ``columns``."""
    return deduplicated_polls(
        snapshots.filter(is_valid_reading()), "available_bikes", *columns
    )


def poll_timeline(snapshots: DataFrame, *columns: str | Column) -> Timeline:
    """Build a timeline of each station's polls with ``columns``, ordered by time, then arrival."""
    # Valid timestamps start with the date, so skew can be estimated without parsing them.
    station_days = snapshots.select(
        *STATION_KEY, F.substring("collect_time", 1, 10).alias("day")
    )
    return timeline(
        polls_with_duplicates(snapshots, *columns),
        STATION_KEY,
        POLL_ORDER,
        station_days,
    )


def pairs(snapshots: DataFrame, *columns: str, tasks: int | None = None) -> DataFrame:
    """Return the later reading of each pair, with the earlier one in the ``previous`` struct.

    ``date`` comes from the later reading and ``change`` is the difference in available bikes. The
    feed has no trip data, so decreases count as ``pickups`` and increases as ``returns``.

    Callers that have ruled out hot keys can set ``tasks`` to repartition by station into that many
    partitions. Downstream per-station operations then need no further shuffle.
    """
    value_columns = ("available_bikes", *columns)
    change = F.col("available_bikes") - F.col("previous.available_bikes")
    valid_snapshots = snapshots.filter(is_valid_reading())
    if tasks:
        repartitioned = polls_with_duplicates(
            valid_snapshots, *value_columns
        ).repartition(tasks, *STATION_KEY)
        station_timeline = Timeline.of_days(repartitioned, STATION_KEY, POLL_ORDER)
    else:
        station_timeline = poll_timeline(valid_snapshots, *value_columns)
    return (
        station_timeline.with_previous(MAX_READING_AGE_MINUTES, *value_columns)
        .filter(F.col("previous").isNotNull())
        .withColumns(
            {
                "date": F.col("timestamp").cast("date"),
                "change": change,
                "pickups": F.greatest(-change, F.lit(0)),
                "returns": F.greatest(change, F.lit(0)),
            }
        )
    )


def latest_station_positions(snapshots: DataFrame, *columns: str) -> DataFrame:
    """Return ``lat``, ``lng`` and ``columns`` of each station's latest poll with a valid position.

    Selecting whole rows requires a sort, so the latest timestamps are aggregated first, which
    needs only one value per station. Only polls that may match those timestamps are sorted.
    """
    polls = polls_with_duplicates(
        snapshots.filter(has_valid_position()), "lat", "lng", *columns
    )
    latest_times = measure(
        polls.groupBy(*STATION_KEY).agg(F.max("timestamp").alias("timestamp"))
    )
    candidates, _ = split_by_keys(polls, latest_times, *STATION_KEY, "timestamp")
    return last_per(candidates, STATION_KEY, POLL_ORDER).drop(*POLL_ORDER)
