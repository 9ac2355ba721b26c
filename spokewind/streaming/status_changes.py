"""Station open/close status changes, maintained incrementally with late-arriving polls.

A late poll can insert a change, retract one or update its ``previous_time``, on the poll's date or
on the next date on which the station was polled. Four tables limit how much is recomputed:

* ``status_polls`` stores every poll; a batch reads only the affected dates.
* ``status_outline`` stores, per station and date, the first and last poll and the changes between.
  For a single-status day it stores only the two timestamps; oids are looked up when needed.
* ``status_spells`` stores one row per station with its intervals of consecutive polled dates.
  It gives the previous and next polled date without scanning the history.
* ``status_changes`` is recomputed from the outlines of the affected dates and those neighbours.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewind.operators.joins import lookup_join, measure
from spokewind.operators.key_filter import split_by_keys
from spokewind.operators.ranking import first_per
from spokewind.operators.sequences import timeline
from spokewind.plans.loads import LOAD_COUNT
from spokewind.sources.incremental import Load, by_date
from spokewind.sources.scratch import materialize
from spokewind.stations.readings import POLL_ORDER, STATION_KEY, polls_with_duplicates
from spokewind.streaming.running import (
    Writers,
    foreach_batch_writer,
    open_streaming_table,
)
from spokewind.streaming.stations import backfill_table

_STATION_DAY_KEY = (*STATION_KEY, "date")
_STATION_TIME_KEY = (*STATION_KEY, "timestamp")


def detect_status_changes(outline: DataFrame) -> DataFrame:
    """Return status changes, comparing each day's first poll with the previous polled day's last."""
    station_window = Window.partitionBy(*STATION_KEY).orderBy(*POLL_ORDER)
    previous_poll = F.coalesce(
        "previous", F.lag(F.struct(*POLL_ORDER, "status")).over(station_window)
    )
    return (
        outline.filter("at_edge")
        .withColumn("previous", previous_poll)
        .unionByName(outline.filter(~F.col("at_edge")))
        .filter(F.col("status") != F.col("previous.status"))
        .withColumn("previous_time", F.col("previous.timestamp"))
        .drop("previous", "at_edge")
    )


def keep_status_changes(snapshots: DataFrame, out_dir: str) -> Writers:
    """Maintain ``status_changes``, updating or retracting rows invalidated by late polls."""
    polls = polls_with_duplicates(
        snapshots.filter(F.col("status").isin("OPEN", "CLOSED")), "status"
    )
    partition = by_date("timestamp")
    date = F.col("timestamp").cast("date")

    def process_batch(batch: DataFrame, load: Load) -> None:
        polls_table = open_streaming_table(
            f"{out_dir}/status_polls", batch, load, partition
        )
        polls_table.append(batch, load, in_order=True)
        dates = polls_table.newest_parts()

        station_days = materialize(
            _summarize_station_days(
                polls_table.read_newest(), polls_table.read_earlier(dates)
            )
        )
        new_outline = _build_status_outline(polls_table.read(dates), station_days)
        outline_table = open_streaming_table(
            f"{out_dir}/status_outline", new_outline, load, partition
        )
        outline_table.replace(outline_table.by_part(new_outline), dates, load)

        affected_days = station_days.filter("is_touched").select(*_STATION_DAY_KEY)
        date_array = F.array("date")
        new_intervals = affected_days.select(
            *STATION_KEY, date_array.alias("firsts"), date_array.alias("lasts")
        )
        intervals_table = open_streaming_table(
            f"{out_dir}/status_spells", new_intervals, load
        )
        intervals_table.merge(new_intervals, _merge_intervals, load)

        days_in_scope = measure(
            _with_adjacent_days(affected_days, intervals_table.read())
        )
        dates_to_read = dict(
            days_in_scope.rows.groupBy(by_date("date"))
            .agg(F.bool_or("is_stale"))
            .collect()
        )
        stale_dates = [day for day, is_stale in dates_to_read.items() if is_stale]

        def join_stale_flag(df: DataFrame, how: str) -> DataFrame:
            return lookup_join(
                df.withColumn("date", date), days_in_scope, _STATION_DAY_KEY, how
            )

        columns = (*batch.columns, "previous_time")
        changes = join_stale_flag(
            materialize(detect_status_changes(outline_table.read(dates_to_read))),
            "inner",
        ).filter("is_stale")
        recomputed = _fill_missing_oids(changes, polls_table.read(stale_dates)).select(
            *columns
        )
        changes_table = open_streaming_table(
            f"{out_dir}/status_changes", recomputed, load, partition
        )
        existing = join_stale_flag(changes_table.read(stale_dates), "left")
        unaffected = existing.filter(~F.col("is_stale").eqNullSafe(True))
        changes_table.replace(
            changes_table.by_part(recomputed.union(unaffected.select(*columns))),
            stale_dates,
            load,
        )

    return [foreach_batch_writer(polls, out_dir, "status_changes", process_batch)]


def stream_status_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    loads: int = LOAD_COUNT,
) -> DataFrame:
    """Stream the polls and return those whose status differs from the station's previous poll."""
    return backfill_table(
        "status_changes", keep_status_changes, spark, data_dir, out_dir, loads
    )


def _summarize_station_days(
    new_polls: DataFrame, existing_polls: DataFrame
) -> DataFrame:
    """Return each station-day's first and last timestamp (``edges``) and its ``status``, if constant.

    ``is_touched`` flags days with a row in ``new_polls``. All aggregation buffers are fixed-width,
    so partial aggregation needs no sort.
    """
    time = F.col("timestamp")
    is_open = F.col("status") == "OPEN"
    status = F.when(F.bool_and(is_open), "OPEN").when(~F.bool_or(is_open), "CLOSED")
    time_bounds = F.array_distinct(F.array(F.min(time), F.max(time)))
    return (
        new_polls.withColumn("is_new", F.lit(True))
        .unionByName(existing_polls.withColumn("is_new", F.lit(False)))
        .groupBy(*STATION_KEY, time.cast("date").alias("date"))
        .agg(
            time_bounds.alias("edges"),
            status.alias("status"),
            F.bool_or("is_new").alias("is_touched"),
        )
    )


def _build_status_outline(polls: DataFrame, days: DataFrame) -> DataFrame:
    """Build the status outline, shuffling only the polls of ``days`` that may have both statuses."""
    mixed_days = measure(days.filter(F.isnull("status")).select(*_STATION_DAY_KEY))
    # Apply the same key filter to polls and days so that each day takes exactly one of the two paths.
    polls_to_sort, _ = split_by_keys(
        polls, mixed_days, *STATION_KEY, F.col("timestamp").cast("date")
    )
    _, single_status_days = split_by_keys(days, mixed_days, *_STATION_DAY_KEY)
    mixed_outline = timeline(
        materialize(polls_to_sort), STATION_KEY, POLL_ORDER
    ).outline("status")
    boundaries = single_status_days.select(
        *STATION_KEY, F.explode("edges").alias("timestamp"), "status"
    )
    return mixed_outline.unionByName(
        boundaries.withColumn("at_edge", F.lit(True)), allowMissingColumns=True
    )


def _fill_missing_oids(changes: DataFrame, polls: DataFrame) -> DataFrame:
    """Fill null oids from the first poll with the same station and timestamp."""
    changes = materialize(changes)
    missing_oid_keys = measure(
        changes.filter(F.isnull("oid")).select(*_STATION_TIME_KEY)
    )
    candidates, _ = split_by_keys(
        polls.select(*_STATION_TIME_KEY, "oid"), missing_oid_keys, *_STATION_TIME_KEY
    )
    first_oids = first_per(candidates, _STATION_TIME_KEY, ["oid"]).withColumnRenamed(
        "oid", "first_oid"
    )
    joined = changes.join(first_oids, list(_STATION_TIME_KEY), "left")
    return joined.withColumn("oid", F.coalesce("oid", "first_oid")).drop("first_oid")


def _merge_intervals(spells: DataFrame) -> DataFrame:
    """Merge each station's overlapping or adjacent date intervals, using sorted starts and ends."""
    starts, ends = (
        F.sort_array(F.flatten(F.collect_list(name))) for name in ("firsts", "lasts")
    )
    merged_starts = F.filter(
        "starts", lambda day, i: (i == 0) | (day - 1 > F.get("ends", i - 1))
    )
    last_index = F.size("ends") - 1
    merged_ends = F.filter(
        "ends", lambda day, i: (i == last_index) | (day + 1 < F.get("starts", i + 1))
    )
    sorted_bounds = spells.groupBy(*STATION_KEY).agg(
        starts.alias("starts"), ends.alias("ends")
    )
    return sorted_bounds.select(
        *STATION_KEY, merged_starts.alias("firsts"), merged_ends.alias("lasts")
    )


def _with_adjacent_days(affected_days: DataFrame, spells: DataFrame) -> DataFrame:
    """Return the affected station-days plus the previous and next polled day of each.

    ``is_stale`` is false for days included only because they precede an affected day.
    """
    date = F.col("date")
    earlier_dates = F.zip_with(
        "firsts",
        "lasts",
        lambda start, end: F.when(start < date, F.least(end, date - 1)),
    )
    later_dates = F.zip_with(
        "firsts",
        "lasts",
        lambda start, end: F.when(end > date, F.greatest(start, date + 1)),
    )
    exploded_dates = F.posexplode(
        F.array(F.array_max(earlier_dates), date, F.array_min(later_dates))
    )
    return (
        affected_days.join(spells, list(STATION_KEY))
        .select(*STATION_KEY, exploded_dates.alias("place", "date"))
        .filter(date.isNotNull())
        .groupBy(*_STATION_DAY_KEY)
        .agg((F.max("place") > 0).alias("is_stale"))
    )
