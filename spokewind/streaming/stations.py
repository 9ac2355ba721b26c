"""Live tables built from the station snapshot stream.

Each ``keep_`` function is a streaming job. Its ``stream_`` wrapper runs it on the stored snapshots
and returns the resulting table, which is independent of micro-batch boundaries.
"""

from collections.abc import Callable
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewind.functions.evaluation import evaluate_once
from spokewind.functions.times import parse_epoch_millis
from spokewind.operators.joins import measure
from spokewind.operators.ranking import first_per, last_per
from spokewind.plans.loads import LOAD_COUNT
from spokewind.sources.incremental import Load, by_date, by_month, read_incremental
from spokewind.sources.scratch import resolve_output_folder
from spokewind.stations.counts import FINEST_KEYS
from spokewind.stations.formatting import repair_company
from spokewind.stations.readings import (
    POLL_ORDER,
    STATION_KEY,
    fill_ratio,
    is_empty,
    is_valid_reading,
    has_station_key,
    polls_with_duplicates,
)
from spokewind.streaming.feeds import follow
from spokewind.streaming.running import (
    Writers,
    foreach_batch_writer,
    open_streaming_table,
    run,
)

POLL_COLUMNS = ("_id", *STATION_KEY, "collect_time")
READING_COLUMNS = (*POLL_COLUMNS, "status", "available_bikes", "bike_stands")
BOARD_VALUES = (
    "name",
    "status",
    "bike_stands",
    "available_bikes",
    "available_bike_stands",
)

# Update times can fall on any date, so months are taken modulo this to bound the partition count.
UPDATE_MONTHS = 24
UPDATE_STATION_BUCKETS = 2


def backfill_table(
    table: str,
    streaming_job: Callable[[DataFrame, str], Writers],
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    loads: int,
) -> DataFrame:
    """Run a streaming job over all stored snapshots and return the ``table`` it maintains."""
    out_dir = resolve_output_folder(spark, out_dir)
    (snapshots,) = follow(spark, data_dir, ["station_snapshots"], out_dir, table, loads)
    run(streaming_job(snapshots, out_dir))
    return read_incremental(spark, f"{out_dir}/{table}")


def keep_counts(snapshots: DataFrame, out_dir: str) -> Writers:
    """Publish ``live_counts``, the finest-grained level of the count rollup, after every batch.

    The number of groups grows with stations rather than time, so they are kept in the state store.
    """
    repaired = snapshots.withColumn("company", repair_company(F.col("company")))
    counts = repaired.groupBy(*FINEST_KEYS).count()

    def publish_counts(all_counts: DataFrame, load: Load) -> None:
        open_streaming_table(f"{out_dir}/live_counts", all_counts, load).publish(
            all_counts
        )

    writer = foreach_batch_writer(counts, out_dir, "live_counts", publish_counts)
    return [writer.outputMode("complete")]


def stream_station_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    loads: int = LOAD_COUNT,
) -> DataFrame:
    """Maintain streaming snapshot counts grouped by station attributes and status."""
    return backfill_table("live_counts", keep_counts, spark, data_dir, out_dir, loads)


def keep_board(snapshots: DataFrame, out_dir: str) -> Writers:
    """Upsert each station's latest poll into ``board``, ignoring older polls that arrive late."""
    polls = polls_with_duplicates(snapshots, *BOARD_VALUES)
    polls = polls.select(*STATION_KEY, "oid", "timestamp", *BOARD_VALUES)
    select_latest = partial(last_per, keys=STATION_KEY, order=POLL_ORDER)

    def upsert_batch(batch: DataFrame, load: Load) -> None:
        open_streaming_table(f"{out_dir}/board", batch, load).merge(
            batch, select_latest, load
        )

    return [foreach_batch_writer(polls, out_dir, "board", upsert_batch)]


def stream_station_board(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    loads: int = LOAD_COUNT,
) -> DataFrame:
    """Maintain a live table of each station's latest polled state, including implausible values."""
    return backfill_table("board", keep_board, spark, data_dir, out_dir, loads)


def keep_updates(snapshots: DataFrame, out_dir: str) -> Writers:
    """Maintain ``updates``: the first row seen for each station and ``update_time``."""
    keys = [*STATION_KEY, "update_time"]
    updates = (
        snapshots.filter(has_station_key())
        .withColumn(
            "update_time", evaluate_once(parse_epoch_millis(F.col("last_update")))
        )
        .filter(F.col("update_time").isNotNull())
        .select(*keys, F.col("_id").alias("oid"), "status", "available_bikes")
    )
    update_time = F.col("update_time")
    month_bucket = (12 * F.year(update_time) + F.month(update_time)) % UPDATE_MONTHS
    partition_expr = F.concat_ws(
        "-",
        month_bucket,
        F.pmod(F.xxhash64(*STATION_KEY), F.lit(UPDATE_STATION_BUCKETS)),
    )

    def append_new_updates(batch: DataFrame, load: Load) -> None:
        table = open_streaming_table(f"{out_dir}/updates", batch, load, partition_expr)
        incoming = measure(first_per(batch, keys, ["oid"]))
        min_max_exprs = (
            agg_func(update_time).cast("string") for agg_func in (F.min, F.max)
        )
        time_ranges = (
            incoming.rows.groupBy(partition_expr).agg(*min_max_exprs).collect()
        )
        # Filter by time range so a stuck counter only rescans the row groups near its update time.
        bounds = (
            [F.lit(bound).cast("timestamp_ntz") for bound in row[1:]]
            for row in time_ranges
        )
        range_filters = (update_time.between(lower, upper) for lower, upper in bounds)
        candidates = table.read([row[0] for row in time_ranges]).filter(
            reduce(or_, range_filters, F.lit(False))
        )
        existing = candidates.join(incoming.for_join(), keys, "semi")
        table.append(incoming.rows.join(existing, keys, "anti"), load)

    return [foreach_batch_writer(updates, out_dir, "updates", append_new_updates)]


def stream_update_dedup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    loads: int = LOAD_COUNT,
) -> DataFrame:
    """Reduce the stream to one row per station update, dropping duplicates and unchanged polls."""
    return backfill_table("updates", keep_updates, spark, data_dir, out_dir, loads)


def keep_windows(snapshots: DataFrame, out_dir: str) -> Writers:
    """Maintain ``windows``: sums over each contract's readings in sliding two-hour windows.

    ``windows_counted`` tracks processed readings, so duplicates are dropped however late they are.
    """
    keys = ["contract_name", "window_start"]
    metrics = {
        "reading_count": F.lit(1),
        "empty_count": is_empty().cast("int"),
        "fill_sum": fill_ratio(),
    }

    def sum_metrics(df: DataFrame) -> DataFrame:
        return df.groupBy(keys).agg(*(F.sum(name).alias(name) for name in metrics))

    def update_windows(batch: DataFrame, load: Load) -> None:
        processed = open_streaming_table(
            f"{out_dir}/windows_counted", batch, load, by_date("timestamp")
        )
        processed.append(processed.unseen(batch.distinct(), ["oid"]), load)
        new_readings = processed.read_newest().select(
            "*", F.window("timestamp", "2 hours", "1 hour")
        )
        deltas = sum_metrics(
            new_readings.withColumns({"window_start": F.col("window.start"), **metrics})
        )
        open_streaming_table(
            f"{out_dir}/windows", deltas, load, by_month(keys[1])
        ).merge(deltas, sum_metrics, load)

    readings = polls_with_duplicates(
        snapshots.filter(is_valid_reading()), "available_bikes", "bike_stands"
    )
    return [
        foreach_batch_writer(
            readings.drop("number"), out_dir, "windows", update_windows
        )
    ]


def stream_contract_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    loads: int = LOAD_COUNT,
) -> DataFrame:
    """Track each contract's fill ratio and empty stations in two-hour windows that slide hourly."""
    totals = backfill_table("windows", keep_windows, spark, data_dir, out_dir, loads)
    return totals.withColumn(
        "mean_fill", F.col("fill_sum") / F.col("reading_count")
    ).drop("fill_sum")
