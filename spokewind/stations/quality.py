"""Data quality checks for collected station snapshots."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewind.functions.evaluation import evaluate_once
from spokewind.functions.times import (
    interval_seconds,
    minutes,
    parse_epoch_millis,
    parse_fractional_time,
    period_number,
)
from spokewind.operators.describing import profile_columns
from spokewind.operators.joins import lookup_join
from spokewind.sources import tables
from spokewind.sources.outputs import write_report, write_table
from spokewind.sources.scratch import materialize, resolve_output_folder
from spokewind.stations.extracts import LOCATION_COLUMNS
from spokewind.stations.formatting import MOJIBAKE_MARKER, repair_company
from spokewind.stations.readings import (
    MAX_READING_AGE_MINUTES,
    STATION_KEY,
    has_valid_position,
    has_station_key,
    deduplicated_polls,
    polls_with_duplicates,
)
from spokewind.threads import run_concurrently

# Upper bound on the duration of one polling cycle over a contract's stations.
SWEEP_MINUTES = 5

# Groups of landed columns with low combined cardinality: station attributes and polled state.
RELATED_COLUMNS = (
    (*LOCATION_COLUMNS, "address", "company"),
    ("status", "available_bikes", "available_bike_stands"),
)


def violated_rules() -> Column:
    """Return the comma-separated rules a snapshot violates. A null result counts as a violation."""
    stands, bikes, free_stands = map(
        F.col, ("bike_stands", "available_bikes", "available_bike_stands")
    )
    rules = {
        "bad_time": parse_fractional_time(F.col("collect_time")).isNotNull(),
        "no_station": has_station_key(),
        "no_company": F.col("company").isNotNull(),
        "bad_position": has_valid_position(),
        "bad_status": F.col("status").isin("OPEN", "CLOSED"),
        "bad_counts": (stands > 0)
        & (bikes >= 0)
        & free_stands.between(0, F.try_subtract(stands, bikes)),
    }
    violations = (
        F.when(~condition.eqNullSafe(True), rule) for rule, condition in rules.items()
    )
    return F.concat_ws(",", *violations)


def station_snapshot_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split snapshots into valid and invalid rows and return the rule violations.

    Writes valid rows to ``accepted`` and invalid rows, with all columns plus ``rules``, to
    ``rejected``. ``copies`` is the number of times an invalid row occurs.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    checked = tables.station_snapshots(spark, data_dir).withColumn(
        "rules", evaluate_once(violated_rules())
    )
    is_valid = F.col("rules") == ""
    invalid_snapshots = checked.filter(~is_valid).withColumn(
        "rules", F.split("rules", ",")
    )
    _, rejected = run_concurrently(
        spark,
        partial(
            write_table, checked.filter(is_valid).drop("rules"), f"{out_dir}/accepted"
        ),
        partial(write_table, invalid_snapshots, f"{out_dir}/rejected"),
    )
    violations = rejected.select(
        F.col("_id").alias("oid"), F.explode("rules").alias("rule")
    )
    write_report(
        spark,
        f"{out_dir}/rejected",
        **dict(violations.groupBy("rule").count().collect()),
    )
    return violations.groupBy("oid", "rule").agg(F.count("*").alias("copies"))


def station_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact null count, distinct count and mode of every landed column."""
    return profile_columns(tables.station_snapshots(spark, data_dir), RELATED_COLUMNS)


def company_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each company spelling with its repaired value and flag any remaining mojibake."""
    repaired = repair_company(F.col("company"))
    return (
        tables.station_snapshots(spark, data_dir)
        .filter(F.col("company").isNotNull())
        .groupBy("company")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("contract_name").alias("contract_count"),
        )
        .select(
            "company",
            repaired.alias("repaired"),
            repaired.contains(MOJIBAKE_MARKER).alias("still_garbled"),
            "row_count",
            "contract_count",
        )
    )


def station_update_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag between the feed's update time and the poll time, per station and day.

    A long lag suggests a stuck counter. Future update times suggest clock skew; they are counted
    but excluded from the mean and maximum lag.
    """
    polls_with_lag = (
        deduplicated_polls(tables.station_snapshots(spark, data_dir), "last_update")
        .withColumn(
            "update_time", evaluate_once(parse_epoch_millis(F.col("last_update")))
        )
        .filter(F.col("update_time").isNotNull())
        .withColumn("lag", interval_seconds(F.col("timestamp") - F.col("update_time")))
    )
    valid_lag = F.when(F.col("lag") >= 0, F.col("lag"))
    return polls_with_lag.groupBy(
        *STATION_KEY, F.col("timestamp").cast("date").alias("date")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("lag") < 0).alias("future_count"),
        F.count_distinct("update_time").alias("update_count"),
        F.max("update_time").alias("latest_update"),
        F.avg(valid_lag).alias("mean_lag_seconds"),
        F.max(valid_lag).alias("max_lag_seconds"),
    )


def station_collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 90 minutes between a station's polls.

    ``contract_silent`` distinguishes collector outages from single-station failures. It is true if
    no station in the contract was polled during the gap, ignoring the polling cycle at each end.
    """
    # A gap longer than an hour runs from one hour's last poll to a later hour's first, so only
    # two timestamps per station and hour need to be shuffled and sorted.
    station_hours = materialize(
        polls_with_duplicates(tables.station_snapshots(spark, data_dir))
        .groupBy(*STATION_KEY, period_number(F.col("timestamp"), 60).alias("hour"))
        .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    )
    contract_hours = station_hours.groupBy("contract_name", "hour").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    station_gaps = _find_gaps(
        station_hours, STATION_KEY, MAX_READING_AGE_MINUTES, "gap"
    )
    contract_outages = _find_gaps(
        contract_hours,
        ["contract_name"],
        MAX_READING_AGE_MINUTES - 2 * SWEEP_MINUTES,
        "silence",
    )

    # An outage covering a gap starts within one polling cycle of it, so the hour can be a join key.
    poll_cycle = minutes(SWEEP_MINUTES)
    outage_start = F.col("silence_start")
    hours = F.sequence(
        period_number(outage_start - poll_cycle, 60), period_number(outage_start, 60)
    )
    gaps_with_outages = lookup_join(
        station_gaps.withColumn("hour", period_number(F.col("gap_start"), 60)),
        contract_outages.withColumn("hour", F.explode(hours)),
        ["contract_name", "hour"],
        "left",
        condition=(outage_start <= F.col("gap_start") + poll_cycle)
        & (F.col("silence_end") >= F.col("gap_end") - poll_cycle),
    )
    return gaps_with_outages.select(
        *STATION_KEY,
        "gap_start",
        "gap_end",
        interval_seconds(F.col("gap_end") - F.col("gap_start")).alias("gap_seconds"),
        outage_start.isNotNull().alias("contract_silent"),
    )


def _find_gaps(
    hourly_bounds: DataFrame, keys: Sequence[str], threshold_minutes: int, prefix: str
) -> DataFrame:
    """Return the start and end of each key's gaps, given hourly ``first`` and ``last`` times."""
    start_col = f"{prefix}_start"
    end_col = f"{prefix}_end"
    previous_time = F.lag("last").over(Window.partitionBy(*keys).orderBy("hour"))
    gaps = hourly_bounds.select(
        *keys, previous_time.alias(start_col), F.col("first").alias(end_col)
    )
    return gaps.filter(F.col(end_col) > F.col(start_col) + minutes(threshold_minutes))
