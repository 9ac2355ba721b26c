"""Snapshot extracts for downstream tools: contract subsets, date ranges and station locations."""

import datetime
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewind import defaults
from spokewind.sources import tables
from spokewind.sources.outputs import (
    VersionedOutput,
    rebalance_by,
    preview,
    read_delimited,
    write_report,
    write_and_count,
    write_delimited,
)
from spokewind.sources.scratch import materialize, resolve_output_folder
from spokewind.stations.formatting import format_snapshots, read_formatted

# Station attributes used for mapping.
LOCATION_COLUMNS = (
    "banking",
    "bike_stands",
    "bonus",
    "contract_name",
    "country",
    "name",
    "number",
    "lat",
    "lng",
)


def of_contract(contract: str) -> Column:
    """Match rows by exact contract name (case- and whitespace-sensitive)."""
    return F.col("contract_name") == contract


def on_day(day: str) -> Column:
    """Match rows whose ``date`` equals ``day``."""
    return F.col("date") == datetime.date.fromisoformat(day)


def between_days(after: str, before: str) -> Column:
    """Match rows whose ``date`` is strictly between ``after`` and ``before``."""
    lower_bound, upper_bound = map(datetime.date.fromisoformat, (after, before))
    return (F.col("date") > lower_bound) & (F.col("date") < upper_bound)


SUBSET_OPTIONS = {
    "contract": of_contract,
    "one_day": on_day,
    "between_dates": between_days,
}


def subset_condition(option: str, values: Sequence[str]) -> Column:
    """Build the predicate on formatted snapshots for the named subset option."""
    if option not in SUBSET_OPTIONS:
        raise ValueError(
            f"unknown subset option {option!r}; known: {', '.join(SUBSET_OPTIONS)}"
        )
    return SUBSET_OPTIONS[option](*values)


def locations(raw_df: DataFrame) -> DataFrame:
    """Return distinct station attributes. A station whose attributes changed has multiple rows."""
    return raw_df.select(*LOCATION_COLUMNS).distinct()


def store_subset(rows: DataFrame, path: str, unordered: bool = False) -> int:
    """Write formatted rows to a new Parquet table and report the row count and a preview.

    Set ``unordered`` for input that is not in time order, to shuffle by date and avoid small files.
    """
    spark = rows.sparkSession
    if unordered:
        rows = rebalance_by(rows, ["date"])
    row_count = write_and_count(rows, path, partition_by=["date"])
    write_report(
        spark, path, row_count=row_count, preview=preview(read_formatted(spark, path))
    )
    return row_count


def write_extract(rows: DataFrame, folder: str) -> int:
    """Write delimited text and report the row count and a preview read back from the output."""
    spark = rows.sparkSession
    row_count = write_delimited(rows, folder)
    sample = preview(read_delimited(spark, folder, rows.schema))
    write_report(spark, folder, row_count=row_count, preview=sample)
    return row_count


def format_between_days(raw_df: DataFrame, after: str, before: str) -> DataFrame:
    """Return formatted snapshots dated strictly between ``after`` and ``before``."""
    return format_snapshots(raw_df.filter(collected_between(after, before))).filter(
        between_days(after, before)
    )


def collected_between(after: str, before: str) -> Column:
    """Build a prefilter on raw ``collect_time`` that keeps all rows strictly between two dates.

    A valid ``collect_time`` starts with its date, so a string comparison can be pushed down to the
    Parquet reader, which skips whole row groups before any timestamps are parsed.
    """
    start = datetime.date.fromisoformat(after) + datetime.timedelta(days=1)
    end = datetime.date.fromisoformat(before)
    return (F.col("collect_time") >= start.isoformat()) & (
        F.col("collect_time") < end.isoformat()
    )


def station_subset_contract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    contract: str = defaults.CONTRACT,
    unordered: bool = False,
) -> DataFrame:
    """Write one contract's formatted snapshots to a separate table.

    Writes to the ``contract`` folder and fails if it exists. Set ``unordered`` if the snapshots
    are not stored in arrival order.
    """
    contract_df = format_snapshots(tables.station_snapshots(spark, data_dir)).filter(
        of_contract(contract)
    )
    path = f"{resolve_output_folder(spark, out_dir)}/contract"
    store_subset(contract_df, path, unordered)
    return read_formatted(spark, path)


def station_subset_one_day(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: str = defaults.DAY,
) -> DataFrame:
    """Export one day's formatted snapshots to ``one_day``, replacing any earlier export."""
    date_prefix = datetime.date.fromisoformat(day).isoformat()
    raw_df = tables.station_snapshots(spark, data_dir)
    formatted_df = format_snapshots(
        raw_df.filter(F.col("collect_time").startswith(date_prefix))
    )
    return _export(formatted_df.filter(on_day(day)), out_dir, "one_day")


def station_subset_between_dates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    after: str = defaults.WEEK_AFTER,
    before: str = defaults.WEEK_BEFORE,
) -> DataFrame:
    """Export formatted snapshots between two dates (both exclusive) to ``between_dates``."""
    formatted_df = format_between_days(
        tables.station_snapshots(spark, data_dir), after, before
    )
    return _export(formatted_df, out_dir, "between_dates")


def station_contract_week(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    contract: str = defaults.CONTRACT,
    after: str = defaults.WEEK_AFTER,
    before: str = defaults.WEEK_BEFORE,
    refresh: bool = False,
    unordered: bool = False,
) -> DataFrame:
    """Export one contract's snapshots between two dates (both exclusive) to ``contract_week``.

    The first run materializes the contract's snapshots in ``contract_subset``. Later runs for the
    same contract reuse that table to avoid rescanning other contracts. Snapshots that arrived
    since then are included only with ``refresh``, which rebuilds the table.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    contract_df = format_snapshots(tables.station_snapshots(spark, data_dir)).filter(
        of_contract(contract)
    )
    subset_output = VersionedOutput(spark, f"{out_dir}/contract_subset")
    store_version = subset_output.replace if refresh else subset_output.ensure
    folder = store_version(
        partial(store_subset, contract_df, unordered=unordered), contract=contract
    )
    stored_df = read_formatted(spark, folder)
    return _export(
        stored_df.filter(between_days(after, before)), out_dir, "contract_week"
    )


def station_locations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export distinct station attributes and coordinates to ``locations`` for mapping."""
    locations_df = materialize(locations(tables.station_snapshots(spark, data_dir)))
    return _export(locations_df, out_dir, "locations")


def _export(rows: DataFrame, out_dir: str | None, output_name: str) -> DataFrame:
    """Export rows and return the input, since delimited text conflates nulls and empty strings."""
    spark = rows.sparkSession
    VersionedOutput(
        spark, f"{resolve_output_folder(spark, out_dir)}/{output_name}"
    ).replace(partial(write_extract, rows))
    return rows
