"""Streaming tables built from weather observation files.

Parsing a file requires its header, so the whole file must arrive in one micro-batch, unless
``stored_lines`` is provided to look up the headers of files that started in an earlier batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewind.functions.times import floor_time, minutes
from spokewind.operators.copies import without_copies
from spokewind.operators.joins import SizedFrame, lookup_join, measure
from spokewind.operators.key_filter import split_by_keys
from spokewind.plans.loads import LOAD_COUNT
from spokewind.sources import tables
from spokewind.sources.incremental import (
    IncrementalTable,
    Load,
    by_date,
    by_month,
    read_incremental,
)
from spokewind.sources.scratch import materialize, resolve_output_folder
from spokewind.stations.readings import (
    STATION_KEY,
    is_valid_reading,
    polls_with_duplicates,
)
from spokewind.streaming.feeds import follow, with_headers
from spokewind.streaming.running import (
    Writers,
    foreach_batch_writer,
    open_streaming_table,
    run,
)
from spokewind.streaming.stations import READING_COLUMNS
from spokewind.study.sites import contract_sites
from spokewind.threads import run_concurrently
from spokewind.weather.observations import daily_means, last_sent, parse_valid_reports

# The rr3 field is the rainfall over the three hours ending at the report time.
RAIN_PERIOD_MINUTES = 3 * 60

_CONTRACT_HOUR_KEY = ("contract_name", "hour")


def keep_daily_means(
    lines: DataFrame, out_dir: str, stored_lines: DataFrame | None = None
) -> Writers:
    """Maintain ``live_daily_means`` from ``live_reports``, the latest report per site and time.

    A superseded report cannot be subtracted from a mean, so affected months are recomputed.
    """

    def process_batch(batch: DataFrame, load: Load) -> None:
        latest_reports = last_sent(
            parse_valid_reports(with_headers(batch, stored_lines))
        )
        reports_table = open_streaming_table(
            f"{out_dir}/live_reports", latest_reports, load, by_month("timestamp")
        )
        reports_table.merge(latest_reports, last_sent, load)
        means = daily_means(reports_table.read_newest())
        means_table = open_streaming_table(
            f"{out_dir}/live_daily_means", means, load, by_month("date")
        )
        means_table.replace(means, reports_table.newest_parts(), load)

    return [foreach_batch_writer(lines, out_dir, "live_daily_means", process_batch)]


def stream_weather_daily(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    loads: int = LOAD_COUNT,
) -> DataFrame:
    """Update each site's daily means as files arrive, with corrections replacing earlier reports."""
    out_dir = resolve_output_folder(spark, out_dir)
    (lines,) = follow(
        spark, data_dir, ["weather_lines"], out_dir, "live_daily_means", loads
    )
    run(keep_daily_means(lines, out_dir, tables.weather_lines(spark, data_dir)))
    return read_incremental(spark, f"{out_dir}/live_daily_means")


def rain_hours(lines: DataFrame) -> DataFrame:
    """Return one row per site, rainy ``report_time`` and clock ``hour`` that its period overlaps."""
    end = F.col("report_time")
    hours = F.sequence(
        floor_time(end - minutes(RAIN_PERIOD_MINUTES), 60), end, minutes(60)
    )
    return (
        parse_valid_reports(lines)
        .filter(F.col("rr3") > 0)
        .select("numer_sta", F.col("timestamp").alias("report_time"))
        .distinct()
        .withColumn("hour", F.explode(hours))
    )


def find_rain_candidates(
    readings: IncrementalTable, rain: IncrementalTable, site_lookup: SizedFrame
) -> tuple[DataFrame, SizedFrame]:
    """Return readings that may have a new rain match in this load, and their contracts' rain hours.

    Rain is mapped to contracts rather than readings to sites. Most hours are dry, so their
    readings are filtered out without a shuffle, regardless of the number of sites.
    """
    new_readings = readings.read_newest()
    existing_readings = readings.read_earlier(rain.newest_parts())
    contracts = (
        new_readings.unionByName(existing_readings).select("contract_name").distinct()
    )
    sites = contracts.join(site_lookup.for_join(), "contract_name")
    new_rain = rain.read_newest().withColumn("is_new", F.lit(True))
    existing_rain = rain.read_earlier(readings.newest_parts()).withColumn(
        "is_new", F.lit(False)
    )
    periods = measure(
        lookup_join(new_rain.unionByName(existing_rain), sites, ["numer_sta"])
        .groupBy(*_CONTRACT_HOUR_KEY, "numer_sta", "report_time")
        .agg(F.bool_or("is_new").alias("is_new"))
    )

    def filter_by_hours(df: DataFrame, hours: DataFrame) -> DataFrame:
        filtered, _ = split_by_keys(
            df, measure(hours.select(*_CONTRACT_HOUR_KEY)), *_CONTRACT_HOUR_KEY
        )
        return filtered

    candidates = filter_by_hours(new_readings, periods.rows).unionByName(
        filter_by_hours(existing_readings, periods.rows.filter("is_new"))
    )
    return candidates, periods


def join_rain_periods(candidates: DataFrame, periods: SizedFrame) -> DataFrame:
    """Join each reading to every rain period ``(start, end]`` of its contract that contains it.

    Deduplication takes several passes, so it runs here, after :func:`find_rain_candidates` has
    reduced the input.
    """
    time = F.col("timestamp")
    end = F.col("report_time")
    in_period = (time > end - minutes(RAIN_PERIOD_MINUTES)) & (time <= end)
    candidates = materialize(candidates)
    deduplicated = without_copies(candidates, "oid")
    counts = candidates.groupBy(*_CONTRACT_HOUR_KEY).count()
    return lookup_join(
        deduplicated,
        periods,
        _CONTRACT_HOUR_KEY,
        condition=in_period,
        key_counts=counts,
    ).select(
        "oid", "report_time", "numer_sta", *STATION_KEY, "timestamp", "available_bikes"
    )


def maintain_rain_readings(
    snapshots: DataFrame,
    lines: DataFrame,
    out_dir: str,
    sites: DataFrame,
    stored_lines: DataFrame | None = None,
) -> Writers:
    """Append matches between the two streams to ``rain_readings``, regardless of arrival order.

    Both sides are partitioned by date. A batch joins new readings to all rain on their dates, and
    new rain to existing readings on its dates. A stream-stream join would have to keep both sides
    in the state store indefinitely, since either can arrive arbitrarily late.
    """
    site_lookup = measure(contract_sites(sites))
    contracts_with_site = measure(site_lookup.rows.select("contract_name"))
    combined_stream = snapshots.select(*READING_COLUMNS).unionByName(
        lines, allowMissingColumns=True
    )

    def process_batch(batch: DataFrame, load: Load) -> None:
        spark = batch.sparkSession

        def append_to_table(
            name: str, df: DataFrame, in_order: bool = False
        ) -> IncrementalTable:
            table = open_streaming_table(f"{out_dir}/{name}", df, load, by_date("hour"))
            table.append(df, load, in_order)
            return table

        valid_readings = polls_with_duplicates(
            batch.filter(is_valid_reading()), "available_bikes"
        )
        readings_with_site, _ = split_by_keys(
            valid_readings, contracts_with_site, "contract_name"
        )
        readings_with_site = readings_with_site.withColumn(
            "hour", floor_time(F.col("timestamp"), 60)
        )
        # Materialize the lines: parsing takes three passes, and each pass over a batch scans both inputs.
        weather_lines = materialize(
            batch.select(*lines.columns).filter(F.col("file_name").isNotNull())
        )
        readings_table, rain_table = run_concurrently(
            spark,
            lambda: append_to_table(
                "sited_readings", readings_with_site, in_order=True
            ),
            lambda: append_to_table(
                "rain_hours", rain_hours(with_headers(weather_lines, stored_lines))
            ),
        )
        matches = join_rain_periods(
            *find_rain_candidates(readings_table, rain_table, site_lookup)
        )
        partition = by_date("timestamp")
        matches_table = open_streaming_table(
            f"{out_dir}/rain_readings", matches, load, partition
        )
        matches_table.append(
            matches_table.unseen(matches, ["oid", "report_time"]), load
        )

    return [
        foreach_batch_writer(combined_stream, out_dir, "rain_readings", process_batch)
    ]


def stream_rain_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    loads: int = LOAD_COUNT,
) -> DataFrame:
    """Join the snapshot and observation streams to find the readings taken during rain periods.

    A rain report counts even if it is corrected later, so the output is append-only.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    inputs = ["station_snapshots", "weather_lines"]
    streams = follow(
        spark, data_dir, inputs, out_dir, "rain_readings", loads, ["weather_sites"]
    )
    sites = tables.weather_sites(spark, data_dir)
    lines = tables.weather_lines(spark, data_dir)
    run(maintain_rain_readings(*streams, out_dir, sites, lines))
    return read_incremental(spark, f"{out_dir}/rain_readings")
