"""Enrich snapshots and bike usage with weather. The weather joins never drop or duplicate rows."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewind import defaults
from spokewind.functions.times import parse_fractional_time
from spokewind.operators.joins import (
    SizedFrame,
    repartition_with_salt,
    lookup_join,
    measure,
)
from spokewind.operators.sequences import asof_join
from spokewind.operators.skew import estimate_skew
from spokewind.sources import tables
from spokewind.sources.outputs import write_table
from spokewind.sources.scratch import resolve_output_folder
from spokewind.stations.extracts import between_days, format_between_days, of_contract
from spokewind.stations.readings import (
    STATION_KEY,
    is_valid_reading,
    polls_with_duplicates,
)
from spokewind.stations.usage import daily_pickups
from spokewind.study.sites import CONTRACT_DAY, contract_sites
from spokewind.weather.mix import MIX_VALUES, daily_weather
from spokewind.weather.observations import (
    ARRIVAL_ORDER,
    SITE_DAY_KEY,
    last_sent,
    parse_valid_reports,
)

# A report is considered stale after two missed reports.
MAX_REPORT_AGE_MINUTES = 6 * 60


def contract_week_weather(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    contract: str = defaults.CONTRACT,
    site: str = defaults.SITE,
    after: str = defaults.WEEK_AFTER,
    before: str = defaults.WEEK_BEFORE,
) -> DataFrame:
    """Join daily weather to each distinct snapshot in one contract's study week.

    Writes ``contract_week_weather``.
    """
    snapshots = tables.station_snapshots(spark, data_dir).withColumn(
        "oid", F.col("_id")
    )
    week_snapshots = (
        format_between_days(snapshots.filter(of_contract(contract)), after, before)
        .select(
            "oid", "number", "timestamp", "date", "day_dig", "status", "available_bikes"
        )
        .distinct()
    )
    weather = daily_weather(spark, data_dir, site)
    joined = lookup_join(
        week_snapshots, weather.filter(between_days(after, before)), ["date"], "left"
    )
    path = f"{resolve_output_folder(spark, out_dir)}/contract_week_weather"
    return write_table(joined.select(*week_snapshots.columns, *MIX_VALUES), path)


def snapshot_weather_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each reading to the latest report from its contract's site, up to six hours old.

    All measures come from that one report; nulls are not forward-filled from older reports.
    """
    measures = ["temperature", "ff", "rr3"]
    sites = measure(contract_sites(tables.weather_sites(spark, data_dir)))
    snapshots = tables.station_snapshots(spark, data_dir).filter(is_valid_reading())
    # Valid timestamps start with the date and hour, so hot keys can be found without parsing each row.
    hour = F.substring("collect_time", 1, len("yyyy-MM-dd HH")).alias("hour")
    hourly_counts = snapshots.groupBy("contract_name", hour).count()
    counts_with_site = hourly_counts.join(sites.for_join(), "contract_name", "left")
    reports = parse_valid_reports(tables.weather_lines(spark, data_dir))
    site_reports = lookup_join(reports, sites, ["numer_sta"], "semi")
    joined = asof_join(
        _join_readings_to_sites(snapshots, sites),
        last_sent(site_reports, measures).drop(*ARRIVAL_ORDER),
        ["numer_sta"],
        "report_time",
        MAX_REPORT_AGE_MINUTES,
        counts_with_site.withColumn(
            "timestamp", parse_fractional_time(F.concat("hour", F.lit(":00:00.0")))
        ),
    )
    return joined.select(
        "oid",
        *STATION_KEY,
        "timestamp",
        "available_bikes",
        "numer_sta",
        "report_time",
        *measures,
    )


def usage_weather_daily(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the study table: each contract's daily pickups joined with that day's weather.

    Writes ``usage_weather_daily``.
    """
    usage_with_weather = (
        daily_pickups(tables.station_snapshots(spark, data_dir), ["contract_name"])
        .join(
            contract_sites(tables.weather_sites(spark, data_dir)),
            "contract_name",
            "left",
        )
        .join(daily_weather(spark, data_dir), list(SITE_DAY_KEY), "left")
        .select(*CONTRACT_DAY, "pair_count", "pickups", "numer_sta", *MIX_VALUES)
    )
    return write_table(
        usage_with_weather,
        f"{resolve_output_folder(spark, out_dir)}/usage_weather_daily",
    )


def _join_readings_to_sites(snapshots: DataFrame, sites: SizedFrame) -> DataFrame:
    """Deduplicate readings and left join their sites, sharing one shuffle where possible."""
    readings = polls_with_duplicates(snapshots, "available_bikes")
    counts = snapshots.groupBy("contract_name").count()
    if sites.fits_broadcast or estimate_skew(snapshots, "_id").is_hot:
        return lookup_join(
            readings.distinct(), sites, ["contract_name"], "left", key_counts=counts
        )
    salted = repartition_with_salt(readings, ["contract_name"], counts)
    return replace(salted, rows=salted.rows.distinct()).join(sites.for_join(), "left")
