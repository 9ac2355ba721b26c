"""Daily weather combined from two sources: observation means and calendar values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewind import defaults
from spokewind.operators.joins import lookup_join
from spokewind.sources import tables
from spokewind.sources.outputs import write_table
from spokewind.sources.scratch import resolve_output_folder
from spokewind.weather.calendar_files import (
    CALENDAR_VALUES,
    calendar_entries,
    final_entries,
)
from spokewind.weather.calendar_pages import calendar_extract
from spokewind.weather.monthly_files import SiteArchive
from spokewind.weather.observations import (
    AIR_MEASURES,
    SITE_DAY_KEY,
    daily_means,
    parse_valid_reports,
)

# The calendar's rainfall is used instead of the five rain means.
AIR_MEANS = tuple(f"avg_{measure}" for measure in AIR_MEASURES)
MIX_VALUES = (*AIR_MEANS, *CALENDAR_VALUES)


def join_summaries_with_calendar(
    summaries: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Join one site's per-file daily summaries with its calendar rows on date."""
    joined = lookup_join(
        calendar, summaries.select("file_name", "date", *AIR_MEANS), ["date"]
    )
    return joined.select("file_name", "date", *MIX_VALUES)


def daily_weather(
    spark: SparkSession,
    data_dir: str,
    site: str | None = None,
    calendar: str | None = None,
) -> DataFrame:
    """Return one row per site and date in either source; ``sources`` records where it was found."""
    reports = parse_valid_reports(tables.weather_lines(spark, data_dir), site)
    observed_means = daily_means(reports, AIR_MEASURES)
    entries = calendar_entries(spark, data_dir, site, calendar)
    calendar_days = final_entries(entries).withColumn("listed", F.lit(True))
    sources = (
        F.when(F.col("listed").isNull(), "reports")
        .when(F.col("report_count").isNull(), "calendar")
        .otherwise("both")
    )
    return observed_means.join(calendar_days, list(SITE_DAY_KEY), "full").select(
        *SITE_DAY_KEY, *MIX_VALUES, sources.alias("sources")
    )


def weather_mix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: str = defaults.SITE,
    calendar: str | None = None,
) -> DataFrame:
    """Build the compact weather table from one site's stored daily summaries and calendar file.

    This is an inner join on date, so duplicate dates produce one row per matching pair; see
    ``weather_day_coverage`` for the affected dates. Writes ``weather_mix`` and fails if it exists.
    ``calendar`` is a ``calendar_extract`` export to read instead of the calendar file.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    archive = SiteArchive(spark, out_dir, site)
    archive.load(tables.weather_lines(spark, data_dir))
    joined = join_summaries_with_calendar(
        archive.combined(), calendar_entries(spark, data_dir, site, calendar)
    )
    return write_table(joined.drop("file_name"), f"{out_dir}/weather_mix")


def weather_mix_all_sites(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    calendar: str | None = None,
) -> DataFrame:
    """Build one weather row per site and day, including days found in only one source.

    Writes ``daily_weather``. ``calendar`` is a ``calendar_extract`` export to read instead of the
    calendar files; if it contains several fetches of a day, the latest is used.
    """
    daily = daily_weather(spark, data_dir, calendar=calendar)
    return write_table(daily, f"{resolve_output_folder(spark, out_dir)}/daily_weather")


def calendar_export_join(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the fetched calendars of all sites, and join the export with the daily observations.

    This is an inner join, with one row per fetch of a day. Writes the ``calendar_extract`` outputs,
    then writes ``calendar_weather`` and fails if it exists.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    calendar_extract(spark, data_dir, out_dir)
    entries = calendar_entries(spark, data_dir, export=f"{out_dir}/calendar").drop(
        "line_no"
    )
    observed_means = daily_means(
        parse_valid_reports(tables.weather_lines(spark, data_dir)), AIR_MEASURES
    )
    joined = lookup_join(entries, observed_means, SITE_DAY_KEY).select(
        *SITE_DAY_KEY, *MIX_VALUES
    )
    return write_table(joined, f"{out_dir}/calendar_weather")
