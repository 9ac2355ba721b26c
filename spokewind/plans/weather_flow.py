"""The weather pipeline for one site, from raw pages and observation files to the joined table."""

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewind import defaults
from spokewind.operators.ranking import last_per
from spokewind.sources import tables
from spokewind.sources.changes import fingerprint
from spokewind.sources.outputs import (
    VersionedOutput,
    ensure_table,
    read_delimited,
    write_delimited,
)
from spokewind.sources.scratch import materialize, resolve_output_folder
from spokewind.threads import run_concurrently
from spokewind.weather import calendar_pages as pages
from spokewind.weather.calendar_files import CALENDAR_FIELDS, CALENDAR_SCHEMA
from spokewind.weather.mix import join_summaries_with_calendar
from spokewind.weather.monthly_files import SiteArchive


def write_site_calendar(wanted: DataFrame, start: str, end: str, folder: str) -> None:
    """Export a site's calendar for a period to ``days``, and rejected pages to ``misfit_pages``.

    Each month uses its latest page that has exactly one row per day.
    """
    start_date, end_date = map(datetime.date.fromisoformat, (start, end))
    parsed = materialize(pages.parse_pages(wanted))
    latest_pages = last_per(
        parsed.filter(pages.fills_month()), ["month_start"], pages.FETCH_ORDER
    )
    days = pages.page_days(latest_pages).filter(
        (F.col("date") >= start_date) & (F.col("date") < end_date)
    )
    run_concurrently(
        wanted.sparkSession,
        partial(write_delimited, days.select(*CALENDAR_FIELDS), f"{folder}/days"),
        partial(write_delimited, pages.misfit_pages(parsed), f"{folder}/misfit_pages"),
    )


def weather_end_to_end(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: str = defaults.SITE,
    start: str = defaults.PERIOD_START,
    end: str = defaults.PERIOD_END,
) -> DataFrame:
    """Run a site's weather pipeline: parse calendar pages, summarize observations and join them.

    ``end`` is exclusive. Writes ``site_calendar``, ``monthly`` and ``site_weather``. Rerunning with
    the same ``out_dir`` rebuilds outputs that are incomplete or affected by new files or pages.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    raw_pages = tables.calendar_pages(spark, data_dir)
    site_pages = pages.pages_of_period(raw_pages, start, end).filter(
        F.col("numer_sta") == site
    )
    fetch_fingerprint = fingerprint(site_pages.select("url", *pages.FETCH_ORDER))
    metadata = {"site": site, "start": start, "end": end, "fetches": fetch_fingerprint}
    archive = SiteArchive(spark, out_dir, site)

    def export_calendar() -> str:
        write = partial(write_site_calendar, site_pages, start, end)
        return VersionedOutput(spark, f"{out_dir}/site_calendar").ensure(
            write, **metadata
        )

    def summarize_observations() -> DataFrame:
        archive.load(tables.weather_lines(spark, data_dir))
        return archive.combined()

    calendar_dir, summaries = run_concurrently(
        spark, export_calendar, summarize_observations
    )
    calendar = read_delimited(spark, f"{calendar_dir}/days", CALENDAR_SCHEMA).fillna(
        {"weather": ""}
    )
    joined = join_summaries_with_calendar(summaries, calendar)
    return ensure_table(
        joined, f"{out_dir}/site_weather", commits=archive.commit_count(), **metadata
    )
