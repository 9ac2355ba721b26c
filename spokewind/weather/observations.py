"""Parse and aggregate weather reports, sent about every three hours and collected in monthly files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewind.functions.evaluation import evaluate_once
from spokewind.functions.text import to_number
from spokewind.functions.times import parse_compact_time
from spokewind.operators.ranking import last_per
from spokewind.sources import tables
from spokewind.sources.delimited import read_records
from spokewind.sources.outputs import write_table
from spokewind.sources.scratch import resolve_output_folder

ZERO_CELSIUS_IN_KELVIN = 273.15

# Regular reports are issued at this interval, starting at midnight.
REPORT_STEP_MINUTES = 3 * 60

# Report fields: site id, time, wind speed (m/s), temperature (K), humidity (%), and rainfall (mm)
# over the past 1 to 24 hours.
RAIN_FIELDS = ("rr1", "rr3", "rr6", "rr12", "rr24")
REPORT_FIELDS = ("numer_sta", "date", "ff", "t", "u", *RAIN_FIELDS)

AIR_MEASURES = ("ff", "temperature", "humidite")
MEASURES = (*AIR_MEASURES, *RAIN_FIELDS)

SITE_DAY_KEY = ("numer_sta", "date")
SITE_TIME_KEY = ("numer_sta", "timestamp")
ARRIVAL_ORDER = ("file_name", "line_no")


def extract_raw_reports(lines: DataFrame, site: str | None = None) -> DataFrame:
    """Extract report fields as strings, optionally filtered to an exact ``site`` id."""
    if site is None:
        return read_records(lines, "file_name", REPORT_FIELDS)
    candidates = read_records(
        lines, "file_name", REPORT_FIELDS, F.col("line").contains(site)
    )
    return candidates.filter(F.col("numer_sta") == site)


def parse_reports(
    lines: DataFrame, site: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse reports to typed columns, with ``temperature`` in Celsius and ``humidite`` as a fraction.

    Missing or malformed values become null, and the row is kept. With ``strict``, an
    unparseable timestamp fails the job instead.
    """
    with_timestamp = extract_raw_reports(lines, site).withColumn(
        "timestamp", evaluate_once(parse_compact_time(F.col("date"), strict))
    )
    return with_timestamp.select(
        *ARRIVAL_ORDER,
        "line",
        *SITE_TIME_KEY,
        F.col("timestamp").cast("date").alias("date"),
        to_number(F.col("ff")).alias("ff"),
        (to_number(F.col("t")) - ZERO_CELSIUS_IN_KELVIN).alias("temperature"),
        (to_number(F.col("u")) / 100).alias("humidite"),
        *(to_number(F.col(field)).alias(field) for field in RAIN_FIELDS),
    )


def has_site_id() -> Column:
    """Return whether a report has a non-empty site id; never null."""
    return F.coalesce("numer_sta", F.lit("")) != ""


def is_valid_report() -> Column:
    """Return whether a parsed report has both a site id and a timestamp; never null."""
    return has_site_id() & F.col("timestamp").isNotNull()


def parse_valid_reports(lines: DataFrame, site: str | None = None) -> DataFrame:
    """Return parsed reports with a site id and a timestamp, including duplicates and corrections."""
    return parse_reports(lines, site).filter(is_valid_report())


def last_sent(reports: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Deduplicate by site and timestamp, keeping the last report to arrive even if it has nulls."""
    return last_per(
        reports.select(*SITE_TIME_KEY, *measures, *ARRIVAL_ORDER),
        SITE_TIME_KEY,
        ARRIVAL_ORDER,
    )


def mean_aggregates(measures: Sequence[str] = MEASURES) -> list[Column]:
    """Return the ``avg_<measure>`` aggregate expressions, which ignore nulls."""
    return [F.avg(measure).alias(f"avg_{measure}") for measure in measures]


def daily_means(reports: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Compute ``report_count`` and the mean of each measure per site and date."""
    by_site_day = reports.groupBy(
        "numer_sta", F.col("timestamp").cast("date").alias("date")
    )
    return by_site_day.agg(
        F.count("*").alias("report_count"), *mean_aggregates(measures)
    )


def weather_reports_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all observation files, regardless of column layout, into one table of raw text fields."""
    return extract_raw_reports(tables.weather_lines(spark, data_dir)).drop("line")


def weather_daily_all_sites(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Average the eight measures per site and day over all files. Writes ``daily_means``."""
    daily = daily_means(parse_valid_reports(tables.weather_lines(spark, data_dir)))
    return write_table(daily, f"{resolve_output_folder(spark, out_dir)}/daily_means")
