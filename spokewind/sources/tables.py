"""Schemas and readers for the input tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewind.sources import files
from spokewind.sources.text_files import read_lines

SNAPSHOT_SCHEMA = """
    _id string, address string, available_bike_stands bigint, available_bikes bigint,
    banking boolean, bike_stands bigint, bonus boolean, collect_time string, company string,
    contract_name string, country string, last_update string, name string, number bigint,
    lat double, lng double, status string
"""
SNAPSHOT_COLUMNS = tuple(field.split()[0] for field in SNAPSHOT_SCHEMA.split(","))
FILE_LINE_SCHEMA = "file_name string, line_no bigint, line string"
SITE_LINE_SCHEMA = "numer_sta string, line_no bigint, line string"
SITE_SCHEMA = """
    numer_sta string, site_name string, city string, lat double, lng double, altitude int
"""
PAGE_SCHEMA = "page_id bigint, url string, html string, fetched_at timestamp_ntz"
TRIP_SCHEMA = """
    trip_id bigint, contract_name string, origin_number bigint, destination_number bigint,
    started_at timestamp_ntz, ended_at timestamp_ntz
"""
TRUCK_SCHEMA = """
    truck_id bigint, contract_name string, depot_name string, lat double, lng double,
    capacity bigint, shift_minutes bigint
"""

SCHEMAS = {
    "station_snapshots": SNAPSHOT_SCHEMA,
    "station_dump_lines": FILE_LINE_SCHEMA,
    "weather_sites": SITE_SCHEMA,
    "weather_lines": FILE_LINE_SCHEMA,
    "calendar_lines": SITE_LINE_SCHEMA,
    "calendar_pages": PAGE_SCHEMA,
    "station_trips": TRIP_SCHEMA,
    "depot_trucks": TRUCK_SCHEMA,
}

# Spark's minimum target size for a file split.
_MIN_SPLIT_BYTES = 4 << 20


def table_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def resolve_table_location(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Return a table's Parquet path, or its text file folder if only that exists."""
    path = table_path(data_dir, table_name)
    folder = f"{data_dir}/{table_name}"
    return (
        folder
        if not files.exists(spark, path) and files.is_folder(spark, folder)
        else path
    )


def station_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw snapshots, one row per station and poll."""
    return _read(spark, data_dir, "station_snapshots")


def station_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the JSON Lines station exports."""
    return _read_file_lines(spark, data_dir, "station_dump_lines")


def station_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rental log, which covers only some stations."""
    return _read(spark, data_dir, "station_trips")


def depot_trucks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reference table of trucks used for overnight bike rebalancing."""
    return _read(spark, data_dir, "depot_trucks")


def weather_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reference table of weather observation sites."""
    return _read(spark, data_dir, "weather_sites")


def weather_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the monthly weather observation files."""
    return _read_file_lines(spark, data_dir, "weather_lines")


def calendar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw daily calendar lines. For text files, the site ID comes from the file name."""
    lines_df = _read_file_lines(spark, data_dir, "calendar_lines")
    if "numer_sta" in lines_df.columns:
        return lines_df
    site_id = F.regexp_extract("file_name", r"([^/.]*)[^/]*\z", 1)
    return lines_df.select(site_id.alias("numer_sta"), "line_no", "line")


def calendar_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fetched monthly calendar pages.

    HTML compresses well, so a table too small to split can still be expensive to parse.
    Small tables are repartitioned across all cores; larger ones keep their input partitioning.
    """
    pages_df = _read(spark, data_dir, "calendar_pages")
    parallelism = spark.sparkContext.defaultParallelism
    path = table_path(data_dir, "calendar_pages")
    if files.is_smaller_than(spark, path, parallelism * _MIN_SPLIT_BYTES // 2):
        return pages_df.repartition(parallelism, "page_id")
    return pages_df


def _read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def _read_file_lines(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    path = resolve_table_location(spark, data_dir, table_name)
    is_parquet = path == table_path(data_dir, table_name)
    return _read(spark, data_dir, table_name) if is_parquet else read_lines(spark, path)
