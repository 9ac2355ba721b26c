"""Build the formatted snapshot table used by the count and extract jobs."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokewind.functions.evaluation import evaluate_once
from spokewind.functions.text import replace_each
from spokewind.functions.times import parse_fractional_time, weekday_name
from spokewind.operators.describing import schema_rows
from spokewind.sources import tables
from spokewind.sources.outputs import (
    PREVIEW_ROWS,
    VersionedOutput,
    rebalance_by,
    read_table,
    write_report,
    write_and_count,
    write_table,
)
from spokewind.sources.scratch import resolve_output_folder
from spokewind.threads import run_concurrently

# Mojibake brand names (UTF-8 decoded as Latin-1) and their correct spellings, applied in order.
COMPANY_REPAIRS = (
    ("VÃ©loCitÃ©", "VéloCité"),
    ("Le vÃ©lo", "Le vélo"),
    ("VÃ©lo'V", "Vélo'V"),
    ("vÃ©lOstan'lib", "vélOstan'lib"),
    ("VÃ©lÃ´", "Vélô"),
    ("GÃ¶teborg", "Göteborg"),
)

# The first character of every incorrectly decoded accented letter.
MOJIBAKE_MARKER = "Ã"

# Landed columns excluded from the formatted table.
DROPPED_COLUMNS = ("_id", "lat", "lng", "last_update", "collect_time")

FORMATTED_SCHEMA = """
    address string, available_bike_stands bigint, available_bikes bigint, banking boolean,
    bike_stands bigint, bonus boolean, company string, contract_name string, country string,
    name string, number bigint, status string, timestamp timestamp_ntz, date date, day_dig int,
    day string
"""


def repair_company(company: Column) -> Column:
    """Fix mojibake in known brand names, leaving all other text unchanged."""
    has_mojibake = company.contains(MOJIBAKE_MARKER)
    return F.when(has_mojibake, replace_each(company, COMPANY_REPAIRS)).otherwise(
        company
    )


def format_snapshots(landed: DataFrame, strict: bool = False) -> DataFrame:
    """Repair ``company`` and add ``timestamp``, ``date``, ``day_dig`` (Monday = 0) and ``day``.

    An unparseable ``collect_time`` yields nulls in the added columns, or an error if ``strict``.
    """
    timestamp = parse_fractional_time(F.col("collect_time"), strict)
    date = F.col("date")
    return (
        landed.withColumn("timestamp", evaluate_once(timestamp))
        .withColumn("date", F.col("timestamp").cast("date"))
        .withColumns(
            {
                "company": repair_company(F.col("company")),
                "day_dig": F.weekday(date),
                "day": weekday_name(date),
            }
        )
        .drop(*DROPPED_COLUMNS)
    )


def store_formatted(
    landed: DataFrame, path: str, strict: bool = False, unordered: bool = False
) -> int:
    """Write the formatted table with a schema and size report, and return the row count.

    The table is partitioned by date so extracts can prune partitions. Rows land in arrival order,
    so each task covers few dates and only ``unordered`` input needs a shuffle.
    """
    formatted = format_snapshots(landed, strict)
    if unordered:
        formatted = rebalance_by(formatted, ["date"])
    row_count = write_and_count(formatted, path, partition_by=["date"])
    write_report(
        landed.sparkSession,
        path,
        schema=formatted.schema.simpleString(),
        columns_before=len(landed.columns),
        columns_after=len(formatted.columns),
        row_count=row_count,
    )
    return row_count


def read_formatted(spark: SparkSession, path: str) -> DataFrame:
    """Read a formatted snapshot table from ``path``."""
    return read_table(spark, path, StructType.fromDDL(FORMATTED_SCHEMA))


def station_format(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    unordered: bool = False,
) -> DataFrame:
    """Add a timestamp, date and weekday to each landed snapshot and repair its company name.

    Writes ``formatted`` and fails if it already exists. With ``strict``, an unparseable timestamp
    fails the job instead of producing nulls. Set ``unordered`` if the input is not in arrival
    order; rows are then rebalanced by date to avoid many small files.
    """
    path = f"{resolve_output_folder(spark, out_dir)}/formatted"
    store_formatted(tables.station_snapshots(spark, data_dir), path, strict, unordered)
    return read_formatted(spark, path)


def station_schema_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the schema and row count of the landed table, both as stored and after formatting.

    Writes ten rows of each to ``landed_preview`` and ``formatted_preview``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    landed = spark.read.parquet(tables.table_path(data_dir, "station_snapshots"))
    datasets = {"landed": landed, "formatted": format_snapshots(landed)}

    def write_preview(name: str) -> None:
        preview = datasets[name].limit(PREVIEW_ROWS)
        VersionedOutput(spark, f"{out_dir}/{name}_preview").replace(
            partial(write_table, preview)
        )

    run_concurrently(spark, *(partial(write_preview, name) for name in datasets))
    schemas = F.map_from_arrays(
        F.lit(list(datasets)),
        F.array(*(schema_rows(df.schema) for df in datasets.values())),
    )
    return (
        landed.agg(F.count("*").alias("row_count"))
        .select(F.explode(schemas).alias("dataset", "columns"), "row_count")
        .select("dataset", F.inline("columns"), "row_count")
    )
