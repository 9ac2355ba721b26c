"""Streaming ingestion and formatting of the JSON export."""

from pyspark.sql import DataFrame, SparkSession

from spokewind.plans.loads import LOAD_COUNT
from spokewind.sources.incremental import Load, by_date, read_incremental
from spokewind.sources.scratch import resolve_output_folder
from spokewind.stations.formatting import format_snapshots
from spokewind.stations.landing import LINE_ID, sorted_lines
from spokewind.streaming.feeds import follow
from spokewind.streaming.running import (
    Writers,
    foreach_batch_writer,
    open_streaming_table,
    run,
)
from spokewind.threads import run_concurrently


def keep_formatted(lines: DataFrame, out_dir: str) -> Writers:
    """Append incoming records to ``live_formatted`` and malformed lines to ``live_quarantine``."""

    def append_batch(batch: DataFrame, load: Load) -> None:
        with sorted_lines(batch, keep=LINE_ID) as (records, malformed):
            formatted = format_snapshots(records)
            table = open_streaming_table(
                f"{out_dir}/live_formatted", formatted, load, by_date("date")
            )
            quarantine = open_streaming_table(
                f"{out_dir}/live_quarantine", malformed, load
            )
            run_concurrently(
                batch.sparkSession,
                lambda: table.append(formatted, load),
                lambda: quarantine.append(malformed, load),
            )

    return [foreach_batch_writer(lines, out_dir, "live_formatted", append_batch)]


def stream_dump_format(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    loads: int = LOAD_COUNT,
) -> DataFrame:
    """Stream the export files through :func:`keep_formatted` and return the formatted table."""
    out_dir = resolve_output_folder(spark, out_dir)
    (lines,) = follow(
        spark, data_dir, ["station_dump_lines"], out_dir, "live_formatted", loads
    )
    run(keep_formatted(lines, out_dir))
    return read_incremental(spark, f"{out_dir}/live_formatted")
