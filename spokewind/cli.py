"""Run a job, update a live table, or list the versions of an output."""

import argparse
import inspect
import logging
import typing
from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from spokewind.catalog import Job, discover_jobs, summary
from spokewind.plans.compaction import TARGET_BYTES, compact_formatted
from spokewind.session import build_session
from spokewind.sources import tables
from spokewind.sources.incremental import by_date, open_incremental
from spokewind.sources.outputs import VersionedOutput, write_table
from spokewind.streaming.landing import keep_formatted
from spokewind.streaming.running import read_parquet_stream, run
from spokewind.streaming.stations import (
    keep_board,
    keep_counts,
    keep_updates,
    keep_windows,
)
from spokewind.streaming.status_changes import keep_status_changes
from spokewind.streaming.weather import keep_daily_means

# Single-input streaming jobs, each paired with the schema of its input Parquet files.
LIVE_TABLES = {
    "live_formatted": (keep_formatted, tables.FILE_LINE_SCHEMA),
    "live_counts": (keep_counts, tables.SNAPSHOT_SCHEMA),
    "board": (keep_board, tables.SNAPSHOT_SCHEMA),
    "updates": (keep_updates, tables.SNAPSHOT_SCHEMA),
    "windows": (keep_windows, tables.SNAPSHOT_SCHEMA),
    "status_changes": (keep_status_changes, tables.SNAPSHOT_SCHEMA),
    "live_daily_means": (keep_daily_means, tables.FILE_LINE_SCHEMA),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("spokewind").setLevel(logging.INFO)
    try:
        options.pop("command")(build_session(), **options)
    except (ValueError, FileExistsError, FileNotFoundError) as error:
        raise SystemExit(f"spokewind: {error}") from error


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per job signature, plus three maintenance subcommands."""
    parser = argparse.ArgumentParser(prog="spokewind", description=__doc__)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)

    def add_command(name: str, doc_source, handler) -> argparse.ArgumentParser:
        description = inspect.getdoc(doc_source).replace("``", "")
        command = subparsers.add_parser(
            name, help=summary(doc_source), description=description
        )
        command.set_defaults(command=handler)
        return command

    for name, job in discover_jobs().items():
        command = add_command(name, job, partial(run_job, job))
        command.add_argument("data_dir", help="the folder with the input tables")
        command.add_argument(
            "--save", metavar="PATH", help="write the result as a new table"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_option_kwargs(parameter)
            )

    command = add_command("watch", watch, watch)
    command.add_argument("table", choices=LIVE_TABLES)
    command.add_argument("inbox", help="the folder below which Parquet files arrive")
    command.add_argument("--out-dir", required=True)
    command.add_argument("--every", help="go on at an interval such as '1 minute'")

    command = add_command("compact", compact_table, compact_table)
    command.add_argument(
        "table", help="the folder of an incremental table of formatted snapshots"
    )
    command.add_argument("--target-bytes", type=int, default=TARGET_BYTES)

    add_command("versions", list_versions, list_versions).add_argument("output")
    return parser


def run_job(
    job: Job, spark: SparkSession, data_dir: str, save: str | None, **settings
) -> None:
    """Run a job, optionally save its result, and show the first rows."""
    result = job(spark, data_dir, **settings)
    (write_table(result, save) if save else result).show(truncate=40)


def watch(
    spark: SparkSession, table: str, inbox: str, out_dir: str, every: str | None
) -> None:
    """Update a live table with the files that have arrived since its last run."""
    streaming_job, schema = LIVE_TABLES[table]
    run(streaming_job(read_parquet_stream(spark, inbox, schema), out_dir), every)


def compact_table(spark: SparkSession, table: str, target_bytes: int) -> None:
    """Compact small files from incremental loads in a formatted table, such as live_formatted."""
    compact_formatted(
        open_incremental(spark, table, by_date("date")), target_bytes
    ).show()


def list_versions(spark: SparkSession, output: str) -> None:
    """Print the current and superseded directories of a versioned output."""
    versions = VersionedOutput(spark, output.rstrip("/"))
    current = versions.current()
    if current is None:
        raise FileNotFoundError(f"no finished version in {output}")
    print("current", current)
    for version_dir in versions.superseded():
        print("superseded", version_dir)


def _option_kwargs(parameter: inspect.Parameter) -> dict:
    annotation = parameter.annotation
    default = parameter.default
    if annotation is bool:
        return {"action": "store_true"}
    if default is None:
        return {}
    common_kwargs = {"default": default, "help": "default: %(default)s"}
    if typing.get_origin(annotation) is Sequence:
        return {"type": typing.get_args(annotation)[0], "nargs": "+", **common_kwargs}
    return {"type": annotation, **common_kwargs}
