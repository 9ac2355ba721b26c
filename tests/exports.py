"""Helpers for reading job outputs as a downstream consumer would."""

import csv
from pathlib import Path

from pyspark.sql import SparkSession

from spokewind.sources.outputs import VersionedOutput


def current(spark: SparkSession, output_path: str) -> str:
    """Return the directory holding the current version of a versioned output."""
    return VersionedOutput(spark, output_path).current()


def read_export(export_dir: str) -> tuple[list[str], list[list[str]]]:
    """Return the shared header and the sorted rows of a CSV export's part files."""
    headers, rows = set(), []
    for part_path in Path(export_dir).glob("*.csv"):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            header, *part_rows = csv.reader(csv_file, delimiter=";")
        headers.add(tuple(header))
        rows += part_rows
    (header,) = headers
    return list(header), sorted(rows)


def last_written_partitions(spark, table_path: str) -> list[str]:
    """Return the partitions written by the latest load of an incremental table."""
    return sorted(path.name for path in Path(current(spark, table_path)).glob("part=*"))
