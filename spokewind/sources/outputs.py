"""Read and write Parquet tables, delimited exports and their reports.

This module never overwrites or deletes data. Replaceable outputs are stored as numbered versions,
and readers use the latest committed one. A failed run therefore cannot corrupt existing output,
and a mistyped path cannot cause data loss.
"""

import bisect
import contextlib
import itertools
import json
import logging
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokewind.session import holding_setting
from spokewind.sources import files

PREVIEW_ROWS = 10

# Maximum open partition writers per task. Beyond this, the task sorts its remaining rows.
OPEN_FILES_PER_TASK = 128

# Export format: ';'-separated UTF-8 with a header, doubled quotes and whitespace preserved.
DELIMITED_FORMAT = {
    "sep": ";",
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

_FINISHED = "_FINISHED.json"
_REPORT = "_REPORT.json"
_STARTED_MARKER = "_begun"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class VersionedOutput:
    """An output stored as numbered versions. Concurrent writers are not supported.

    Starting a version creates an empty marker that remains after the version's folder is deleted.
    Marker numbers are contiguous, so binary search finds the latest without a directory listing.
    """

    spark: SparkSession
    root: str

    def finished(self) -> Iterator[str]:
        """Iterate over the folders of committed versions, newest first."""
        folders = map(self._folder, range(self._newest_number(), 0, -1))
        return (
            folder
            for folder in folders
            if files.exists(self.spark, f"{folder}/{_FINISHED}")
        )

    def current(self) -> str | None:
        """Return the folder of the latest committed version, if any."""
        return next(self.finished(), None)

    def notes(self) -> dict | None:
        """Return the commit metadata of the current version, if any."""
        folder = self.current()
        return folder and self._notes_in(folder)

    def begin(self) -> str:
        """Start a new version and return its folder. Readers ignore it until it is committed."""
        version = self._newest_number() + 1
        files.touch(self.spark, f"{self.root}/{_STARTED_MARKER}/{version}")
        return self._folder(version)

    def finish(self, folder: str, **metadata) -> None:
        """Commit a written version, making it the current one."""
        files.write_text(self.spark, f"{folder}/{_FINISHED}", json.dumps(metadata))

    def replace(self, write_fn: Callable[[str], object], **metadata) -> str:
        """Write a new version with ``write_fn``, commit it and return its folder."""
        folder = self.begin()
        write_fn(folder)
        self.finish(folder, **metadata)
        return folder

    def ensure(self, write_fn: Callable[[str], object], **settings) -> str:
        """Return the current folder if its settings match; otherwise write and return a new one."""
        return (
            self.current()
            if self.notes() == settings
            else self.replace(write_fn, **settings)
        )

    def superseded(self) -> list[str]:
        """List older version folders that are no longer needed and can be deleted.

        A version lists the names of older versions it depends on in its ``builds_on`` metadata.
        """
        current = self.current()
        if current is None:
            return []
        folders = [self._folder(version) for version in sorted(self._numbers())]
        dependencies = self._notes_in(current).get("builds_on", [])
        older_folders = folders[: folders.index(current)]
        return [
            folder
            for folder in older_folders
            if version_name(folder) not in dependencies
        ]

    def _notes_in(self, folder: str) -> dict:
        return json.loads(files.read_text(self.spark, f"{folder}/{_FINISHED}"))

    def _newest_number(self) -> int:
        def is_unused(version: int) -> bool:
            return not files.exists(
                self.spark, f"{self.root}/{_STARTED_MARKER}/{version}"
            )

        if is_unused(1):
            return max(self._numbers(), default=0)
        upper_bound = next(
            2**power for power in itertools.count(1) if is_unused(2**power)
        )
        return (
            bisect.bisect_left(
                range(upper_bound), True, upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )

    def _numbers(self) -> list[int]:
        names = files.child_names(self.spark, self.root)
        return [int(name[1:]) for name in names if re.fullmatch(r"v\d{6,}", name)]

    def _folder(self, version: int) -> str:
        return f"{self.root}/v{version:06d}"


def version_name(folder: str) -> str:
    """Return the base name of a version folder."""
    return folder.rpartition("/")[2]


def concurrent_partition_writers(
    spark: SparkSession,
) -> contextlib.AbstractContextManager:
    """Temporarily enable concurrent output writers so partitioned writes can skip sorting.

    By default, each task first sorts all its rows by partition, which can spill many times the
    size of the Parquet output.
    """
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    return holding_setting(spark, config_key, str(OPEN_FILES_PER_TASK))


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and read it back. Fails if the path exists."""
    with concurrent_partition_writers(rows.sparkSession):
        rows.write.partitionBy(*partition_by).parquet(path, "errorifexists")
    return read_table(rows.sparkSession, path, rows.schema)


def write_and_count(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> int:
    """Write a Parquet table and return the row count. Fails if the path exists."""
    with concurrent_partition_writers(rows.sparkSession):
        return _save_with_row_count(
            rows, lambda writer: writer.partitionBy(*partition_by).parquet(path)
        )


def ensure_table(rows: DataFrame, root: str, **settings) -> DataFrame:
    """Write and read back a versioned table, reusing the current version if its settings match."""
    spark = rows.sparkSession
    folder = VersionedOutput(spark, root).ensure(
        lambda path: write_table(rows, path), **settings
    )
    return read_table(spark, folder, rows.schema)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with all columns, including partition columns, in schema order."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Recursively read Parquet files from zero or more folders, without partition discovery."""
    if not folders:
        null_columns = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        )
        return spark.range(0).select(*null_columns).limit(0)
    return spark.read.schema(schema).parquet(*folders, recursiveFileLookup=True)


def rebalance_by(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rebalance by the output partition columns to avoid writing many small files.

    Unlike ``repartition``, rebalancing splits a partition that is too large for one task.
    """
    return rows.hint("rebalance", *columns)


def write_delimited(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> int:
    """Write delimited text in parallel and return the row count. Fails if the path exists."""
    return _save_with_row_count(
        rows,
        lambda writer: writer.options(**DELIMITED_FORMAT)
        .partitionBy(*partition_by)
        .csv(path),
    )


def read_delimited(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of :func:`write_delimited`. Empty strings are read as null."""
    return spark.read.options(**DELIMITED_FORMAT).csv(
        path, schema, multiLine=True, lineSep="\n"
    )


def write_report(spark: SparkSession, folder: str, **report) -> None:
    """Log a report and save it as JSON in the output folder."""
    report_json = json.dumps(report, default=str, ensure_ascii=False)
    log.info("%s: %s", folder, report_json)
    files.write_text(spark, f"{folder}/{_REPORT}", report_json)


def read_report(spark: SparkSession, folder: str) -> dict:
    """Read the JSON report from an output folder."""
    return json.loads(files.read_text(spark, f"{folder}/{_REPORT}"))


def preview(rows: DataFrame) -> list[dict]:
    """Return up to ``PREVIEW_ROWS`` arbitrary rows as dicts for a report."""
    return [row.asDict() for row in rows.take(PREVIEW_ROWS)]


def _save_with_row_count(
    rows: DataFrame, save_fn: Callable[[DataFrameWriter], None]
) -> int:
    observation = Observation()
    save_fn(
        rows.observe(observation, F.count("*").alias("rows")).write.mode(
            "errorifexists"
        )
    )
    return observation.get["rows"]
