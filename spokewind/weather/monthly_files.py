"""Incremental loading of one site's observations and daily summaries, partitioned by input file."""

from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokewind import defaults
from spokewind.functions.text import folder_name
from spokewind.operators.joins import lookup_join
from spokewind.sources import tables
from spokewind.sources.changes import compute_file_checksums
from spokewind.sources.outputs import (
    VersionedOutput,
    ensure_table,
    read_folders,
    version_name,
    write_table,
)
from spokewind.sources.scratch import (
    materialize,
    materialize_observing,
    resolve_output_folder,
)
from spokewind.threads import run_concurrently
from spokewind.weather.observations import (
    MEASURES,
    RAIN_FIELDS,
    mean_aggregates,
    parse_reports,
)

# Maximum number of files per commit; an interrupted run loses at most one such batch.
FILES_PER_COMMIT = 10_000

# Changed files are reloaded. A file's version is the number of the commit that contains it.
_VERSION_COLUMN = "edition"

_SCHEMAS = {
    "files": ["file_name string", "mark string"],
    "detail": [
        "file_name string",
        "date date",
        *(f"{field} double" for field in ("ff", *RAIN_FIELDS)),
        "timestamp timestamp_ntz",
        "temperature double",
        "humidite double",
    ],
    "daily": [
        "file_name string",
        "date date",
        *(f"avg_{name} double" for name in MEASURES),
    ],
}


class SiteArchive:
    """A site's cleaned reports and their daily means, in one Parquet partition per input file."""

    def __init__(
        self, spark: SparkSession, out_dir: str, site: str, strict: bool = False
    ):
        self._spark = spark
        self._site = site
        self._strict = strict
        self._root = f"{out_dir}/monthly/{quote(site, safe='')}"
        self._commits = VersionedOutput(spark, f"{self._root}/files")

    def load(self, lines: DataFrame) -> None:
        """Load uncommitted or changed files in batches."""
        checksums = compute_file_checksums(lines)
        while True:
            previous_versions = [
                version_name(commit) for commit in self._commits.finished()
            ]
            pending_files = checksums.join(
                self.files(), checksums.columns, "anti"
            ).orderBy("file_name")
            version = F.lit(len(previous_versions) + 1).cast("bigint")
            batch_files, metrics = materialize_observing(
                pending_files.limit(FILES_PER_COMMIT).withColumn(
                    _VERSION_COLUMN, version
                ),
                count=F.count("*"),
                first=F.min("file_name"),
                last=F.max("file_name"),
            )
            if metrics["count"]:
                lines_in_range = lines.filter(
                    F.col("file_name").between(metrics["first"], metrics["last"])
                )
                self._commits.replace(
                    partial(self._write, lines_in_range, batch_files),
                    builds_on=previous_versions,
                )
            if metrics["count"] < FILES_PER_COMMIT:
                return
            # Materialize the checksums so that later commits do not rescan all lines.
            checksums = materialize(checksums)

    def files(self) -> DataFrame:
        """Return the latest version of each committed file, even if it has no reports for the site."""
        latest = F.max_by("mark", _VERSION_COLUMN).alias("mark"), F.max(
            _VERSION_COLUMN
        ).alias(_VERSION_COLUMN)
        return self._read("files").groupBy("file_name").agg(*latest)

    def detail(self) -> DataFrame:
        """Return the stored reports."""
        return self._latest("detail")

    def daily(self) -> DataFrame:
        """Return the stored means per file and date."""
        return self._latest("daily")

    def combined(self) -> DataFrame:
        """Return the daily summaries as one stored table, rebuilding it if there are new commits."""
        return ensure_table(
            self.daily(), f"{self._root}/combined", commits=self.commit_count()
        )

    def commit_count(self) -> int:
        """Return the number of completed commits, which downstream tables use to detect staleness."""
        return len(list(self._commits.finished()))

    def _write(self, lines: DataFrame, batch_files: DataFrame, folder: str) -> None:
        # At most FILES_PER_COMMIT file names are broadcast.
        batch_lines = lines.join(F.broadcast(batch_files), "file_name", "semi")
        reports = parse_reports(batch_lines, self._site, self._strict)
        reports = reports.join(F.broadcast(batch_files), "file_name")
        detail = materialize(reports.select(_schema("detail").names))
        daily = detail.groupBy("file_name", "date", _VERSION_COLUMN).agg(
            *mean_aggregates()
        )

        def write_per_file(df: DataFrame, name: str) -> None:
            with_partition_key = df.withColumn("file", folder_name(F.col("file_name")))
            write_table(with_partition_key, f"{folder}/{name}", partition_by=["file"])

        run_concurrently(
            self._spark,
            partial(write_per_file, detail, "detail"),
            partial(write_per_file, daily, "daily"),
            partial(write_table, batch_files, f"{folder}/files"),
        )

    def _latest(self, name: str) -> DataFrame:
        df = self._read(name)
        if self.commit_count() > 1:
            df = lookup_join(df, self.files(), ["file_name", _VERSION_COLUMN], "semi")
        return df.drop(_VERSION_COLUMN)

    def _read(self, name: str) -> DataFrame:
        folders = [f"{commit}/{name}" for commit in self._commits.finished()]
        return read_folders(self._spark, folders, _schema(name))


def weather_monthly_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: str = defaults.SITE,
    strict: bool = False,
) -> DataFrame:
    """Load one site's reports from the monthly files, in Celsius and with humidity as a fraction.

    Stores the reports and their daily means per input file under ``monthly``. Reruns load only
    new, changed or uncommitted files. With ``strict``, a report without a parseable timestamp
    fails the load instead of being kept with a null date.
    """
    archive = SiteArchive(spark, resolve_output_folder(spark, out_dir), site, strict)
    archive.load(tables.weather_lines(spark, data_dir))
    return archive.detail()


def weather_months_combine(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: str = defaults.SITE,
) -> DataFrame:
    """Union one site's stored daily summaries from all monthly files into one table.

    A date that occurs in two files keeps two rows. Loads the files that are not stored yet, then
    writes ``combined`` and fails if it exists.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    archive = SiteArchive(spark, out_dir, site)
    archive.load(tables.weather_lines(spark, data_dir))
    return write_table(archive.daily(), f"{out_dir}/combined")


def _schema(name: str) -> StructType:
    return StructType.fromDDL(", ".join([*_SCHEMAS[name], f"{_VERSION_COLUMN} bigint"]))
