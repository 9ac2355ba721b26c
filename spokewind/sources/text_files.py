"""Read folders of text files into DataFrames of numbered lines."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewind.operators.joins import lookup_join
from spokewind.sources import files
from spokewind.sources.scratch import materialize


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's files as ``file_name`` (relative path), ``line_no`` (1-based) and ``line``.

    Large files are read in parallel splits. A line's number is its position in its split plus the
    line count of the file's preceding splits, so no file is sorted or forced through one task.
    """
    text_df = spark.read.text(folder, recursiveFileLookup=True)
    lines_df = materialize(
        text_df.select(
            F.col("_metadata.file_path").alias("url"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("line"),
        )
    )
    line_offset = F.sum("lines").over(
        Window.partitionBy("url").orderBy("split")
    ) - F.col("lines")
    splits_df = (
        lines_df.groupBy("url", "split")
        .agg(F.count("*").alias("lines"), F.min("place").alias("first_place"))
        .select(
            "url",
            "split",
            _file_name(spark, F.col("url"), folder),
            (line_offset + 1 - F.col("first_place")).alias("shift"),
        )
    )
    return lookup_join(lines_df, splits_df, ["url", "split"]).select(
        "file_name", (F.col("place") + F.col("shift")).alias("line_no"), "line"
    )


def stream_lines(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Stream a folder's lines with the same schema as :func:`read_lines`.

    Each file is read as a single value and must fit in one task's memory.
    """
    reader = spark.readStream.options(**options)
    text_df = reader.text(folder, wholetext=True, recursiveFileLookup=True)
    lines = F.split(F.regexp_replace("value", r"(\r\n?|\n)\z", ""), r"\r\n?|\n")
    file_name = _file_name(spark, F.col("_metadata.file_path"), folder)
    numbered_df = text_df.select(file_name, F.posexplode(lines).alias("place", "line"))
    line_no = (F.col("place").cast("bigint") + 1).alias("line_no")
    return numbered_df.select("file_name", line_no, "line")


def _file_name(spark: SparkSession, url: Column, folder: str) -> Column:
    path = F.url_decode(F.replace(url, F.lit("+"), F.lit("%2B")))
    relative_path_pattern = rf"(?s)\Q{files.absolute_path(spark, folder)}\E/(.*)"
    return F.regexp_extract(path, relative_path_pattern, 1).alias("file_name")
