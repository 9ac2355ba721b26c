"""Parse delimited text files whose headers differ from file to file.

Spark's CSV reader uses one header for all files, strips quotes and turns empty fields into null.
This parser splits on every ``;``, ignores quoting and uses each file's first line as its header.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewind.functions.evaluation import evaluate_once
from spokewind.operators.joins import lookup_join

SEPARATOR = ";"


def detect_file_layouts(
    lines_df: DataFrame, file_key: str, fields: Sequence[str]
) -> DataFrame:
    """Return each file's ``header``, its field count and the first index of each field."""
    header_fields = F.split("header", SEPARATOR, -1)
    field_indices = F.array(
        *((F.array_position(header_fields, field) - 1).cast("int") for field in fields)
    )
    return (
        lines_df.groupBy(file_key)
        .agg(F.min_by("line", "line_no").alias("header"))
        .withColumns(
            {"header_field_count": F.size(header_fields), "places": field_indices}
        )
    )


def split_lines(
    lines_df: DataFrame, layouts_df: DataFrame, file_key: str, fields: Sequence[str]
) -> DataFrame:
    """Add a raw string column per field, null if the field is missing from the header or line.

    Also adds ``is_header``, ``is_record`` (neither header nor empty), ``field_count`` and
    ``header_field_count``.
    """
    is_header = F.col("line") == F.col("header")
    return (
        lookup_join(lines_df, layouts_df, [file_key])
        .withColumn("pieces", evaluate_once(F.split("line", SEPARATOR, -1)))
        .select(
            *lines_df.columns,
            *(
                F.get("pieces", F.col("places")[i]).alias(field)
                for i, field in enumerate(fields)
            ),
            is_header.alias("is_header"),
            (~is_header & (F.col("line") != "")).alias("is_record"),
            F.size("pieces").alias("field_count"),
            "header_field_count",
        )
    )


def read_records(
    lines_df: DataFrame,
    file_key: str,
    fields: Sequence[str],
    prefilter: Column | None = None,
) -> DataFrame:
    """Parse lines into fields, skipping empty lines, headers and repeated headers.

    ``prefilter`` is a cheap predicate on the raw lines; only matching lines are split.
    """
    layouts_df = detect_file_layouts(lines_df, file_key, fields)
    filtered_df = lines_df if prefilter is None else lines_df.filter(prefilter)
    return (
        split_lines(filtered_df, layouts_df, file_key, fields)
        .filter("is_record")
        .select(*lines_df.columns, *fields, "field_count")
    )
