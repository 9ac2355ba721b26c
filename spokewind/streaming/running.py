"""Run streaming jobs, either until all available data is processed or continuously.

A *streaming job* is a function that takes one stream per input and an output directory. It returns
unstarted writers so the caller can choose the trigger.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from spokewind.sources.incremental import IncrementalTable, Load
from spokewind.sources.outputs import VersionedOutput

Writers = list[DataStreamWriter]


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories."""
    return spark.readStream.schema(schema).parquet(path, recursiveFileLookup=True)


def get_pass_versions(spark: SparkSession, out_dir: str, table: str) -> VersionedOutput:
    """Return the versioned output that tracks the input pass ``number`` of a table's query."""
    return VersionedOutput(spark, f"{out_dir}/checkpoints/{table}/inputs")


def foreach_batch_writer(
    stream: DataFrame,
    out_dir: str,
    table: str,
    process_batch: Callable[[DataFrame, Load], None],
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` with each batch and a retry-stable load ID."""
    metadata = get_pass_versions(stream.sparkSession, out_dir, table).notes() or {
        "number": 1
    }
    source = f"pass-{metadata['number']}"
    checkpoint = f"{out_dir}/checkpoints/{table}/{source}"
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    return writer.foreachBatch(
        lambda batch, batch_id: process_batch(batch, Load(source, batch_id))
    )


def open_streaming_table(
    root: str, template_df: DataFrame, load: Load, partition_expr: Column | None = None
) -> IncrementalTable:
    """Open a stream's target table. The first batch of a new pass overwrites its contents."""
    return IncrementalTable(
        template_df.sparkSession, root, template_df.schema, partition_expr, load.source
    )


def run(writers: Writers, interval: str | None = None) -> None:
    """Process available data and return, or keep running at an ``interval`` like ``"1 minute"``.

    If one of the queries fails, the others are stopped and its error is raised.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    queries = []
    try:
        queries.extend(writer.trigger(**trigger).start() for writer in writers)
        running = queries
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
