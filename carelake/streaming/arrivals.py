"""Helpers for reading file streams and processing them with ``foreachBatch``."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from carelake.session import new_scratch_path
from carelake.sources.csv_files import CSV_DIALECT

MAX_FILES_PER_BATCH = 10_000
READ_OPTIONS = {"parquet": {}, "csv": CSV_DIALECT | {"header": "true"}}


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream existing and new files from ``path``, which may be a folder or a single file."""
    # The file source requires a folder or a glob. A ``{name}`` glob matches a file or a folder.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return spark.readStream.load(
        f"{parent}{separator}{{{name}}}",
        file_format,
        schema,
        maxFilesPerTrigger=files_per_batch,
        **READ_OPTIONS[file_format],
    )


def replay(
    spark: SparkSession, path: str, schema: StructType | str, num_batches: int
) -> DataFrame:
    """Stream a Parquet table in about ``num_batches`` micro-batches to backfill a streaming job.

    A micro-batch consists of whole files, so a table with too few is first copied to smaller files.
    """
    df = spark.read.schema(schema).parquet(path)
    if len(df.inputFiles()) < num_batches:
        path = new_scratch_path(spark, "replay")
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(path)
        df = spark.read.schema(schema).parquet(path)
    files_per_batch = math.ceil(len(df.inputFiles()) / num_batches)
    return read_file_stream(spark, path, schema, files_per_batch=files_per_batch)


def get_checkpoint_folder(output_folder: str) -> str:
    """Return the checkpoint location, inside the output folder so that the two stay together."""
    return f"{output_folder}/_checkpoint"


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query, resuming from the checkpoint in ``folder`` if there is one.

    With a trigger ``interval`` such as ``"10 seconds"``, the query runs until stopped. Without one,
    it processes the available files and terminates. The last batch may be replayed after a
    failure, so ``process_batch`` should be idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", get_checkpoint_folder(folder))
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
