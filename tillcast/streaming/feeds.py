"""Streaming sources backed by Parquet files."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillcast.sources.files import require_input, size_in_bytes
from tillcast.sources.tables import read_table
from tillcast.sources.workspace import new_folder

_MIN_FILE_BYTES = 512 * 1024


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a directory, oldest first."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(require_input(spark, path, "the stream's folder"))


def replay(
    spark: SparkSession, path: str, schema: StructType, n_batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream of micro-batches to backfill a streaming job.

    A file can't span micro-batches, so a table with too few files is first copied into smaller ones.
    """
    df = read_table(spark, path, schema).select(*schema.names)
    if len(df.inputFiles()) < n_batches:
        max_files_per_batch = size_in_bytes(spark, path) // (
            n_batches * _MIN_FILE_BYTES
        )
        n_files = n_batches * max(
            min(max_files_per_batch, spark.sparkContext.defaultParallelism), 1
        )
        path = new_folder(spark, "replay")
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_files)).parquet(
            path
        )
        df = spark.read.schema(schema).parquet(path)
    return read_file_stream(
        spark, path, schema, max(round(len(df.inputFiles()) / n_batches), 1)
    )
