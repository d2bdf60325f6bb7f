"""Readers for job inputs in CSV or Parquet format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.errors import SettingsError
from tillcast.schemas import EXPORT_FILES, SALES_LINES
from tillcast.sources.csv_files import read_csv_with_extras
from tillcast.sources.files import require_input
from tillcast.sources.tables import read_table

CSV, PARQUET = FORMATS = ("csv", "parquet")


def is_parquet(path: str, file_format: str | None) -> bool:
    """Return whether the input is Parquet. If no format is given, check for a ``.parquet`` extension."""
    if file_format is None:
        return path.rstrip("/").endswith(f".{PARQUET}")
    if file_format not in FORMATS:
        raise SettingsError(
            f"the format must be {' or '.join(FORMATS)}, not {file_format}"
        )
    return file_format == PARQUET


def read_sales_lines(
    spark: SparkSession, path: str, file_format: str | None = None
) -> DataFrame:
    """Read typed sales lines, such as the clean table, and validate them against ``SALES_LINES``."""
    read_fn = read_table if is_parquet(path, file_format) else read_csv_with_extras
    return read_fn(spark, path, SALES_LINES)


def read_deliveries(
    spark: SparkSession, path: str, file_format: str | None = None
) -> DataFrame:
    """Read one row per delivered file from a Parquet table or a directory of CSV files.

    Files in a directory are keyed by path and modification time, so a modified file is a new delivery.
    """
    if is_parquet(path, file_format):
        return _repartition_for_parsing(read_table(spark, path, EXPORT_FILES))
    files_df = spark.read.format("binaryFile").load(
        require_input(spark, path, "the deliveries' folder")
    )
    return files_df.select(
        F.xxhash64("path", "modificationTime").alias("file_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("delivered_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("csv_text"),
    )


def _repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition if parallelism is low: CSV text compresses well, so a few splits can hold a lot of data to parse."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, "file_id")
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )
