"""Read raw exports for the profiling and cleaning jobs."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.cleaning import normalize_columns
from tillcast.operators.date_formats import reformat_dates_day_first
from tillcast.schemas import DATE_COLUMNS
from tillcast.sources.csv_files import OVERLONG, PLACE, read_raw_records
from tillcast.sources.inputs import is_parquet
from tillcast.sources.tables import read_table
from tillcast.sources.workspace import spool


@dataclass(frozen=True)
class ExportFormat:
    """Format options for reading an export.

    Attributes:
        file_format: ``csv`` or ``parquet``; inferred from the path by default.
        infer_dates: Whether to infer date formats instead of assuming day-first dates.
        multiline: Whether quoted CSV fields contain line breaks; auto-detected by default.
    """

    file_format: str | None = None
    infer_dates: bool = False
    multiline: bool | None = None


class Export(NamedTuple):
    """Raw rows with unparsed string fields and, for CSV, the records with more fields than the header."""

    rows: DataFrame
    overlong: DataFrame | None = None


def open_export(
    spark: SparkSession,
    path: str,
    export_format: ExportFormat = ExportFormat(),
    with_places: bool = False,
) -> Export:
    """Read an export. CSV is parsed once and staged in the shared folder, so later reads don't reparse it.

    Args:
        with_places: Whether to add ``PLACE``, a file-order sort key, if there is no ``row_id`` column.
    """
    is_csv = not is_parquet(path, export_format.file_format)
    df = (
        read_raw_records(spark, path, export_format.multiline)
        if is_csv
        else read_table(spark, path)
    )
    if with_places and "row_id" not in normalize_columns(df).columns:
        metadata = df.metadataColumn("_metadata")
        position = F.struct(
            metadata["file_path"],
            metadata["file_block_start"],
            F.monotonically_increasing_id(),
        )
        df = df.withColumn(PLACE, position)
    df, overlong_records = normalize_columns(df), None
    if is_csv:
        records = spool(df, "export")
        overlong_text = F.col(OVERLONG)
        df = records.filter(overlong_text.isNull()).drop(OVERLONG)
        overlong_records = records.filter(overlong_text.isNotNull()).select(
            overlong_text.alias("record")
        )
    return Export(
        with_day_first_dates(df) if export_format.infer_dates else df, overlong_records
    )


def with_day_first_dates(df: DataFrame) -> DataFrame:
    """Reformat each date column as day-first, parsing it with the format that matches the most values."""
    date_cols = [name for name in DATE_COLUMNS if name in df.columns]
    return reformat_dates_day_first(df, date_cols) if date_cols else df
