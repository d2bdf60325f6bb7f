"""Queries that backfill the streaming jobs by replaying stored tables in micro-batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillcast.sources.tables import DECLARED_SCHEMAS, load, table_path
from tillcast.sources.workspace import new_folder
from tillcast.streaming.corrections import ChangeMergeStream, EarlyCorrectionStream
from tillcast.streaming.exports import CleaningStream, ExportMonitor
from tillcast.streaming.feeds import replay
from tillcast.streaming.revenue import (
    DailyRevenueStream,
    ForecastStream,
    SlidingRevenueStream,
)


def stream_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate raw rows as they arrive."""
    job = CleaningStream(spark, new_folder(spark, "stream"))
    return job.run(_read_table_as_stream(spark, data_dir, "raw_lines"))


def stream_export_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily counts of rejected files and invalid records as files arrive."""
    job = ExportMonitor(spark, new_folder(spark, "stream"))
    return job.run(_read_table_as_stream(spark, data_dir, "export_files"))


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily revenue per region, separately recording order lines over a week late."""
    job = DailyRevenueStream(spark, new_folder(spark, "stream"))
    return job.run(_read_table_as_stream(spark, data_dir, "order_lines"))


def stream_forecast_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the timeline whenever new order lines arrive."""
    job = ForecastStream(spark, new_folder(spark, "stream"))
    return job.run(
        _read_table_as_stream(
            spark, data_dir, "order_lines", "order_id", "order_date", "sales"
        )
    )


def stream_sliding_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate booked revenue per category over seven-day windows that slide by one day."""
    job = SlidingRevenueStream(spark, new_folder(spark, "stream"))
    return job.run(
        _read_table_as_stream(
            spark, data_dir, "order_lines", "category", "sales", "booked_at"
        )
    )


def stream_change_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly sales by merging a stream of out-of-order change events."""
    job = ChangeMergeStream(spark, new_folder(spark, "stream"))
    return job.run(
        load(spark, data_dir, "order_lines"),
        _read_table_as_stream(spark, data_dir, "line_changes"),
    )


def stream_early_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the order line and change streams to report lines corrected within 30 days."""
    job = EarlyCorrectionStream(spark, new_folder(spark, "stream"))
    lines = _read_table_as_stream(
        spark, data_dir, "order_lines", "line_id", "region", "sales", "booked_at"
    )
    return job.run(lines, _read_table_as_stream(spark, data_dir, "line_changes"))


def _read_table_as_stream(
    spark: SparkSession, data_dir: str, table_name: str, *columns: str
) -> DataFrame:
    """Read the given columns of a table as a stream, defaulting to all columns."""
    declared_schema = DECLARED_SCHEMAS[table_name]
    schema = StructType(
        [declared_schema[column] for column in columns or declared_schema.names]
    )
    return replay(spark, table_path(data_dir, table_name), schema)
