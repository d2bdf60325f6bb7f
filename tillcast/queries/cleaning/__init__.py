"""Cleaning and enrichment queries, covering end-to-end jobs and individual steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import cleaning, enrichment, quality
from tillcast.plans.cleaning import (
    CLEAN,
    quarantine_rejected_rows,
    run_cleaning,
    save_clean_table,
)
from tillcast.plans.publishing import publish_enriched
from tillcast.schemas import SALES_LINES
from tillcast.sources.files import join_path
from tillcast.sources.inputs import read_sales_lines
from tillcast.sources.tables import load, table_path
from tillcast.sources.workspace import new_folder


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on the raw export and return the saved clean table."""
    return run_cleaning(
        spark, table_path(data_dir, "raw_lines"), new_folder(spark, "cleaning")
    ).lines


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each cleaning step removes."""
    return cleaning.build_cleaning_audit(load(spark, data_dir, "raw_lines"))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows rejected by cleaning and count them by row ID and reason."""
    raw = load(spark, data_dir, "raw_lines")
    rejected = quarantine_rejected_rows(raw, new_folder(spark, "rejected"))
    return rejected.groupBy("row_id", "reason", "faulty_columns").agg(
        F.sum("n_rows").alias("n_rows")
    )


def type_raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw fields to their target types, and flag unparseable dates and invalid amounts."""
    return cleaning.cast_fields(load(spark, data_dir, "raw_lines"))


def parse_dayfirst_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw export's day-first dates, returning null for unparseable values."""
    return cleaning.parse_dayfirst_dates(
        load(spark, data_dir, "raw_lines"), strict=False
    )


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate identical raw rows."""
    return cleaning.drop_duplicate_rows(load(spark, data_dir, "raw_lines"))


def drop_missing_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw rows with a missing order date, amount, region or category."""
    return cleaning.drop_missing_required(
        cleaning.nullify_missing(load(spark, data_dir, "raw_lines"))
    )


def coerce_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw amounts to cent precision, coercing invalid values to null."""
    return cleaning.coerce_sales(load(spark, data_dir, "raw_lines"))


def sink_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched order lines as CSV and read them back."""
    lines = enrichment.enrich(load(spark, data_dir, "order_lines"))
    return save_clean_table(lines, new_folder(spark, "lines"))


def scan_typed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaning job's CSV output as typed sales lines, as the downstream stage does."""
    output_dir = new_folder(spark, "cleaning")
    run_cleaning(spark, table_path(data_dir, "raw_lines"), output_dir)
    return read_sales_lines(spark, join_path(output_dir, CLEAN)).select(
        *SALES_LINES.names
    )


def enrich_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish enriched order lines partitioned by month, and return each line's derived columns."""
    published = publish_enriched(
        load(spark, data_dir, "order_lines"), new_folder(spark, "enriched")
    )
    return published.select(
        "line_id", "order_date", "sales", *enrichment.DERIVED_COLUMNS
    )


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the year, month, quarter and ISO week to each line."""
    return enrichment.calendar_parts(_lines(spark, data_dir, "order_date"))


def calendar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the month, quarter and weekday names to each line."""
    return enrichment.calendar_labels(_lines(spark, data_dir, "order_date"))


def weekend_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag lines ordered on a weekend."""
    return enrichment.weekend_flag(_lines(spark, data_dir, "order_date"))


def shipping_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from order to shipment for each line."""
    return enrichment.shipping_days(_lines(spark, data_dir, "order_date", "ship_date"))


def sale_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each line as small, medium or large."""
    return enrichment.sale_size(_lines(spark, data_dir, "sales"))


def double_booked_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate lines booked under different IDs."""
    return quality.find_duplicate_bookings(load(spark, data_dir, "order_lines"))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split a label's report group, along with the canonical spelling."""
    return quality.find_label_variants(load(spark, data_dir, "order_lines"))


def _lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return load(spark, data_dir, "order_lines").select("line_id", *columns)
