"""Data profiling queries for the raw export."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import date_formats, profiling
from tillcast.operators.cleaning import usable_rows
from tillcast.plans.inspection import run_inspection, round_profile_amounts
from tillcast.schemas import DATE_COLUMNS, REGION_AND_CATEGORY
from tillcast.sources.tables import load, table_path
from tillcast.sources.workspace import new_folder


def inspect_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw export: missing values, label counts, amount statistics and date range."""
    export_path = table_path(data_dir, "raw_lines")
    return run_inspection(
        spark, export_path, new_folder(spark, "inspection")
    ).profile.drop("data_type")


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns of the raw export."""
    return profiling.profile_shape(load(spark, data_dir, "raw_lines"))


def profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw column's stored data type and missing value count."""
    return profiling.profile_missing(load(spark, data_dir, "raw_lines"))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw column's type from all its values."""
    return profiling.profile_columns(load(spark, data_dir, "raw_lines"))


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics and exact quartiles of raw sales amounts, rounded to two decimals."""
    return round_profile_amounts(
        profiling.profile_numeric(load(spark, data_dir, "raw_lines"), "sales")
    )


def profile_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest parseable order dates in the raw export."""
    return profiling.profile_date_range(
        load(spark, data_dir, "raw_lines"), "order_date"
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the raw export."""
    return profiling.preview_rows(load(spark, data_dir, "raw_lines"), "row_id")


def distinct_values_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct raw regions, categories, segments and ship modes in first-seen order."""
    return profiling.distinct_values_first_seen(load(spark, data_dir, "raw_lines"))


def distinct_values_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct regions and categories of the cleaned export in sorted order."""
    valid_lines = usable_rows(load(spark, data_dir, "raw_lines"))
    return profiling.distinct_values_sorted(valid_lines, REGION_AND_CATEGORY)


def infer_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw date column using the format that matches the most values."""
    raw_dates = load(spark, data_dir, "raw_lines").select("row_id", *DATE_COLUMNS)
    return date_formats.parse_inferred_dates(raw_dates, DATE_COLUMNS)


def date_format_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw dates matching each candidate format and report the selected format."""
    return date_formats.count_date_format_matches(
        load(spark, data_dir, "raw_lines"), DATE_COLUMNS
    )
