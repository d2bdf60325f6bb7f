"""Queries that apply corrections, cancellations and late-arriving lines."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import changes as versions
from tillcast.plans.line_table import LineTable
from tillcast.plans.restatement import refresh_timeline
from tillcast.sources.tables import load, save_table
from tillcast.sources.workspace import new_folder

_REPORTED_FIELDS = ("order_date", "ship_date", "region", "category", "sales")


def merge_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the lines, merge the changes into them in two batches, and return the table."""
    lines, changes = _load_lines_and_changes(spark, data_dir)
    table = LineTable(spark, new_folder(spark, "line-table"))
    table.load(lines)
    table.merge_in_batches(changes, batches=2)
    return table.lines()


def refresh_reports_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the saved daily totals and timeline, and return the original and restated values."""
    return refresh_timeline(
        *_load_lines_and_changes(spark, data_dir), new_folder(spark, "totals")
    )


def line_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every version of each line with its validity interval (SCD Type 2)."""
    history = versions.build_version_history(
        *_load_lines_and_changes(spark, data_dir), _REPORTED_FIELDS
    )
    return save_table(history, new_folder(spark, "line-versions"))


def monthly_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each month's sales as of month end, and report subsequent restatements."""
    history = versions.build_version_history(
        *_load_lines_and_changes(spark, data_dir), ["order_date", "sales"]
    )
    return versions.compute_monthly_restatements(history)


def _load_lines_and_changes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "order_lines"), load(spark, data_dir, "line_changes")
