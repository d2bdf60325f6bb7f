"""Queries that build the standard reports and validate saved reports."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import reports
from tillcast.operators.cleaning import clean
from tillcast.operators.series import day_totals, filter_trailing_window
from tillcast.plans.forecast import ReportFolder, run_forecast
from tillcast.plans.verification import validate_reports, write_chart_data
from tillcast.sources.tables import load, table_path
from tillcast.sources.workspace import new_folder


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the cleaned export in one row."""
    return reports.summarize_sales(clean(load(spark, data_dir, "raw_lines")))


def monthly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the trailing six months of sales by month and category."""
    return reports.monthly_category_sales(
        day_totals(_load_trailing_window(spark, data_dir), ["category"])
    )


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise and rank regions by sales over the trailing six months."""
    return reports.rank_regions(
        reports.region_summary(
            day_totals(_load_trailing_window(spark, data_dir), ["region"])
        )
    )


def rank_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regions in descending order of total sales for the bar chart."""
    return (
        region_summary(spark, data_dir)
        .select("position", "region", "total_sales")
        .orderBy("position")
    )


def currency_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format regional sales and order counts as labels for charts and cards."""
    return (
        region_summary(spark, data_dir)
        .transform(
            reports.currency_labels, "total_sales", "cents", "dollar", "thousands"
        )
        .transform(reports.currency_labels, "order_count", "count")
    )


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by all-time sales and add chart labels."""
    totals = reports.compute_category_totals(load(spark, data_dir, "order_lines"))
    return reports.currency_labels(totals, "total_sales", "dollar", "thousands")


def monthly_order_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines per month over the full history."""
    return reports.compute_monthly_order_volume(load(spark, data_dir, "order_lines"))


def top_products_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per region and category over the trailing six months."""
    return reports.get_top_products(_load_trailing_window(spark, data_dir))


def verification_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast job and build data for the four verification charts from its saved reports."""
    lines = load(spark, data_dir, "order_lines")
    return write_chart_data(
        _run_forecast_job(spark, data_dir), lines, new_folder(spark, "charts")
    )


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast job and reconcile its saved reports against the order lines."""
    return validate_reports(
        _run_forecast_job(spark, data_dir), load(spark, data_dir, "order_lines")
    )


def _load_trailing_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_trailing_window(load(spark, data_dir, "order_lines"))


def _run_forecast_job(spark: SparkSession, data_dir: str) -> ReportFolder:
    return run_forecast(
        spark, table_path(data_dir, "order_lines"), new_folder(spark, "reports")
    )
