"""KPIs and chart series for the revenue dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import dashboard, timeline
from tillcast.plans.forecast import run_forecast
from tillcast.sources.tables import load, table_path
from tillcast.sources.workspace import new_folder


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast job and compute KPIs from its saved timeline for every date filter."""
    report_folder = run_forecast(
        spark, table_path(data_dir, "order_lines"), new_folder(spark, "reports")
    )
    return dashboard.kpis_by_range(
        report_folder.read("timeline"), _load_dashboard_ranges(spark, data_dir)
    )


def dashboard_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate historical revenue by month for every saved date filter."""
    return dashboard.monthly_revenue_by_range(
        _build_timeline(spark, data_dir), _load_dashboard_ranges(spark, data_dir)
    )


def dashboard_trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all chart series in long format for every saved date filter."""
    return dashboard.trend_series_by_range(
        _build_timeline(spark, data_dir), _load_dashboard_ranges(spark, data_dir)
    )


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical rows matching each saved date filter."""
    return dashboard.filter_history_by_ranges(
        _build_timeline(spark, data_dir), _load_dashboard_ranges(spark, data_dir)
    )


def sort_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the timeline's rows in date order."""
    return timeline.sort_timeline(_build_timeline(spark, data_dir))


def split_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the timeline into history and forecast, and label each row with its ``part``."""
    history, forecast = timeline.split_timeline(_build_timeline(spark, data_dir))
    return history.withColumn("part", F.lit("history")).unionByName(
        forecast.withColumn("part", F.lit("forecast"))
    )


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate unfiltered historical revenue by month."""
    return dashboard.monthly_revenue(
        timeline.daily_revenue(load(spark, data_dir, "order_lines"))
    )


def revenue_trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three series of the unfiltered trend chart."""
    return dashboard.build_revenue_trend_series(_build_timeline(spark, data_dir))


def daily_order_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily order counts for the unfiltered history."""
    return dashboard.get_daily_order_volume(_build_timeline(spark, data_dir))


def _build_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.build_revenue_timeline(load(spark, data_dir, "order_lines"))


def _load_dashboard_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "dashboard_ranges")
