"""Queries for the growth forecast job, its individual steps, variants and backtests."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.forecasting import allocation, backtest
from tillcast.operators import series, timeline
from tillcast.plans.forecast import (
    REPORTS,
    run_forecast,
    run_scenarios,
    build_warehouse_timeline,
)
from tillcast.schemas import REGION_AND_CATEGORY
from tillcast.sources.tables import load, save_table, table_path
from tillcast.sources.warehouse import Warehouse
from tillcast.sources.workspace import new_folder


def sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast job and return its saved timeline: six months of history and a 60-day forecast."""
    lines_path = table_path(data_dir, "order_lines")
    return run_forecast(spark, lines_path, new_folder(spark, "reports")).read(
        "timeline"
    )


def sink_report_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast job and return the union of all five saved reports, tagged by report name."""
    report_folder = run_forecast(
        spark, table_path(data_dir, "order_lines"), new_folder(spark, "reports")
    )
    report_dfs = [
        report_folder.read(name).select(F.lit(name).alias("report"), "*")
        for name in REPORTS
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), report_dfs)


def warehouse_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the timeline from normalised warehouse tables."""
    return build_warehouse_timeline(Warehouse.read(spark, data_dir))


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a forecast run's window, baseline, start and end dates and projected total."""
    return timeline.forecast_summary(load(spark, data_dir, "order_lines"))


def trailing_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter order lines to the trailing six-month window."""
    return series.filter_trailing_window(load(spark, data_dir, "order_lines"))


def trailing_window_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing six months of order lines for drill-down, with their age in days."""
    return series.get_trailing_window_lines(
        load(spark, data_dir, "order_lines").drop("booked_at")
    )


def window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounds and order line count of the six-month window."""
    return series.summarize_window(load(spark, data_dir, "order_lines"))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue and count orders for each trading day of the window."""
    return timeline.daily_revenue(load(spark, data_dir, "order_lines"))


def rolling_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a rolling average of daily revenue over seven trading days."""
    return timeline.with_rolling_average(daily_revenue(spark, data_dir))


def tag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format smoothed daily revenue as the history report."""
    return timeline.tag_history(rolling_average(spark, data_dir))


def daily_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean revenue and order count per trading day in the window."""
    return timeline.compute_daily_baseline(daily_revenue(spark, data_dir))


def future_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the baseline into one row for each of the 60 days after the latest sale."""
    return timeline.explode_future_dates(daily_baseline(spark, data_dir))


def linear_growth_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the baseline 60 days ahead at the standard growth rate."""
    return timeline.linear_growth_forecast(daily_revenue(spark, data_dir))


def combine_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union history and forecast into one timeline without saving any reports."""
    return timeline.build_revenue_timeline(load(spark, data_dir, "order_lines"))


def forecast_by_region_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a timeline per region and category and save them as one table."""
    lines = load(spark, data_dir, "order_lines")
    timelines = timeline.build_revenue_timeline(lines, keys=REGION_AND_CATEGORY)
    return save_table(timelines, new_folder(spark, "timelines"))


def forecast_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save per-product forecasts that sum to the overall forecast."""
    forecasts = allocation.forecast_by_product(load(spark, data_dir, "order_lines"))
    return save_table(forecasts, new_folder(spark, "product-forecasts"))


def customer_forecast_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the projected total to per-customer targets in whole cents."""
    return allocation.customer_targets(load(spark, data_dir, "order_lines"))


def forecast_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a timeline for each saved parameter set and report the rejected sets."""
    lines, settings = (
        load(spark, data_dir, name) for name in ("order_lines", "forecast_settings")
    )
    return run_scenarios(lines, settings, new_folder(spark, "scenarios"))


def rolling_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each region's forecast, using every past trading day as a forecast origin."""
    return backtest.rolling_backtest(load(spark, data_dir, "order_lines"))


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an 80% prediction interval for each forecast day from historical forecast errors."""
    return backtest.forecast_intervals(load(spark, data_dir, "order_lines"))


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving order lines changed the baseline of each monthly forecast run."""
    return backtest.forecast_revisions(load(spark, data_dir, "order_lines"))
