"""Analytical queries on sales lines: periods, customers, orders and shipping."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import cube, customers, distributions, periods, series, shipping
from tillcast.sources.tables import load, save_table
from tillcast.sources.workspace import new_folder


def sales_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize line amounts by category and year, with exact quartiles."""
    return distributions.sales_distribution(load(spark, data_dir, "order_lines"))


def order_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders and their total values by month."""
    return distributions.order_value_summary(load(spark, data_dir, "order_lines"))


def calendar_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series per product with a moving average over seven calendar days."""
    return series.calendar_moving_average(load(spark, data_dir, "order_lines"))


def customer_trailing_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the customer's trailing six-month revenue and days since last purchase to each line."""
    return customers.customer_trailing_revenue(load(spark, data_dir, "order_lines"))


def customer_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by revenue, with their cumulative revenue share."""
    return customers.compute_revenue_concentration(load(spark, data_dir, "order_lines"))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each region's revenue change between two half-years to new, churned, expanding and contracting customers."""
    return customers.compute_revenue_bridge(load(spark, data_dir, "order_lines"))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a cube of sales, orders and customers over four report dimensions."""
    return save_table(
        cube.sales_cube(load(spark, data_dir, "order_lines")), new_folder(spark, "cube")
    )


def revenue_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with revenue far above or below recent levels, per region and category."""
    return periods.detect_revenue_spikes(load(spark, data_dir, "order_lines"))


def period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year comparisons per region and category."""
    return periods.compare_periods(load(spark, data_dir, "order_lines"))


def sale_size_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mix of small, medium and large sales per quarter and segment."""
    return periods.compute_sale_size_mix(load(spark, data_dir, "order_lines"))


def weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by region and ISO week, split into weekdays and weekend."""
    return periods.compute_weekly_revenue(load(spark, data_dir, "order_lines"))


def window_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the label distribution in the forecast window with the preceding six months."""
    return periods.compute_window_mix_drift(load(spark, data_dir, "order_lines"))


def shipping_days_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize shipping days by ship mode and region."""
    return shipping.profile_shipping_days(load(spark, data_dir, "order_lines"))


def unshipped_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily backlog of unshipped lines and their revenue per region."""
    return shipping.unshipped_backlog(load(spark, data_dir, "order_lines"))
