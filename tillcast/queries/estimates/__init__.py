"""Approximate queries based on sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import sketches
from tillcast.plans.publishing import publish_sample
from tillcast.sources.tables import load
from tillcast.sources.workspace import new_folder


def approx_sales_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper percentiles of sales amounts, per region and overall."""
    return sketches.approx_sales_quantiles(load(spark, data_dir, "order_lines"))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw column's cardinality to distinguish keys from categorical columns."""
    return sketches.approx_column_cardinality(load(spark, data_dir, "raw_lines"))


def approx_trailing_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and customers over a trailing six-month window, per region and day."""
    return sketches.approx_trailing_orders(load(spark, data_dir, "order_lines"))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent order, customer and product IDs in the raw export."""
    id_columns = ["order_id", "customer_id", "product_id"]
    return sketches.approx_frequent_values(
        load(spark, data_dir, "raw_lines"), id_columns
    )


def stratified_line_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a weighted 1% stratified sample of the lines that covers every region and category."""
    lines = load(spark, data_dir, "order_lines")
    projected = lines.select("line_id", "region", "category", "order_date", "sales")
    return publish_sample(projected, new_folder(spark, "sample"))
