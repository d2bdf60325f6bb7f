"""Exact distribution statistics for line amounts and order values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.dates import month_start
from tillcast.functions.money import safe_divide, total, total_count
from tillcast.scaling.quantiles import describe, quantile, rank_values

# The order id of lines whose order isn't known yet.
PLACEHOLDER_ORDER_ID = "PENDING"


def sales_distribution(lines: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation, min, max and quartiles of line amounts per category and year."""
    lines_with_year = lines.withColumn("year", F.year("order_date"))
    return describe(lines_with_year, ["category", "year"], F.col("sales"))


def order_value_summary(lines: DataFrame) -> DataFrame:
    """Compute monthly order counts and mean and median order values, dating each order by its earliest line."""
    orders = (
        lines.filter(F.col("order_id") != PLACEHOLDER_ORDER_ID)
        .groupBy("order_id")
        .agg(
            month_start(F.min("order_date")).alias("month"),
            total("sales").alias("value"),
            F.count("*").alias("n_lines"),
        )
    )
    value_counts = orders.groupBy("month", "value").agg(
        F.count("*").alias("frequency"),
        F.sum("n_lines").alias("n_lines"),
        total("value").alias("sales"),
        F.max("n_lines").alias("longest"),
    )
    return (
        rank_values(value_counts, ["month"])
        .groupBy("month")
        .agg(
            total_count("frequency").alias("n_orders"),
            total_count("n_lines").alias("n_lines"),
            total("sales").alias("total_sales"),
            safe_divide(F.sum("sales"), F.sum("frequency")).alias("avg_order_value"),
            quantile(0.5).alias("median_order_value"),
            F.max("longest").alias("max_order_lines"),
        )
    )
