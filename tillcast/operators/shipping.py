"""Shipping time statistics and the backlog of unshipped lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.money import safe_divide, total, total_count
from tillcast.operators.enrichment import shipping_days
from tillcast.operators.series import get_date_bounds, fill_missing_dates
from tillcast.schemas import TOTAL


def profile_shipping_days(lines: DataFrame) -> DataFrame:
    """Summarize shipping times by ship mode and region.

    Unshipped lines and negative durations are counted separately. The percentiles are exact and
    are computed from a histogram of shipping days.
    """
    group_keys = ["ship_mode", "region"]
    days = F.col("shipping_days")
    n_lines = F.col("count")
    n_valid = F.when(days >= 0, n_lines)
    cumulative_window = Window.partitionBy(*group_keys).orderBy(days)
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("n_so_far") * 100 >= F.col("n_in_all") * percent, days)
        )

    return (
        shipping_days(lines)
        .groupBy(*group_keys, days)
        .count()
        .withColumn("n_so_far", F.sum(n_valid).over(cumulative_window))
        .withColumn("n_in_all", F.sum(n_valid).over(group_window))
        .groupBy(*group_keys)
        .agg(
            total_count(n_lines).alias("n_lines"),
            total_count(F.when(days.isNull(), n_lines)).alias("n_unshipped"),
            total_count(F.when(days < 0, n_lines)).alias("n_negative"),
            safe_divide(F.sum(n_valid * days), F.sum(n_valid)).alias("mean_days"),
            percentile(50).alias("median_days"),
            percentile(90).alias("p90_days"),
            F.max(F.when(days >= 0, days)).alias("max_days"),
        )
    )


def unshipped_backlog(lines: DataFrame) -> DataFrame:
    """Compute the backlog of ordered but not yet shipped lines per region and calendar date.

    The backlog is a running sum of deltas, positive on the order date and negative on the ship
    date. This avoids exploding each line into one row per day that it stays open.
    """
    ships_after_order = F.col("ship_date") > F.col("order_date")
    cohorts = lines.groupBy("region", "order_date", "ship_date").agg(
        F.count_if(ships_after_order).alias("n_lines"),
        total(F.when(ships_after_order, F.col("sales"))).alias("sales"),
    )
    n_lines, sales = F.col("n_lines"), F.col("sales")
    deltas = F.stack(
        F.lit(2), "order_date", n_lines, sales, "ship_date", -n_lines, -sales
    )
    daily_deltas = (
        cohorts.select("region", deltas.alias("date", "n_lines", "sales"))
        .groupBy("region", "date")
        .agg(total_count(n_lines).alias("n_lines"), total(sales).alias("sales"))
    )
    cumulative_window = Window.partitionBy("region").orderBy("date")
    return fill_missing_dates(
        daily_deltas, ["region"], ["n_lines", "sales"], get_date_bounds(lines)
    ).select(
        "region",
        "date",
        F.sum(n_lines).over(cumulative_window).alias("open_lines"),
        F.sum(sales).over(cumulative_window).cast(TOTAL).alias("open_sales"),
    )
