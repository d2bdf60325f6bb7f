"""Standard sales reports. By convention, an "order" in these reports is a single sales line."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions import money
from tillcast.functions.dates import month_start, month_year
from tillcast.functions.money import safe_divide, round_cents, share, total, total_count
from tillcast.schemas import AMOUNT
from tillcast.sources.workspace import materialize

LABEL_STYLES: dict[str, Callable[[Column], Column]] = {
    "cents": lambda amount: money.dollar_label(amount, places=2),
    "dollar": money.dollar_label,
    "thousands": money.thousands_label,
    "count": money.count_label,
}


def currency_labels(report: DataFrame, value_col: str, *styles: str) -> DataFrame:
    """Add ``<style>_label`` for each style: ``$1,234.50``, ``$1,234``, ``$1K`` or ``1,234``."""
    value = F.col(value_col)
    return report.withColumns(
        {f"{style}_label": LABEL_STYLES[style](value) for style in styles}
    )


def summarize_sales(lines: DataFrame) -> DataFrame:
    """Return one row with total and mean sales, the date range, and the sorted regions and categories."""
    group_totals = lines.groupBy("region", "category").agg(
        F.count("*").alias("n_lines"),
        F.count("sales").alias("n_priced"),
        total("sales").alias("sales"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )
    return group_totals.agg(
        total_count("n_lines").alias("n_rows"),
        total("sales").alias("total_sales"),
        round_cents(safe_divide(F.sum("sales"), F.sum("n_priced")), AMOUNT).alias(
            "avg_order_value"
        ),
        money.dollar_label(total("sales"), places=2).alias("total_label"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sort_array(F.collect_set("region")).alias("regions"),
        F.sort_array(F.collect_set("category")).alias("categories"),
    )


def monthly_category_sales(
    daily_totals: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate daily category totals into sales per month label and category."""
    return daily_totals.groupBy(
        *keys, month_year("date").alias("month_year"), "category"
    ).agg(total("revenue").alias("monthly_sales"))


def region_summary(
    daily_totals: DataFrame, group_col: str = "region", keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate daily totals into total sales, priced order count and rounded average order value per region."""
    return daily_totals.groupBy(*keys, group_col).agg(
        total("revenue").alias("total_sales"),
        total_count("n_priced").alias("order_count"),
        round_cents(safe_divide(F.sum("revenue"), F.sum("n_priced")), AMOUNT).alias(
            "avg_order_value"
        ),
    )


def rank_regions(summary: DataFrame, group_col: str = "region") -> DataFrame:
    """Add each region's ``position``, ranked by total sales in descending order."""
    rank_window = Window.orderBy(F.desc("total_sales"), group_col)
    return summary.withColumn("position", F.row_number().over(rank_window))


def compute_category_totals(lines: DataFrame, group_col: str = "category") -> DataFrame:
    """Compute sales per category, with ``position`` in ascending sales order to match a bar chart's layout."""
    totals = lines.groupBy(group_col).agg(total("sales").alias("total_sales"))
    return totals.withColumn(
        "position", F.row_number().over(Window.orderBy("total_sales", group_col))
    )


def compute_monthly_order_volume(lines: DataFrame) -> DataFrame:
    """Count lines per calendar month, keyed by the first day of the month."""
    by_month = lines.groupBy(month_start("order_date").alias("order_date"))
    return by_month.agg(F.count("*").alias("order_count"))


def get_top_products(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by sales per region and category, with their share of the group's sales.

    Spark applies the limit within each task before the ranking shuffle, so no task has to sort all
    products of a region.
    """
    group_cols = ["region", "category"]
    product_sales = materialize(
        lines.groupBy(*group_cols, "product_id").agg(
            total("sales").alias("total_sales"), F.count("*").alias("n_lines")
        )
    )
    group_sales = product_sales.groupBy(*group_cols).agg(
        total("total_sales").alias("group_sales")
    )
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("total_sales"), "product_id"
    )
    return (
        product_sales.filter(F.col("product_id").isNotNull())
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= k)
        .join(group_sales, group_cols)
        .withColumn("sales_share", share(F.col("total_sales"), F.col("group_sales")))
        .select(
            *group_cols,
            "position",
            "product_id",
            "total_sales",
            "n_lines",
            "sales_share",
        )
    )
