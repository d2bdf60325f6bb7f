"""Revenue by customer. Customer cardinality grows with the data, and one hot key may hold most rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.dates import Period
from tillcast.functions.money import share, total
from tillcast.operators.series import (
    day_totals,
    get_trailing_period,
    with_trailing_sums,
)
from tillcast.scaling.lookup import lookup
from tillcast.scaling.ordered import add_running_sums_and_leads
from tillcast.schemas import TOTAL
from tillcast.settings import DEFAULT_SETTINGS


def filter_known_customers(lines: DataFrame) -> DataFrame:
    """Drop guest purchases, which have a null ``customer_id``."""
    return lines.filter(F.col("customer_id").isNotNull())


def customer_trailing_revenue(
    lines: DataFrame, months: int = DEFAULT_SETTINGS.window_months
) -> DataFrame:
    """For each line, compute the customer's trailing line count and sales as of the order date.

    The window functions run on daily totals per customer, and the results are joined back to the lines.
    """
    lines = filter_known_customers(lines)
    previous_order_date = F.lag("date").over(
        Window.partitionBy("customer_id").orderBy("date")
    )
    sums = {"trailing_lines": F.col("n_lines"), "trailing_sales": F.col("revenue")}
    daily_metrics = with_trailing_sums(
        day_totals(lines, ["customer_id"]), ["customer_id"], months, sums
    ).select(
        "customer_id",
        F.col("date").alias("order_date"),
        "trailing_lines",
        F.col("trailing_sales").cast(TOTAL),
        F.datediff("date", previous_order_date).alias("days_since_previous"),
    )
    join_keys = ["customer_id", "order_date"]
    return lookup(
        lines.select("line_id", *join_keys),
        daily_metrics,
        join_keys,
        spread_by="line_id",
    )


def compute_revenue_concentration(lines: DataFrame) -> DataFrame:
    """Rank customers by descending sales, with the running total and its share of overall sales."""
    customers = (
        filter_known_customers(lines)
        .groupBy("customer_id")
        .agg(total("sales").alias("total_sales"))
    )
    sales = F.col("total_sales")
    ranked = add_running_sums_and_leads(
        customers, [], [-sales, "customer_id"], {"rows": F.lit(1), "sales": sales}
    )
    return ranked.select(
        "customer_id",
        F.col("running_rows").alias("position"),
        "total_sales",
        F.col("running_sales").cast(TOTAL),
        share(F.col("running_sales"), F.col("overall_sales")).alias("running_share"),
    )


def compute_revenue_bridge(
    lines: DataFrame, months: int = DEFAULT_SETTINGS.window_months
) -> DataFrame:
    """Break down each region's sales change between the previous and trailing periods by ``movement``.

    Customers with lines in only one period are ``new`` or ``lost``; the rest are ``grown``, ``shrunk``
    or ``steady``. Anonymous purchases can't be tracked across periods and are grouped as ``guests``.
    The movements sum to the region's total change.
    """
    current_period = get_trailing_period(lines, months)
    is_current = current_period.holds("order_date")
    sales = F.zeroifnull("sales")
    customers = (
        lines.filter(
            Period.months_to(current_period.end, 2 * months).holds("order_date")
        )
        .groupBy("region", "customer_id")
        .agg(
            F.sum(F.when(~is_current, sales)).alias("then"),
            F.sum(F.when(is_current, sales)).alias("now"),
        )
    )
    previous_sales = F.col("then")
    current_sales = F.col("now")
    movement = (
        F.when(F.col("customer_id").isNull(), "guests")
        .when(previous_sales.isNull(), "new")
        .when(current_sales.isNull(), "lost")
        .when(current_sales > previous_sales, "grown")
        .when(current_sales < previous_sales, "shrunk")
        .otherwise("steady")
    )
    return customers.groupBy("region", movement.alias("movement")).agg(
        F.count("customer_id").alias("n_customers"),
        total(previous_sales).alias("previous_sales"),
        total(current_sales).alias("current_sales"),
        (total(current_sales) - total(previous_sales)).cast(TOTAL).alias("change"),
    )
