"""Allocate the overall forecast to products or customers so that allocations sum to the total."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillcast.functions.dates import Period
from tillcast.functions.money import grown, safe_divide, round_cents, total
from tillcast.operators.series import get_trailing_period
from tillcast.operators.timeline import explode_future_dates
from tillcast.scaling.ordered import add_running_sums_and_leads
from tillcast.schemas import TOTAL
from tillcast.settings import DEFAULT_SETTINGS, ForecastSettings
from tillcast.sources.workspace import materialize

_CENTS_TYPE = DecimalType(30, 0)


def forecast_by_product(
    lines: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the unrounded forecast per product, treating a null ``product_id`` as its own group.

    The baseline is averaged over all trading days. Averaging over only the days a product sold
    would make the product forecasts sum to far more than the overall forecast.
    """
    period = get_trailing_period(lines, settings.window_months)
    products_df, n_days = _aggregate_window_sales(lines, period, "product_id")
    products_df = products_df.withColumns(
        {"anchor_date": period.end, "base": safe_divide(F.col("window_sales"), n_days)}
    )
    revenue = grown(F.col("base"), F.col("step"), settings.daily_growth)
    return explode_future_dates(products_df, settings.horizon_days).select(
        "product_id", "date", "step", "base", revenue.alias("forecast_revenue")
    )


def customer_targets(
    lines: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Allocate the forecast total to customers in proportion to recent sales, exact to the cent.

    Uses the largest remainder method in integer arithmetic: each share is rounded down, and the
    remaining cents go to the customers with the largest remainders. Guests count as one customer.
    """
    customers_df, n_days = _aggregate_window_sales(
        lines, get_trailing_period(lines, settings.window_months), "customer_id"
    )
    sales = F.col("window_sales")

    overall_df = customers_df.agg(
        total(sales).alias("sales"),
        total(F.when(sales > 0, sales)).alias("positive_sales"),
    ).withColumn("base", safe_divide(F.col("sales"), n_days))
    forecast = round_cents(grown(F.col("base"), F.col("step"), settings.daily_growth))
    steps = F.explode(F.sequence(F.lit(1), F.lit(settings.horizon_days)))
    totals = (
        overall_df.withColumn("step", steps)
        .agg(total(forecast), F.max("positive_sales"))
        .first()
    )
    forecast_cents, total_weight = (
        F.lit(Decimal(int(dollars.scaleb(2)))).cast(_CENTS_TYPE) for dollars in totals
    )

    numerator = forecast_cents * (sales * 100).cast(_CENTS_TYPE)
    shares_df = customers_df.filter((sales > 0) & (forecast_cents > 0)).withColumn(
        "remainder", numerator % total_weight
    )
    remainder = F.col("remainder")
    customer_id = F.col("customer_id")
    ranked_df = add_running_sums_and_leads(
        shares_df,
        partition_by=[],
        order_by=[-remainder, customer_id.isNull(), customer_id],
        sums={"rows": F.lit(1), "remainder": remainder},
    )
    floor_cents = ((numerator - remainder) / total_weight).cast(_CENTS_TYPE)
    unallocated_cents = (F.col("overall_remainder") / total_weight).cast("long")
    target_cents = floor_cents + (F.col("running_rows") <= unallocated_cents).cast(
        "int"
    )
    return ranked_df.select(
        customer_id,
        sales,
        (target_cents * F.lit(Decimal("0.01"))).cast(TOTAL).alias("target"),
    )


def _aggregate_window_sales(
    lines: DataFrame, period: Period, key: str
) -> tuple[DataFrame, Column]:
    """Compute ``window_sales`` per key and the period's trading day count in a single scan."""
    grouped = lines.filter(period.holds("order_date")).groupingSets(
        [[key], ["order_date"]], key, "order_date"
    )
    totals_df = materialize(grouped.agg(total("sales").alias("window_sales")))
    return (
        totals_df.filter(F.col("order_date").isNull()).drop("order_date"),
        totals_df.agg(F.count("order_date")).scalar(),
    )
