"""Estimate growth by fitting linear trends to the trailing period instead of assuming a fixed rate.

In both fits, ``x`` is the offset in days from the anchor date, so the intercept is the level on that date.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.arrays import array_mean, array_sum, let
from tillcast.functions.money import safe_divide, share, total
from tillcast.operators.series import day_totals, get_trailing_period
from tillcast.schemas import REGION_AND_CATEGORY
from tillcast.settings import DEFAULT_SETTINGS, ForecastSettings

# Enough iterations to narrow any slope interval, in dollars, to well below one cent.
_BISECTION_STEPS = 96


def least_squares_forecast(
    lines: DataFrame,
    key: str = "product_id",
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit a least-squares trend per item over all trading days and sum its forecast over the horizon.

    Days without sales contribute nothing to an item's sums, and the date sums are shared by all
    items, so one aggregation by item is enough and no item-by-date cross join is needed.
    """
    period = get_trailing_period(lines, settings.window_months)
    x = F.col("x")
    recent_df = lines.filter(period.holds("order_date")).withColumn(
        "x", F.datediff("order_date", period.end)
    )
    trading_days_df = recent_df.select(x.cast("long")).distinct()
    n, sum_x, sum_xx = (
        v or 0 for v in trading_days_df.agg(F.count(x), F.sum(x), F.sum(x * x)).first()
    )

    item_sums_df = (
        recent_df.dropna(subset=key)
        .groupBy(key)
        .agg(total("sales").alias("sum_y"), total(F.col("sales") * x).alias("sum_xy"))
    )
    mean_y = safe_divide(F.col("sum_y"), F.lit(n))
    slope_numerator = n * F.col("sum_xy") - sum_x * F.col("sum_y")
    slope = F.col("slope")
    intercept = F.col("intercept")
    steps = F.sequence(F.lit(1), F.lit(settings.horizon_days))
    forecast_total = array_sum(
        steps, lambda step: F.greatest(intercept + slope * step, F.lit(0.0))
    )
    return (
        item_sums_df.withColumn(
            "slope",
            F.zeroifnull(
                safe_divide(slope_numerator, F.lit(float(n * sum_xx - sum_x**2)))
            ),
        )
        .withColumn("intercept", mean_y - slope * safe_divide(F.lit(sum_x), F.lit(n)))
        .select(
            key,
            intercept,
            slope,
            share(slope, mean_y).alias("daily_growth"),
            forecast_total.alias("forecast_total"),
        )
    )


def fit_robust_trend(
    lines: DataFrame,
    keys: Sequence[str] = REGION_AND_CATEGORY,
    window_months: int = DEFAULT_SETTINGS.window_months,
    min_days: int = 14,
) -> DataFrame:
    """Fit a least absolute deviations (LAD) trend per series, robust to promotions and outages.

    For a given slope, the optimal intercept is the median residual, and the resulting loss is
    convex in the slope. Bisection on the sign of its derivative therefore finds the optimum.
    """
    period = get_trailing_period(lines, window_months)
    point = F.struct(
        F.datediff("date", period.end).alias("x"),
        F.col("revenue").cast("double").alias("y"),
    )
    points = F.col("points")
    residuals = F.col("residuals")
    intercept = F.col("intercept")
    return (
        day_totals(lines, keys, period)
        .groupBy(*keys)
        .agg(
            F.count("*").cast("int").alias("n_days"),
            F.collect_list(point).alias("points"),
        )
        .filter(F.col("n_days") >= min_days)
        .withColumn("slope", _fit_lad_slope(points))
        .withColumn("residuals", _sort_by_residual(points, F.col("slope"))["residual"])
        .withColumn("intercept", residuals[F.shiftright("n_days", 1)])
        .withColumn(
            "mean_abs_error",
            array_mean(residuals, lambda residual: F.abs(residual - intercept)),
        )
        .select(*keys, "n_days", "intercept", "slope", "mean_abs_error")
    )


def _sort_by_residual(points: Column, slope: Column) -> Column:
    def with_residual(point: Column) -> Column:
        return F.struct(
            (point["y"] - slope * point["x"]).alias("residual"), point["x"].alias("x")
        )

    return F.sort_array(F.transform(points, with_residual))


def _fit_lad_slope(points: Column) -> Column:
    half_size = F.shiftright(F.size(points), 1)

    def is_slope_too_low(xs: Column) -> Column:
        """Check whether the points above the line have a larger sum of ``x`` than those below it."""
        return array_sum(F.slice(F.reverse(xs), 1, half_size)) > array_sum(
            F.slice(xs, 1, half_size)
        )

    def bisect_bounds(bounds: Column, _: Column) -> Column:
        low, high = bounds[0], bounds[1]
        midpoint = (low + high) / 2
        should_increase = let(
            _sort_by_residual(points, midpoint)["x"], is_slope_too_low
        )
        return F.when(should_increase, F.array(midpoint, high)).otherwise(
            F.array(low, midpoint)
        )

    max_slope = F.array_max(points["y"]) - F.array_min(points["y"])
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_BISECTION_STEPS)),
        F.array(-max_slope, max_slope),
        bisect_bounds,
        lambda bounds: (bounds[0] + bounds[1]) / 2,
    )
