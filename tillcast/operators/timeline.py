"""The revenue timeline: recent daily revenue, its moving average, and a growth forecast.

With ``keys``, each function handles one series per key in parallel. Forecasts start from the anchor
date: the latest date in the whole table, or in each series if ``own_anchors`` is set.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast import schemas
from tillcast.functions.dates import Period
from tillcast.functions.money import exact_mean, grown, round_cents, total, total_count
from tillcast.operators.series import (
    day_totals,
    get_trailing_period,
    filter_trailing_window,
)
from tillcast.settings import DEFAULT_SETTINGS, ForecastSettings
from tillcast.sources.workspace import materialize

HISTORICAL = "Historical"
FORECAST = "Forecast"


def is_historical() -> Column:
    """Return whether a timeline row is historical. Any other ``data_type``, including null, is a forecast."""
    return F.col("data_type").eqNullSafe(HISTORICAL)


def aggregate_daily_revenue(totals: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Roll up daily totals of any finer grain to ``actual_revenue`` and ``order_count`` per date."""
    return totals.groupBy(*keys, "date").agg(
        total("revenue").alias("actual_revenue"),
        total_count("order_count").alias("order_count"),
    )


def daily_revenue(
    lines: DataFrame,
    months: int = DEFAULT_SETTINGS.window_months,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute revenue per date in the trailing window. ``order_count`` counts lines with an order id."""
    return aggregate_daily_revenue(
        day_totals(lines, keys, get_trailing_period(lines, months)), keys
    )


def with_rolling_average(
    daily: DataFrame,
    window_size: int = DEFAULT_SETTINGS.rolling_rows,
    keys: Sequence[str] = (),
    min_periods: int = 1,
) -> DataFrame:
    """Add ``rolling_7d_avg``, the mean of the last ``window_size`` trading days, without filling gaps."""
    rolling_window = (
        Window.partitionBy(*keys)
        .orderBy("date")
        .rowsBetween(1 - window_size, Window.currentRow)
    )
    n_days = F.count("actual_revenue").over(rolling_window)
    mean = F.try_divide(
        F.sum("actual_revenue").over(rolling_window).cast("double"), n_days
    )
    return daily.withColumn(
        "rolling_7d_avg", F.when(n_days >= min_periods, round_cents(mean))
    )


def tag_history(smoothed: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Build the history report: tag smoothed daily revenue as historical and add a null forecast column."""
    constant_cols = {
        "data_type": F.lit(HISTORICAL),
        "forecast_revenue": F.lit(None).cast(schemas.TOTAL),
    }
    return smoothed.withColumns(constant_cols).select(*keys, *schemas.HISTORY.names)


def compute_daily_baseline(
    daily: DataFrame, keys: Sequence[str] = (), own_anchors: bool = False
) -> DataFrame:
    """Compute the anchor date and the unrounded mean revenue and order count over days with sales lines."""
    baseline = daily.groupBy(*keys).agg(
        F.max("date").alias("anchor_date"),
        exact_mean("actual_revenue").alias("avg_daily_revenue"),
        exact_mean("order_count").alias("avg_daily_orders"),
    )
    if keys and not own_anchors:
        return baseline.withColumn("anchor_date", daily.agg(F.max("date")).scalar())
    return baseline.filter(F.col("anchor_date").isNotNull())


def explode_future_dates(
    df: DataFrame,
    horizon: Column | int = DEFAULT_SETTINGS.horizon_days,
    anchor: Column | str = "anchor_date",
) -> DataFrame:
    """Explode each row into one row per ``step`` from 1 to the horizon, with its future ``date``."""
    horizon = F.lit(horizon)
    steps = F.when(horizon >= 1, F.sequence(F.lit(1), horizon))
    return df.withColumn("step", F.explode(steps)).withColumn(
        "date", F.date_add(anchor, "step")
    )


def linear_growth_forecast(
    daily: DataFrame,
    horizon: Column | int = DEFAULT_SETTINGS.horizon_days,
    daily_growth: Column | float = DEFAULT_SETTINGS.daily_growth,
    keys: Sequence[str] = (),
    own_anchors: bool = False,
) -> DataFrame:
    """Build the forecast report by growing mean daily revenue linearly for each day after the anchor."""
    revenue = round_cents(
        grown(F.col("avg_daily_revenue"), F.col("step"), daily_growth)
    )
    return explode_future_dates(
        compute_daily_baseline(daily, keys, own_anchors), horizon
    ).select(
        *keys,
        "date",
        revenue.alias("forecast_revenue"),
        F.lit(FORECAST).alias("data_type")
    )


def combine_timeline(
    history: DataFrame, forecast: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Union history and forecast, filling the measures missing from either with null."""
    combined = history.unionByName(forecast, allowMissingColumns=True)
    return combined.select(*keys, *schemas.TIMELINE.names)


def split_timeline(timeline: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a timeline into historical rows and forecast rows."""
    return timeline.filter(is_historical()), timeline.filter(~is_historical())


def sort_timeline(timeline: DataFrame) -> DataFrame:
    """Sort a single-series timeline by date and add the row number as ``position``."""
    date_window = Window.orderBy(F.asc_nulls_last("date"))
    return timeline.withColumn("position", F.row_number().over(date_window)).orderBy(
        "position"
    )


def build_timeline_from_daily(
    daily: DataFrame,
    settings: ForecastSettings = DEFAULT_SETTINGS,
    keys: Sequence[str] = (),
    own_anchors: bool = False,
) -> DataFrame:
    """Build the timeline from a window's daily revenue. ``daily`` is read twice and should be materialized."""
    history = tag_history(
        with_rolling_average(daily, settings.rolling_rows, keys), keys
    )
    forecast = linear_growth_forecast(
        daily, settings.horizon_days, settings.daily_growth, keys, own_anchors
    )
    return combine_timeline(history, forecast, keys)


def timeline_of_totals(
    totals: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the timeline from stored or materialized daily totals, which may start before the window."""
    recent_totals = filter_trailing_window(totals, settings.window_months, "date")
    return build_timeline_from_daily(aggregate_daily_revenue(recent_totals), settings)


def build_revenue_timeline(
    lines: DataFrame,
    settings: ForecastSettings = DEFAULT_SETTINGS,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Build the timeline from sales lines with a single scan of the trailing window."""
    daily = materialize(daily_revenue(lines, settings.window_months, keys))
    return build_timeline_from_daily(daily, settings, keys)


def forecast_summary(
    lines: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the summary metrics of a forecast run. Returns no rows for empty input."""
    period = get_trailing_period(lines, settings.window_months)
    return summarize_totals(day_totals(lines, period=period), period, settings)


def summarize_totals(
    totals: DataFrame,
    period: Period,
    settings: ForecastSettings = DEFAULT_SETTINGS,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute forecast summary metrics from the period's daily totals of any grain.

    The bounds of ``period`` may be aggregate expressions over ``date``.
    """
    sum_exprs = (
        F.sum(name).alias(name) for name in ("n_lines", "revenue", "order_count")
    )
    daily = totals.groupBy(*keys, "date").agg(*sum_exprs)
    baseline = daily.groupBy(*keys).agg(
        period.start.alias("window_start"),
        period.end.alias("window_end"),
        total_count("n_lines").alias("n_rows"),
        F.count("*").cast("int").alias("n_days"),
        exact_mean("revenue").alias("avg_daily_revenue"),
        exact_mean("order_count").alias("avg_daily_orders"),
    )
    revenue = round_cents(
        grown(F.col("avg_daily_revenue"), F.col("step"), settings.daily_growth)
    )
    return (
        explode_future_dates(
            baseline.filter(F.col("n_days") > 0), settings.horizon_days, "window_end"
        )
        .groupBy(*baseline.columns)
        .agg(
            F.min_by(revenue, "step").alias("first_day"),
            F.max_by(revenue, "step").alias("last_day"),
            total(revenue).alias("total_projected"),
        )
    )
