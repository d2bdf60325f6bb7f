"""Revenue dashboard datasets for a single date range or a table of saved ranges.

Date filters apply only to the history. They don't change the forecast or the precomputed moving average.
"""

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.columns import alias_columns
from tillcast.functions.dates import Period, month_key
from tillcast.functions.money import (
    count_label,
    dollar_label,
    exact_mean,
    total,
    total_count,
)
from tillcast.operators.series import get_date_bounds
from tillcast.operators.timeline import split_timeline
from tillcast.schemas import TOTAL

REVENUE_SERIES = {"daily_revenue": "actual_revenue", "moving_average": "rolling_7d_avg"}
ORDER_SERIES = {"daily_orders": "order_count"}
FORECAST_SERIES = {"forecast": "forecast_revenue"}

Date = datetime.date | None


def filter_date_range(
    history: DataFrame, start: Date = None, end: Date = None
) -> DataFrame:
    """Keep rows from ``start`` to ``end`` inclusive, or all rows if either bound is missing."""
    if start is None or end is None:
        return history
    return history.filter(F.col("date").between(start, end))


def monthly_revenue(history: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate daily revenue by ``yyyy-MM`` month."""
    return history.groupBy(*keys, month_key("date").alias("month")).agg(
        total("actual_revenue").alias("actual_revenue")
    )


def get_daily_order_volume(
    timeline: DataFrame, start: Date = None, end: Date = None
) -> DataFrame:
    """Return daily order counts for the filtered history."""
    history, _ = split_timeline(timeline)
    return filter_date_range(history, start, end).select("date", "order_count")


def unpivot_series(
    df: DataFrame, series_cols: Mapping[str, str], keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the given timeline measures to long format: ``series``, ``date`` and ``value``."""
    measures = [
        F.col(measure).cast(TOTAL).alias(name) for name, measure in series_cols.items()
    ]
    unpivoted = df.unpivot([*keys, "date"], measures, "series", "value")
    return unpivoted.select(*keys, "series", "date", "value")


def build_revenue_trend_series(
    timeline: DataFrame, start: Date = None, end: Date = None
) -> DataFrame:
    """Build the trend chart series, with the ``boundary_date`` after which the forecast begins."""
    history, forecast = split_timeline(timeline)
    return (
        unpivot_series(filter_date_range(history, start, end), REVENUE_SERIES)
        .unionByName(unpivot_series(forecast, FORECAST_SERIES))
        .withColumn("boundary_date", history.agg(F.max("date")).scalar())
    )


def create_date_range_df(
    spark: SparkSession, start: Date = None, end: Date = None
) -> DataFrame:
    """Create a one-row DataFrame for a date range, using the schema of the saved ranges."""
    bounds = alias_columns(
        start_date=F.lit(start).cast("date"), end_date=F.lit(end).cast("date")
    )
    return spark.range(1, numPartitions=1).select(
        F.col("id").alias("range_id"), *bounds
    )


def filter_history_by_ranges(timeline: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the historical rows in each date range, tagged with its ``range_id``."""
    history, _ = split_timeline(timeline)
    return _join_date_ranges(
        history, ranges, _resolve_date_range(get_date_bounds(history, "date"))
    )


def kpis_by_range(timeline: DataFrame, ranges: DataFrame) -> DataFrame:
    """Compute the four KPIs, their display labels and the selectable date bounds for each date range."""
    history, forecast = split_timeline(timeline)
    kpis = (
        _join_date_ranges(
            history,
            ranges,
            _resolve_date_range(get_date_bounds(history, "date")),
            "left",
        )
        .groupBy("range_id")
        .agg(
            total("actual_revenue").alias("total_revenue"),
            exact_mean("actual_revenue").alias("avg_daily_revenue"),
            total_count("order_count").alias("total_orders"),
        )
    )
    return kpis.withColumns(
        {
            "forecast_total": forecast.agg(
                F.sum("forecast_revenue").cast(TOTAL)
            ).scalar(),
            "min_date": timeline.agg(F.min("date")).scalar(),
            "max_date": timeline.agg(F.max("date")).scalar(),
        }
    ).withColumns(
        {
            "revenue_label": dollar_label(F.col("total_revenue")),
            "average_label": dollar_label(F.col("avg_daily_revenue")),
            "orders_label": count_label(F.col("total_orders")),
            "forecast_label": dollar_label(F.col("forecast_total")),
        }
    )


def monthly_revenue_by_range(timeline: DataFrame, ranges: DataFrame) -> DataFrame:
    """Compute historical monthly revenue for each date range."""
    return monthly_revenue(filter_history_by_ranges(timeline, ranges), ["range_id"])


def trend_series_by_range(timeline: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return revenue, moving average, order volume and forecast in long format for each date range."""
    history, forecast = split_timeline(timeline)
    history_bounds = get_date_bounds(history, "date")
    history_by_range = _join_date_ranges(
        history, ranges, _resolve_date_range(history_bounds)
    )
    forecast_by_range = _join_date_ranges(
        forecast, ranges, get_date_bounds(forecast, "date")
    )
    return (
        unpivot_series(history_by_range, REVENUE_SERIES | ORDER_SERIES, ["range_id"])
        .unionByName(unpivot_series(forecast_by_range, FORECAST_SERIES, ["range_id"]))
        .withColumn("boundary_date", history_bounds.end)
    )


def _resolve_date_range(available_period: Period) -> Period:
    """Clamp a saved range to the available period, or use the whole period if either bound is null."""

    def get_bound(name: str) -> Column:
        return F.when(
            F.col("start_date").isNotNull() & F.col("end_date").isNotNull(), F.col(name)
        )

    return Period(get_bound("start_date"), get_bound("end_date")).within(
        available_period
    )


def _join_date_ranges(
    df: DataFrame, ranges: DataFrame, period: Period, how: str = "inner"
) -> DataFrame:
    """Join rows to date ranges, exploding each range into dates to use an equi-join instead of a nested loop."""
    range_dates = ranges.select(
        "range_id", F.explode_outer(period.dates()).alias("date")
    )
    return range_dates.join(df, "date", how)
