"""Data for the four diagnostic charts used to review a forecast run."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.dates import month_start
from tillcast.functions.money import total, total_count
from tillcast.operators import reports
from tillcast.operators.dashboard import FORECAST_SERIES, REVENUE_SERIES, unpivot_series
from tillcast.sources.workspace import materialize


def build_chart_points(
    history: DataFrame, forecast: DataFrame, regions: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return one row per ``series`` and ``position``, with the point's ``label`` and ``amount``.

    The trend and region charts are built from the reports, so they cover the trailing window. The
    category and monthly volume charts share a single scan of the lines and cover the full history.
    """
    by_month = lines.groupBy(month_start("order_date").alias("date"), "category")
    monthly_totals = materialize(
        by_month.agg(total("sales").alias("sales"), F.count("*").alias("n_lines"))
    )
    monthly_volume = monthly_totals.groupBy("date").agg(
        total_count("n_lines").alias("order_count")
    )
    time_series = (
        unpivot_series(history, REVENUE_SERIES)
        .unionByName(unpivot_series(forecast, FORECAST_SERIES))
        .unionByName(unpivot_series(monthly_volume, {"monthly_orders": "order_count"}))
    )
    charts = [
        time_series.select(
            "series",
            F.row_number()
            .over(Window.partitionBy("series").orderBy("date"))
            .alias("position"),
            F.col("date").cast("string").alias("label"),
            F.col("value").alias("amount"),
        ),
        _build_bar_series(
            "category_sales",
            reports.compute_category_totals(monthly_totals),
            "category",
        ),
        _build_bar_series("region_sales", reports.rank_regions(regions), "region"),
    ]
    return reduce(DataFrame.unionByName, charts)


def _build_bar_series(series_name: str, ranked: DataFrame, label_col: str) -> DataFrame:
    return ranked.select(
        F.lit(series_name).alias("series"),
        "position",
        F.col(label_col).alias("label"),
        F.col("total_sales").alias("amount"),
    )
