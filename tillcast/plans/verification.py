"""Verification jobs that validate saved reports before a reporting tool loads them."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.errors import DataQualityError
from tillcast.functions.money import total, total_count
from tillcast.operators.charts import build_chart_points
from tillcast.operators.series import filter_trailing_window
from tillcast.operators.timeline import is_historical
from tillcast.plans.forecast import REPORTS, ReportFolder
from tillcast.settings import DEFAULT_SETTINGS, ForecastSettings
from tillcast.sources.tables import save_table
from tillcast.sources.workspace import materialize


def write_chart_data(
    report_folder: ReportFolder, lines: DataFrame, path: str
) -> DataFrame:
    """Save the data points of the four validation charts as one table. Fail if a report is missing."""
    history, forecast, regions = map(
        report_folder.read, ("history", "forecast", "region_summary")
    )
    return save_table(build_chart_points(history, forecast, regions, lines), path)


def reconcile(
    report_folder: ReportFolder,
    lines: DataFrame,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return row counts and totals for the trailing window and saved reports, and whether their sales match."""
    reports = {name: report_folder.read(name) for name in REPORTS}
    reports["window_lines"] = filter_trailing_window(lines, settings.window_months)

    def summarize_report(
        name: str, amount_column: str, order_count: Column
    ) -> DataFrame:
        return reports[name].agg(
            F.lit(name).alias("report"),
            F.count("*").alias("n_rows"),
            total(amount_column).alias("total_sales"),
            order_count.alias("order_count"),
        )

    summaries = [
        summarize_report("window_lines", "sales", F.count("*")),
        summarize_report("history", "actual_revenue", total_count("order_count")),
        summarize_report("timeline", "actual_revenue", total_count("order_count")),
        summarize_report(
            "monthly_category_sales", "monthly_sales", F.lit(None).cast("long")
        ),
        summarize_report("region_summary", "total_sales", total_count("order_count")),
    ]
    reconciliation = materialize(reduce(DataFrame.unionByName, summaries))
    expected_sales = (
        reconciliation.filter(F.col("report") == "window_lines")
        .select("total_sales")
        .scalar()
    )
    return reconciliation.withColumn("agrees", F.col("total_sales") == expected_sales)


def validate_reports(
    report_folder: ReportFolder,
    lines: DataFrame,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the reconciliation, or raise on a missing report, mismatched total or invalid forecast."""
    reconciliation = reconcile(report_folder, lines, settings)
    mismatched = reconciliation.agg(
        F.sort_array(F.collect_list(F.when(~F.col("agrees"), F.col("report"))))
    )
    errors = [
        f"{name} disagrees with the sales lines" for name in mismatched.first()[0]
    ]
    history_and_forecast = report_folder.read("history").unionByName(
        report_folder.read("forecast"), allowMissingColumns=True
    )
    for name, df in {
        "forecast": history_and_forecast,
        "timeline": report_folder.read("timeline"),
    }.items():
        if not _forecast_follows_history(df, settings.horizon_days):
            errors.append(
                f"{name} lacks {settings.horizon_days} consecutive days after the history"
            )
    if errors:
        raise DataQualityError(
            f"the reports in {report_folder.path} are unsound: {'; '.join(errors)}"
        )
    return reconciliation


def _forecast_follows_history(timeline: DataFrame, horizon_days: int) -> bool:
    is_forecast = ~is_historical()
    date = F.col("date")
    history_end = F.max(F.when(~is_forecast, date))
    forecast_dates = F.sort_array(
        F.collect_set(F.when(is_forecast & F.col("forecast_revenue").isNotNull(), date))
    )
    expected_dates = F.sequence(
        F.date_add(history_end, 1), F.date_add(history_end, horizon_days)
    )
    n_rows = F.count_if(is_forecast)
    is_valid = F.when(history_end.isNull(), n_rows == 0).otherwise(
        (forecast_dates == expected_dates) & (n_rows == horizon_days)
    )
    return timeline.agg(is_valid).first()[0]
