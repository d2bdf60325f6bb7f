"""Forecast job: turn sales lines into the five report tables that a reporting tool loads."""

import logging
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast import schemas
from tillcast.forecasting import scenarios
from tillcast.operators import reports, timeline
from tillcast.operators.series import get_date_bounds, day_totals, get_trailing_period
from tillcast.session import run_concurrently
from tillcast.settings import DEFAULT_SETTINGS, ForecastSettings
from tillcast.sources.csv_files import read_csv, write_ordered_csv
from tillcast.sources.files import join_path, require_input
from tillcast.sources.inputs import CSV, is_parquet, read_sales_lines
from tillcast.sources.tables import read_table, save_table
from tillcast.sources.warehouse import Warehouse
from tillcast.sources.workspace import materialize

log = logging.getLogger(__name__)


class ReportLayout(NamedTuple):
    """The schema and sort order of a saved report."""

    schema: StructType
    order_by: tuple[str, ...]


REPORTS = {
    "history": ReportLayout(schemas.HISTORY, ("date",)),
    "forecast": ReportLayout(schemas.FORECAST, ("date",)),
    "timeline": ReportLayout(schemas.TIMELINE, ("date",)),
    "monthly_category_sales": ReportLayout(
        schemas.MONTHLY_CATEGORY_SALES, ("month_year", "category")
    ),
    "region_summary": ReportLayout(schemas.REGION_SUMMARY, ("region",)),
}
SUMMARY = "forecast_summary"

_LAYOUTS = REPORTS | {SUMMARY: ReportLayout(schemas.FORECAST_SUMMARY, ("window_end",))}


class ReportFolder(NamedTuple):
    """A directory that holds the five reports, each in a subfolder named after it."""

    spark: SparkSession
    path: str
    file_format: str = CSV

    def write(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the given reports."""
        run_concurrently(
            self.spark, [partial(self._write, *item) for item in tables.items()]
        )

    def read(self, name: str) -> DataFrame:
        """Read a report with its declared schema, raising an error if it is missing."""
        path = require_input(
            self.spark, join_path(self.path, name), f"the report {name}"
        )
        reader = read_table if is_parquet(path, self.file_format) else read_csv
        return reader(self.spark, path, _LAYOUTS[name].schema)

    def _write(self, name: str, table: DataFrame) -> None:
        path = join_path(self.path, name)
        layout = _LAYOUTS[name]
        report = schemas.require_schema(table, layout.schema, name).select(
            *layout.schema.names
        )
        if is_parquet(path, self.file_format):
            save_table(report, path)
        else:
            write_ordered_csv(report, path, layout.order_by)


def run_forecast(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    settings: ForecastSettings = DEFAULT_SETTINGS,
    input_format: str | None = None,
    output_format: str = CSV,
    with_summary: bool = False,
) -> ReportFolder:
    """Forecast from the sales lines at ``input_path`` and overwrite the five reports and, optionally, ``SUMMARY``."""
    lines = read_sales_lines(spark, input_path, input_format)
    folder = ReportFolder(spark, output_dir, output_format)
    folder.write(build_reports(lines, settings, with_summary))
    return folder


def build_reports(
    lines: DataFrame,
    settings: ForecastSettings = DEFAULT_SETTINGS,
    with_summary: bool = False,
) -> dict[str, DataFrame]:
    """Build the five reports from a single scan of the window, aggregated by date, region and category."""
    schemas.require_schema(lines, schemas.SALES_LINES, "the sales table")
    period = get_trailing_period(lines, settings.window_months)
    totals = materialize(day_totals(lines, schemas.REGION_AND_CATEGORY, period))
    combined = materialize(
        timeline.build_timeline_from_daily(
            timeline.aggregate_daily_revenue(totals), settings
        )
    )
    history, forecast = timeline.split_timeline(combined)
    summary = (
        {SUMMARY: timeline.summarize_totals(totals, period, settings)}
        if with_summary
        else {}
    )
    return summary | {
        "history": history.select(*schemas.HISTORY.names),
        "forecast": forecast.select(*schemas.FORECAST.names),
        "timeline": combined,
        "monthly_category_sales": reports.monthly_category_sales(totals),
        "region_summary": reports.region_summary(totals),
    }


def run_scenarios(lines: DataFrame, settings: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``timelines`` with one timeline per valid settings row and ``refused`` with the invalid rows."""
    rejected_path = join_path(output_dir, "refused")
    if n_rejected := save_table(
        scenarios.get_rejected_settings(settings), rejected_path
    ).count():
        log.warning(
            "%d forecast settings were refused; see %s", n_rejected, rejected_path
        )
    return save_table(
        scenarios.build_scenario_timelines(lines, settings),
        join_path(output_dir, "timelines"),
    )


def build_warehouse_timeline(
    warehouse: Warehouse, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the timeline from warehouse sales, joining only recent orders when possible.

    The anchor date is known only after the joins, since the latest orders may have no valid lines.
    The first attempt reads one extra month to allow for an earlier anchor. If that doesn't cover
    the trailing window, it falls back to joining all orders.
    """
    months = settings.window_months
    cutoff_date = F.add_months(
        get_date_bounds(warehouse.order_dates()).end, -months - 1
    )
    totals = materialize(day_totals(warehouse.since(cutoff_date).sales_lines()))
    if not totals.agg(F.add_months(F.max("date"), -months) >= cutoff_date).first()[0]:
        totals = materialize(day_totals(warehouse.sales_lines()))
    return timeline.timeline_of_totals(totals, settings)
