"""Dashboard job: compute KPIs and chart series for every saved date range."""

from functools import partial

from pyspark.sql import DataFrame

from tillcast.operators import dashboard
from tillcast.plans.forecast import ReportFolder
from tillcast.session import run_concurrently
from tillcast.sources.files import join_path
from tillcast.sources.tables import save_table

_VIEWS = {
    "kpis": dashboard.kpis_by_range,
    "monthly_revenue": dashboard.monthly_revenue_by_range,
    "trend_series": dashboard.trend_series_by_range,
}


def write_dashboard(
    report_folder: ReportFolder, date_ranges: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Read the saved timeline and overwrite ``kpis``, ``monthly_revenue`` and ``trend_series``."""
    timeline = report_folder.read("timeline")

    def write_view(name: str) -> DataFrame:
        return save_table(
            _VIEWS[name](timeline, date_ranges), join_path(output_dir, name)
        )

    return dict(
        zip(
            _VIEWS,
            run_concurrently(
                report_folder.spark, [partial(write_view, name) for name in _VIEWS]
            ),
        )
    )
