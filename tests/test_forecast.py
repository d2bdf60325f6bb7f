"""Test the forecast, dashboard, verification and publishing jobs against hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, rows_of
from tests.support.datasets import make_dataframe, line
from tillcast import ForecastSettings
from tillcast.errors import DataQualityError, MissingInputError, SchemaError
from tillcast.operators import dashboard, timeline
from tillcast.plans.forecast import REPORTS, ReportFolder, build_reports, run_scenarios
from tillcast.plans.publishing import publish_enriched
from tillcast.plans.verification import validate_reports, write_chart_data
from tillcast.sources.tables import load

# The first day lies just outside the window, whose start is clamped from 31 to 28 February.
DAYS = ("02-27", "02-28", "03-01", "03-05", "05-10", "08-01", "08-02", "08-30", "08-31")
SALES = (999, 100, 200, 300, 400, 500, 600, 700, 800)


@pytest.fixture
def lines(spark):
    rows = [
        line(n, f"2021-{day}", sales) for n, (day, sales) in enumerate(zip(DAYS, SALES))
    ]
    return make_dataframe(spark, "order_lines", rows)


@pytest.fixture
def saved(spark, lines, tmp_path):
    report_folder = ReportFolder(spark, str(tmp_path))
    report_folder.write(build_reports(lines))
    return report_folder


def test_rolling_average_is_row_based_and_growth_is_linear(lines):
    rows = timeline.sort_timeline(timeline.build_revenue_timeline(lines)).collect()
    history, forecast = rows[:8], rows[8:]
    assert [row.rolling_7d_avg for row in history] == [
        100,
        150,
        200,
        250,
        300,
        350,
        400,
        500,
    ]
    assert (forecast[0].date, forecast[0].forecast_revenue) == (
        date(2021, 9, 1),
        Decimal("450.15"),
    )
    assert (forecast[59].date, forecast[59].forecast_revenue) == (
        date(2021, 10, 30),
        Decimal("458.91"),
    )
    assert sum(row.forecast_revenue for row in forecast) == Decimal("27271.75")


def test_custom_forecast_settings(lines):
    rows = (
        timeline.build_revenue_timeline(lines, ForecastSettings(1, 2, 2, -0.1))
        .orderBy("date")
        .collect()
    )
    assert [row.rolling_7d_avg or row.forecast_revenue for row in rows] == [
        500,
        550,
        650,
        750,
        585,
        520,
    ]
    smoothed_df = timeline.with_rolling_average(
        timeline.daily_revenue(lines), min_periods=7
    ).orderBy("date")
    assert [row.rolling_7d_avg for row in smoothed_df.collect()] == [None] * 6 + [
        400,
        500,
    ]


def test_reports_are_single_sorted_files_overwritten_on_rerun(saved, lines, tmp_path):
    def read_csv_lines(name):
        (file,) = (tmp_path / name).glob("*.csv")
        return file.read_text().splitlines()

    assert read_csv_lines("history")[:2] == [
        "date,actual_revenue,order_count,rolling_7d_avg,data_type,forecast_revenue",
        "2021-02-28,100.00,1,100.00,Historical,",
    ]
    assert read_csv_lines("forecast")[:2] == [
        "date,forecast_revenue,data_type",
        "2021-09-01,450.15,Forecast",
    ]
    assert read_csv_lines("timeline")[1:] == sorted(read_csv_lines("timeline")[1:])
    assert [row[:3] for row in read_csv_lines("monthly_category_sales")[1:]] == [
        "Aug",
        "Feb",
        "Mar",
        "May",
    ]
    assert read_csv_lines("region_summary")[1:] == ["North,3600.00,8,450.00"]

    saved.write(build_reports(lines.filter("line_id = 0")))
    assert [len(read_csv_lines(name)) - 1 for name in REPORTS] == [1, 60, 61, 1, 1]


def test_parquet_reports_match_csv_reports(spark, saved, lines, tmp_path):
    parquet_reports = ReportFolder(spark, str(tmp_path / "other"), "parquet")
    parquet_reports.write(build_reports(lines))
    for name in REPORTS:
        assert_same_rows(parquet_reports.read(name), saved.read(name))


def test_build_reports_validates_input_schema(lines):
    with pytest.raises(SchemaError, match="lacks region"):
        build_reports(lines.drop("region"))
    with pytest.raises(SchemaError, match="sales is double"):
        build_reports(lines.withColumn("sales", F.col("sales").cast("double")))


def test_date_filter_applies_to_history_but_not_forecast(spark, saved):
    def get_kpis(start, end):
        date_range_df = dashboard.create_date_range_df(spark, start, end)
        return dashboard.kpis_by_range(saved.read("timeline"), date_range_df).first()

    august = (date(2021, 8, 1), date(2021, 8, 31))
    september = (date(2021, 9, 1), date(2021, 9, 30))
    assert get_kpis(*august)[-4:] == ("$2,600", "$650", "4", "$27,272")
    assert get_kpis(*september)[-4:] == ("$0", "N/A", "0", "$27,272")
    assert get_kpis(august[0], None).total_revenue == 3600

    series_counts_df = (
        dashboard.build_revenue_trend_series(saved.read("timeline"), *august)
        .groupBy("series")
        .count()
    )
    assert rows_of(series_counts_df) == [
        ("daily_revenue", 4),
        ("forecast", 60),
        ("moving_average", 4),
    ]
    assert (
        dashboard.get_daily_order_volume(saved.read("timeline"), *august).count() == 4
    )


def test_null_data_type_is_treated_as_forecast(spark, saved):
    null_type_df = saved.read("timeline").replace("Forecast", None, "data_type")
    assert [df.count() for df in timeline.split_timeline(null_type_df)] == [8, 60]
    kpis = dashboard.kpis_by_range(
        null_type_df, dashboard.create_date_range_df(spark)
    ).first()
    assert kpis.forecast_label == "$27,272"


def test_verification_fails_on_missing_report(spark, lines, tmp_path):
    incomplete_reports = ReportFolder(spark, str(tmp_path))
    incomplete_reports.write(
        {name: df for name, df in build_reports(lines).items() if name != "forecast"}
    )
    with pytest.raises(MissingInputError, match="report forecast is absent"):
        validate_reports(incomplete_reports, lines)
    with pytest.raises(MissingInputError, match="report forecast is absent"):
        write_chart_data(incomplete_reports, lines, str(tmp_path / "charts"))


def test_verification_detects_stale_report_and_forecast_gap(saved, lines):
    assert all(row.agrees for row in validate_reports(saved, lines).collect())
    stale_reports = build_reports(lines.filter("line_id <> 4"))
    incomplete_forecast_df = stale_reports["forecast"].filter("date <> '2021-09-15'")
    saved.write(
        {
            "region_summary": stale_reports["region_summary"],
            "forecast": incomplete_forecast_df,
        }
    )
    with pytest.raises(
        DataQualityError, match="region_summary disagrees.*forecast lacks 60"
    ):
        validate_reports(saved, lines)


def test_rejected_settings_are_reported(spark, lines, folders, tmp_path):
    run_scenarios(
        lines, load(spark, folders["awkward"], "forecast_settings"), str(tmp_path)
    )
    rejected_rows = (
        spark.read.parquet(str(tmp_path / "refused")).orderBy("setting_id").collect()
    )
    invalid_fields = [
        "window_months",
        "rolling_rows",
        "horizon_days",
        "daily_growth",
        "daily_growth",
    ]
    assert [row.refusal.split()[0] for row in rejected_rows] == invalid_fields


def test_republishing_overwrites_only_target_month_partition(lines, tmp_path):
    publish_enriched(lines, str(tmp_path))
    other_month_files = set(tmp_path.glob("year=2021/month_num=[258]/*.parquet"))
    zero_sales_df = lines.withColumn("sales", F.lit(0).cast("decimal(18,2)")).filter(
        "line_id <> 2"
    )

    published_df = publish_enriched(
        zero_sales_df, str(tmp_path), month=date(2021, 3, 20)
    ).orderBy("line_id")
    assert [row.sales for row in published_df.collect()] == [
        999,
        100,
        0,
        400,
        500,
        600,
        700,
        800,
    ]
    assert len(other_month_files) >= 3 and other_month_files == set(
        tmp_path.glob("year=2021/month_num=[258]/*.parquet")
    )

    without_may_df = publish_enriched(
        lines.filter("line_id <> 4"), str(tmp_path), month=date(2021, 5, 1)
    )
    assert sorted(row.line_id for row in without_may_df.collect()) == [
        0,
        1,
        3,
        5,
        6,
        7,
        8,
    ]
