"""Test physical plan properties that matter at scale, such as pushdown and shuffle and scan counts."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support.scans import with_row_counter
from tillcast.forecasting.allocation import customer_targets, forecast_by_product
from tillcast.functions.columns import alias_columns, record
from tillcast.operators import changes, cleaning, deliveries, reports, timeline
from tillcast.operators.charts import build_chart_points
from tillcast.operators.cube import sales_cube
from tillcast.operators.dimensions import extract_members
from tillcast.operators.enrichment import enrich
from tillcast.operators.partners import DateParsedExports
from tillcast.operators.quality import find_duplicate_bookings
from tillcast.plans.forecast import build_reports
from tillcast.plans.line_table import LineTable
from tillcast.queries.catalog import get_all_queries
from tillcast.scaling.refinement import fit_iteratively
from tillcast.sources.tables import load


@pytest.fixture
def table(spark, folders):
    return lambda name: load(spark, folders["small"], name)


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan_text):
    return len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE))


def test_daily_revenue_pushes_down_date_filter_and_prunes_columns(table, plan):
    plan_text = plan(timeline.daily_revenue(table("order_lines")))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(order_date,\d{4}-", plan_text
    )
    assert (
        "ReadSchema: struct<order_id:string,order_date:date,sales:decimal(18,2)>"
        in plan_text
    )


def test_cleaning_shuffles_once_and_parses_each_date_once(table, plan):
    plan_text = plan(cleaning.clean(table("raw_lines")))
    assert (count_shuffles(plan_text), plan_text.count(" as date)")) == (1, 2)


def test_parsing_and_enrichment_avoid_shuffles_and_python_udfs(table, plan):
    for df in (
        deliveries.parse_deliveries(table("export_files")),
        enrich(table("order_lines")),
    ):
        plan_text = plan(df)
        assert count_shuffles(plan_text) == 0 and "Python" not in plan_text


def test_rankings_apply_window_group_limit_before_shuffle(table, plan):
    latest_df = changes.get_latest_versions(
        changes.changes_to_versions(table("line_changes"))
    )
    for df in (reports.get_top_products(table("order_lines")), latest_df):
        assert re.search(r"row_number\(\), \d+, Partial", plan(df))


def test_reading_merged_table_does_not_shuffle(spark, table, plan, tmp_path):
    line_table = LineTable(spark, str(tmp_path))
    line_table.load(table("order_lines"))
    line_table.merge(table("line_changes"))
    assert count_shuffles(plan(line_table.lines())) == 0


def test_cube_avoids_windows_and_single_partition_exchanges(table, plan, monkeypatch):
    monkeypatch.setattr("tillcast.operators.cube.materialize", lambda df: df)
    plan_text = plan(sales_cube(table("order_lines")))
    assert "Window" not in plan_text and "SinglePartition" not in plan_text


def test_duplicate_detection_prefilters_by_hash(table, plan):
    assert re.search(
        r"(?s)Aggregate.*Join LeftSemi.*Scan parquet",
        plan(find_duplicate_bookings(table("order_lines"))),
    )


def test_distinct_values_query_prunes_unused_columns(spark, folders, plan, monkeypatch):
    monkeypatch.setattr("tillcast.scaling.ordered.materialize", lambda df, n_rows: df)
    assert "note" not in plan(
        get_all_queries()["distinct_values_sorted"](spark, folders["small"])
    )


class FourPassEstimator:
    """Stub estimator that sums all values on each of four passes."""

    def initial(self):
        return record(passes=F.lit(0), done=F.lit(False))

    def ranges(self, state):
        return [(F.lit(float("-inf")), F.lit(float("inf")))]

    def terms(self, state, value, frequency):
        return {"total": value * frequency}

    def update(self, state, sums):
        return record(passes=state["passes"] + 1, done=state["passes"] == 3)

    def max_passes(self, n_values):
        return F.lit(4)


def test_iterating_on_large_group_does_not_rescan_other_groups(spark, monkeypatch):
    monkeypatch.setattr("tillcast.scaling.refinement.MAX_VALUES_IN_ROW", 10)
    columns = alias_columns(
        key=F.greatest("id", F.lit(49)),
        value=F.col("id").cast("double"),
        frequency=F.lit(1),
    )
    value_counts, rows_scanned = with_row_counter(
        spark.range(100, numPartitions=2).select(*columns)
    )
    states = fit_iteratively(value_counts, "key", FourPassEstimator()).collect()
    assert [row.state.passes for row in states] == [4] * 51
    # Three scans: one to compute group sizes, one to select the large groups and one to select the small groups.
    assert rows_scanned.value == 3 * 100


@pytest.mark.parametrize("allocate", [forecast_by_product, customer_targets])
def test_allocation_scans_once_for_anchor_date_and_once_for_window(table, allocate):
    lines, rows_scanned = with_row_counter(table("order_lines"))
    allocate(lines).collect()
    assert rows_scanned.value == 2 * table("order_lines").count()


def test_charts_scan_order_lines_once(table):
    report_dfs = build_reports(table("order_lines"))
    lines, rows_scanned = with_row_counter(table("order_lines"))
    build_chart_points(
        report_dfs["history"],
        report_dfs["forecast"],
        report_dfs["region_summary"],
        lines,
    ).collect()
    assert rows_scanned.value == table("order_lines").count()


def test_dimension_member_extraction_shuffles_once_without_sorting(table, plan):
    plan_text = plan(extract_members(table("order_lines")))
    assert count_shuffles(plan_text) == 1 and "Sort" not in plan_text


def test_partner_exports_shuffle_once_on_composite_key(table, plan):
    plan_text = plan(DateParsedExports(table("partner_lines")).count_copies())
    assert count_shuffles(plan_text) == 1 and re.search(
        r"hashpartitioning\(export_id#\d+L, row_id", plan_text
    )


@pytest.mark.parametrize(
    "name",
    [
        "calendar_moving_average",
        "dashboard_trend_series",
        "fitted_trend_forecast",
        "forecast_revisions",
        "rolling_forecast_backtest",
        "unshipped_backlog",
    ],
)
def test_date_spines_avoid_cross_joins(spark, folders, plan, name):
    plan_text = plan(get_all_queries()[name](spark, folders["small"]))
    assert not re.search("CartesianProduct|NestedLoop|Python", plan_text)
