"""End-to-end tests for every CLI subcommand."""

import json
from pathlib import Path

import pytest

from tests.support.datasets import (
    change,
    csv_text,
    line,
    make_raw_row,
    write_parquet_file,
)
from tillcast.cli import main
from tillcast.sources.tables import table_path

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def run(capsys):
    def run_command(*args):
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run_command


def test_raw_csv_to_dashboard(run, tmp_path):
    export_path = tmp_path / "export.csv"
    clean_dir = tmp_path / "cleaned" / "clean"
    reports_dir = tmp_path / "reports"
    rows = [
        make_raw_row(1, sales="1200"),
        make_raw_row(2, order_date="5/4/2021", sales="34.5"),
        make_raw_row(3, region=""),
    ]
    export_path.write_text(csv_text(rows))

    assert "1200.00" in run("inspect", export_path, tmp_path / "profile")
    assert "incomplete" in run("rejects", export_path, tmp_path / "rejects")
    assert "$1,234.50" in run("clean", export_path, tmp_path / "cleaned", "--strict")
    assert "$6,172" in run(
        "forecast", clean_dir, reports_dir, "--horizon-days", 10, "--daily-growth", 0
    )
    assert (
        "617.25,617.25,6172.50"
        in next(reports_dir.glob("forecast_summary/*.csv")).read_text()
    )
    assert "false" not in run(
        "verify", clean_dir, reports_dir, tmp_path / "charts", "--horizon-days", 10
    )
    assert "$34|" in run(
        "dashboard",
        reports_dir,
        tmp_path / "views",
        "--start=2021-04-04",
        "--end=2021-04-30",
    )


def test_export_commands_support_date_inference(run, tmp_path):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    (landing_dir / "a.csv").write_text(
        csv_text([make_raw_row(1, order_date="2021/04/13")]) + "," * 14
    )
    assert "2021-04-13" in run(
        "inspect", landing_dir, tmp_path / "profile", "--infer-dates", "--no-multiline"
    )
    rejects_output = run("rejects", landing_dir, tmp_path / "rejects", "--infer-dates")
    assert "too_many_fields" in rejects_output and "bad_date" not in rejects_output
    assert (
        json.loads(run("run", landing_dir, tmp_path / "store", "--infer-dates"))[
            "stages"
        ]["cleaning"]["rows_out"]
        == 1
    )


def test_landing_directory_to_reports(run, spark, tmp_path):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    (landing_dir / "a.csv").write_text(csv_text([make_raw_row(1)]))
    (landing_dir / "b.csv").write_text("Sales\n1\n")
    assert "missing_columns" in run("ingest", landing_dir, tmp_path / "raw")

    run("load", landing_dir, tmp_path / "table")
    (landing_dir / "c.csv").write_text(csv_text([make_raw_row(1), make_raw_row(2)]))
    run("load", landing_dir, tmp_path / "table")
    assert (
        spark.read.parquet(*run("locate", tmp_path / "table", "clean").split()).count()
        == 2
    )

    result = json.loads(run("run", landing_dir, tmp_path / "store"))
    (history_path,) = Path(result["reports"], "history").glob("*.csv")
    assert "2021-04-03,20.00,2" in history_path.read_text()


def test_batch_and_streaming_cdc_commands(run, spark, tmp_path):
    lines_dir = tmp_path / "lines"
    changes_dir = tmp_path / "changes"
    for folder in (lines_dir, changes_dir):
        folder.mkdir()
    write_parquet_file(lines_dir / "a.parquet", "order_lines", [line(1, "2024-01-10")])
    write_parquet_file(
        changes_dir / "a.parquet",
        "line_changes",
        [change(1, 1, "2024-01-20", sales=77)],
    )

    def read_first_row(store_name, table_name):
        return spark.read.parquet(
            *run("locate", tmp_path / store_name, table_name).split()
        ).first()

    run(
        "merge",
        lines_dir,
        changes_dir,
        tmp_path / "merged",
        "--export",
        tmp_path / "current",
    )
    assert spark.read.parquet(str(tmp_path / "current")).first().sales == 77
    assert "77.00" in run("refresh", lines_dir, changes_dir, tmp_path / "refreshed")
    run(
        "stream",
        "change-merge",
        changes_dir,
        tmp_path / "monthly",
        "--lines",
        lines_dir,
    )
    assert read_first_row("monthly", "report").monthly_sales == 77
    run(
        "stream",
        "early-corrections",
        changes_dir,
        tmp_path / "early",
        "--lines",
        lines_dir,
    )
    assert read_first_row("early", "corrections").difference == 67


def test_jobs_on_stored_tables(run, folders, tmp_path):
    data_dir = folders["small"]
    lines_path = table_path(data_dir, "order_lines")
    run("enrich", lines_path, tmp_path / "enriched", "--month", "2024-08-01")
    assert [folder.name for folder in tmp_path.glob("enriched/year=*/*")] == [
        "month_num=8"
    ]
    run(
        "scenarios",
        lines_path,
        table_path(data_dir, "forecast_settings"),
        tmp_path / "scenarios",
    )
    assert list(tmp_path.glob("scenarios/timelines/*.parquet"))
    assert (
        json.loads(run("train", "shipping", lines_path, tmp_path / "model"))[
            "error_ratio"
        ]
        < 1
    )
    assert "avg_order_value" in run(
        "query", "region_summary", data_dir, "--output", tmp_path / "regions"
    )


def test_failed_job_reports_error_on_stderr(capsys, tmp_path):
    assert main(["dashboard", str(tmp_path), str(tmp_path / "views")]) == 1
    assert "the report timeline is absent" in capsys.readouterr().err
