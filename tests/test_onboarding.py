"""Test that concatenated partner exports are profiled, cleaned and forecast independently."""

import csv
from datetime import date

import pytest

from tests.support.compare import assert_same_rows, rows_of
from tests.support.datasets import read_rows
from tests.support.onboarding import expected_summary
from tillcast.cli import main
from tillcast.errors import SchemaError
from tillcast.plans.forecast import REPORTS
from tillcast.plans.onboarding import onboard_exports
from tillcast.sources.tables import table_path

HEADER = "Export ID,Order ID,Order Date,Ship Date,Region,Category,Sales,Note\n"
# Synthetic data with deliberate errors. Dates are month-first in export 1, ambiguous in 2 and unparseable in 3.
RECORDS = """\
1,A,04/13/2023,,West,Toys,10
1,A,4/13/2023,N/A,West,Toys,10,
1,B,03/04/2023,2023-03-06,West,Toys,30,"two, with a
line break"
1,C,25/03/2023,,West,Toys,5
1,D,04/14/2023
2,B,03/04/2023,2023-03-06,West,Toys,30
3,E,some day,,East,Toys,1
2,F,03/04/2023,,West,Toys,30,note,one too many
x,G,03/04/2023,,West,Toys,30
"""


def read_report_rows(folder) -> list[dict]:
    return [
        row
        for path in sorted(folder.glob("*.csv"))
        for row in csv.DictReader(path.read_text().splitlines())
    ]


def test_outputs_are_saved_per_export_and_overwritten_on_rerun(spark, tmp_path):
    source = tmp_path / "exports.csv"
    output_dir = tmp_path / "out"
    source.write_text(HEADER + RECORDS)
    summary = onboard_exports(spark, str(source), str(output_dir))

    def read_output(name, *columns):
        return rows_of(spark.read.parquet(str(output_dir / name)).select(*columns))

    count_cols = (
        "rows_in",
        "bad_date_rows",
        "duplicates_removed",
        "null_rows_removed",
        "rows_out",
    )
    assert rows_of(
        summary.select("export_id", *count_cols, "window_end", "avg_daily_revenue")
    ) == [
        (1, 5, 1, 1, 1, 2, date(2023, 4, 13), 20.0),
        (2, 1, 0, 0, 0, 1, date(2023, 4, 3), 30.0),
        (3, 1, 1, 0, 0, 0, None, None),
    ]
    assert read_output(
        "profile", "export_id", "order_format", "ship_format", "last_date"
    ) == [
        (1, "M/d/yyyy", "yyyy-M-d", date(2023, 4, 14)),
        (2, "d/M/yyyy", "yyyy-M-d", date(2023, 4, 3)),
        (3, None, None, None),
    ]
    assert read_output(
        "quarantine", "reason", "order_id", "faulty_columns", "whole_record"
    ) == [
        ("bad_date", "C", "order_date", None),
        ("bad_date", "E", "order_date", None),
        ("bad_export_id", "G", "export_id", None),
        (
            "too_many_fields",
            None,
            None,
            "2,F,03/04/2023,,West,Toys,30,note,one too many",
        ),
    ]
    assert read_output("clean", "export_id", "order_id") == [
        (1, "A"),
        (1, "B"),
        (2, "B"),
    ]
    for name, layout in REPORTS.items():
        assert list(read_report_rows(output_dir / name)[0]) == [
            "export_id",
            *layout.schema.names,
        ]
    forecast = read_report_rows(output_dir / "forecast")
    assert {(row["export_id"], row["date"]) for row in forecast[::60]} == {
        ("1", "2023-04-14"),
        ("2", "2023-04-04"),
    }

    source.write_text(HEADER + "7,A,2024-01-31,,West,Toys,10\n")
    assert main(["onboard", str(source), str(output_dir), "--horizon-days", "3"]) == 0
    assert {
        row["export_id"]
        for name in REPORTS
        for row in read_report_rows(output_dir / name)
    } == {"7"}
    assert len(read_report_rows(output_dir / "forecast")) == 3
    assert [
        read_output(name, "export_id") for name in ("profile", "clean", "summary")
    ] == [[(7,)]] * 3
    assert read_output("quarantine", "reason") == []


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_exports_match_reference_on_large_data_path(spark, folders, tmp_path):
    summary = onboard_exports(
        spark, table_path(folders["awkward"], "partner_lines"), str(tmp_path / "out")
    )
    assert_same_rows(
        summary, expected_summary(read_rows(folders["awkward"], "partner_lines"))
    )


def test_missing_export_id_column_raises_schema_error(spark, folders, tmp_path):
    with pytest.raises(SchemaError, match="export_id"):
        onboard_exports(
            spark, table_path(folders["small"], "raw_lines"), str(tmp_path / "out")
        )
