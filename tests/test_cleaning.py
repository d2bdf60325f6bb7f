"""Test the cleaning and profiling jobs against hand-computed results."""

import csv
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tests.support.compare import assert_same_rows, rows_of
from tests.support.datasets import csv_text, make_dataframe, make_raw_row
from tests.support.scans import with_row_counter
from tillcast.errors import DataQualityError, SchemaError
from tillcast.operators import cleaning, profiling
from tillcast.operators.enrichment import enrich
from tillcast.plans.cleaning import clean_export, run_cleaning
from tillcast.plans.exports import ExportFormat, open_export
from tillcast.plans.inspection import inspect, run_inspection
from tillcast.sources.csv_files import read_raw_csv
from tillcast.sources.tables import load

# Synthetic export with deliberate data quality issues.
EXPORT_CSV = """\
Order ID,Order Date,Ship Date,Region,Category,Sales,Till No.
A-1,03/04/2021,05/04/2021,North,Tools,49.994,1
A-1,03/04/2021,05/04/2021,North,Tools,49.994,1
A-1,3/4/2021,5/4/2021,North,Tools,49.994,1
A-1,03/04/2021,05/04/2021,North,Tools,49.994,2
A-1,03/04/2021,05/04/2021,North,Tools,49.996,1
A-2,01/01/2021,,South,Toys,299.99,1
,05/04/2021,04/04/2021,South,Toys,300,1
A-3,06/04/2021,06/04/2021,Coast,Toys,unknown,1
A-4,06/04/2021,06/04/2021,North,Toys,N/A,1
A-5,06/04/2021,06/04/2021,,Toys,10,1
A-6,06/04/2021,06/04/2021,North,,10,1
A-7,,06/04/2021,North,Toys,10,1
A-8,31/02/2021,06/04/2021,North,Toys,10,1
"""


@pytest.fixture
def export(tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(EXPORT_CSV)
    return str(path)


@pytest.mark.parametrize("output_format", ["csv", "parquet"])
def test_cleaning_job(spark, export, tmp_path, output_format):
    clean_df, audit = run_cleaning(
        spark, export, str(tmp_path / "out"), output_format=output_format
    )

    assert audit == {
        **{"rows_in": 13, "bad_date_rows": 1, "duplicates_removed": 2},
        **{
            "null_rows_removed": 4,
            "rows_out": 6,
            "junk_sales_kept": 1,
            "overlong_records": 0,
        },
    }
    assert_same_rows(
        clean_df.select(
            "order_id",
            "`till_no.`",
            "sales",
            "sale_size",
            "week_num",
            "day_name",
            "shipping_days",
        ),
        [
            ("A-1", "1", Decimal("49.99"), "Small", 13, "Saturday", 2),
            ("A-1", "2", Decimal("49.99"), "Small", 13, "Saturday", 2),
            ("A-1", "1", Decimal("50.00"), "Medium", 13, "Saturday", 2),
            ("A-2", "1", Decimal("299.99"), "Medium", 53, "Friday", None),
            (None, "1", Decimal("300.00"), "Large", 14, "Monday", -1),
            ("A-3", "1", None, "Large", 14, "Tuesday", 0),
        ],
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert rows_of(quarantine_df.select("order_id", "order_date")) == [
        ("A-8", "31/02/2021")
    ]


def test_strict_mode_failure_preserves_previous_output(spark, export, tmp_path):
    output_path = str(tmp_path / "out")
    previous_df = clean_export(
        make_dataframe(spark, "raw_lines", [make_raw_row(1)]), output_path, strict=True
    ).lines
    with pytest.raises(DataQualityError, match="1 rows have unreadable dates"):
        run_cleaning(spark, export, output_path, strict=True)
    assert previous_df.count() == 1
    assert run_cleaning(spark, export, output_path).lines.count() == 6


def test_cleans_export_with_iso_dates(spark, tmp_path):
    rows = [
        make_raw_row(n, order_date=day)
        for n, day in enumerate(["2021-04-03", "2021-12-31", "soon"])
    ]
    (tmp_path / "iso.csv").write_text(csv_text(rows))
    export_format = ExportFormat(infer_dates=True)
    clean_df, audit = run_cleaning(
        spark, str(tmp_path / "iso.csv"), str(tmp_path / "out"), written=export_format
    )
    assert sorted(row.order_date for row in clean_df.collect()) == [
        date(2021, 4, 3),
        date(2021, 12, 31),
    ]
    assert audit["bad_date_rows"] == 1


def test_types_are_inferred_from_all_values(spark):
    df = spark.createDataFrame(
        [("1", "1", "1"), ("+2", "N/A", "12d")], ["whole", "gappy", "junk"]
    )
    typed_df = profiling.with_inferred_types(df)
    assert [dtype for _, dtype in typed_df.dtypes] == ["bigint", "double", "string"]
    assert rows_of(typed_df) == [(1, 1.0, "1"), (2, None, "12d")]


def test_strict_date_parsing_reports_invalid_value(spark):
    raw_df = make_dataframe(
        spark,
        "raw_lines",
        [make_raw_row(1, ship_date="N/A"), make_raw_row(2, order_date="31/02/2021")],
    )
    valid_row = cleaning.parse_dayfirst_dates(raw_df.filter("row_id = 1")).first()
    assert (valid_row.order_date, valid_row.ship_date) == (date(2021, 4, 3), None)
    with pytest.raises(PySparkException, match="31/02/2021"):
        cleaning.parse_dayfirst_dates(raw_df).collect()


def test_parses_additional_date_formats(spark):
    raw_df = make_dataframe(
        spark, "raw_lines", [make_raw_row(1, ship_date="2021-04-09")]
    )
    row = cleaning.parse_dayfirst_dates(raw_df, other_formats=["yyyy-MM-dd"]).first()
    assert (row.order_date, row.ship_date) == (date(2021, 4, 3), date(2021, 4, 9))


def test_approximate_quartiles_are_within_tolerance(spark):
    exact_df, approx_df = (
        profiling.profile_numeric(spark.range(50_000), "id", exact)
        for exact in (True, False)
    )
    assert approx_df.columns == exact_df.columns
    assert_same_rows(approx_df, exact_df, tolerance=1e-3)


def test_null_order_date_yields_null_date_features(spark, folders):
    typed_df = cleaning.cast_fields(load(spark, folders["awkward"], "raw_lines"))
    null_date_rows = [
        row for row in enrich(typed_df).collect() if row.order_date is None
    ]
    assert {
        (row.year, row.day_name, row.is_weekend, row.month_year)
        for row in null_date_rows
    } == {(None,) * 4}


def test_jobs_fail_on_missing_or_colliding_columns(spark, tmp_path):
    raw_df = make_dataframe(spark, "raw_lines", [make_raw_row(1)])
    with pytest.raises(SchemaError, match="lacks sales"):
        clean_export(raw_df.drop("sales"), str(tmp_path))
    with pytest.raises(SchemaError, match="collide"):
        clean_export(raw_df.withColumnRenamed("note", "Order ID"), str(tmp_path))
    with pytest.raises(SchemaError, match="lacks segment"):
        inspect(raw_df.drop("segment"), str(tmp_path))


def test_rejected_rows_preserve_raw_values(spark):
    rows = [make_raw_row(1, region="N/A")] * 2 + [
        make_raw_row(1, region="nan"),
        make_raw_row(2, sales="junk"),
    ]
    rejected_df = cleaning.get_rejected_rows(make_dataframe(spark, "raw_lines", rows))
    assert rows_of(
        rejected_df.select("region", "reason", "faulty_columns", "n_rows")
    ) == [
        ("N/A", "duplicate", "", 1),
        ("N/A", "incomplete", "region", 1),
        ("nan", "duplicate", "", 1),
    ]


@pytest.mark.parametrize("has_row_ids", [False, True])
def test_inspection_preserves_export_order_and_rounds_to_two_decimals(
    spark, tmp_path, has_row_ids
):
    values = zip(range(7, 13), "ZAZMAB", ["1", "2", "3", "10.004", "x", "NA"])
    raw_df = make_dataframe(
        spark,
        "raw_lines",
        [make_raw_row(n, region=region, sales=sales) for n, region, sales in values],
    )
    string_id_df = raw_df.withColumn("row_id", raw_df.row_id.cast("string"))
    inspect(string_id_df if has_row_ids else raw_df.drop("row_id"), str(tmp_path))

    def read_report(name):
        files = sorted((tmp_path / name).glob("*.csv"))
        return [
            row
            for file in files
            for row in csv.DictReader(file.read_text().splitlines())
        ]

    (sales_profile,) = (
        row for row in read_report("profile") if row["column_name"] == "sales"
    )
    stats = [
        sales_profile[name]
        for name in ("n_missing", "n_numeric", "p25", "p50", "p75", "max")
    ]
    assert stats == ["1", "4", "1.75", "2.50", "4.75", "10.00"]
    assert [row["region"] for row in read_report("preview")] == list("ZAZMA")
    assert [
        row["value"] for row in read_report("labels") if row["column_name"] == "region"
    ] == list("ZAMB")


@pytest.mark.parametrize("multiline", [True, False])
def test_pads_short_records_and_quarantines_overlong_records(
    spark, tmp_path, multiline
):
    header = "Order ID,Order Date,Region,Category,Sales,Ship Date,Note"
    short_record = '"A,1",3/4/2021,North,Tools,5'
    overlong_record = f'{short_record},,"x",y'
    path = tmp_path / "ragged.csv"
    path.write_text(
        f'{header}\n{short_record}\n\n{overlong_record}\n{short_record},,"x,y"\n'
    )
    clean_df, audit = run_cleaning(
        spark,
        str(path),
        str(tmp_path / "out"),
        written=ExportFormat(multiline=multiline),
    )
    assert_same_rows(
        clean_df.select("order_id", "note"), [("A,1", None), ("A,1", "x,y")]
    )
    assert rows_of(spark.read.parquet(str(tmp_path / "out" / "overlong_records"))) == [
        (overlong_record,)
    ]
    assert audit["overlong_records"] == 1
    with pytest.raises(Exception, match="more fields"):
        read_raw_csv(spark, str(path), multiline=multiline).count()


def test_csv_export_is_parsed_only_once(spark, export, tmp_path):
    raw_df, _ = open_export(spark, export)
    (tmp_path / "export.csv").write_text("")
    assert raw_df.count() == 13


def test_inspection_preserves_file_order_and_saves_inferred_types(spark, tmp_path):
    (tmp_path / "export").mkdir()
    header = "Order Date,Ship Mode,Segment,Region,Category,Sales,Till\n"
    (tmp_path / "export" / "part-0.csv").write_text(
        header + "1/2/2021,a,b,Z,c,1.5,1\n" * 2
    )
    (tmp_path / "export" / "part-1.csv").write_text(
        header + "1/2/2021,a,b,A,c,2,1\n" * 500
    )
    _, preview_df, labels_df = run_inspection(
        spark, str(tmp_path / "export"), str(tmp_path / "out")
    )
    assert [row.region for row in sorted(preview_df.collect())] == list("ZZAAA")
    assert [
        row.value for row in labels_df.filter("column_name = 'region'").collect()
    ] == list("ZA")
    profile_df = spark.read.csv(str(tmp_path / "out" / "profile"), header=True)
    assert [row.data_type for row in profile_df.collect()] == ["text"] * 5 + [
        "float",
        "integer",
    ]


def test_inspection_scans_export_at_most_three_times(spark, tmp_path):
    raw_df, rows_read = with_row_counter(
        make_dataframe(
            spark, "raw_lines", [make_raw_row(n) for n in range(10)]
        ).coalesce(1)
    )
    for report_df in inspect(raw_df, str(tmp_path)):
        report_df.collect()
    assert 10 <= rows_read.value <= 30


def test_profiling_supports_arbitrary_schemas(spark):
    df = spark.createDataFrame(
        [(1, 0.5, "a"), (2, float("nan"), "")], "id int, `x.y` double, word string"
    )
    assert rows_of(profiling.profile_missing(df)) == [
        ("id", 1, "int", 2, 0),
        ("word", 3, "string", 2, 1),
        ("x.y", 2, "double", 2, 1),
    ]
    types_df = profiling.profile_columns(df).select("position", "data_type")
    assert rows_of(types_df) == [(1, "integer"), (2, "float"), (3, "text")]
    assert profiling.profile_numeric(df, "x.y").first()[:3] == (1, 0.5, None)
    assert [row.id for row in profiling.preview_rows(df, n=1).collect()] == [1]
