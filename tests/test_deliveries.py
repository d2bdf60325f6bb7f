"""Test parsing, loading and the end-to-end pipeline against a character-level reference CSV parser."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.support import plain
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    rows_of,
)
from tests.support.datasets import (
    HEADER,
    csv_text,
    delivery,
    make_dataframe,
    make_raw_row,
    read_rows,
)
from tests.support.scans import corrupt_parquet_data
from tillcast.operators import deliveries
from tillcast.plans import ingestion
from tillcast.plans.end_to_end import EndToEndPipeline
from tillcast.queries import loading, streams
from tillcast.queries.catalog import load_sql_definitions
from tillcast.schemas import RAW_LINES
from tillcast.sources.store import TableStore

SQL = load_sql_definitions()
PARAMETRIZE_DATASETS = pytest.mark.parametrize("folder", ["medium", "awkward"])

# Synthetic, deliberately malformed CSV files for fuzz testing.
CSV_FRAGMENTS = st.lists(
    st.sampled_from(['"', '""', '"a"', ",", ",", "\n", "\r\n", "\r", "a", " "]),
    max_size=12,
)
FUZZED_FILES = st.lists(
    CSV_FRAGMENTS.map(lambda parts: f"{HEADER}\n{''.join(parts)}"),
    min_size=150,
    max_size=150,
)


def write_raw_data_dir(records, path):
    """Write records as the raw_lines table for the SQL definitions to query, and return the directory."""
    schema = pa.schema(dict.fromkeys(RAW_LINES.names, pa.string()))
    pq.write_table(pa.Table.from_pylist(records, schema), path / "raw_lines.parquet")
    return str(path)


def apply_sql_definition(records, query_name, path):
    """Apply a row-level SQL definition and return one dict per record, in input order."""
    with connect_duckdb(write_raw_data_dir(records, path)) as connection:
        cursor = connection.execute(SQL[query_name])
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


@PARAMETRIZE_DATASETS
def test_ingestion_and_audit_match_reference(spark, folders, folder):
    files = read_rows(folders[folder], "export_files")
    expected_rows = (record.values() for record in plain.reference_ingest(files))
    assert_same_rows(loading.ingest_export_files(spark, folders[folder]), expected_rows)
    assert_same_rows(
        loading.export_file_audit(spark, folders[folder]), plain.reference_audit(files)
    )


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(texts=FUZZED_FILES)
def test_parser_matches_reference_on_fuzzed_quotes_and_line_endings(spark, texts):
    files = [delivery(file_id, text) for file_id, text in enumerate(texts)]
    files_df = make_dataframe(spark, "export_files", files)
    accepted_df = deliveries.get_accepted_records(deliveries.parse_deliveries(files_df))
    assert_same_rows(
        accepted_df, (record.values() for record in plain.reference_ingest(files))
    )
    assert_same_rows(
        deliveries.audit_deliveries(files_df), plain.reference_audit(files)
    )


def test_large_backfill_is_parsed_without_truncation(spark):
    note = 'a "quoted", line\n' * 50_000
    text = csv_text(
        [
            *(make_raw_row(n, note="x,y") for n in range(60_000)),
            make_raw_row(0, note=note),
        ]
    )
    parsed_df = deliveries.parse_deliveries(
        make_dataframe(spark, "export_files", [delivery(1, text)])
    )
    note_counts_df = deliveries.get_accepted_records(parsed_df).groupBy("note").count()
    assert rows_of(note_counts_df) == [(note, 1), ("x,y", 60_000)]


@pytest.fixture
def files(spark):
    overlong_record = "," * 14
    rows = [
        delivery(
            5,
            csv_text([make_raw_row(1), make_raw_row(2, order_date="31/02/2021")])
            + overlong_record,
            "2024-01-01",
        ),
        delivery(4, '"cut off', "2024-01-02"),
        delivery(
            3,
            csv_text(
                [make_raw_row(3, sales="30"), make_raw_row(1, order_date="3/4/2021")]
            ),
            "2024-01-03",
        ),
    ]
    return make_dataframe(spark, "export_files", rows)


def test_rejections_are_quarantined_with_raw_text(files, tmp_path):
    assert rows_of(
        deliveries.get_rejections(ingestion.ingest(files, str(tmp_path))).drop(
            "file_name"
        )
    ) == [
        (4, None, "bad_quoting", '"cut off'),
        (5, 3, "too_many_fields", "," * 14),
    ]


@PARAMETRIZE_DATASETS
def test_incremental_load_deduplicates_keeping_first_occurrence(
    spark, folders, folder, tmp_path
):
    records = plain.reference_ingest(read_rows(folders[folder], "export_files"))
    first_occurrences = {}
    for record, row in zip(
        records, apply_sql_definition(records, "comparable_rows", tmp_path), strict=True
    ):
        if not row["bad_date"] and None not in map(
            row.get, ("order_date", "sales", "region", "category")
        ):
            first_occurrences.setdefault(
                tuple(row.values()),
                (record["file_id"], record["record_no"], row["amount"]),
            )

    loaded_df = loading.incremental_clean_load(spark, folders[folder])
    assert_same_rows(
        loaded_df.select("file_id", "record_no", "sales"), first_occurrences.values()
    )
    lines_df = loaded_df.drop("file_id", "record_no")
    assert_matches_sql(
        lines_df,
        f"SELECT {', '.join(lines_df.columns)} FROM ({SQL['clean_sales']})",
        str(tmp_path),
    )


def test_load_is_idempotent_after_failure_or_rerun(
    spark, files, tmp_path, stop_before_release
):
    def load(files_df):
        return ingestion.load_new_deliveries(files_df, TableStore(spark, str(tmp_path)))

    assert load(files.filter("file_id = 5")) == 1
    with stop_before_release(1):
        load(files)
    assert (load(files), load(files)) == (2, 0)

    store = TableStore(spark, str(tmp_path))
    assert rows_of(store.read("clean").select("row_id", "file_id", "record_no")) == [
        ("1", 5, 1),
        ("3", 3, 1),
    ]
    assert [
        store.read(name).count() for name in ("loaded_files", "refused", "bad_dates")
    ] == [3, 2, 1]


def test_load_reads_only_affected_month_partitions(spark, tmp_path):
    def make_files_df(file_id, days):
        return make_dataframe(
            spark,
            "export_files",
            [
                delivery(
                    file_id, csv_text([make_raw_row(1, order_date=day) for day in days])
                )
            ],
        )

    store = TableStore(spark, str(tmp_path))
    ingestion.load_new_deliveries(
        make_files_df(1, ["1/1/2021", "1/6/2022", "1/8/2024"]), store
    )
    corrupt_parquet_data(*store.folders("clean", [202206]))
    ingestion.load_new_deliveries(make_files_df(2, ["1/1/2021", "2/8/2024"]), store)
    assert store.read("clean", [202101, 202408]).count() == 3


@PARAMETRIZE_DATASETS
def test_files_to_reports(spark, folders, folder, tmp_path):
    raw_dir = write_raw_data_dir(
        plain.reference_ingest(read_rows(folders[folder], "export_files")), tmp_path
    )
    expected_sql = f"WITH order_lines AS ({SQL['clean_sales']}) SELECT * FROM ({SQL['sales_forecast']})"
    assert_matches_sql(
        loading.files_to_reports(spark, folders[folder]), expected_sql, raw_dir
    )


def test_pipeline_resumes_from_each_failed_stage(files, tmp_path, stop_before_release):
    completed_stage_dirs = {}
    for stage in ("load", "profile", "cleaning", "forecast"):
        pipeline = EndToEndPipeline(files, str(tmp_path))
        with stop_before_release(2):
            pipeline.run()
        completed_stage_dirs[stage] = pipeline.store.folder(stage)
        assert list(pipeline.store.notes["stages"]) == list(completed_stage_dirs)

    pipeline = EndToEndPipeline(files, str(tmp_path))
    counts = pipeline.run()
    assert {
        stage: pipeline.store.folder(stage) for stage in completed_stage_dirs
    } == completed_stage_dirs
    assert counts["load"] == {"records": 4, "refused_files": 1, "refused_records": 1}
    assert (counts["cleaning"]["rows_out"], counts["forecast"]["timeline"]) == (2, 61)
    assert pipeline.reports().read("history").first().actual_revenue == 40

    subset_pipeline = EndToEndPipeline(files.filter("file_id = 5"), str(tmp_path))
    with stop_before_release(4):
        subset_pipeline.run()
    assert subset_pipeline.reports().read("history").first().actual_revenue == 40
    subset_pipeline.run()
    assert subset_pipeline.reports().read("history").first().actual_revenue == 10


@PARAMETRIZE_DATASETS
def test_export_monitor(spark, folders, folder, tmp_path):
    files = read_rows(folders[folder], "export_files")
    records = plain.reference_ingest(files)
    delivery_dates = {file["file_id"]: file["delivered_at"].date() for file in files}
    counts_by_day = {day: np.zeros(6, int) for day in delivery_dates.values()}
    for file in files:
        counts_by_day[delivery_dates[file["file_id"]]][:2] += (
            1,
            plain.parse_delivery(file["csv_text"])[0] != "accepted",
        )
    for record, row in zip(
        records, apply_sql_definition(records, "type_raw_fields", tmp_path), strict=True
    ):
        is_incomplete = None in map(
            record.get, ("order_date", "sales", "region", "category")
        )
        counts_by_day[delivery_dates[record["file_id"]]][2:] += (
            1,
            row["bad_date"],
            row["junk_sales"],
            is_incomplete,
        )
    expected_rows = [(day, *counts.tolist()) for day, counts in counts_by_day.items()]
    assert_same_rows(
        streams.stream_export_monitor(spark, folders[folder]), expected_rows
    )
