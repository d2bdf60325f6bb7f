"""Test exactly-once output for streaming jobs interrupted between writing and committing a micro-batch."""

import pytest

from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.datasets import (
    change,
    line,
    make_raw_row,
    read_rows,
    write_parquet_file,
)
from tests.support.scans import corrupt_parquet_data
from tillcast.operators.changes import invalid_changes
from tillcast.operators.cleaning import has_bad_date
from tillcast.operators.timeline import build_revenue_timeline
from tillcast.queries.catalog import load_sql_definitions
from tillcast.queries.streams import stream_export_monitor
from tillcast.scaling.lookup import filter_by_ids
from tillcast.schemas import ORDER_LINES
from tillcast.sources.tables import DECLARED_SCHEMAS, load, table_path
from tillcast.streaming.corrections import ChangeMergeStream, EarlyCorrectionStream
from tillcast.streaming.exports import CleaningStream, ExportMonitor
from tillcast.streaming.feeds import replay, read_file_stream
from tillcast.streaming.revenue import (
    DailyRevenueStream,
    ForecastStream,
    SlidingRevenueStream,
)

SQL = load_sql_definitions()


@pytest.fixture
def data(folders):
    return folders["awkward"]


@pytest.fixture
def run_with_a_stop(spark, data, tmp_path):
    """Return a helper that runs a job on half the rows, deletes its checkpoint commits, adds the rest and restarts."""
    output_dir = tmp_path / "output"

    def run(job_class, *tables, static_dfs=()):
        for half in (0, 1):
            for commit_file in output_dir.glob("checkpoints/*/commits/*"):
                commit_file.unlink()
            for table in tables:
                (tmp_path / table).mkdir(exist_ok=True)
                write_parquet_file(
                    tmp_path / table / f"{half}.parquet",
                    table,
                    read_rows(data, table)[half::2],
                )
            job = job_class(spark, str(output_dir))
            job.run(
                *static_dfs,
                *(
                    read_file_stream(
                        spark, str(tmp_path / name), DECLARED_SCHEMAS[name]
                    )
                    for name in tables
                ),
            )
        return job

    return run


def test_cleaning_recovers_after_restart(spark, data, run_with_a_stop):
    job = run_with_a_stop(CleaningStream, "raw_lines")
    assert_matches_sql(job.result(), SQL["clean_sales"], data)
    assert_same_rows(
        job.table("quarantine"), load(spark, data, "raw_lines").filter(has_bad_date())
    )


def test_export_monitor_recovers_after_restart(spark, data, run_with_a_stop):
    job = run_with_a_stop(ExportMonitor, "export_files")
    assert_same_rows(job.result(), stream_export_monitor(spark, data))


def test_daily_revenue_recovers_after_restart(data, run_with_a_stop):
    job = run_with_a_stop(DailyRevenueStream, "order_lines")
    assert_matches_sql(job.result(), SQL["stream_daily_revenue"], data)
    late_lines_sql = "SELECT * FROM order_lines WHERE booked_at::DATE - order_date > 7"
    assert_matches_sql(job.table("late_lines"), late_lines_sql, data)


def test_forecast_recovers_after_restart(data, run_with_a_stop):
    assert_matches_sql(
        run_with_a_stop(ForecastStream, "order_lines").result(),
        SQL["sales_forecast"],
        data,
    )


def test_sliding_revenue_recovers_after_restart(data, run_with_a_stop):
    job = run_with_a_stop(SlidingRevenueStream, "order_lines")
    assert_matches_sql(job.result(), SQL["stream_sliding_revenue"], data)


def test_change_merge_recovers_after_restart(spark, data, run_with_a_stop):
    job = run_with_a_stop(
        ChangeMergeStream, "line_changes", static_dfs=[load(spark, data, "order_lines")]
    )
    assert_matches_sql(job.result(), SQL["stream_change_merge"], data)
    assert_same_rows(
        job.table("invalid_changes"), invalid_changes(load(spark, data, "line_changes"))
    )


def test_early_corrections_recover_after_restart(data, run_with_a_stop):
    job = run_with_a_stop(EarlyCorrectionStream, "order_lines", "line_changes")
    assert_matches_sql(job.result(), SQL["stream_early_corrections"], data)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that adds a Parquet file to a table's input directory and reads the directory as a stream."""

    def append_to_stream(table, rows):
        input_dir = tmp_path / table
        input_dir.mkdir(exist_ok=True)
        write_parquet_file(
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet", table, rows
        )
        return read_file_stream(spark, str(input_dir), DECLARED_SCHEMAS[table])

    return append_to_stream


def test_cleaning_reads_only_affected_month_partitions(spark, tmp_path, deliver):
    job = CleaningStream(spark, str(tmp_path / "output"))
    job.run(
        deliver(
            "raw_lines",
            [
                make_raw_row(1, order_date=day)
                for day in ("1/1/2021", "1/6/2022", "1/8/2024")
            ],
        )
    )
    corrupt_parquet_data(*job.store().folders("clean", [202206]))
    job.run(
        deliver(
            "raw_lines",
            [make_raw_row(1, order_date=day) for day in ("1/1/2021", "2/8/2024")],
        )
    )
    assert job.store().read("clean", [202101, 202408]).count() == 3


def test_sparse_changes_skip_files_between_changed_line_ids(spark, tmp_path, deliver):
    job = EarlyCorrectionStream(spark, str(tmp_path / "early"))
    for line_id in (1, 5000, 9000):
        job.run(
            deliver("order_lines", [line(line_id, "2024-01-10")]),
            deliver("line_changes", []),
        )
    corrupt_parquet_data(job.store().folders("booked")[1])
    corrupt_parquet_data(tmp_path / "order_lines", "1.parquet")

    changes = deliver(
        "line_changes", [change(n, n, "2024-01-20", sales=7) for n in (1, 9000)]
    )
    assert job.run(deliver("order_lines", []), changes).count() == 2
    ids_df = spark.createDataFrame([(1,), (9000,)], "line_id long")
    assert (
        len(
            filter_by_ids(
                spark.read.parquet(str(tmp_path / "order_lines")), ids_df, "line_id"
            ).collect()
        )
        == 2
    )


def test_readers_see_last_committed_timeline_when_batch_fails(
    spark, data, tmp_path, stop_before_release
):
    lines = sorted(read_rows(data, "order_lines"), key=lambda row: row["order_date"])
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = ForecastStream(spark, str(tmp_path / "output"))

    write_parquet_file(input_dir / "early.parquet", "order_lines", lines[:500])
    initial_timeline = build_revenue_timeline(
        spark.read.parquet(str(input_dir))
    ).collect()
    assert_same_rows(
        job.run(read_file_stream(spark, str(input_dir), ORDER_LINES)), initial_timeline
    )

    write_parquet_file(input_dir / "late.parquet", "order_lines", lines[500:])
    with stop_before_release(1):
        job.run(read_file_stream(spark, str(input_dir), ORDER_LINES))
    assert_same_rows(job.result(), initial_timeline)
    assert_matches_sql(
        job.run(read_file_stream(spark, str(input_dir), ORDER_LINES)),
        SQL["sales_forecast"],
        data,
    )


def test_replay_runs_multiple_batches_and_restores_session_state(spark, data, tmp_path):
    original_conf = spark.conf.getAll
    job = ForecastStream(spark, str(tmp_path))
    job.run(replay(spark, table_path(data, "order_lines"), ORDER_LINES))
    assert job.store().version >= 3
    assert (spark.conf.getAll, spark.streams.active) == (original_conf, [])
