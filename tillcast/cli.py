"""The command line: one subcommand per job, taking input and output locations."""

import argparse
import datetime
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from tillcast import schemas
from tillcast.errors import SettingsError, TillcastError
from tillcast.operators.dashboard import kpis_by_range, create_date_range_df
from tillcast.operators.reports import summarize_sales
from tillcast.plans import ingestion, publishing, training, verification
from tillcast.plans.cleaning import quarantine_rejected_rows, run_cleaning
from tillcast.plans.dashboard import write_dashboard
from tillcast.plans.end_to_end import EndToEndPipeline
from tillcast.plans.exports import ExportFormat, open_export
from tillcast.plans.forecast import SUMMARY, ReportFolder, run_forecast, run_scenarios
from tillcast.plans.inspection import run_inspection, round_profile_amounts
from tillcast.plans.line_table import LineTable
from tillcast.plans.onboarding import onboard_exports
from tillcast.plans.restatement import refresh_timeline
from tillcast.plans.star_schema import StarSchema
from tillcast.queries.catalog import get_all_queries
from tillcast.session import build_session
from tillcast.settings import ForecastSettings
from tillcast.sources.inputs import CSV, FORMATS, read_deliveries, read_sales_lines
from tillcast.sources.store import TableStore
from tillcast.sources.tables import read_table, save_table
from tillcast.streaming import corrections, exports, revenue
from tillcast.streaming.feeds import read_file_stream

Arguments = argparse.Namespace

_TRAINING_JOBS = {
    "revenue": (training.train_revenue_model, schemas.ORDER_LINES),
    "demand": (training.train_demand_model, schemas.ORDER_LINES),
    "shipping": (training.train_shipping_model, schemas.ORDER_LINES),
    "amounts": (training.impute_missing_sales, schemas.ORDER_LINES),
    "segments": (training.segment_customers, schemas.ORDER_LINES),
    "categories": (training.recover_categories, schemas.RAW_LINES),
}
_STREAMING_JOBS = {
    "cleaning": (exports.CleaningStream, schemas.RAW_LINES),
    "export-monitor": (exports.ExportMonitor, schemas.EXPORT_FILES),
    "daily-revenue": (revenue.DailyRevenueStream, schemas.ORDER_LINES),
    "forecast": (revenue.ForecastStream, schemas.ORDER_LINES),
    "sliding-revenue": (revenue.SlidingRevenueStream, schemas.ORDER_LINES),
    "change-merge": (corrections.ChangeMergeStream, schemas.LINE_CHANGES),
    "early-corrections": (corrections.EarlyCorrectionStream, schemas.LINE_CHANGES),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. A job that stops on purpose prints why and gives exit status 1."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)
    try:
        args.command(SparkSession.getActiveSession() or build_session(), args)
    except TillcastError as error:
        print(f"tillcast: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands."""
    parser = argparse.ArgumentParser(
        prog="tillcast", description="Sales reports and forecasts on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[[SparkSession, Arguments], None],
        *locations: str,
        **choice: Sequence[str],
    ) -> argparse.ArgumentParser:
        name = command.__name__.strip("_")
        sub = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        for argument, choices in choice.items():
            sub.add_argument(
                argument, choices=choices, metavar=argument, help=", ".join(choices)
            )
        for location in locations:
            sub.add_argument(location)
        return sub

    _add_export_options(_add_input_format_option(add(_inspect, "export", "output")))
    _add_export_options(_add_input_format_option(add(_rejects, "export", "output")))
    clean = _add_export_options(_add_format_options(add(_clean, "export", "output")))
    clean.add_argument(
        "--strict", action="store_true", help="stop if a date or record is unreadable"
    )

    _add_forecast_options(
        _add_multiline_option(
            _add_input_format_option(add(_onboard, "exports", "output"))
        )
    )
    _add_forecast_options(_add_format_options(add(_forecast, "lines", "reports")))
    _add_forecast_options(
        _add_format_options(add(_verify, "lines", "reports", "output"))
    )
    _add_input_format_option(add(_scenarios, "lines", "settings", "output"))
    dashboard = add(_dashboard, "reports", "output")
    dashboard.add_argument(
        "--format", choices=FORMATS, default=CSV, help="of the saved reports"
    )
    dashboard.add_argument(
        "--ranges", help="a table of saved date filters, instead of --start and --end"
    )
    dashboard.add_argument("--start", type=datetime.date.fromisoformat)
    dashboard.add_argument("--end", type=datetime.date.fromisoformat)

    _add_input_format_option(add(_ingest, "deliveries", "output"))
    _add_input_format_option(add(_load, "deliveries", "store")).add_argument(
        "--runs", type=int, default=1
    )
    _add_date_inference_option(
        _add_forecast_options(
            _add_input_format_option(add(_run, "deliveries", "store"))
        )
    )
    merge = add(_merge, "lines", "changes", "store")
    merge.add_argument("--batches", type=int, default=1)
    merge.add_argument(
        "--export", help="also save the live lines here, as a plain Parquet table"
    )
    _add_forecast_options(add(_refresh, "lines", "changes", "store"))
    enrich = add(_enrich, "lines", "output")
    enrich.add_argument(
        "--month",
        type=datetime.date.fromisoformat,
        help="any day of the one to publish",
    )
    add(_star, "lines", "store")
    add(_train, "table", "output", model=list(_TRAINING_JOBS))

    stream = add(_stream, "folder", "store", job=list(_STREAMING_JOBS))
    stream.add_argument(
        "--lines", help="the booked lines, for the jobs that watch a folder of changes"
    )
    stream.add_argument(
        "--interval",
        help="keep running, with a batch every so often, such as '5 minutes'",
    )
    stream.add_argument("--files-per-batch", type=int, default=1000)

    locate = add(_locate, "store", "table")
    locate.add_argument(
        "--superseded",
        action="store_true",
        help="those that it no longer uses, instead",
    )
    add(_query, "data_dir", name=sorted(get_all_queries())).add_argument(
        "--output", help="save as Parquet"
    )
    return parser


def _inspect(spark: SparkSession, args: Arguments) -> None:
    """Profile a raw export."""
    profile, preview, labels = run_inspection(
        spark, args.export, args.output, _build_export_format(args)
    )
    for table in (round_profile_amounts(profile).orderBy("position"), preview, labels):
        _show(table)


def _clean(spark: SparkSession, args: Arguments) -> None:
    """Clean a raw export."""
    cleaned = run_cleaning(
        spark,
        args.export,
        args.output,
        args.strict,
        _build_export_format(args),
        args.format,
    )
    print(json.dumps(cleaned.audit))
    _show(summarize_sales(cleaned.lines))


def _rejects(spark: SparkSession, args: Arguments) -> None:
    """Save the rows that cleaning removes, with the reasons."""
    rows, overlong = open_export(spark, args.export, _build_export_format(args))
    rejected = quarantine_rejected_rows(rows, args.output, overlong)
    _show(
        rejected.groupBy("reason", "faulty_columns")
        .sum("n_rows")
        .orderBy("reason", "faulty_columns")
    )


def _onboard(spark: SparkSession, args: Arguments) -> None:
    """Profile, clean and forecast each of many stacked partner exports on its own."""
    written = ExportFormat(args.input_format, multiline=args.multiline)
    _show(
        onboard_exports(
            spark, args.exports, args.output, _build_forecast_settings(args), written
        ).orderBy("export_id")
    )


def _forecast(spark: SparkSession, args: Arguments) -> None:
    """Write the five reports from sales lines, and the forecast's headline figures."""
    formats = args.input_format, args.format
    saved = run_forecast(
        spark,
        args.lines,
        args.reports,
        _build_forecast_settings(args),
        *formats,
        with_summary=True,
    )
    _show(saved.read(SUMMARY))
    _show(
        kpis_by_range(saved.read("timeline"), create_date_range_df(spark)).drop(
            "range_id"
        )
    )


def _verify(spark: SparkSession, args: Arguments) -> None:
    """Check the saved reports against the sales lines, and write the chart data."""
    lines = read_sales_lines(spark, args.lines, args.input_format)
    saved = ReportFolder(spark, args.reports, args.format)
    _show(verification.validate_reports(saved, lines, _build_forecast_settings(args)))
    verification.write_chart_data(saved, lines, args.output)


def _scenarios(spark: SparkSession, args: Arguments) -> None:
    """Write a timeline for each saved set of forecast parameters."""
    lines = read_sales_lines(spark, args.lines, args.input_format)
    run_scenarios(
        lines, read_table(spark, args.settings, schemas.FORECAST_SETTINGS), args.output
    )


def _dashboard(spark: SparkSession, args: Arguments) -> None:
    """Write the dashboard's figures and chart lines from the saved timeline."""
    if args.ranges:
        ranges = read_table(spark, args.ranges, schemas.DASHBOARD_RANGES)
    else:
        ranges = create_date_range_df(spark, args.start, args.end)
    _show(
        write_dashboard(
            ReportFolder(spark, args.reports, args.format), ranges, args.output
        )["kpis"]
    )


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Parse delivered files into one raw table."""
    _show(
        ingestion.ingest(_load_deliveries(spark, args), args.output)
        .groupBy("status")
        .count()
    )


def _load(spark: SparkSession, args: Arguments) -> None:
    """Add new deliveries to the clean table."""
    files = _load_deliveries(spark, args)
    ingestion.backfill_deliveries(files, TableStore(spark, args.store), args.runs)


def _run(spark: SparkSession, args: Arguments) -> None:
    """Run or resume every stage from delivered files to reports."""
    job = EndToEndPipeline(
        _load_deliveries(spark, args),
        args.store,
        _build_forecast_settings(args),
        args.infer_dates,
    )
    print(json.dumps({"stages": job.run(), "reports": job.reports().path}))


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge changes into the stored lines, loading those on the first run."""
    table = LineTable(spark, args.store)
    if not table.exists():
        table.load(read_table(spark, args.lines, schemas.ORDER_LINES))
    table.merge_in_batches(
        read_table(spark, args.changes, schemas.LINE_CHANGES), args.batches
    )
    if args.export:
        save_table(table.lines(), args.export)


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Bring the saved daily totals and timeline up to date with changes."""
    lines = read_table(spark, args.lines, schemas.ORDER_LINES)
    changes = read_table(spark, args.changes, schemas.LINE_CHANGES)
    _show(
        refresh_timeline(
            lines, changes, args.store, _build_forecast_settings(args)
        ).orderBy("date")
    )


def _enrich(spark: SparkSession, args: Arguments) -> None:
    """Publish enriched lines by month."""
    publishing.publish_enriched(
        read_table(spark, args.lines, schemas.ORDER_LINES), args.output, args.month
    )


def _star(spark: SparkSession, args: Arguments) -> None:
    """Add sales lines to a star schema whose keys never change."""
    print(
        json.dumps(
            StarSchema(spark, args.store).load(
                read_table(spark, args.lines, schemas.ORDER_LINES)
            )
        )
    )


def _train(spark: SparkSession, args: Arguments) -> None:
    """Train a model, save it with its predictions, and print its quality."""
    train, schema = _TRAINING_JOBS[args.model]
    print(json.dumps(train(read_table(spark, args.table, schema), args.output).quality))


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run or resume a streaming job on a folder of Parquet files."""
    job, schema = _STREAMING_JOBS[args.job]
    inputs = [read_file_stream(spark, args.folder, schema, args.files_per_batch)]
    if schema is schemas.LINE_CHANGES and not args.lines:
        raise SettingsError(f"{args.job} needs --lines")
    if job is corrections.ChangeMergeStream:
        inputs.insert(0, read_table(spark, args.lines, schemas.ORDER_LINES))
    elif job is corrections.EarlyCorrectionStream:
        inputs.insert(
            0,
            read_file_stream(
                spark, args.lines, schemas.ORDER_LINES, args.files_per_batch
            ),
        )
    job(spark, args.store, args.interval).run(*inputs)


def _locate(spark: SparkSession, args: Arguments) -> None:
    """Print the current folders of a table in a store, for other tools to read."""
    store = TableStore(spark, args.store)
    print(
        "\n".join(
            (store.superseded_folders if args.superseded else store.folders)(args.table)
        )
    )


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query on a folder of tables."""
    result = get_all_queries()[args.name](spark, args.data_dir)
    _show(save_table(result, args.output) if args.output else result)


def _add_input_format_option(
    parser: argparse.ArgumentParser,
) -> argparse.ArgumentParser:
    parser.add_argument(
        "--input-format",
        choices=FORMATS,
        help="default: parquet for *.parquet, else csv",
    )
    return parser


def _add_date_inference_option(
    parser: argparse.ArgumentParser,
) -> argparse.ArgumentParser:
    parser.add_argument(
        "--infer-dates", action="store_true", help="guess the format of the dates"
    )
    return parser


def _add_export_options(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    return _add_date_inference_option(_add_multiline_option(parser))


def _add_multiline_option(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    meaning = "whether CSV values hold line breaks, which keep files from being split; default: find out"
    parser.add_argument(
        "--multiline", action=argparse.BooleanOptionalAction, help=meaning
    )
    return parser


def _add_format_options(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument(
        "--format", choices=FORMATS, default=CSV, help="of the saved tables"
    )
    return _add_input_format_option(parser)


def _add_forecast_options(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    for field in fields(ForecastSettings):
        flag = "--" + field.name.replace("_", "-")
        parser.add_argument(
            flag, type=field.type, default=field.default, help="default: %(default)s"
        )
    return parser


def _load_deliveries(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_deliveries(spark, args.deliveries, args.input_format)


def _build_export_format(args: Arguments) -> ExportFormat:
    return ExportFormat(args.input_format, args.infer_dates, args.multiline)


def _build_forecast_settings(args: Arguments) -> ForecastSettings:
    return ForecastSettings(
        *(getattr(args, field.name) for field in fields(ForecastSettings))
    )


def _show(table: DataFrame) -> None:
    table.show(100, truncate=60)
