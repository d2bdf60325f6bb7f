"""Onboarding job that builds a profile, clean lines and reports for each raw partner export in a combined input."""

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import cleaning, partners
from tillcast.operators.partners import EXPORT_ID, DateParsedExports
from tillcast.plans.cleaning import CLEAN, QUARANTINE
from tillcast.plans.exports import ExportFormat, open_export
from tillcast.plans.forecast import REPORTS
from tillcast.schemas import require_columns
from tillcast.session import run_concurrently
from tillcast.settings import DEFAULT_SETTINGS, ForecastSettings
from tillcast.sources.csv_files import write_csv
from tillcast.sources.files import join_path
from tillcast.sources.tables import save_table
from tillcast.sources.workspace import materialize, spool

log = logging.getLogger(__name__)

PROFILE = "profile"
SUMMARY = "summary"


def onboard_exports(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    settings: ForecastSettings = DEFAULT_SETTINGS,
    export_format: ExportFormat = ExportFormat(),
) -> DataFrame:
    """Profile, clean and forecast every export in a file or directory.

    The ``Export ID`` column identifies each record's export; short records are padded. Date formats
    are always inferred per export and column. Each run overwrites the five reports as CSV, and
    ``profile``, ``quarantine``, ``clean`` and ``summary`` as Parquet.

    Returns:
        The saved summary, with each export's profile, cleaning audit counts and forecast KPIs.
        The KPIs are null if no lines remain after cleaning.
    """
    raw, overlong_records = open_export(
        spark, input_path, replace(export_format, infer_dates=False)
    )
    require_columns(raw.columns, [EXPORT_ID, *cleaning.REQUIRED_COLUMNS], "the export")
    export_id = F.col(EXPORT_ID).try_cast("bigint")
    exports = DateParsedExports(
        raw.filter(export_id.isNotNull()).withColumn(EXPORT_ID, export_id)
    )
    quarantined = _build_quarantine(
        exports.unreadable_rows(), raw.filter(export_id.isNull()), overlong_records
    )

    def make_save_task(df: DataFrame, name: str) -> partial[DataFrame]:
        return partial(save_table, df, join_path(output_dir, name))

    deduplicate_task = partial(spool, exports.count_copies(), "distinct-rows")
    deduplicated, profiles, _ = run_concurrently(
        spark,
        [
            deduplicate_task,
            make_save_task(exports.profiles(), PROFILE),
            make_save_task(quarantined, QUARANTINE),
        ],
    )
    lines = save_table(
        cleaning.clean_deduplicated_rows(deduplicated), join_path(output_dir, CLEAN)
    )
    totals = materialize(partners.compute_window_totals(lines, settings))
    summary = (
        profiles.drop("column_names")
        .join(
            deduplicated.groupBy(EXPORT_ID)
            .agg(*cleaning.audit_counts())
            .drop("junk_sales_kept"),
            EXPORT_ID,
        )
        .join(partners.summarize_exports(totals, settings), EXPORT_ID, "left")
    )
    reports = partners.build_reports_by_export(totals, settings)
    saved_summary, *_ = run_concurrently(
        spark,
        [
            make_save_task(summary, SUMMARY),
            *(partial(_write_report, output_dir, *item) for item in reports.items()),
        ],
    )
    log.info("onboarded the exports of %s into %s", input_path, output_dir)
    return saved_summary


def _build_quarantine(
    invalid_date_rows: DataFrame,
    invalid_id_rows: DataFrame,
    overlong_records: DataFrame | None,
) -> DataFrame:
    """Union all rejected rows with their ``reason``. ``export_id`` is a string here because it may be invalid."""
    export_id_str = F.col(EXPORT_ID).cast("string")
    rejected = invalid_date_rows.withColumns(
        {EXPORT_ID: export_id_str, "reason": F.lit("bad_date")}
    ).unionByName(
        invalid_id_rows.withColumns(
            {
                EXPORT_ID: export_id_str,
                "faulty_columns": F.lit(EXPORT_ID),
                "reason": F.lit("bad_export_id"),
            }
        )
    )
    if overlong_records is None:
        return rejected
    malformed = overlong_records.select(
        F.col("record").alias("whole_record"), F.lit("too_many_fields").alias("reason")
    )
    return rejected.unionByName(malformed, allowMissingColumns=True)


def _write_report(output_dir: str, name: str, report: DataFrame) -> None:
    """Write a report as multiple CSV files, since it grows with the export count. Each export's rows stay together."""
    sorted_report = report.repartition(EXPORT_ID).sortWithinPartitions(
        EXPORT_ID, *REPORTS[name].order_by
    )
    write_csv(sorted_report, join_path(output_dir, name))
