"""Cleaning job: read a raw export, clean it and save the clean table."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillcast.errors import DataQualityError
from tillcast.operators import cleaning
from tillcast.plans.exports import ExportFormat, open_export
from tillcast.session import run_concurrently
from tillcast.sources.csv_files import read_csv, write_csv
from tillcast.sources.files import join_path
from tillcast.sources.inputs import CSV, is_parquet
from tillcast.sources.tables import save_table

log = logging.getLogger(__name__)

CLEAN = "clean"
QUARANTINE = "quarantine"
OVERLONG = "overlong_records"


class CleaningResult(NamedTuple):
    """The saved clean table and audit counts of the rows removed by each step."""

    lines: DataFrame
    audit: dict[str, int]


def run_cleaning(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    strict: bool = False,
    written: ExportFormat = ExportFormat(),
    output_format: str = CSV,
) -> CleaningResult:
    """Clean the export at ``input_path``. CSV records with too many fields go to ``overlong_records``."""
    raw, overlong_records = open_export(spark, input_path, written)
    if overlong_records is None:
        return clean_export(raw, output_dir, strict, output_format)
    n_overlong = save_table(overlong_records, join_path(output_dir, OVERLONG)).count()
    if strict and n_overlong:
        raise DataQualityError(
            f"{n_overlong} records have too many fields; see {join_path(output_dir, OVERLONG)}"
        )
    lines, audit = clean_export(raw, output_dir, strict, output_format)
    return CleaningResult(lines, audit | {OVERLONG: n_overlong})


def clean_export(
    raw: DataFrame, output_dir: str, strict: bool = False, output_format: str = CSV
) -> CleaningResult:
    """Overwrite ``clean`` with the clean table and ``quarantine`` with rows that have unparseable dates.

    In strict mode, any such row raises ``DataQualityError`` and the existing clean table is left
    unchanged. Audit metrics are observed during the write, so they need no extra pass.
    """
    export = cleaning.validate_export_schema(raw)
    quarantine_path = join_path(output_dir, QUARANTINE)
    audit = Observation()
    lines = cleaning.clean_deduplicated_rows(
        cleaning.count_copies(export).observe(audit, *cleaning.audit_counts())
    )

    def write_quarantine() -> DataFrame:
        return save_table(export.filter(cleaning.has_bad_date()), quarantine_path)

    def write_clean() -> DataFrame:
        return save_clean_table(lines, join_path(output_dir, CLEAN), output_format)

    if not strict:
        saved_lines, _ = run_concurrently(
            raw.sparkSession, [write_clean, write_quarantine]
        )
    elif n_quarantined := write_quarantine().count():
        raise DataQualityError(
            f"{n_quarantined} rows have unreadable dates; see {quarantine_path}"
        )
    else:
        saved_lines = write_clean()
    log.info("cleaned into %s: %s", output_dir, audit.get)
    return CleaningResult(saved_lines, audit.get)


def save_clean_table(lines: DataFrame, path: str, file_format: str = CSV) -> DataFrame:
    """Overwrite the clean table and read it back with an explicit schema."""
    if is_parquet(path, file_format):
        return save_table(lines, path)
    write_csv(lines, path)
    return read_csv(lines.sparkSession, path, lines.schema)


def quarantine_rejected_rows(
    raw: DataFrame, path: str, overlong_records: DataFrame | None = None
) -> DataFrame:
    """Save every row that cleaning rejects, with its raw text and reason, so it can be fixed upstream."""
    rejected = cleaning.get_rejected_rows(raw)
    if overlong_records is not None:
        counts = overlong_records.groupBy(F.col("record").alias("whole_record")).agg(
            F.count("*").alias("n_rows")
        )
        rejected = rejected.unionByName(
            counts.withColumn("reason", F.lit("too_many_fields")), True
        )
    return save_table(rejected, path)
