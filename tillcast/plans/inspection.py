"""Profiling job: inspect a raw export before cleaning."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.money import round_cents
from tillcast.operators import profiling
from tillcast.operators.cleaning import normalize_columns
from tillcast.plans.exports import ExportFormat, open_export
from tillcast.session import run_concurrently
from tillcast.sources.csv_files import PLACE, write_csv, write_ordered_csv
from tillcast.sources.files import join_path
from tillcast.sources.workspace import materialize

_MAX_LONG = 2**63 - 1


class InspectionResult(NamedTuple):
    """Unrounded column profiles, a preview of the first rows, and labels in order of first appearance."""

    profile: DataFrame
    preview: DataFrame
    labels: DataFrame


def run_inspection(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    export_format: ExportFormat = ExportFormat(),
) -> InspectionResult:
    """Inspect the export at ``input_path``."""
    return inspect(
        open_export(spark, input_path, export_format, with_places=True).rows, output_dir
    )


def inspect(raw: DataFrame, output_dir: str) -> InspectionResult:
    """Write ``profile``, ``preview`` and ``labels`` as CSV, with profile amounts rounded to two decimal places.

    Rows are ordered by ``row_id``, falling back to file position (``PLACE``) and then to input order.
    One scan computes the value counts for the profile and labels, and two narrow scans find the
    preview rows.
    """
    export = normalize_columns(raw)
    with_sort_key = export.withColumn(PLACE, _export_sort_key(export))
    value_counts = materialize(profiling.count_values(with_sort_key, PLACE))

    def write_profile() -> DataFrame:
        profile = materialize(
            profiling.profile_export(value_counts, export.drop(PLACE).columns)
        )
        write_ordered_csv(
            round_profile_amounts(profile),
            join_path(output_dir, "profile"),
            ["position"],
        )
        return profile

    def write_preview() -> DataFrame:
        preview = materialize(profiling.preview_rows(with_sort_key, PLACE).drop(PLACE))
        write_csv(preview, join_path(output_dir, "preview"))
        return preview

    def write_labels() -> DataFrame:
        labels = profiling.rank_labels_by_first_seen(value_counts).orderBy(
            "column_name", "position"
        )
        write_csv(labels, join_path(output_dir, "labels"))
        return labels

    return InspectionResult(
        *run_concurrently(
            raw.sparkSession, [write_profile, write_preview, write_labels]
        )
    )


def round_profile_amounts(profile: DataFrame) -> DataFrame:
    """Round the profile's amount statistics to two decimal places for display."""
    return profile.withColumns(
        {name: round_cents(F.col(name)) for name in profiling.AMOUNT_STATISTICS}
    )


def _export_sort_key(export: DataFrame) -> Column:
    row_id_type = dict(export.dtypes).get("row_id")
    if row_id_type is None:
        return (
            F.col(PLACE) if PLACE in export.columns else F.monotonically_increasing_id()
        )
    if row_id_type == "string":
        return F.coalesce(F.col("row_id").try_cast("bigint"), F.lit(_MAX_LONG))
    return F.col("row_id")
