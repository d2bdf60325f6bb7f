"""Queries that ingest branch CSV exports and load reporting tables."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import deliveries
from tillcast.plans.end_to_end import EndToEndPipeline
from tillcast.plans.ingestion import CLEAN, backfill_deliveries, ingest
from tillcast.plans.star_schema import StarSchema
from tillcast.sources.inputs import read_deliveries
from tillcast.sources.store import TableStore
from tillcast.sources.tables import load, table_path
from tillcast.sources.workspace import new_folder


def ingest_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all export files into one raw table and quarantine unparseable input."""
    parsed = ingest(_read_export_files(spark, data_dir), new_folder(spark, "ingestion"))
    return deliveries.get_accepted_records(parsed)


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export file's load status, its errors and whether it is a duplicate."""
    return deliveries.audit_deliveries(_read_export_files(spark, data_dir))


def incremental_clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load export files into the clean table in three incremental runs and return its rows with lineage."""
    store = TableStore(spark, new_folder(spark, "clean-table"))
    backfill_deliveries(_read_export_files(spark, data_dir), store, runs=3)
    return store.read(CLEAN).select(
        "file_id",
        "record_no",
        "row_id",
        "order_id",
        "order_date",
        "ship_date",
        "region",
        "category",
        "sales",
        "shipping_days",
        "sale_size",
        "month_year",
    )


def files_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the export files and return the published timeline."""
    pipeline = EndToEndPipeline(
        _read_export_files(spark, data_dir), new_folder(spark, "run")
    )
    pipeline.run()
    return pipeline.reports().read("timeline")


def publish_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish order lines as fact and dimension tables in two loads and return the denormalised rows."""
    star_schema = StarSchema(spark, new_folder(spark, "star-schema"))
    star_schema.backfill(load(spark, data_dir, "order_lines"))
    return star_schema.lines()


def _read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_deliveries(spark, table_path(data_dir, "export_files"))
