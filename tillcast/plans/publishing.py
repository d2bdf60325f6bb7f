"""Publish enriched lines partitioned by month, and a sample of lines, for reporting tools."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.dates import Period
from tillcast.operators.enrichment import enrich
from tillcast.operators.sampling import stratified_sample
from tillcast.sources.csv_files import read_csv, write_csv
from tillcast.sources.files import join_path, own_table

_PARTITION_COLUMNS = ("year", "month_num")


def publish_enriched(
    lines: DataFrame, path: str, month: datetime.date | None = None
) -> DataFrame:
    """Write enriched lines partitioned by year and month, and return the full stored table.

    By default, only partitions present in the input are overwritten. If ``month`` is given (as any
    date in it), only that month is read and overwritten, even if it no longer has any lines.
    """
    spark = lines.sparkSession
    with own_table(spark, path):
        if month is None:
            _write_all_months(lines, path)
        else:
            _write_month(lines, path, month)
    schema = enrich(lines).schema
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def publish_sample(lines: DataFrame, path: str, seed: int = 0) -> DataFrame:
    """Write a weighted stratified sample of the lines as CSV and read it back."""
    sample = stratified_sample(lines, seed=seed)
    write_csv(sample, path)
    return read_csv(lines.sparkSession, path, sample.schema)


def _write_all_months(lines: DataFrame, path: str) -> None:
    # Rebalance before enrichment, while rows are narrow, to get well-sized files and split skewed months.
    lines_with_month = lines.withColumns(
        {"year": F.year("order_date"), "month_num": F.month("order_date")}
    )
    writer = enrich(
        lines_with_month.hint("rebalance", *_PARTITION_COLUMNS)
    ).write.partitionBy(*_PARTITION_COLUMNS)
    writer.option("partitionOverwriteMode", "DYNAMIC").parquet(path, mode="overwrite")


def _write_month(lines: DataFrame, path: str, month: datetime.date) -> None:
    first_day = F.lit(month.replace(day=1))
    month_lines = enrich(
        lines.filter(Period(first_day, F.last_day(first_day)).holds("order_date"))
    )
    partition_path = join_path(path, f"year={month.year}", f"month_num={month.month}")
    month_lines.drop(*_PARTITION_COLUMNS).write.parquet(
        partition_path, mode="overwrite"
    )
