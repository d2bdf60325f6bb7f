"""Data quality checks on typed sales lines, for issues that cleaning doesn't catch."""

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.money import total, total_count
from tillcast.operators.profiling import cells
from tillcast.scaling.lookup import lookup
from tillcast.schemas import LABEL_COLUMNS, LINE_FIELDS, TOTAL


def find_duplicate_bookings(lines: DataFrame) -> DataFrame:
    """Find groups of lines that differ only in id and booking time, with the excess sales from the duplicates.

    The first pass shuffles only a hash of each line. The few lines that share a hash are then compared exactly.
    """
    hashed = lines.withColumn("_hash", F.xxhash64(*LINE_FIELDS))
    duplicate_hashes = (
        hashed.groupBy("_hash").count().where(F.col("count") > 1).drop("count")
    )
    first_line_id = F.min(F.struct("booked_at", "line_id"))["line_id"]
    excess_sales = (F.col("sales") * (F.col("n_lines") - 1)).cast(TOTAL)
    return (
        lookup(
            hashed, duplicate_hashes, ["_hash"], spread_by="line_id", how="left_semi"
        )
        .groupBy(*LINE_FIELDS)
        .agg(first_line_id.alias("first_line_id"), F.count("*").alias("n_lines"))
        .where(F.col("n_lines") > 1)
        .withColumn("excess_sales", excess_sales)
        .select(
            "first_line_id",
            "order_id",
            "order_date",
            "sales",
            "n_lines",
            "excess_sales",
        )
    )


def find_label_variants(lines: DataFrame) -> DataFrame:
    """Map each label to its most frequent variant, ignoring case, surrounding spaces and Unicode form."""
    label_totals = lines.groupBy(*LABEL_COLUMNS).agg(
        F.count("*").alias("n_lines"), total("sales").alias("sales")
    )
    variant_window = Window.partitionBy("column_name", "folded").orderBy(
        F.desc("n_lines"), "value"
    )
    return (
        cells(label_totals, LABEL_COLUMNS, "n_lines", "sales")
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(
            total_count("n_lines").alias("n_lines"), total("sales").alias("total_sales")
        )
        .withColumn("folded", _normalize_label(F.col("value")))
        .withColumn("usual_value", F.first("value").over(variant_window))
        .select("column_name", "value", "usual_value", "n_lines", "total_sales")
    )


def _normalize_label(label: Column) -> Column:
    """Trim, NFC-normalize and lowercase a label.

    Spark has no Unicode normalization, so this runs as a pandas UDF, on distinct labels only.
    """

    @F.pandas_udf("string")
    def normalize(labels: pd.Series) -> pd.Series:
        return labels.str.strip(" ").str.normalize("NFC").str.lower()

    return normalize(label)
