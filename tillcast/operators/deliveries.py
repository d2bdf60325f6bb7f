"""Validate delivered CSV files, each stored as a single string, and parse them into rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions import csv_text
from tillcast.functions.columns import normalized_name
from tillcast.operators.cleaning import REQUIRED_COLUMNS, nullify_missing
from tillcast.scaling.lookup import lookup
from tillcast.schemas import RAW_LINES
from tillcast.sources.workspace import materialize

ACCEPTED = "accepted"
NO_RECORDS = "no_records"
EMPTY = "empty"
TOO_MANY_FIELDS = "too_many_fields"

KNOWN_COLUMNS = tuple(RAW_LINES.names)
DELIVERY_ORDER = ("delivered_at", "file_id", "record_no")


def parse_deliveries(files: DataFrame) -> DataFrame:
    """Parse files into one row per record. A file that yields none gets one row with a null ``record_no``.

    ``status`` is ``accepted`` for a valid record and ``no_records`` for a valid header-only file.
    Otherwise it is the reason the file or record was rejected, and ``refused_text`` holds the
    original text. Requires no shuffle and supports streaming DataFrames.
    """
    column_indices = F.array(
        *(F.array_position("header", name).cast("int") - 1 for name in KNOWN_COLUMNS)
    )
    rejected_file_text = F.when(F.col("status") != ACCEPTED, F.col("csv_text"))
    records = (
        _parse_files(files)
        .withColumns(
            {
                "places": column_indices,
                "width": F.size("header"),
                "refused_text": rejected_file_text,
            }
        )
        .select(
            "file_id",
            "file_name",
            "delivered_at",
            "status",
            "refused_text",
            "places",
            "width",
            F.posexplode_outer("records").alias("index", "record"),
        )
        .withColumn("fields", csv_text.split_values(F.col("record")))
    )
    has_extra_fields = F.size("fields") > F.col("width")
    status = (
        F.when(has_extra_fields, TOO_MANY_FIELDS)
        .when((F.col("status") == ACCEPTED) & F.col("record").isNull(), NO_RECORDS)
        .otherwise(F.col("status"))
    )
    field_values = {
        name: F.when(~has_extra_fields, F.get("fields", F.col("places")[index]))
        for index, name in enumerate(KNOWN_COLUMNS)
    }
    return (
        records.withColumns(field_values)
        .select(
            "file_id",
            "file_name",
            "delivered_at",
            (F.col("index") + 1).alias("record_no"),
            status.alias("status"),
            F.coalesce(F.when(has_extra_fields, F.col("record")), "refused_text").alias(
                "refused_text"
            ),
            *KNOWN_COLUMNS,
        )
        .transform(nullify_missing, KNOWN_COLUMNS)
    )


def is_accepted_record() -> Column:
    """Return whether a parsed row is an accepted record."""
    return F.col("status") == ACCEPTED


def is_rejected() -> Column:
    """Return whether a parsed row is a rejected record or a rejected file (null ``record_no``)."""
    return ~F.col("status").isin(ACCEPTED, NO_RECORDS)


def get_accepted_records(
    parsed: DataFrame, origin: Sequence[str] = ("file_id", "record_no")
) -> DataFrame:
    """Return the raw table of accepted records: the ``origin`` columns, then the known columns as strings."""
    return parsed.filter(is_accepted_record()).select(*origin, *KNOWN_COLUMNS)


def get_rejections(parsed: DataFrame) -> DataFrame:
    """Return the rejected files (null ``record_no``) and records, with the reason and original text."""
    return parsed.filter(is_rejected()).select(
        "file_id",
        "file_name",
        "record_no",
        F.col("status").alias("reason"),
        "refused_text",
    )


def audit_deliveries(files: DataFrame) -> DataFrame:
    """Return each file's status, its malformed record counts and the earlier file it duplicates, if any.

    File contents are read once. Duplicate detection shuffles their SHA-256 digests, not the contents.
    """
    field_count_diffs = F.transform(
        "records",
        lambda record: F.size(csv_text.split_values(record)) - F.size("header"),
    )
    unknown_columns = F.array_except("header", F.lit(list(KNOWN_COLUMNS)))
    digest = F.when(F.col("status") != EMPTY, F.unhex(F.sha2("csv_text", 256)))
    audited = materialize(
        _parse_files(files)
        .withColumn("surplus", field_count_diffs)
        .select(
            "file_id",
            "delivered_at",
            "status",
            F.array_size("surplus").cast("long").alias("n_records"),
            F.array_size(F.filter("surplus", lambda diff: diff < 0))
            .cast("long")
            .alias("n_short"),
            F.array_size(F.filter("surplus", lambda diff: diff > 0))
            .cast("long")
            .alias("n_long"),
            F.when(F.col("status") == ACCEPTED, F.size(unknown_columns)).alias(
                "n_unknown_columns"
            ),
            digest.alias("digest"),
        )
    )
    originals = (
        audited.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min(F.struct("delivered_at", "file_id")).alias("first"),
            F.count("*").alias("n"),
        )
        .filter(F.col("n") > 1)
        .select("digest", F.col("first.file_id").alias("copy_of"))
    )
    return (
        lookup(audited, originals, ["digest"], spread_by="file_id", how="left")
        .withColumn("copy_of", F.nullif("copy_of", "file_id"))
        .drop("delivered_at", "digest")
    )


def _parse_files(files: DataFrame) -> DataFrame:
    """Add each file's ``status``, its normalized ``header`` and, if accepted, its ``records``."""
    text, header = F.col("text"), F.col("header")
    parse_error = F.when(csv_text.is_blank(text), EMPTY).when(
        ~csv_text.is_well_quoted(text), "bad_quoting"
    )
    header_names = F.transform(
        csv_text.split_values(F.get("lines", 0)), normalized_name
    )
    header_status = (
        F.when(F.size(F.array_distinct(header)) < F.size(header), "colliding_headers")
        .when(
            F.size(F.array_except(F.lit(list(REQUIRED_COLUMNS)), header)) > 0,
            "missing_columns",
        )
        .otherwise(ACCEPTED)
    )
    data_records = F.slice("lines", 2, F.size("lines"))
    return (
        files.withColumn("text", csv_text.strip_byte_order_mark(F.col("csv_text")))
        .withColumn("status", parse_error)
        .withColumn(
            "lines", F.when(F.col("status").isNull(), csv_text.split_records(text))
        )
        .withColumn("header", header_names)
        .withColumn("status", F.coalesce("status", header_status))
        .withColumn("records", F.when(F.col("status") == ACCEPTED, data_records))
        .drop("text", "lines")
    )
