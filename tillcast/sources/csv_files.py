"""Read and write directories of CSV files with headers, preserving string values exactly."""

import csv
from collections.abc import Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillcast.errors import SchemaError
from tillcast.functions.columns import column, normalize_names
from tillcast.functions.csv_text import is_well_quoted, split_values
from tillcast.functions.raw_text import present
from tillcast.schemas import require_columns
from tillcast.sources.files import own_table, require_input

LF, CRLF = "\n", "\r\n"

OVERLONG = "_overlong_record"
PLACE = "_place_in_files"

# RFC 4180. By default Spark escapes quotes with backslashes and trims values on write.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark's default formats would truncate timestamps to milliseconds.
_WRITE_OPTIONS = {
    **_DIALECT,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# An unquoted empty field is always null. A random nullValue that won't match any data keeps "" as an empty string.
_READ_OPTIONS = {
    **_DIALECT,
    "mode": "FAILFAST",
    "enforceSchema": False,
    "nullValue": uuid4().hex,
}
# Disable column pruning: Spark only checks a record's field count when it parses every field.
_RAW_READ_OPTIONS = {
    **_DIALECT,
    "enforceSchema": False,
    "columnNameOfCorruptRecord": OVERLONG,
    "columnPruning": False,
}


class CsvHeader(NamedTuple):
    """A CSV file's raw column names and line separator."""

    names: list[str]
    line_end: str


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame of any size as a directory of CSV files, overwriting previous output."""
    with own_table(df.sparkSession, path) as mode:
        df.write.options(**_WRITE_OPTIONS).csv(path, mode=mode, lineSep=LF)


def write_ordered_csv(report_df: DataFrame, path: str, order_by: Sequence[str]) -> None:
    """Write a report as one sorted file. Use only for aggregates by date or label, not line-level data."""
    write_csv(report_df.coalesce(1).sortWithinPartitions(*order_by), path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    line_end: str = LF,
    multiline: bool | None = None,
) -> DataFrame:
    """Read CSV files that match ``schema`` exactly, failing on a mismatched header or malformed value.

    The line separator is explicit because auto-detection would also normalize line breaks inside quotes.

    Args:
        multiline: Whether quoted fields may contain line breaks. If so, each file is read by one task;
            otherwise large files are split. By default this is inferred from a parallel scan of the lines.
    """
    return _read(spark, path, schema, _READ_OPTIONS, line_end, multiline)


def read_csv_with_extras(
    spark: SparkSession, path: str, typed: StructType
) -> DataFrame:
    """Read CSV files containing the ``typed`` columns in any order. Extra columns are read as strings."""
    header = read_header(spark, path)
    require_columns(header.names, typed.names, path)
    fields = [
        typed[name] if name in typed.names else _string_field(name)
        for name in header.names
    ]
    return read_csv(spark, path, StructType(fields), header.line_end)


def read_header(spark: SparkSession, path: str) -> CsvHeader:
    """Read the header from one of the CSV files at ``path``."""
    lines_df = spark.read.text(require_input(spark, path, "the CSV"), lineSep=LF)
    is_first_block = F.col("_metadata.file_block_start") == 0
    header_row = lines_df.filter(is_first_block & ~F.col("value").isin("", "\r")).head()
    if header_row is None:
        raise SchemaError(f"{path} has no header")
    return CsvHeader(
        next(csv.reader([header_row.value])),
        CRLF if header_row.value.endswith("\r") else LF,
    )


def read_raw_records(
    spark: SparkSession, path: str, multiline: bool | None = None
) -> DataFrame:
    """Read a raw export as strings, normalizing column names and converting missing-value markers to null.

    All files must have the same header and line separator. Records with too few fields are padded
    with nulls. Records with too many keep their raw text in the ``OVERLONG`` column.
    """
    header = read_header(spark, path)
    names = normalize_names(header.names)
    fields = list(map(column, header.names))
    raw_schema = StructType([_string_field(name) for name in (*header.names, OVERLONG)])
    corrupt_record = F.btrim(OVERLONG, F.lit(CRLF))
    return _read(
        spark, path, raw_schema, _RAW_READ_OPTIONS, header.line_end, multiline
    ).select(
        *(present(field).alias(name) for field, name in zip(fields, names)),
        F.when(
            F.size(split_values(corrupt_record)) > F.size(F.array(*fields)),
            corrupt_record,
        ).alias(OVERLONG),
    )


def read_raw_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Read a raw export like :func:`read_raw_records`, but fail on records with too many fields.

    If ``schema`` is given, the header must contain exactly its columns, in any order, and they are
    cast to the declared types.
    """
    records_df = read_raw_records(spark, path, multiline)
    string_schema = records_df.drop(OVERLONG).schema
    schema = schema or string_schema
    if sorted(string_schema.names) != sorted(schema.names):
        actual = ", ".join(string_schema.names)
        expected = ", ".join(schema.names)
        raise SchemaError(f"the header of {path} names {actual}; expected {expected}")
    # Reference the first column so count() works: Spark rejects scans of only the corrupt record column.
    message = "the record %s has more fields than the header: %s"
    error_expr = F.raise_error(
        F.format_string(message, column(string_schema.names[0]), OVERLONG)
    )
    return records_df.filter(
        F.when(F.col(OVERLONG).isNull(), True).otherwise(error_expr)
    ).select(*(column(field.name).cast(field.dataType) for field in schema))


def _read(
    spark: SparkSession,
    path: str,
    schema: StructType,
    options: dict,
    line_end: str,
    multiline: bool | None,
) -> DataFrame:
    require_input(spark, path, "the CSV")
    if multiline is None:
        multiline = not _should_split_files(spark.read.text(path, lineSep=line_end))
    return (
        spark.read.schema(schema)
        .options(**options)
        .csv(path, lineSep=line_end, multiLine=multiline)
    )


def _should_split_files(lines_df: DataFrame) -> bool:
    """Return whether splitting the files increases parallelism and every line is a complete record."""
    if lines_df.rdd.getNumPartitions() <= len(lines_df.inputFiles()):
        return False
    return lines_df.filter(
        F.col("value").contains('"') & ~is_well_quoted(F.col("value"))
    ).isEmpty()


def _string_field(name: str) -> StructField:
    return StructField(name, StringType())
