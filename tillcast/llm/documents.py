"""Conventions for document tables, which have a ``doc_id``, a ``text`` and any other columns.

Operators compute their results on a narrow projection and join them back to the documents at the
end. They never add temporary columns alongside the caller's, so column names cannot collide.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.columns import column

ROW_COLUMN = "row"


def sanitize_text(col_name: str = "text") -> Column:
    """Prepare a text column for tasks, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(
        F.make_valid_utf8(column(col_name).cast("string")), F.lit("")
    ).alias(col_name)


def document_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def version(*col_names: str) -> Column:
    """Hash the columns that an operator's result depends on, to distinguish rows that share a ``doc_id``."""
    return F.xxhash64(
        *(F.coalesce(column(name).cast("string"), F.lit("\0")) for name in col_names)
    ).alias("version")


def nest_columns(documents_df: DataFrame, *join_keys: Column) -> DataFrame:
    """Select the join keys and nest all of the caller's columns in a single struct."""
    return documents_df.select(
        *join_keys, F.struct(*map(column, documents_df.columns)).alias(ROW_COLUMN)
    )


def unnest_columns(nested_df: DataFrame, text: Column | None = None) -> DataFrame:
    """Restore the caller's columns. Passing a new ``text`` also updates ``n_chars``, if that column exists."""
    overrides = {} if text is None else {"text": text, "n_chars": F.length(text)}
    columns = []
    for field in nested_df.schema[ROW_COLUMN].dataType:
        value = F.col(ROW_COLUMN)[field.name]
        if field.name in overrides:
            value = F.coalesce(overrides[field.name].try_cast(field.dataType), value)
        columns.append(value.alias(field.name))
    return nested_df.select(*columns)
