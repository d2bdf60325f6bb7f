"""Build dimension tables from sales lines, with surrogate keys that are stable across loads."""

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.columns import alias_columns
from tillcast.operators import enrichment
from tillcast.scaling.lookup import lookup
from tillcast.scaling.ordered import add_row_numbers


class Dimension(NamedTuple):
    """A dimension with one member per distinct combination of column values. Matching is exact and null-safe."""

    name: str
    columns: tuple[str, ...]

    @property
    def key(self) -> str:
        """The name of the surrogate key column that the fact table references."""
        return f"{self.name}_key"


DIMENSIONS = (
    Dimension("customer", ("customer_id", "segment")),
    Dimension("product", ("product_id", "category", "sub_category")),
    Dimension("delivery", ("region", "ship_mode")),
)
MEMBER_COLUMNS = tuple(name for dimension in DIMENSIONS for name in dimension.columns)


def extract_members(lines: DataFrame) -> DataFrame:
    """Extract the members of all dimensions in a single scan.

    Each row has ``dimension``, the member columns, a sortable ``first_line`` and ``n_lines``.
    """
    dimension_names = (
        F.when(F.grouping(dimension.columns[0]) == 0, dimension.name)
        for dimension in DIMENSIONS
    )
    return (
        lines.withColumn("_booking", _booking_sort_key())
        .groupingSets([dimension.columns for dimension in DIMENSIONS], *MEMBER_COLUMNS)
        .agg(
            *alias_columns(
                dimension=F.coalesce(*dimension_names),
                first_line=F.min("_booking"),
                n_lines=F.count("*"),
            )
        )
    )


def select_dimension_members(
    members: DataFrame, dimension: Dimension, measure: str
) -> DataFrame:
    """Select one dimension from :func:`extract_members`, with ``measure`` (``first_line`` or ``n_lines``)."""
    return members.filter(F.col("dimension") == dimension.name).select(
        *dimension.columns, measure
    )


def get_new_members(
    members: DataFrame,
    dimension: Dimension,
    existing: DataFrame | None,
    n_members: int | None = None,
) -> DataFrame:
    """Return the members from :func:`extract_members` that are not yet in the dimension.

    Surrogate keys continue from the last existing key and are assigned in ``first_line`` order.
    """
    new_members = select_dimension_members(members, dimension, "first_line")
    max_key = 0
    if existing is not None:
        new_members = lookup(
            new_members, existing, dimension.columns, None, "left_anti", stored=True
        )
        max_key = existing.count()
    numbered = add_row_numbers(new_members, [], ["first_line"], n_members)
    return numbered.select(
        (F.col("position") + max_key).alias(dimension.key), *dimension.columns
    )


def date_key(date: Column | str) -> Column:
    """Return the date as a yyyyMMdd integer."""
    return F.year(date) * 10_000 + F.month(date) * 100 + F.dayofmonth(date)


def build_date_dimension(dates: DataFrame) -> DataFrame:
    """Build one row per day from the earliest to the latest ``date``, with its key and calendar columns."""
    date_range = dates.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    days = date_range.select(
        F.explode(F.sequence(F.unix_date("first"), F.unix_date("last"))).alias("day")
    )
    date = F.date_from_unix_date("day")
    return (
        days.select(date_key(date).alias("date_key"), date.alias("date"))
        .transform(enrichment.calendar_parts, "date")
        .transform(enrichment.calendar_labels, "date")
        .transform(enrichment.weekend_flag, "date")
    )


def _booking_sort_key() -> Column:
    """Encode ``(booked_at, line_id)`` as a numeric sort key, since ``min`` on a struct would sort all lines."""
    epoch_seconds = (
        F.col("booked_at") - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    ).cast("decimal(18,6)")
    return (epoch_seconds * 1_000_000).cast("decimal(18,0)") * F.lit(
        Decimal(2**64)
    ) + F.col("line_id")
