"""Calendar, shipping and size columns that reporting tools group and filter by."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions import dates, money
from tillcast.functions.columns import column

DERIVED_COLUMNS = (
    "year",
    "month_num",
    "month_name",
    "quarter",
    "quarter_label",
    "week_num",
    "day_name",
    "is_weekend",
    "shipping_days",
    "sale_size",
    "month_year",
)


def calendar_parts(df: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Add ``year``, ``month_num``, ``quarter`` and the ISO ``week_num``."""
    return df.withColumns(
        {
            "year": F.year(date_col),
            "month_num": F.month(date_col),
            "quarter": F.quarter(date_col),
            "week_num": F.weekofyear(date_col),
        }
    )


def calendar_labels(df: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Add the English ``month_name``, ``quarter_label``, ``day_name`` and ``month_year``."""
    return df.withColumns(
        {
            "month_name": F.monthname(date_col),
            "quarter_label": dates.quarter_label(date_col),
            "day_name": dates.day_name(date_col),
            "month_year": dates.month_year(date_col),
        }
    )


def weekend_flag(df: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Add ``is_weekend``."""
    return df.withColumn("is_weekend", dates.is_weekend(date_col))


def shipping_days(
    df: DataFrame, start_col: str = "order_date", end_col: str = "ship_date"
) -> DataFrame:
    """Add ``shipping_days``. Negative values are kept because they indicate invalid dates."""
    return df.withColumn("shipping_days", F.datediff(end_col, start_col))


def sale_size(
    df: DataFrame,
    amount_col: str = "sales",
    limits: Sequence[float] = money.SIZE_LIMITS,
    labels: Sequence[str] = money.SIZE_LABELS,
) -> DataFrame:
    """Add ``sale_size``. A null amount matches no threshold, so it falls into the largest bucket."""
    return df.withColumn(
        "sale_size", money.sale_size(F.col(amount_col), limits, labels)
    )


def enrich(lines: DataFrame) -> DataFrame:
    """Append all derived columns to typed sales lines, replacing any that already exist."""
    base_columns = [
        column(name) for name in lines.columns if name not in DERIVED_COLUMNS
    ]
    return (
        lines.transform(calendar_parts)
        .transform(calendar_labels)
        .transform(weekend_flag)
        .transform(shipping_days)
        .transform(sale_size)
        .select(*base_columns, *DERIVED_COLUMNS)
    )
