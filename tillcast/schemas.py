"""Schemas for job input and output tables, and schema validation helpers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillcast.errors import SchemaError

AMOUNT = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DATE = DateType()
_TIME = TimestampNTZType()

LABEL_COLUMNS = ("region", "category", "segment", "ship_mode")
DATE_COLUMNS = ("order_date", "ship_date")
REGION_AND_CATEGORY = ("region", "category")


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


_LINE_FIELDS = {
    "order_id": _TEXT,
    "order_date": _DATE,
    "ship_date": _DATE,
    "ship_mode": _TEXT,
    "customer_id": _LONG,
    "segment": _TEXT,
    "region": _TEXT,
    "product_id": _LONG,
    "category": _TEXT,
    "sub_category": _TEXT,
    "sales": AMOUNT,
}
LINE_FIELDS = tuple(_LINE_FIELDS)

ORDER_LINES = _build_schema(line_id=_LONG, **_LINE_FIELDS, booked_at=_TIME)
LINE_CHANGES = _build_schema(
    change_id=_LONG, line_id=_LONG, changed_at=_TIME, change_type=_TEXT, **_LINE_FIELDS
)
RAW_LINES = _build_schema(
    row_id=_LONG,
    order_id=_TEXT,
    order_date=_TEXT,
    ship_date=_TEXT,
    ship_mode=_TEXT,
    customer_id=_TEXT,
    segment=_TEXT,
    region=_TEXT,
    product_id=_TEXT,
    category=_TEXT,
    sub_category=_TEXT,
    product_name=_TEXT,
    sales=_TEXT,
    note=_TEXT,
)
PARTNER_LINES = StructType([*RAW_LINES, StructField("export_id", _LONG)])
EXPORT_FILES = _build_schema(
    file_id=_LONG, file_name=_TEXT, delivered_at=_TIME, csv_text=_TEXT
)
PARSED_DELIVERIES = _build_schema(
    file_id=_LONG,
    file_name=_TEXT,
    delivered_at=_TIME,
    record_no=_INT,
    status=_TEXT,
    refused_text=_TEXT,
    **dict.fromkeys(RAW_LINES.names, _TEXT),
)
FORECAST_SETTINGS = _build_schema(
    setting_id=_LONG,
    title=_TEXT,
    window_months=_INT,
    rolling_rows=_INT,
    horizon_days=_INT,
    daily_growth=DoubleType(),
)
DASHBOARD_RANGES = _build_schema(range_id=_LONG, start_date=_DATE, end_date=_DATE)

# Sales line columns required by the forecast and its reports, regardless of the source.
SALES_LINES = _build_schema(
    order_id=_TEXT, order_date=_DATE, region=_TEXT, category=_TEXT, sales=AMOUNT
)

HISTORY = _build_schema(
    date=_DATE,
    actual_revenue=TOTAL,
    order_count=_LONG,
    rolling_7d_avg=TOTAL,
    data_type=_TEXT,
    forecast_revenue=TOTAL,
)
FORECAST = _build_schema(date=_DATE, forecast_revenue=TOTAL, data_type=_TEXT)
TIMELINE = _build_schema(
    date=_DATE,
    actual_revenue=TOTAL,
    rolling_7d_avg=TOTAL,
    order_count=_LONG,
    data_type=_TEXT,
    forecast_revenue=TOTAL,
)
MONTHLY_CATEGORY_SALES = _build_schema(
    month_year=_TEXT, category=_TEXT, monthly_sales=TOTAL
)
REGION_SUMMARY = _build_schema(
    region=_TEXT, total_sales=TOTAL, order_count=_LONG, avg_order_value=AMOUNT
)
FORECAST_SUMMARY = _build_schema(
    window_start=_DATE,
    window_end=_DATE,
    n_rows=_LONG,
    n_days=_INT,
    avg_daily_revenue=DoubleType(),
    avg_daily_orders=DoubleType(),
    first_day=TOTAL,
    last_day=TOTAL,
    total_projected=TOTAL,
)


def require_columns(
    columns: Iterable[str], required: Iterable[str], table_name: str
) -> None:
    """Raise ``SchemaError`` if a required column is missing; ``table_name`` is used in the message."""
    columns = list(columns)
    missing = [name for name in dict.fromkeys(required) if name not in columns]
    if missing:
        raise SchemaError(
            f"{table_name} lacks {', '.join(missing)}; its columns are {', '.join(columns)}"
        )


def require_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Validate column names and types against ``schema`` and return ``df``. Extra columns are allowed."""
    require_columns(df.columns, schema.names, table_name)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types[field.name]}, not {field.dataType.simpleString()}"
        for field in schema
        if actual_types[field.name] != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{table_name} has wrong types: {'; '.join(mismatches)}")
    return df
