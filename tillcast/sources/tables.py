"""Read and write Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillcast import schemas
from tillcast.sources.files import join_path, own_table, require_input

DECLARED_SCHEMAS = {
    "order_lines": schemas.ORDER_LINES,
    "raw_lines": schemas.RAW_LINES,
    "partner_lines": schemas.PARTNER_LINES,
    "export_files": schemas.EXPORT_FILES,
    "line_changes": schemas.LINE_CHANGES,
    "forecast_settings": schemas.FORECAST_SETTINGS,
    "dashboard_ranges": schemas.DASHBOARD_RANGES,
}

# (stored, declared) type pairs that convert losslessly on read. Timestamps become timestamp_ntz in UTC.
_COMPATIBLE_TYPES = {
    ("int", "bigint"),
    ("float", "double"),
    ("timestamp", "timestamp_ntz"),
}


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet table. If ``schema`` is given, widen compatible types and validate against it."""
    df = spark.read.parquet(require_input(spark, path, "the table"))
    if schema is None:
        return df

    def widen_field(stored_field: StructField) -> StructField:
        declared_field = (
            schema[stored_field.name]
            if stored_field.name in schema.names
            else stored_field
        )
        type_pair = (
            stored_field.dataType.simpleString(),
            declared_field.dataType.simpleString(),
        )
        return declared_field if type_pair in _COMPATIBLE_TYPES else stored_field

    widened_schema = StructType([widen_field(field) for field in df.schema])
    if widened_schema != df.schema:
        df = spark.read.schema(widened_schema).parquet(path)
    return schemas.require_schema(df, schema, path)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return join_path(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir`` and validate it against its declared schema, if any."""
    return read_table(spark, table_path(data_dir, name), DECLARED_SCHEMAS.get(name))


def save_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet, overwriting previous output, and return the table read back from storage."""
    writer = df.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "STATIC"
    )
    with own_table(df.sparkSession, path) as mode:
        writer.parquet(path, mode=mode)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)
