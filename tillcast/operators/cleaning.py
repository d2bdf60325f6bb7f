"""Transform a raw export into clean sales lines.

The result depends on the order of the steps:

1. Replace missing-value markers with null and parse dates. Reject rows with an unparseable date.
2. Deduplicate. Dates are compared as parsed values, but amounts are still compared as strings.
3. Drop rows that are missing a required value.
4. Round amounts to cents. Invalid amounts pass the null check in step 3, so those rows are kept
   with null sales.
5. Add the derived columns.

Step 2 is the only shuffle. Duplicates are combined map-side before it, so heavily duplicated rows
do not cause skew.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions import raw_text
from tillcast.functions.columns import column, evaluate_once, normalize_names
from tillcast.functions.money import total_count
from tillcast.operators.enrichment import enrich
from tillcast.schemas import DATE_COLUMNS, require_columns

REQUIRED_COLUMNS = (
    "order_id",
    "order_date",
    "ship_date",
    "region",
    "category",
    "sales",
)
NON_NULL_COLUMNS = ("order_date", "sales", "region", "category")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Normalise column names, e.g. ``Order Date`` to ``order_date``. Raise if two names collide."""
    return df.toDF(*normalize_names(df.columns))


def validate_export_schema(raw: DataFrame) -> DataFrame:
    """Return the export with normalised column names. Raise if a required column is missing."""
    export = normalize_columns(raw)
    require_columns(export.columns, REQUIRED_COLUMNS, "the export")
    return export


def nullify_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace missing-value markers in string columns and NaN in floating-point columns with null."""
    return df.withColumns(
        _nullify_missing_values(df.select(*map(column, columns)) if columns else df)
    )


def parse_dayfirst_dates(
    df: DataFrame,
    columns: Sequence[str] = DATE_COLUMNS,
    other_formats: Sequence[str] = (),
    strict: bool = True,
) -> DataFrame:
    """Parse day-first date strings, falling back to the Spark patterns in ``other_formats``.

    Missing values become null. Unparseable values fail the job if ``strict``, and otherwise become null.
    """

    def parse_column(name: str) -> Column:
        text = column(name)
        attempts = [
            raw_text.day_first_date(text),
            *(F.try_to_date(text, fmt) for fmt in other_formats),
        ]
        if strict:
            parse_error = F.raise_error(
                F.concat(F.lit(f"{name} is not a readable date: "), text)
            )
            attempts.append(F.when(raw_text.present(text).isNotNull(), parse_error))
        return F.coalesce(*attempts)

    return df.withColumns({name: parse_column(name) for name in columns})


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate on all columns, treating nulls as equal."""
    return df.dropDuplicates()


def drop_missing_required(
    df: DataFrame, required: Sequence[str] = NON_NULL_COLUMNS
) -> DataFrame:
    """Drop rows with a null in any required column."""
    return df.dropna(subset=list(required))


def coerce_sales(df: DataFrame, amount_col: str = "sales") -> DataFrame:
    """Parse a column as amounts rounded to cents. Invalid values become null."""
    return df.withColumn(amount_col, raw_text.amount(column(amount_col).cast("string")))


def normalize_fields(
    raw: DataFrame, date_exprs: Mapping[str, Column] | None = None
) -> DataFrame:
    """Normalise missing values and dates for deduplication, and add the ``bad_date`` flag.

    Args:
        date_exprs: Parsing expression for each date column, yielding null for unparseable values.
            Defaults to day-first parsing.
    """
    date_exprs = date_exprs or {
        name: raw_text.day_first_date(F.col(name)) for name in DATE_COLUMNS
    }
    parsed_dates = {f"_{name}": date_exprs[name] for name in DATE_COLUMNS}
    parse_failures = [
        F.col(name).isNotNull() & F.col(f"_{name}").isNull() for name in DATE_COLUMNS
    ]
    return (
        nullify_missing(raw.select("*", evaluate_once(**parsed_dates)))
        .withColumn("bad_date", reduce(or_, parse_failures))
        .withColumns({name: F.col(f"_{name}") for name in DATE_COLUMNS})
        .drop(*parsed_dates)
    )


def cast_fields(raw: DataFrame) -> DataFrame:
    """Cast fields without dropping rows, flagging parse failures in ``bad_date`` and ``junk_sales``."""
    return (
        normalize_fields(raw)
        .withColumn("junk_sales", has_invalid_sales())
        .transform(coerce_sales)
    )


def usable_rows(raw: DataFrame) -> DataFrame:
    """Normalise rows for deduplication and drop those with bad dates or missing required values.

    Duplicates have the same nulls, so dropping incomplete rows before the shuffle gives the same result.
    """
    return (
        normalize_fields(raw)
        .filter(~F.col("bad_date"))
        .drop("bad_date")
        .transform(drop_missing_required)
    )


def finish(distinct_rows: DataFrame) -> DataFrame:
    """Round amounts and add the derived columns after deduplication."""
    return distinct_rows.transform(coerce_sales).transform(enrich)


def clean(raw: DataFrame) -> DataFrame:
    """Run all cleaning steps. Extra columns pass through and are part of the deduplication key."""
    return (
        validate_export_schema(raw)
        .transform(usable_rows)
        .transform(drop_duplicate_rows)
        .transform(finish)
    )


def has_bad_date() -> Column:
    """Return whether a raw row has a date that is present but unparseable."""
    return reduce(or_, (_is_unparseable_date(F.col(name)) for name in DATE_COLUMNS))


def has_invalid_sales() -> Column:
    """Return whether a raw row has a sales amount that is present but not numeric."""
    sales = F.col("sales").cast("string")
    return raw_text.present(sales).isNotNull() & raw_text.number(sales).isNull()


def is_complete() -> Column:
    """Return whether a row has every required value. Missing-value markers must already be null."""
    return reduce(and_, (F.col(name).isNotNull() for name in NON_NULL_COLUMNS))


def count_copies(
    raw: DataFrame, date_exprs: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return each distinct normalised row with its ``bad_date`` flag and its count in ``_copies``."""
    normalized = normalize_fields(raw, date_exprs)
    return normalized.groupBy(*map(column, normalized.columns)).agg(
        F.count("*").alias("_copies")
    )


def clean_deduplicated_rows(row_counts: DataFrame) -> DataFrame:
    """Build the clean table from the output of :func:`count_copies`."""
    return finish(
        row_counts.filter(~F.col("bad_date") & is_complete()).drop(
            "bad_date", "_copies"
        )
    )


def audit_counts() -> list[Column]:
    """Return aggregates over :func:`count_copies` that count rows read, removed at each step and kept."""
    is_bad_date = F.col("bad_date")
    copies = F.col("_copies")
    is_valid = ~is_bad_date & is_complete()
    return [
        total_count(copies).alias("rows_in"),
        total_count(F.when(is_bad_date, copies)).alias("bad_date_rows"),
        total_count(F.when(~is_bad_date, copies - 1)).alias("duplicates_removed"),
        F.count_if(~is_bad_date & ~is_complete()).alias("null_rows_removed"),
        F.count_if(is_valid).alias("rows_out"),
        F.count_if(is_valid & has_invalid_sales()).alias("junk_sales_kept"),
    ]


def build_cleaning_audit(raw: DataFrame) -> DataFrame:
    """Return a one-row summary of how many rows each cleaning step removes."""
    return count_copies(validate_export_schema(raw)).agg(*audit_counts())


def get_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return rejected rows in their raw form, with ``reason``, ``faulty_columns`` and ``n_rows``.

    Rows with the same raw values and reason are reported once, with their count in ``n_rows``.
    Aggregating first also limits each window partition to a row's few distinct raw variants
    rather than all of its duplicates.
    """
    export = validate_export_schema(raw)
    raw_cols = [column(name) for name in export.columns]
    normalized = {
        name: column(name) for name in export.columns
    } | _nullify_missing_values(export)
    normalized |= {name: raw_text.day_first_date(F.col(name)) for name in DATE_COLUMNS}
    unparseable_cols = _concat_matching_names(
        {name: _is_unparseable_date(F.col(name)) for name in DATE_COLUMNS}
    )
    null_cols = _concat_matching_names(
        {name: normalized[name].isNull() for name in NON_NULL_COLUMNS}
    )

    dedup_window = Window.partitionBy(
        "_hash", *normalized.values(), "_unreadable"
    ).orderBy(*raw_cols)
    raw_variants = (
        export.groupBy(*raw_cols)
        .agg(F.count("*").alias("_copies"))
        .withColumn(
            "_hash",
            F.xxhash64(
                *(normalized[name] for name in normalized if name not in DATE_COLUMNS)
            ),
        )
        .repartition("_hash")
        .withColumn("_unreadable", unparseable_cols)
        .withColumn("_survivors", (F.row_number().over(dedup_window) == 1).cast("long"))
    )

    def build_rejection(reason: str, invalid_cols: Column, n_rows: Column) -> Column:
        return F.struct(
            F.lit(reason).alias("reason"),
            invalid_cols.alias("faulty_columns"),
            n_rows.alias("n_rows"),
        )

    copies = F.col("_copies")
    n_retained = F.col("_survivors")
    rejections = F.when(
        F.col("_unreadable") != "",
        F.array(build_rejection("bad_date", F.col("_unreadable"), copies)),
    ).otherwise(
        F.array(
            build_rejection("duplicate", F.lit(""), copies - n_retained),
            build_rejection(
                "incomplete", null_cols, F.when(null_cols != "", n_retained)
            ),
        )
    )
    return raw_variants.select(*raw_cols, F.inline(rejections)).filter(
        F.col("n_rows") > 0
    )


def _nullify_missing_values(df: DataFrame) -> dict[str, Column]:
    markers = [F.lit(marker) for marker in raw_text.MISSING_MARKERS]
    exprs = {}
    for name, dtype in df.dtypes:
        if dtype == "string":
            exprs[name] = raw_text.present(column(name), markers)
        elif dtype in ("float", "double"):
            exprs[name] = F.when(~F.isnan(column(name)), column(name))
    return exprs


def _is_unparseable_date(text: Column) -> Column:
    return raw_text.present(text).isNotNull() & raw_text.day_first_date(text).isNull()


def _concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
