"""Profile tables before cleaning. All functions except those for sales exports accept any flat table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions import raw_text
from tillcast.functions.columns import column, alias_columns, record
from tillcast.functions.money import total_count
from tillcast.operators.cleaning import nullify_missing
from tillcast.scaling.ordered import add_row_numbers
from tillcast.scaling.quantiles import QUARTILES, describe, describe_counts
from tillcast.schemas import LABEL_COLUMNS, require_columns

PROFILED_COLUMNS = (*LABEL_COLUMNS, "sales", "order_date")
AMOUNT_STATISTICS = ("mean", "std", "min", "p25", "p50", "p75", "max")

_NUMERIC_TYPES = {"integer": "bigint", "float": "double"}


def cells(df: DataFrame, columns: Sequence[str], *id_cols: Column | str) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and a string ``value``, keeping ``id_cols`` on each row."""
    require_columns(df.columns, columns, "the table")
    stack_args = [
        arg for name in columns for arg in (F.lit(name), column(name).cast("string"))
    ]
    return df.select(
        *id_cols,
        F.stack(F.lit(len(columns)), *stack_args).alias("column_name", "value"),
    )


def aggregate_per_column(df: DataFrame, **aggregates: Sequence[Column]) -> DataFrame:
    """Aggregate to one row per column in a single pass. Each keyword lists one aggregate per column."""
    column_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(index + 1).alias("position"),
            *(exprs[index].alias(metric) for metric, exprs in aggregates.items()),
        )
        for index, name in enumerate(df.columns)
    ]
    return df.agg(F.array(*column_structs).alias("columns")).select(F.inline("columns"))


def profile_shape(df: DataFrame) -> DataFrame:
    """Return the row and column counts."""
    return df.agg(
        F.count("*").alias("n_rows"), F.lit(len(df.columns)).alias("n_columns")
    )


def profile_missing(df: DataFrame) -> DataFrame:
    """Return each column's position, stored type and missing value count."""
    n_rows = F.count("*")
    return aggregate_per_column(
        nullify_missing(df),
        stored_type=[F.lit(dtype) for _, dtype in df.dtypes],
        n_rows=[n_rows] * len(df.columns),
        n_missing=[n_rows - F.count(column(name)) for name in df.columns],
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Infer each column's type from all of its values and return it with the supporting counts.

    Integer columns are not nullable, so any missing value widens the type to ``float``. Any
    non-numeric value makes it ``text``.
    """
    value = F.col("value")
    # Numbers and dates start with a character up to "9", so most text needs no pattern matching.
    parse_candidate = F.when(value < ":", value)
    count_exprs = {
        "n_rows": F.count("*"),
        "n_missing": F.count_if(value.isNull()),
        "n_number": F.count_if(raw_text.is_number(parse_candidate)),
        "n_integer": F.count_if(raw_text.is_integer(parse_candidate)),
        "n_date": F.count(raw_text.day_first_date(parse_candidate)),
    }
    stats = (
        cells(nullify_missing(df), df.columns)
        .groupBy("column_name")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.max(F.length(value)).alias("max_length"),
        )
    )
    profile = _with_types(stats, df.columns, list(count_exprs))
    return profile.select(
        "column_name", "position", "data_type", *count_exprs, "max_length"
    ).drop("n_rows")


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast the string columns that :func:`profile_columns` infers as numeric. Their missing values become null."""
    type_entries = F.collect_list(F.struct("column_name", "data_type"))
    inferred_types = (
        profile_columns(df).agg(F.map_from_entries(type_entries)).first()[0]
    )
    numeric_casts = {
        name: raw_text.present(column(name)).cast(_NUMERIC_TYPES[inferred_types[name]])
        for name, dtype in df.dtypes
        if dtype == "string" and inferred_types[name] in _NUMERIC_TYPES
    }
    return df.withColumns(numeric_casts)


def profile_numeric(df: DataFrame, col_name: str, exact: bool = True) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and quartiles of a column's numeric values.

    If ``exact`` is false, the quartiles are approximated with a sketch, which avoids shuffling the values.
    """
    is_string = dict(df.dtypes)[col_name] == "string"
    number = raw_text.number(column(col_name)) if is_string else column(col_name)
    numbers = nullify_missing(df.select(number.alias("value")))
    if exact:
        return describe(numbers, [], F.col("value"))
    approx_quartiles = F.percentile_approx(
        F.col("value").cast("double"), list(QUARTILES.values())
    )
    return numbers.agg(
        *alias_columns(
            n=F.count("value"),
            mean=F.avg("value"),
            std=F.stddev_samp("value"),
            min=F.min("value"),
        ),
        *(
            approx_quartiles[index].alias(quartile)
            for index, quartile in enumerate(QUARTILES)
        ),
        F.max("value").alias("max"),
    )


def profile_date_range(df: DataFrame, col_name: str) -> DataFrame:
    """Return the earliest date, latest date and span in days of a date or day-first string column."""
    is_string = dict(df.dtypes)[col_name] == "string"
    date = (
        raw_text.day_first_date(column(col_name))
        if is_string
        else column(col_name).cast("date")
    )
    return (
        df.select(date.alias("date"))
        .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
        .withColumn("span_days", F.datediff("last_date", "first_date"))
    )


def distinct_values_sorted(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct values, numbered in code point order."""
    ranked = add_row_numbers(cells(df, columns).distinct(), ["column_name"], ["value"])
    return ranked.select("column_name", "position", "value")


def distinct_values_first_seen(
    df: DataFrame, columns: Sequence[str] = LABEL_COLUMNS, order_by: str = "row_id"
) -> DataFrame:
    """Return each column's distinct values in first-seen order, grouping all missing values as null."""
    first_seen_col = f"first_{order_by}"
    value_counts = (
        cells(df, columns, order_by)
        .groupBy("column_name", raw_text.present(F.col("value")).alias("value"))
        .agg(F.min(order_by).alias(first_seen_col), F.count("*").alias("n_rows"))
    )
    ranked = add_row_numbers(value_counts, ["column_name"], [first_seen_col, "value"])
    return ranked.select(
        "column_name", F.col("position").cast("int"), "value", first_seen_col, "n_rows"
    )


def preview_rows(df: DataFrame, order_by: str | None = None, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, breaking ties on all columns for a deterministic result.

    The sort key is scanned on its own first, which lets the full-row scan skip nearly all files.
    """
    sort_key = column(order_by or df.columns[0])
    first_keys = df.select(sort_key.alias("key")).orderBy("key").limit(n)
    columns = [column(name) for name in df.columns]
    return (
        df.filter(
            sort_key.isNull() | (sort_key <= first_keys.agg(F.max("key")).scalar())
        )
        .orderBy(sort_key, *columns)
        .limit(n)
        .agg(
            F.sort_array(
                F.collect_list(record(key=sort_key, row=F.struct(*columns)))
            ).alias("entries")
        )
        .select(F.posexplode("entries.row").alias("index", "row"))
        .select((F.col("index") + 1).alias("position"), "row.*")
    )


def count_values(export: DataFrame, order_by: str) -> DataFrame:
    """Compute ``n_rows`` and the ``first`` row per ``column_name`` and ``value`` in one pass over a sales export.

    Only labels, amounts and order dates keep their values. Other values are replaced with one
    placeholder per type (integer, other number or text), which is enough for type inference.
    """
    require_columns(export.columns, PROFILED_COLUMNS, "the export")
    value = F.col("value")
    value_or_placeholder = (
        F.when(value.isNull() | F.col("column_name").isin(*PROFILED_COLUMNS), value)
        .when((value >= ":") | ~raw_text.is_number(value), "word")
        .when(raw_text.is_integer(value), "1")
        .otherwise("1.5")
    )
    return (
        cells(nullify_missing(export), export.drop(order_by).columns, order_by)
        .groupBy("column_name", value_or_placeholder.alias("value"))
        .agg(*alias_columns(n_rows=F.count("*"), first=F.min(order_by)))
    )


def rank_labels_by_first_seen(value_counts: DataFrame) -> DataFrame:
    """Rank each label column's values from :func:`count_values` in first-seen order."""
    labels = value_counts.filter(F.col("column_name").isin(*LABEL_COLUMNS))
    ranked = add_row_numbers(labels, ["column_name"], ["first", "value"])
    return ranked.select("column_name", "position", "value", "n_rows")


def profile_export(value_counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build one profile row per column from :func:`count_values`.

    Each row has the inferred type and missing value count and, where applicable, the distinct label
    count, amount statistics and date range.
    """
    col_name = F.col("column_name")
    value = F.col("value")
    n_rows = F.col("n_rows")
    date = F.when(col_name == "order_date", raw_text.day_first_date(value))
    count_exprs = {
        "n_missing": total_count(F.when(value.isNull(), n_rows)),
        "n_number": total_count(F.when(raw_text.is_number(value), n_rows)),
        "n_integer": total_count(F.when(raw_text.is_integer(value), n_rows)),
        "n_values": F.count("*"),
        "n_rows": F.sum(n_rows),
    }
    stats = value_counts.groupBy(col_name).agg(
        *alias_columns(**count_exprs, first_date=F.min(date), last_date=F.max(date))
    )
    amount_counts = (
        value_counts.filter(col_name == "sales")
        .withColumn("value", raw_text.number(value))
        .dropna(subset="value")
        .groupBy("value")
        .agg(*alias_columns(frequency=F.sum(n_rows), mass=F.sum(n_rows) * value))
    )
    amount_stats = describe_counts(amount_counts, []).withColumn(
        "column_name", F.lit("sales")
    )
    all_stats = stats.unionByName(amount_stats, allowMissingColumns=True)
    merged = all_stats.groupBy(col_name).agg(
        *(F.max(metric).alias(metric) for metric in all_stats.columns[1:])
    )
    return _with_types(merged, columns, list(count_exprs)).select(
        col_name,
        "position",
        "data_type",
        "n_rows",
        "n_missing",
        *alias_columns(
            n_distinct=F.when(col_name.isin(*LABEL_COLUMNS), F.col("n_values")),
            n_numeric=F.col("n"),
        ),
        *AMOUNT_STATISTICS,
        "first_date",
        "last_date",
        F.datediff("last_date", "first_date").alias("span_days"),
    )


def _with_types(
    stats: DataFrame, columns: Sequence[str], count_cols: list[str]
) -> DataFrame:
    """Add ``position`` and ``data_type`` to the column statistics, listing every column even for an empty table."""
    column_names = stats.sparkSession.range(1).select(
        F.posexplode(F.lit(list(columns))).alias("index", "column_name")
    )
    data_type = (
        F.when(F.col("n_integer") == F.col("n_rows"), "integer")
        .when(F.col("n_number") + F.col("n_missing") == F.col("n_rows"), "float")
        .otherwise("text")
    )
    joined = column_names.join(stats, "column_name", "left").fillna(0, count_cols)
    return joined.withColumns({"position": F.col("index") + 1, "data_type": data_type})
