"""Date format inference and parsing for columns with no declared format.

The candidate format that parses the most values is applied to the whole column. Using one format per
column keeps parsing consistent: per-value inference would parse ``03/04/2023`` as 3 April but
``04/13/2023`` as 13 April. Ties are resolved in favour of day-first formats.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions import raw_text
from tillcast.functions.columns import column
from tillcast.functions.money import total_count
from tillcast.operators.profiling import cells
from tillcast.scaling.lookup import lookup

# In order of preference. Two-digit years map to 2000-2099.
CANDIDATE_FORMATS = (
    "d/M/yyyy",
    "d.M.yyyy",
    "d-M-yyyy",
    "d MMM yyyy",
    "d-MMM-yyyy",
    "d MMMM yyyy",
    "yyyy-M-d",
    "yyyy/M/d",
    "yyyy.M.d",
    "yyyyMMdd",
    "M/d/yyyy",
    "M-d-yyyy",
    "M.d.yyyy",
    "MMM d, yyyy",
    "MMMM d, yyyy",
    "d/M/yy",
    "d.M.yy",
    "d-M-yy",
    "d-MMM-yy",
    "M/d/yy",
)

_FIELD_PATTERNS = {
    "d": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "MM": "[0-9]{2}",
    "MMM": "[A-Za-z]{3}",
    "MMMM": "[A-Za-z]{3,9}",
    "yy": "[0-9]{2}",
    "yyyy": "[0-9]{4}",
}
_TIME_OF_DAY_PATTERN = r"[ T][0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?"


def count_date_format_matches(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count parseable values per column and matching format, and flag the best format as ``chosen``."""
    value_counts = (
        _unpivot_non_missing(df, columns).groupBy("column_name", "value").count()
    )
    matches = _format_matches(F.col("value"))
    rank_window = Window.partitionBy("column_name").orderBy(
        F.desc("n_readable"), "preference"
    )
    return (
        value_counts.select(
            "column_name", "count", F.posexplode(matches).alias("preference", "fits")
        )
        .groupBy("column_name", "preference")
        .agg(
            total_count("count").alias("n_present"),
            total_count(F.when(F.col("fits"), F.col("count"))).alias("n_readable"),
        )
        .filter(F.col("n_readable") > 0)
        .select(
            "column_name",
            F.lit(list(CANDIDATE_FORMATS))[F.col("preference")].alias("date_format"),
            "n_present",
            "n_readable",
            (F.row_number().over(rank_window) == 1).alias("chosen"),
        )
    )


def infer_formats(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return the best-matching format for each column that has at least one parseable value."""
    best_formats = count_date_format_matches(df, columns).filter("chosen")
    entries = F.collect_list(F.struct("column_name", "date_format"))
    return best_formats.agg(F.map_from_entries(entries)).first()[0]


def infer_formats_by_key(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Infer formats per key. ``<column>_format`` holds the best match, or null if no value parses.

    Keys with no parseable values are omitted. The same dates recur across keys, so each distinct
    string is tested against the formats once rather than once per key.
    """
    values = _unpivot_non_missing(df, columns, key)
    value_matches = (
        values.select("value")
        .distinct()
        .withColumn("fits", _format_matches(F.col("value")))
    )
    match_counts = (
        lookup(
            values.groupBy(key, "column_name", "value").count(),
            value_matches,
            ["value"],
            spread_by=key,
        )
        .select(
            key,
            "column_name",
            "count",
            F.posexplode("fits").alias("preference", "fits"),
        )
        .filter("fits")
        .groupBy(key, "column_name", "preference")
        .agg(F.sum("count").alias("n_readable"))
    )

    def select_best_format(name: str) -> Column:
        sort_key = F.when(
            F.col("column_name") == name, F.struct(-F.col("n_readable"), "preference")
        )
        return F.min_by(F.lit(list(CANDIDATE_FORMATS))[F.col("preference")], sort_key)

    return match_counts.groupBy(key).agg(
        *(select_best_format(name).alias(f"{name}_format") for name in columns)
    )


def parse_date_by_format(text: Column, date_format: Column) -> Column:
    """Parse text with each row's candidate format. Return null if the format is null or doesn't match."""
    attempts = (
        F.when(date_format == fmt, _try_parse_date(text, fmt))
        for fmt in CANDIDATE_FORMATS
    )
    # Bind the parsed date to a lambda variable; a plain expression would reparse it on each use.
    return F.transform(F.array(F.coalesce(*attempts)), _nullify_out_of_range_date)[0]


def parse_inferred_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each column using its inferred format.

    Adds ``<column>_text`` with the original value, ``<column>_format`` with the inferred format, and
    ``<column>_unreadable`` to flag values that are present but fail to parse.
    """
    formats = infer_formats(df, columns)
    for name in columns:
        text, date = column(f"{name}_text"), column(name)
        parsed = (
            _try_parse_date(text, formats[name])
            if name in formats
            else F.lit(None).cast("date")
        )
        df = (
            df.withColumn(f"{name}_text", date.cast("string"))
            .withColumn(f"{name}_format", F.lit(formats.get(name)).cast("string"))
            .withColumn(name, parsed)
            .withColumn(name, _nullify_out_of_range_date(date))
            .withColumn(
                f"{name}_unreadable", raw_text.present(text).isNotNull() & date.isNull()
            )
        )
    return df


def reformat_dates_day_first(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert dates from their inferred format to ``dd/MM/yyyy`` strings, leaving other values unchanged."""
    day_first_exprs = {
        name: F.coalesce(
            F.date_format(column(name), "dd/MM/yyyy"), column(f"{name}_text")
        )
        for name in columns
    }
    return (
        parse_inferred_dates(df, columns)
        .withColumns(day_first_exprs)
        .select(*map(column, df.columns))
    )


def _unpivot_non_missing(
    df: DataFrame, columns: Sequence[str], *id_cols: str
) -> DataFrame:
    return cells(df, columns, *id_cols).filter(
        raw_text.present(F.col("value")).isNotNull()
    )


def _format_matches(text: Column) -> Column:
    """Return a boolean array indicating which candidate formats parse the text."""
    return F.array(
        *(
            _nullify_out_of_range_date(_try_parse_date(text, fmt)).isNotNull()
            for fmt in CANDIDATE_FORMATS
        )
    )


def _try_parse_date(text: Column, date_format: str) -> Column:
    """Parse a date in the given format, ignoring surrounding spaces and time of day. Return null on failure."""
    tokens = re.findall(r"d+|M+|y+|.", date_format)
    date_regex = "".join(
        _FIELD_PATTERNS.get(token) or re.escape(token) for token in tokens
    )
    # Prefilter with a regex because Spark's parser throws internally on invalid input, which is slow.
    matches = F.regexp_extract_all(
        text, F.lit(rf"\A *({date_regex})(?:{_TIME_OF_DAY_PATTERN})? *\z"), 1
    )
    return F.try_to_date(F.get(matches, 0), date_format)


def _nullify_out_of_range_date(date: Column) -> Column:
    return F.when(F.year(date).between(raw_text.FIRST_YEAR, raw_text.LAST_YEAR), date)
