"""Daily time series: aggregate sales lines so that each series has at most one row per date.

Every time-series job starts with :func:`day_totals`, a partial aggregation by series and date.
Window functions and arrays are applied only afterwards, so a customer, product or region with a
third of all lines doesn't cause data skew in them.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.dates import DAYS_PER_WEEK, Period, window_exit_date
from tillcast.functions.money import safe_divide, total
from tillcast.settings import DEFAULT_SETTINGS


def get_date_bounds(df: DataFrame, date_col: str = "order_date") -> Period:
    """Return the table's minimum and maximum dates, or null bounds if it is empty.

    Triggers a Spark job that reads only the date column. The bounds are returned as literals, so
    filters built from them prune partitions and row groups in later scans.
    """
    bounds = df.agg(F.unix_date(F.min(date_col)), F.unix_date(F.max(date_col))).first()
    return Period(*(F.date_from_unix_date(F.lit(day).cast("int")) for day in bounds))


def get_trailing_period(
    df: DataFrame,
    months: int = DEFAULT_SETTINGS.window_months,
    date_col: str = "order_date",
) -> Period:
    """Return the trailing window, ending on the table's latest date (the anchor) rather than today."""
    return Period.months_to(get_date_bounds(df, date_col).end, months)


def filter_trailing_window(
    df: DataFrame,
    months: int = DEFAULT_SETTINGS.window_months,
    date_col: str = "order_date",
) -> DataFrame:
    """Return the rows within the trailing window."""
    return df.filter(get_trailing_period(df, months, date_col).holds(date_col))


def get_trailing_window_lines(
    lines: DataFrame, months: int = DEFAULT_SETTINGS.window_months
) -> DataFrame:
    """Filter sales lines to the trailing window and add ``days_before_anchor``."""
    period = get_trailing_period(lines, months)
    recent_lines = lines.filter(period.holds("order_date"))
    return recent_lines.withColumn(
        "days_before_anchor", F.datediff(period.end, "order_date")
    )


def summarize_window(
    lines: DataFrame, months: int = DEFAULT_SETTINGS.window_months
) -> DataFrame:
    """Return the bounds and row count of the trailing window."""
    period = get_trailing_period(lines, months)
    return lines.filter(period.holds("order_date")).agg(
        period.start.alias("window_start"),
        period.end.alias("window_end"),
        F.count("*").alias("n_rows"),
    )


def day_totals(
    lines: DataFrame, keys: Sequence[str] = (), period: Period | None = None
) -> DataFrame:
    """Aggregate sales lines by series and ``date``, optionally restricted to a period.

    ``revenue`` sums the sales. ``n_lines`` counts all lines, ``order_count`` those with an order id
    and ``n_priced`` those with an amount. Spark prunes unused aggregates and their input columns.
    """
    if period is not None:
        lines = lines.filter(period.holds("order_date"))
    return lines.groupBy(*keys, F.col("order_date").alias("date")).agg(
        total("sales").alias("revenue"),
        F.count("*").alias("n_lines"),
        F.count("order_id").alias("order_count"),
        F.count("sales").alias("n_priced"),
    )


def fill_missing_dates(
    daily: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    period: Period,
    max_fill_days: int | None = None,
) -> DataFrame:
    """Add a row with zero measures for each date of the period that is missing from a series.

    Each row generates the missing dates after it, which avoids a join to a calendar table.
    ``max_fill_days`` caps the days generated on either side of a row, so that one outlier date
    doesn't produce centuries of zero rows.
    """
    date = F.col("date")
    date_window = Window.partitionBy(*keys).orderBy(date)
    start = F.when(F.lag(date).over(date_window).isNull(), period.start).otherwise(date)
    end = F.coalesce(F.date_sub(F.lead(date).over(date_window), 1), period.end)
    if max_fill_days is not None:
        start, end = Period(start, end).within(
            Period(F.date_sub(date, max_fill_days), F.date_add(date, max_fill_days))
        )
    is_original_row = F.col("_day") == date
    return (
        daily.filter(period.holds(date))
        .withColumns({"_first": start, "_last": end})
        .withColumn("_day", F.explode(F.sequence("_first", "_last")))
        .withColumns(
            {
                name: F.when(is_original_row, F.col(name)).otherwise(0)
                for name in measures
            }
        )
        .select(*keys, F.col("_day").alias("date"), *measures)
    )


def with_trailing_sums(
    daily: DataFrame, keys: Sequence[str], months: int, measures: Mapping[str, Column]
) -> DataFrame:
    """Add sums over each row's trailing window of calendar months.

    A window frame can't express variable-length months. Instead, each row emits a positive delta on
    its own date and a negative delta on the date it exits the window, and a running sum totals them.
    """
    events = daily.repartition(*keys) if keys else daily
    events = events.withColumn("_enters", F.explode(F.lit([True, False])))
    is_entry, date = F.col("_enters"), F.col("date")
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(
            F.when(is_entry, date).otherwise(window_exit_date(date, months)), is_entry
        )
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        name: F.sum(F.when(is_entry, amount).otherwise(-amount)).over(cumulative_window)
        for name, amount in measures.items()
    }
    return events.withColumns(running_sums).filter(is_entry).drop("_enters")


def calendar_moving_average(
    lines: DataFrame,
    key: str = "product_id",
    days: int = DAYS_PER_WEEK,
    months: int = DEFAULT_SETTINGS.window_months,
) -> DataFrame:
    """Compute a calendar-day moving average per key over the trailing window, zero-filling gaps.

    Averaging only the existing rows would overstate sparse sales by skipping days without sales.
    """
    period = get_trailing_period(lines, months)
    daily = day_totals(lines.filter(F.col(key).isNotNull()), [key], period)
    rolling_window = (
        Window.partitionBy(key).orderBy("date").rowsBetween(1 - days, Window.currentRow)
    )
    n_days = F.least(Period(period.start, F.col("date")).length(), F.lit(days))
    return fill_missing_dates(daily, [key], ["n_lines", "revenue"], period).withColumn(
        f"avg_{days}_days", safe_divide(F.sum("revenue").over(rolling_window), n_days)
    )
