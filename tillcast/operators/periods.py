"""Compare sales across days, weeks, months, quarters and trailing windows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions import dates
from tillcast.functions.money import (
    SIZE_LABELS,
    safe_divide,
    sale_size,
    share,
    total,
    total_count,
)
from tillcast.operators.profiling import cells
from tillcast.operators.series import day_totals, get_trailing_period
from tillcast.schemas import LABEL_COLUMNS, REGION_AND_CATEGORY, TOTAL
from tillcast.settings import DEFAULT_SETTINGS


def compare_periods(lines: DataFrame) -> DataFrame:
    """Compute month-over-month, year-over-year and year-to-date sales per region, category and month."""
    monthly = lines.groupBy(
        *REGION_AND_CATEGORY, dates.month_start("order_date").alias("month")
    ).agg(total("sales").alias("monthly_sales"))
    sales = F.col("monthly_sales")
    month_window = Window.partitionBy(*REGION_AND_CATEGORY).orderBy(
        F.year("month") * 12 + F.month("month")
    )
    ytd_window = Window.partitionBy(*REGION_AND_CATEGORY, F.year("month")).orderBy(
        "month"
    )

    def lag_sales(months: int) -> Column:
        return F.max(sales).over(month_window.rangeBetween(-months, -months))

    return monthly.withColumns(
        {
            "previous_month_sales": lag_sales(1),
            "previous_year_sales": lag_sales(12),
            "ytd_sales": F.sum(sales).over(ytd_window).cast(TOTAL),
        }
    ).withColumns(
        {
            "month_ratio": share(sales, F.col("previous_month_sales")),
            "year_ratio": share(sales, F.col("previous_year_sales")),
        }
    )


def compute_weekly_revenue(lines: DataFrame) -> DataFrame:
    """Compute weekday sales, weekend sales and the highest-revenue day per region and ISO week."""
    revenue = F.col("revenue")
    is_weekend = dates.is_weekend("date")
    thursday = F.date_add("week_start", dates.DAY_NAMES.index("Thursday"))
    peak_day = F.min(F.struct((-revenue).alias("shortfall"), "date"))
    return (
        day_totals(lines, ["region"])
        .withColumn("week_start", dates.week_start("date"))
        .groupBy("region", "week_start")
        .agg(
            F.year(thursday).alias("iso_year"),
            F.weekofyear("week_start").alias("week_num"),
            total(F.when(~is_weekend, revenue)).alias("weekday_sales"),
            total(F.when(is_weekend, revenue)).alias("weekend_sales"),
            total_count("n_lines").alias("n_lines"),
            F.count("*").cast("int").alias("n_days"),
            dates.day_name(peak_day["date"]).alias("best_day"),
        )
    )


def compute_sale_size_mix(lines: DataFrame) -> DataFrame:
    """Compute line counts and sales by size bucket, and the share of large sales, per quarter and segment."""
    size_totals = lines.groupBy(
        F.trunc("order_date", "quarter").alias("quarter"),
        "segment",
        sale_size(F.col("sales")).alias("size"),
    ).agg(
        F.count("*").alias("n_lines"),
        F.count("sales").alias("n_priced"),
        total("sales").alias("sales"),
    )

    def value_for_size(size: str, col_name: str) -> Column:
        return F.when(F.col("size") == size, F.col(col_name))

    return size_totals.groupBy(
        F.year("quarter").alias("year"),
        dates.quarter_label("quarter").alias("quarter_label"),
        "segment",
    ).agg(
        *(
            total_count(value_for_size(size, "n_lines")).alias(f"{size.lower()}_lines")
            for size in SIZE_LABELS
        ),
        total_count(F.col("n_lines") - F.col("n_priced")).alias("unpriced_lines"),
        *(
            total(value_for_size(size, "sales")).alias(f"{size.lower()}_sales")
            for size in SIZE_LABELS
        ),
        share(total(value_for_size(SIZE_LABELS[-1], "sales")), total("sales")).alias(
            "large_share"
        ),
    )


def detect_revenue_spikes(
    lines: DataFrame, baseline_days: int = 28, threshold: float = 3.0
) -> DataFrame:
    """Find daily revenue outliers per region and category, using the preceding trading days as a baseline.

    ``threshold`` is in standard deviations. Days with an incomplete or constant baseline are not flagged.
    """
    revenue = F.col("revenue")
    baseline_window = (
        Window.partitionBy(*REGION_AND_CATEGORY)
        .orderBy("date")
        .rowsBetween(-baseline_days, -1)
    )
    z_score = safe_divide(
        revenue.cast("double") - F.col("baseline_mean"), F.col("baseline_std")
    )
    return (
        day_totals(lines, REGION_AND_CATEGORY)
        .withColumn("value", revenue.cast("double"))
        .select(
            *REGION_AND_CATEGORY,
            "date",
            "revenue",
            F.count("*").over(baseline_window).alias("n_before"),
            safe_divide(
                F.sum(revenue).over(baseline_window), F.lit(baseline_days)
            ).alias("baseline_mean"),
            F.stddev_samp("value").over(baseline_window).alias("baseline_std"),
        )
        .withColumn("z_score", z_score)
        .filter((F.col("n_before") == baseline_days) & (F.abs("z_score") > threshold))
        .drop("n_before")
    )


def compute_window_mix_drift(
    lines: DataFrame, months: int = DEFAULT_SETTINGS.window_months
) -> DataFrame:
    """Compare each label's share of lines between the trailing window and the previous window.

    ``column_drift`` is the total variation distance between the two distributions: 0 if they are
    identical and 1 if they are disjoint.
    """
    current_period = get_trailing_period(lines, months)
    combined_period = dates.Period.months_to(current_period.end, 2 * months)
    label_counts = (
        lines.filter(combined_period.holds("order_date"))
        .groupBy(*LABEL_COLUMNS)
        .agg(
            F.count_if(current_period.holds("order_date")).alias("current_lines"),
            F.count_if(~current_period.holds("order_date")).alias("previous_lines"),
        )
    )
    count_cols = ("current_lines", "previous_lines")
    column_window = Window.partitionBy("column_name")
    current_share, previous_share = (
        safe_divide(F.col(name), F.sum(name).over(column_window)) for name in count_cols
    )
    share_diff = F.abs(F.col("current_share") - F.col("previous_share"))
    return (
        cells(label_counts, LABEL_COLUMNS, *count_cols)
        .groupBy("column_name", "value")
        .agg(*(total_count(name).alias(name) for name in count_cols))
        .withColumns({"current_share": current_share, "previous_share": previous_share})
        .withColumn("column_drift", F.sum(share_diff).over(column_window) / 2)
    )
