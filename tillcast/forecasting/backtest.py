"""Backtest forecasts from historical origins and evaluate them against actual sales."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.arrays import array_mean, array_sum, root_mean_square
from tillcast.functions.dates import DAYS_PER_WEEK, Period
from tillcast.functions.money import grown, safe_divide, total, total_count
from tillcast.operators.series import (
    get_date_bounds,
    day_totals,
    fill_missing_dates,
    with_trailing_sums,
)
from tillcast.schemas import TOTAL
from tillcast.settings import DEFAULT_SETTINGS, ForecastSettings
from tillcast.sources.workspace import materialize

METHODS = ("growth", "recent", "weekday")
_RECENT_DAYS = 28
_TIE_TOLERANCE = 1e-9


def rolling_backtest(
    lines: DataFrame,
    keys: Sequence[str] = ("region",),
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute forecast errors per series from every trading day with a full horizon of actuals."""
    daily_df = materialize(
        day_totals(lines, keys).select(*keys, "date", "revenue", "n_lines")
    )
    origins_df = (
        _replay_forecasts(daily_df, keys, settings)
        .filter(F.size("actuals") == settings.horizon_days)
        .join(daily_df, "date", "left_semi")
    )
    steps = F.sequence(F.lit(1), F.lit(settings.horizon_days))
    forecasts = F.transform(
        steps, lambda step: grown(F.col("base"), step, settings.daily_growth)
    )
    errors = F.zip_with(
        "forecasts", "actuals", lambda forecast, actual: forecast - actual
    )
    return (
        origins_df.withColumn("forecasts", forecasts)
        .withColumn("errors", errors)
        .select(
            F.col("date").alias("origin"),
            *keys,
            "n_days",
            "base",
            array_sum(F.col("forecasts")).alias("forecast_total"),
            "actual_total",
            array_mean(F.col("errors"), F.abs).alias("mae"),
            root_mean_square(F.col("errors")).alias("rmse"),
        )
    )


def forecast_intervals(
    lines: DataFrame,
    settings: ForecastSettings = DEFAULT_SETTINGS,
    tail_probability: float = 0.1,
) -> DataFrame:
    """Return the forecast with empirical prediction intervals, excluding ``tail_probability`` per side.

    The interval for each step is derived from actual-to-forecast ratios across all past origins.
    """
    daily_df = materialize(day_totals(lines).select("date", "revenue", "n_lines"))
    step, n_actuals = F.col("step"), F.size("actuals")
    forecast = grown(F.col("base"), step, settings.daily_growth)
    is_valid_origin = (n_actuals == settings.horizon_days) & (F.col("base") > 0)
    ratio = F.when(is_valid_origin, safe_divide(F.get("actuals", step - 1), forecast))
    latest_forecast = F.max_by(forecast, "date")
    # Each step has at most one ratio per calendar date, so an exact percentile is cheap.
    quantiles = F.percentile(ratio, [tail_probability, 1 - tail_probability])
    return (
        _replay_forecasts(daily_df, [], settings)
        .filter(F.col("n_lines") > 0)
        .withColumn(
            "step", F.explode(F.sequence(F.lit(1), F.lit(settings.horizon_days)))
        )
        .groupBy(step)
        .agg(
            F.date_add(F.max("date"), step).alias("date"),
            latest_forecast.alias("forecast_revenue"),
            (latest_forecast * quantiles[0]).alias("lower_bound"),
            (latest_forecast * quantiles[1]).alias("upper_bound"),
            F.count_if(is_valid_origin).cast("int").alias("n_origins"),
        )
    )


def forecast_revisions(
    lines: DataFrame, window_months: int = DEFAULT_SETTINGS.window_months
) -> DataFrame:
    """Compute the baseline for each month-start run, with and without late-arriving lines."""
    first_run = F.add_months(F.trunc(F.col("booked_at").cast("date"), "month"), 1)
    daily_by_run_df = materialize(
        day_totals(lines.withColumn("first_run", first_run), ["first_run"]).select(
            "first_run", "date", "revenue", "n_lines"
        )
    )
    period = Period.months_to(F.col("anchor_date"), window_months)
    run_days_df = (
        daily_by_run_df.groupBy(F.col("first_run").alias("run_date"))
        .agg(F.max("date").alias("latest"))
        .withColumn("anchor_date", F.max("latest").over(Window.orderBy("run_date")))
        .withColumn("date", F.explode(period.dates()))
    )
    is_known = F.col("first_run") <= F.col("run_date")
    known_sales = total(F.when(is_known, F.col("revenue")))
    return (
        run_days_df.join(daily_by_run_df, "date")
        .groupBy("run_date", "anchor_date")
        .agg(
            total_count(F.when(is_known, F.col("n_lines"))).alias("known_lines"),
            known_sales.alias("known_sales"),
            total_count(F.when(~is_known, F.col("n_lines"))).alias("late_lines"),
            total(F.when(~is_known, F.col("revenue"))).alias("late_sales"),
            safe_divide(
                known_sales, F.count_distinct(F.when(is_known, F.col("date")))
            ).alias("known_base"),
            safe_divide(total("revenue"), F.count_distinct("date")).alias("final_base"),
        )
    )


def select_methods(
    lines: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Select the best of three methods per product by RMSE, holding out the latest horizon.

    ``growth`` is the standard forecast, ``recent`` the mean of the last four weeks, and ``weekday``
    the mean of the same weekday. Days without sales are never materialized as rows.
    """
    max_date = get_date_bounds(lines).end
    cutoff = F.date_sub(max_date, settings.horizon_days)
    training_period = Period.months_to(cutoff, settings.window_months)
    step, revenue = F.col("step"), F.col("revenue")
    is_training = step <= 0
    is_recent = step.between(1 - _RECENT_DAYS, 0)

    def compute_weekday_mean(days_back: int) -> Column:
        matches_weekday = is_training & (F.pmod(-step, DAYS_PER_WEEK) == days_back)
        n_dates = F.ceil((training_period.length() - days_back) / DAYS_PER_WEEK)
        return safe_divide(total(F.when(matches_weekday, revenue)), n_dates)

    holdout_entry = F.when(~is_training, F.struct(step, revenue.cast("double")))
    products_df = (
        day_totals(
            lines.dropna(subset="product_id"),
            ["product_id"],
            Period(training_period.start, max_date),
        )
        .withColumn("step", F.datediff("date", cutoff))
        .groupBy("product_id")
        .agg(
            safe_divide(
                total(F.when(is_training, revenue)), F.count_if(is_training)
            ).alias("base"),
            safe_divide(total(F.when(is_recent, revenue)), F.lit(_RECENT_DAYS)).alias(
                "recent"
            ),
            F.array(*map(compute_weekday_mean, range(DAYS_PER_WEEK))).alias("weekdays"),
            F.map_from_entries(F.collect_list(holdout_entry)).alias("held_out"),
        )
        .filter(F.col("base").isNotNull())
    )
    steps = F.sequence(F.lit(1), F.lit(settings.horizon_days))
    actuals = F.transform(
        steps, lambda day: F.zeroifnull(F.try_element_at("held_out", day))
    )
    predictors = {
        "growth": lambda day: grown(F.col("base"), day, settings.daily_growth),
        "recent": lambda day: F.col("recent"),
        "weekday": lambda day: F.col("weekdays")[F.pmod(-day, DAYS_PER_WEEK)],
    }

    def compute_rmse(method: str) -> Column:
        errors = F.zip_with(
            steps, "actuals", lambda day, actual: predictors[method](day) - actual
        )
        return root_mean_square(errors).alias(f"{method}_rmse")

    min_rmse = F.least(*(f"{method}_rmse" for method in METHODS))
    best_method = F.coalesce(
        *(F.when(F.col(f"{m}_rmse") - min_rmse <= _TIE_TOLERANCE, m) for m in METHODS)
    )
    return (
        products_df.withColumn("actuals", actuals)
        .select("product_id", *map(compute_rmse, METHODS))
        .withColumn("best_method", best_method)
    )


def _replay_forecasts(
    daily_df: DataFrame, keys: Sequence[str], settings: ForecastSettings
) -> DataFrame:
    """Return the forecast ``base`` and subsequent actuals for each series and calendar date."""
    span_days = 31 * (settings.window_months + 1) + settings.horizon_days
    filled_df = fill_missing_dates(
        daily_df,
        keys,
        ["revenue", "n_lines"],
        get_date_bounds(daily_df, "date"),
        span_days,
    )
    sum_exprs = {
        "n_days": (F.col("n_lines") > 0).cast("int"),
        "window_sales": F.col("revenue"),
    }
    date_window = Window.partitionBy(*keys).orderBy("date")
    horizon_window = date_window.rowsBetween(1, settings.horizon_days)
    actual_total = F.lead("so_far", settings.horizon_days).over(date_window) - F.col(
        "so_far"
    )
    return (
        with_trailing_sums(filled_df, keys, settings.window_months, sum_exprs)
        .withColumn("so_far", F.sum("revenue").over(date_window))
        .select(
            *keys,
            "date",
            "n_lines",
            F.col("n_days").cast("int"),
            safe_divide(F.col("window_sales"), F.col("n_days")).alias("base"),
            F.collect_list(F.col("revenue").cast("double"))
            .over(horizon_window)
            .alias("actuals"),
            actual_total.cast(TOTAL).alias("actual_total"),
        )
        .filter(F.col("n_days") > 0)
    )
