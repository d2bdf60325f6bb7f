"""Forecast multiple saved parameter sets in a single pass over the sales lines."""

from dataclasses import asdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.dates import Period
from tillcast.functions.money import safe_divide, round_cents
from tillcast.operators import timeline
from tillcast.operators.series import get_date_bounds, day_totals
from tillcast.settings import LENGTH_FIELDS, MAX_GROWTH, MAX_LENGTH, DEFAULT_SETTINGS
from tillcast.sources.workspace import materialize


def validate_settings(settings: DataFrame) -> DataFrame:
    """Fill null parameters with defaults and record validation errors in the ``refusal`` column."""
    filled_df = settings.withColumns(
        {
            name: F.coalesce(name, F.lit(value))
            for name, value in asdict(DEFAULT_SETTINGS).items()
        }
    )
    limits = dict.fromkeys(LENGTH_FIELDS, (1, MAX_LENGTH)) | {
        "daily_growth": (-MAX_GROWTH, MAX_GROWTH)
    }
    errors = [
        F.when(~F.col(name).between(low, high), f"{name} must be from {low} to {high}")
        for name, (low, high) in limits.items()
    ]
    return filled_df.withColumn(
        "refusal", F.nullif(F.concat_ws("; ", *errors), F.lit(""))
    )


def get_rejected_settings(settings: DataFrame) -> DataFrame:
    """Return the settings that fail validation, with the rejection reason."""
    return validate_settings(settings).filter(F.col("refusal").isNotNull())


def build_scenario_timelines(lines: DataFrame, settings: DataFrame) -> DataFrame:
    """Build one timeline per valid ``setting_id``."""
    valid_settings_df = validate_settings(settings).filter(F.col("refusal").isNull())
    date_bounds = get_date_bounds(lines)
    max_months = F.lit(valid_settings_df.agg(F.max("window_months")).first()[0]).cast(
        "int"
    )
    daily_df = timeline.aggregate_daily_revenue(
        day_totals(lines, period=Period.months_to(date_bounds.end, max_months))
    )
    period = Period.months_to(date_bounds.end, F.col("window_months")).within(
        date_bounds
    )
    scenario_days_df = materialize(
        valid_settings_df.withColumn("date", F.explode(period.dates())).join(
            daily_df, "date"
        )
    )

    history_df = timeline.tag_history(
        _rolling_average_by_setting(scenario_days_df), ["setting_id"]
    )
    forecast_df = timeline.linear_growth_forecast(
        scenario_days_df,
        F.col("horizon_days"),
        F.col("daily_growth"),
        keys=["setting_id", "horizon_days", "daily_growth"],
    )
    timeline_df = timeline.combine_timeline(history_df, forecast_df, ["setting_id"])
    return timeline_df.withColumnRenamed("rolling_7d_avg", "rolling_avg")


def _rolling_average_by_setting(daily_df: DataFrame) -> DataFrame:
    """Compute rolling averages from running sum differences, as window frame bounds can't be columns."""
    frame_size = F.col("rolling_rows")
    day_number = F.col("day_number")
    running_sum = F.col("revenue_so_far")
    date_window = Window.partitionBy("setting_id").orderBy("date")
    lag_window = Window.partitionBy("setting_id", day_number % frame_size).orderBy(
        "date"
    )
    rolling_sum = running_sum - F.zeroifnull(F.lag(running_sum).over(lag_window))
    return daily_df.withColumns(
        {
            "day_number": F.row_number().over(date_window),
            "revenue_so_far": F.sum("actual_revenue").over(date_window),
        }
    ).withColumn(
        "rolling_7d_avg",
        round_cents(safe_divide(rolling_sum, F.least(day_number, frame_size))),
    )
