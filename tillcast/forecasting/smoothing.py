"""Exponential smoothing forecasts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.arrays import array_mean
from tillcast.functions.columns import record
from tillcast.functions.dates import DAYS_PER_WEEK
from tillcast.operators.series import (
    day_totals,
    fill_missing_dates,
    get_trailing_period,
)
from tillcast.operators.timeline import explode_future_dates
from tillcast.schemas import REGION_AND_CATEGORY
from tillcast.settings import DEFAULT_SETTINGS, ForecastSettings


@dataclass(frozen=True)
class HoltWinters:
    """Additive Holt-Winters smoothing with weekly seasonality.

    Each rate is the weight given to the latest observation. The state's ``season`` is a queue of
    seasonal components whose first element applies to the next day.
    """

    level_rate: float = 0.2
    trend_rate: float = 0.01
    season_rate: float = 0.1

    def fit(self, series: Column) -> Column:
        """Return the state fitted to a gap-free array of daily values, initialized from its first week."""
        first_week = F.slice(series, 1, DAYS_PER_WEEK)
        level = array_mean(first_week)
        season = F.transform(first_week, lambda value: value - level)
        initial_state = record(level=level, trend=F.lit(0.0), season=season)
        return F.aggregate(
            F.slice(series, DAYS_PER_WEEK + 1, F.size(series)),
            initial_state,
            self._advance,
        )

    def predict(self, state: Column, step: Column) -> Column:
        """Predict the value ``step`` days after the last observation."""
        return (
            state["level"]
            + step * state["trend"]
            + state["season"][(step - 1) % DAYS_PER_WEEK]
        )

    def _advance(self, state: Column, value: Column) -> Column:
        seasonal_effect = state["season"][0]
        level = _smooth(
            value - seasonal_effect, state["level"] + state["trend"], self.level_rate
        )
        trend = _smooth(level - state["level"], state["trend"], self.trend_rate)
        remaining_effects = F.slice(state["season"], 2, DAYS_PER_WEEK - 1)
        season = F.array_append(
            remaining_effects, _smooth(value - level, seasonal_effect, self.season_rate)
        )
        return record(level=level, trend=trend, season=season)


def holt_winters_forecast(
    lines: DataFrame,
    keys: Sequence[str] = REGION_AND_CATEGORY,
    settings: ForecastSettings = DEFAULT_SETTINGS,
    model: HoltWinters = HoltWinters(),
) -> DataFrame:
    """Forecast each series from its level, trend and weekly seasonality over the trailing period."""
    period = get_trailing_period(lines, settings.window_months)
    observation = F.struct("date", F.col("revenue").cast("double").alias("value"))
    states_df = (
        fill_missing_dates(day_totals(lines, keys, period), keys, ["revenue"], period)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(observation))["value"].alias("series"))
        .select(*keys, model.fit(F.col("series")).alias("state"))
    )
    revenue = model.predict(F.col("state"), F.col("step"))
    return explode_future_dates(states_df, settings.horizon_days, period.end).select(
        *keys, "date", "step", revenue.alias("forecast_revenue")
    )


def croston_forecast(
    lines: DataFrame,
    key: str = "product_id",
    horizon_days: int = DEFAULT_SETTINGS.horizon_days,
    alpha: float = 0.1,
) -> DataFrame:
    """Forecast intermittent demand with Croston's method: smoothed size divided by smoothed interval.

    Smoothing is a weighted sum whose weights depend only on the number of later days with sales,
    so it is computed as an aggregation instead of recursively.
    """
    date_desc_window = Window.partitionBy(key).orderBy(F.desc("date"))

    def get_previous_date(offset: int) -> Column:
        return F.lead("date", offset).over(date_desc_window)

    def compute_weight(is_initial: Column) -> Column:
        age = F.row_number().over(date_desc_window) - 1
        return F.pow(1 - alpha, age) * F.when(is_initial, 1.0).otherwise(alpha)

    return (
        day_totals(lines.dropna(subset=key), [key])
        .filter(F.col("revenue") > 0)
        .withColumns(
            {
                "size": F.col("revenue").cast("double")
                * compute_weight(get_previous_date(1).isNull()),
                "gap": F.datediff("date", get_previous_date(1))
                * compute_weight(get_previous_date(2).isNull()),
            }
        )
        .groupBy(key)
        .agg(
            F.count("*").cast("int").alias("n_days"),
            F.max("date").alias("last_date"),
            F.sum("size").alias("smoothed_size"),
            F.sum("gap").alias("smoothed_gap"),
        )
        .filter(F.col("n_days") >= 2)
        .withColumn(
            "forecast_total",
            horizon_days * F.col("smoothed_size") / F.col("smoothed_gap"),
        )
    )


def _smooth(current: Column, previous: Column, alpha: float) -> Column:
    return alpha * current + (1 - alpha) * previous
