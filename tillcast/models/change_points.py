"""Detect change points: sustained revenue shifts that make a trailing baseline stale.

Promotion days, non-trading days and days with missing amounts are excluded. Each remaining day gets an
expected ``volume`` from its category's calendar profile. A series is modelled as that volume times its
own growth trend and a piecewise-constant level.

Change points are added greedily, on the day that most improves the Poisson likelihood. The search runs
first on line counts and then on the square roots of the amounts, which capture price changes while
staying robust to a single very large order. Evidence is pooled across a region's categories, so an
opening or closure is dated from all of the region's lines, even if each series is sparse.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.money import share, total
from tillcast.models.calendar_profile import (
    fit_profiles,
    get_non_peak_days,
    relative_volume,
)
from tillcast.operators.series import get_date_bounds, fill_missing_dates
from tillcast.schemas import REGION_AND_CATEGORY
from tillcast.session import register_pickle_by_value
from tillcast.settings import DEFAULT_SETTINGS
from tillcast.sources.workspace import materialize

register_pickle_by_value(__name__)

# Typical deviation of a series' annual growth from its category's, and the offsets used in the grid search.
_GROWTH_PRIOR_SCALE = 0.25
_GROWTH_GRID = np.linspace(-1, 1, 41) ** 3
_BLOCK_DAYS = 14
# Noise alone rarely gives a series a likelihood gain above this threshold.
_CHANCE_GAIN = 2.0
_FITTED_SCHEMA = (
    "region string, category string, date date, n_lines long, level double, "
    "revenue_before double, revenue_after double, score double"
)


@dataclass(frozen=True)
class ChangePointRule:
    """Thresholds for accepting a change point.

    Attributes:
        min_days: Minimum segment length, in trading days.
        min_score: Minimum significance, in standard deviations.
        min_change: Minimum difference between the two levels, as a fraction of the larger one.
    """

    min_days: int = 28
    min_score: float = 4.5
    min_change: float = 0.15


def detect_revenue_change_points(
    lines: DataFrame,
    rule: ChangePointRule = ChangePointRule(),
    window_months: int = DEFAULT_SETTINGS.window_months,
) -> DataFrame:
    """Return the dates on which revenue shifted to a new level, per region and category.

    ``revenue_before`` and ``revenue_after`` are the daily revenue around that date at the old and
    new levels. ``in_forecast_window`` indicates whether the trailing window still includes the old level.
    Each task processes one region's daily totals, whose size is bounded by dates times categories.
    """
    daily_totals = materialize(_aggregate_daily_sales(lines))
    date_bounds = get_date_bounds(daily_totals, "date")
    non_peak_days = materialize(get_non_peak_days(daily_totals))
    filled_totals = fill_missing_dates(
        daily_totals, REGION_AND_CATEGORY, ["n_lines", "revenue", "damped"], date_bounds
    )

    def fit_change_points(profile_totals: DataFrame) -> DataFrame:
        return (
            filled_totals.join(non_peak_days, "date", "left_semi")
            .join(fit_profiles(profile_totals, non_peak_days), "category")
            .select(
                *filled_totals.columns, relative_volume(F.col("date")).alias("volume")
            )
            .groupBy("region")
            .applyInPandas(
                lambda region_pdf: _fit_region(region_pdf, rule), _FITTED_SCHEMA
            )
        )

    # A profile absorbs part of any level shift as seasonality, so refit it with the levels divided out.
    level = F.sum("level")
    adjusted_count = F.try_divide(F.sum("n_lines"), level) * F.avg(level).over(
        Window.partitionBy("category")
    )
    adjusted_totals = (
        fit_change_points(daily_totals)
        .groupBy("category", "date")
        .agg(adjusted_count.alias("n_lines"))
    )

    before = F.col("revenue_before")
    after = F.col("revenue_after")
    return (
        fit_change_points(adjusted_totals)
        .where(
            F.abs(after - before)
            > rule.min_change * F.greatest(F.abs(before), F.abs(after))
        )
        .select(
            *REGION_AND_CATEGORY,
            F.col("date").alias("change_date"),
            F.when(after > before, "up").otherwise("down").alias("direction"),
            before,
            after,
            share(after - before, before).alias("relative_change"),
            "score",
            (F.col("date") > F.add_months(date_bounds.end, -window_months)).alias(
                "in_forecast_window"
            ),
        )
    )


def _aggregate_daily_sales(lines: DataFrame) -> DataFrame:
    sales = F.col("sales")
    return (
        lines.where(sales.isNotNull())
        .groupBy(*REGION_AND_CATEGORY, F.col("order_date").alias("date"))
        .agg(
            F.count("*").alias("n_lines"),
            total(sales).cast("double").alias("revenue"),
            F.sum(F.sqrt(F.greatest(sales, F.lit(0)))).alias("damped"),
        )
    )


class _Series:
    """Daily time series for one region and category, with its growth rate and change point scores by day index."""

    def __init__(self, days: pd.DataFrame) -> None:
        self.days = days.sort_values("date")
        self.steps: dict[int, float] = {}
        self._growth = 0.0
        self._years = (np.arange(len(days)) - len(days) / 2) / 365.25

    def gains(self, measure: str, rule: ChangePointRule) -> np.ndarray:
        """Refit the growth rate and return twice the log-likelihood gain of a change point on each day."""
        observed = self.days[measure].to_numpy(float)
        bounds = self._bounds()
        # Rescale so each line contributes about 1, then so the variance roughly equals the mean.
        observed = observed * self.days["n_lines"].sum() / max(observed.sum(), 1e-9)
        observed /= self._dispersion(observed)
        for _ in range(3):
            growth_rates = self._growth + _GROWTH_GRID
            fit_segments = self._likelihood(observed, growth_rates)
            base_loglik = fit_segments(bounds[:-1], bounds[1:])[0].sum(
                axis=1
            ) + growth_rates * (observed @ self._years)
            base_loglik -= (growth_rates / _GROWTH_PRIOR_SCALE) ** 2 / 2
            self._growth = growth_rates[base_loglik.argmax()]

        day = np.arange(len(observed))
        start, end = (
            edges.repeat(np.diff(bounds)) for edges in (bounds[:-1], bounds[1:])
        )
        (left_loglik, left_level), (right_loglik, right_level) = fit_segments(
            start, day
        ), fit_segments(day, end)
        split_loglik = (
            base_loglik[:, None]
            + left_loglik
            + right_loglik
            - fit_segments(start, end)[0]
        )
        left_level, right_level = (
            levels[split_loglik.argmax(axis=0), day]
            for levels in (left_level, right_level)
        )
        meets_min_days = np.minimum(day - start, end - day) >= rule.min_days
        is_large_enough = np.abs(
            right_level - left_level
        ) > rule.min_change / 2 * np.maximum(left_level, right_level)
        return np.where(
            meets_min_days & is_large_enough,
            2 * (split_loglik.max(axis=0) - base_loglik.max()),
            0.0,
        )

    def fitted(self, rule: ChangePointRule) -> pd.DataFrame:
        """Return each day's line count ``level``, plus the score and revenue before and after each change point."""
        expected = self._expected()
        bounds = self._bounds()
        revenue = self._levels(self.days["revenue"].to_numpy())
        shifts = np.full((3, len(expected)), np.nan)
        for index, day in enumerate(bounds[1:-1]):
            mean_volume = expected[day - rule.min_days : day + rule.min_days].mean()
            shifts[:, day] = (
                revenue[index] * mean_volume,
                revenue[index + 1] * mean_volume,
                self.steps[day],
            )
        level = self._levels(self.days["n_lines"].to_numpy()).repeat(np.diff(bounds))
        return self.days[["region", "category", "date", "n_lines"]].assign(
            level=level * np.exp(self._growth * self._years),
            **dict(zip(("revenue_before", "revenue_after", "score"), shifts)),
        )

    def _bounds(self) -> np.ndarray:
        return np.array([0, *sorted(self.steps), len(self.days)])

    def _expected(self, growth_rates: np.ndarray | None = None) -> np.ndarray:
        trend = np.exp(
            (self._growth if growth_rates is None else growth_rates[:, None])
            * self._years
        )
        return np.maximum(self.days["volume"].to_numpy() * trend, 1e-9)

    def _levels(self, observed: np.ndarray) -> np.ndarray:
        starts = self._bounds()[:-1]
        return np.add.reduceat(observed, starts) / np.add.reduceat(
            self._expected(), starts
        )

    def _likelihood(self, observed: np.ndarray, growth_rates: np.ndarray):
        """Return a function that computes each segment's log-likelihood and best-fit level per growth rate."""
        cum_observed = np.pad(observed.cumsum(), (1, 0))
        cum_expected = np.pad(
            self._expected(growth_rates).cumsum(axis=1), [(0, 0), (1, 0)]
        )

        def fit_segments(
            start: np.ndarray, end: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            level = (cum_observed[end] - cum_observed[start]) / np.maximum(
                cum_expected[:, end] - cum_expected[:, start], 1e-9
            )
            return (cum_observed[end] - cum_observed[start]) * np.log(
                np.maximum(level, 1e-300)
            ), level

        return fit_segments

    def _dispersion(self, observed: np.ndarray) -> float:
        """Estimate the variance-to-mean ratio, with a minimum of 1.

        Comparing adjacent blocks of days keeps the estimate robust to level shifts.
        """
        starts = np.arange(0, len(observed), _BLOCK_DAYS)
        block_observed = np.add.reduceat(observed, starts)
        block_expected = np.add.reduceat(self._expected(), starts)
        pair_totals = block_observed[:-1] + block_observed[1:]
        right_share = block_expected[1:] / (block_expected[:-1] + block_expected[1:])
        variances = pair_totals * right_share * (1 - right_share)
        squared_residuals = (block_observed[1:] - pair_totals * right_share)[
            variances > 0
        ] ** 2 / variances[variances > 0]
        # 0.455 is the median of a squared standard normal variable.
        return max(np.median(np.append(squared_residuals, 0.455)) / 0.455, 1.0)


def _fit_region(region_pdf: pd.DataFrame, rule: ChangePointRule) -> pd.DataFrame:
    category_series = [
        _Series(category_pdf) for _, category_pdf in region_pdf.groupby("category")
    ]
    noise_penalty = 0.3 * len(category_series) + np.sqrt(len(category_series))
    for measure in ("n_lines", "damped"):
        gains = np.array([series.gains(measure, rule) for series in category_series])
        while True:
            pooled_gains = (
                np.maximum(gains - _CHANCE_GAIN, 0).sum(axis=0) - noise_penalty
            )
            best_gains = np.maximum(pooled_gains, gains.max(axis=0))
            day = int(best_gains.argmax())
            if best_gains[day] <= rule.min_score**2:
                break
            min_gain = (
                _CHANCE_GAIN
                if pooled_gains[day] == best_gains[day]
                else best_gains[day]
            )
            for index in np.flatnonzero(gains[:, day] >= min_gain):
                category_series[index].steps[day] = np.sqrt(best_gains[day])
                gains[index] = category_series[index].gains(measure, rule)
    return pd.concat([series.fitted(rule) for series in category_series])
