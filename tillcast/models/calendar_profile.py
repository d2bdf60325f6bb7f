"""Model trend, seasonality and day-of-week effects in each category's daily line count.

Calendar effects are fitted on counts, which are far less noisy than heavy-tailed revenue. Promotion
days are excluded because the calendar can't predict them. The same model handles any history length:
ridge regularization keeps each coefficient near 0 until there is enough data to identify it.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.arrays import dot
from tillcast.functions.dates import DAYS_PER_WEEK
from tillcast.operators.series import get_date_bounds, fill_missing_dates

_YEAR_DAYS = 365.25
_HARMONICS = 5
_PEAK_DAY_RATIO = 1.6
_NEIGHBOUR_DAYS = 14
# Typical coefficient magnitudes: weekday indicators, annual trend, then Fourier terms by frequency.
_PRIOR_WEIGHT_SCALES = (
    [0.5] * DAYS_PER_WEEK
    + [0.15]
    + [0.15 / k**1.5 for k in range(1, _HARMONICS + 1) for _ in (0, 1)]
)
# Typical relative deviation of a daily count from the calendar profile, regardless of volume.
_DAILY_NOISE = 0.15


def get_non_peak_days(daily_totals: DataFrame) -> DataFrame:
    """Return the trading dates whose weekday-adjusted total volume is not far above the rolling median."""
    weekday_window = Window.partitionBy(F.weekday("date"))
    rolling_window = Window.orderBy("date").rowsBetween(
        -_NEIGHBOUR_DAYS, _NEIGHBOUR_DAYS
    )
    return (
        daily_totals.groupBy("date")
        .agg(F.sum("n_lines").alias("n_lines"))
        .withColumn(
            "volume",
            F.col("n_lines") / F.percentile("n_lines", 0.5).over(weekday_window),
        )
        .withColumn("usual", F.percentile("volume", 0.5).over(rolling_window))
        .where(F.col("volume") < _PEAK_DAY_RATIO * F.col("usual"))
        .select("date")
    )


def fit_profiles(daily_totals: DataFrame, training_dates: DataFrame) -> DataFrame:
    """Fit a Poisson regression per category on the given dates and return its ``origin`` date and ``weights``.

    ``daily_totals`` must be at category grain or finer, and ``training_dates`` should be materialized.
    Each regression receives one row per date; dates with a null count are dropped.
    """
    date_bounds = get_date_bounds(training_dates, "date")
    counts = daily_totals.groupBy("category", "date").agg(
        F.sum("n_lines").alias("n_lines")
    )
    examples = (
        fill_missing_dates(counts, ["category"], ["n_lines"], date_bounds)
        .join(training_dates, "date", "left_semi")
        .dropna(subset="n_lines")
        .withColumn("terms", _build_regression_terms(F.col("date"), date_bounds.end))
    )

    def fit_category(pdf: pd.DataFrame) -> pd.DataFrame:
        """Fit one category using Newton's method with bounded steps and a ridge penalty towards a constant rate."""
        pdf = pdf.sort_values("date")
        x = np.stack(pdf["terms"])
        y = pdf["n_lines"].to_numpy(float)
        ridge = np.diag(
            (1 + _DAILY_NOISE**2 * y.mean()) / np.square(_PRIOR_WEIGHT_SCALES)
        )
        weights = np.zeros(x.shape[1])
        for _ in range(100):
            rate = y.mean() * np.exp(x @ weights)
            step = np.linalg.solve(
                (x.T * rate) @ x + ridge, x.T @ (y - rate) - ridge @ weights
            )
            weights += step / max(1.0, np.abs(x @ step).max())
            if np.abs(step).max() < 1e-9:
                break
        return pd.DataFrame(
            {"category": pdf["category"].iloc[:1], "weights": [weights]}
        )

    profiles = examples.groupBy("category").applyInPandas(
        fit_category, "category string, weights array<double>"
    )
    return profiles.withColumn("origin", date_bounds.end)


def relative_volume(date: Column) -> Column:
    """Return the expected volume on a date relative to the category's daily mean.

    Requires the profile columns ``origin`` and ``weights``.
    """
    return F.exp(dot(_build_regression_terms(date, F.col("origin")), F.col("weights")))


def _build_regression_terms(date: Column, origin: Column) -> Column:
    years = F.datediff(date, origin) / _YEAR_DAYS
    weekday_indicators = [
        (F.weekday(date) == day).cast("double") for day in range(DAYS_PER_WEEK)
    ]
    fourier_terms = [
        trig_fn(years * (math.tau * k))
        for k in range(1, _HARMONICS + 1)
        for trig_fn in (F.sin, F.cos)
    ]
    return F.array(*weekday_indicators, years, *fourier_terms)
