"""Daily revenue forecast by region and category, based on trend, seasonality and day of week."""

from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.columns import alias_columns, record
from tillcast.functions.dates import Period
from tillcast.functions.money import safe_divide
from tillcast.models.base import TableModel
from tillcast.models.calendar_profile import (
    fit_profiles,
    get_non_peak_days,
    relative_volume,
)
from tillcast.operators.series import fill_missing_dates
from tillcast.schemas import REGION_AND_CATEGORY
from tillcast.sources.workspace import materialize

# Line count at which a series' mean amount and its category's mean are weighted equally.
_CREDIBILITY_LINES = 2_000
_SKEW_CANDIDATES = (0.0, 0.5, 1.0, 2.0, 3.0, 4.0, 6.0, 8.0, 12.0)


class RevenueModel(TableModel):
    """Predicts revenue as expected line count times mean line amount, adjusted towards the median.

    The expected line count is the category's calendar profile scaled by the series' recent ``level``.
    Amounts are heavy-tailed, so revenue from a few lines is usually below its mean. The factor
    ``lines / (lines + skew)`` corrects for this, with ``skew`` chosen to minimise the absolute error
    over the recent period.
    """

    @classmethod
    def fit(cls, daily_totals: DataFrame, recent_period: Period) -> Self:
        """Fit on materialized daily totals by region and category, up to the end of ``recent_period``."""
        daily_totals = daily_totals.filter(F.col("date") <= recent_period.end)
        non_peak_days = materialize(get_non_peak_days(daily_totals))
        observed = materialize(
            fill_missing_dates(
                daily_totals, REGION_AND_CATEGORY, ["n_lines", "revenue"], recent_period
            )
            .join(non_peak_days, "date", "left_semi")
            .join(fit_profiles(daily_totals, non_peak_days), "category")
            .withColumn("volume", relative_volume(F.col("date")))
        )
        n_lines = F.col("n_lines")
        revenue = F.col("revenue")
        by_category = Window.partitionBy("category")
        category_mean = F.zeroifnull(
            safe_divide(
                F.sum(revenue).over(by_category), F.sum(n_lines).over(by_category)
            )
        )
        smoothed_mean = (revenue + category_mean * _CREDIBILITY_LINES) / (
            n_lines + _CREDIBILITY_LINES
        )
        series_params = (
            observed.groupBy(*REGION_AND_CATEGORY, "origin", "weights")
            .agg(
                *(F.sum(name).alias(name) for name in ("n_lines", "revenue", "volume"))
            )
            .select(
                *REGION_AND_CATEGORY,
                "origin",
                "weights",
                *alias_columns(
                    level=n_lines / F.col("volume"),
                    amount=F.greatest(smoothed_mean, F.lit(0.0)),
                ),
            )
        )
        skew_errors = [
            record(
                error=F.sum(
                    F.abs(revenue - _estimate_median_revenue(F.col("volume"), skew))
                ),
                skew=skew,
            )
            for skew in map(F.lit, _SKEW_CANDIDATES)
        ]
        best_skew = observed.join(series_params, list(REGION_AND_CATEGORY)).agg(
            F.least(*skew_errors)["skew"]
        )
        return cls(series_params.withColumn("skew", best_skew.scalar()))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_revenue`` for each region, category and ``date``. Unseen series get 0."""
        revenue = _estimate_median_revenue(
            relative_volume(F.col("date")), F.col("skew")
        )
        return df.join(self.parameters, list(REGION_AND_CATEGORY), "left").select(
            *df.columns, F.round(revenue, 2).alias("predicted_revenue")
        )


def _estimate_median_revenue(volume: Column, skew: Column) -> Column:
    expected_lines = F.col("level") * volume
    return F.zeroifnull(
        F.col("amount")
        * expected_lines
        * F.try_divide(expected_lines, expected_lines + skew)
    )
