"""Evaluate models on a time-based holdout of the most recent days."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.money import safe_divide
from tillcast.operators.series import get_date_bounds
from tillcast.settings import DEFAULT_SETTINGS


def cutoff_date(
    lines: DataFrame, holdout_days: int = DEFAULT_SETTINGS.horizon_days
) -> Column:
    """Return the last training date when the latest ``holdout_days`` days are held out for testing."""
    return F.date_sub(get_date_bounds(lines).end, holdout_days)


def compute_error_metrics(
    scored: DataFrame, actual_col: str, baseline_col: str, predicted_col: str
) -> DataFrame:
    """Return one row with the mean absolute error (MAE) of the model and the baseline, ignoring null actuals."""

    def mae(estimate_col: str) -> Column:
        return F.avg(F.abs(F.col(estimate_col) - F.col(actual_col)))

    return scored.agg(
        F.count(actual_col).alias("n_tested"),
        mae(predicted_col).alias("model_error"),
        mae(baseline_col).alias("baseline_error"),
        safe_divide(mae(predicted_col), mae(baseline_col)).alias("error_ratio"),
    )
