"""Test smoothing, trend and iterative fits against Python reference implementations."""

from datetime import date, timedelta

import numpy as np
import pytest

from tests.support import plain
from tests.support.compare import assert_same_rows
from tests.support.datasets import make_dataframe, line, read_rows
from tillcast.forecasting.trends import fit_robust_trend
from tillcast.models.amount_bands import clip_outliers, fit_size_bands
from tillcast.queries import learning

PARAMETRIZE_DATASETS = pytest.mark.parametrize("folder", ["medium", "awkward"])

CLIPPING_CASES = [
    [7],
    [5] * 30,
    [0.1, *[0.2] * 17, 0.3],
    [10**9 + 0.1, *[10**9 + 0.2] * 17, 10**9 + 0.3],
    [10**15, 10.5, *[10, 10.01] * 15],
    [-(10**15), 10**15, *range(40)],
    [*[1] * 20, *(3**power for power in range(1, 9))],
]
BAND_CASES = [
    [10],
    [25, 50, 200],
    [1, 2, 1000],
    [49, 50, 299, 300],
    [60, 70, 5000],
    [1, 49, 50, 51, 10**6],
]


@PARAMETRIZE_DATASETS
@pytest.mark.parametrize(
    ("query", "direct"),
    [
        (learning.holt_winters_forecast, plain.holt_winters),
        (learning.seasonal_factors, plain.seasonal_factors),
        (learning.sales_outlier_clipping, plain.clipped),
        (learning.sale_size_breaks, plain.size_bands),
    ],
)
def test_query_matches_reference(spark, folders, folder, query, direct):
    assert_same_rows(
        query(spark, folders[folder]), direct(read_rows(folders[folder], "order_lines"))
    )


@pytest.mark.parametrize("values_in_row", [2, 1000])
def test_in_row_and_distributed_fits_handle_ties_and_extreme_outliers(
    spark, monkeypatch, values_in_row
):
    monkeypatch.setattr("tillcast.scaling.refinement.MAX_VALUES_IN_ROW", values_in_row)
    for fit_fn, reference_fn, cases in (
        (clip_outliers, plain.clipped, CLIPPING_CASES),
        (fit_size_bands, plain.size_bands, BAND_CASES),
    ):
        rows = [
            line(0, "2024-01-01", sales, product_id=case_id, category=str(case_id))
            for case_id, amounts in enumerate(cases)
            for sales in amounts
        ]
        assert_same_rows(
            fit_fn(make_dataframe(spark, "order_lines", rows)), reference_fn(rows)
        )


@PARAMETRIZE_DATASETS
def test_robust_trend_minimizes_mean_absolute_error(spark, folders, folder):
    _, anchor_date, window_rows = plain.get_trailing_window(
        read_rows(folders[folder], "order_lines")
    )
    groups = plain.group_rows(window_rows, "region", "category")
    series = {key: plain.sales_by_day(lines) for key, lines in groups.items()}
    rows = learning.robust_growth_trend(spark, folders[folder]).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        key for key, daily_sales in series.items() if len(daily_sales) >= 14
    )
    for row in rows:
        daily_sales = series[row[:2]]
        x = np.array([(day - anchor_date).days for day in daily_sales])
        y = np.array(list(daily_sales.values()))
        assert row.n_days == len(daily_sales)
        assert row.mean_abs_error == pytest.approx(
            np.abs(y - row.intercept - row.slope * x).mean()
        )
        assert row.mean_abs_error == pytest.approx(
            plain.min_mean_absolute_deviation(x, y)
        )


def test_robust_trend_is_unaffected_by_sales_spikes(spark):
    rows = [
        line(n, date(2024, 1, 1) + timedelta(n), 10**9 if n % 9 == 8 else 100 + 2 * n)
        for n in range(61)
    ]
    fit = fit_robust_trend(make_dataframe(spark, "order_lines", rows)).first()
    assert (fit.intercept, fit.slope) == pytest.approx((220, 2))
