"""Test money, date and text expressions against hand-computed values, NumPy and pandas."""

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support.plain import subtract_months
from tillcast.errors import SchemaError, SettingsError
from tillcast.functions import dates, money, raw_text
from tillcast.functions.columns import fingerprint, normalize_names, normalized_name
from tillcast.settings import ForecastSettings


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(column_fn, values, dtype="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {dtype}")
        return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]

    return evaluate_expression


def test_rounding_matches_numpy(spark):
    values = np.concatenate(
        [np.arange(-20_000, 20_000) / 1000, [0.125, 1.015, 9_999_999_999_999.99]]
    )
    rounded_df = spark.createDataFrame(pd.DataFrame({"x": values})).select(
        money.round_cents(F.col("x"))
    )
    assert [float(row[0]) for row in rounded_df.collect()] == values.round(2).tolist()


def test_parses_amounts(evaluate):
    cases = {
        **{
            "0.125": "0.12",
            "1.015": "1.01",
            "+18.2": "18.20",
            ".75": "0.75",
            "50.": "50.00",
        },
        **{
            "1.25e2": "125.00",
            " 72.5 ": "72.50",
            "-0.001": "0.00",
            "9999999999999.99": "9999999999999.99",
        },
        **dict.fromkeys(
            ["12d", "7f", "inf", "NaN", "1e13", "0x1F", "1_000", "5\n", ".", "", None]
        ),
    }
    assert evaluate(raw_text.amount, cases) == [
        text and Decimal(text) for text in cases.values()
    ]


def test_parses_day_first_dates(evaluate):
    cases = {
        "3/4/2021": date(2021, 4, 3),
        "03/04/2021": date(2021, 4, 3),
        "29/02/2024": date(2024, 2, 29),
        "1/1/1678": date(1678, 1, 1),
        "31/12/2261": date(2261, 12, 31),
        **dict.fromkeys(
            [
                "31/02/2021",
                "4/13/2021",
                "3/4/21",
                "1/1/2262",
                " 3/4/2021",
                "3/4/2021\n",
                None,
            ]
        ),
    }
    assert evaluate(raw_text.day_first_date, cases) == list(cases.values())


def test_only_exact_missing_markers_become_null(evaluate):
    near_matches = ["na", "-", " ", " N/A", "none", "NULL ", "-1.#QNAN0"]
    actual = evaluate(raw_text.present, [*raw_text.MISSING_MARKERS, *near_matches])
    assert actual == [None] * len(raw_text.MISSING_MARKERS) + near_matches


def test_labels_round_half_to_even_without_negative_zero(evaluate):
    def format_labels(formatter, *amounts):
        return evaluate(
            formatter, [text and Decimal(text) for text in amounts], "decimal(28,2)"
        )

    dollars = format_labels(
        money.dollar_label, "1234.50", "1235.50", "-56.00", "-0.40", None
    )
    assert dollars == ["$1,234", "$1,236", "$-56", "$0", "N/A"]
    thousands = format_labels(
        money.thousands_label, "2500.00", "2500.01", "1234567.00", "-400.00", "-1500.00"
    )
    assert thousands == ["$2K", "$3K", "$1235K", "$0K", "$-2K"]
    cents = format_labels(
        lambda amount: money.dollar_label(amount, 2), "-7", "12345678901234567890.25"
    )
    assert cents == ["$-7.00", "$12,345,678,901,234,567,890.25"]


def test_sale_sizes(evaluate):
    amounts = [Decimal(text) for text in ("-5", "49.99", "50", "299.99", "300")] + [
        None
    ]
    sizes = evaluate(money.sale_size, amounts, "decimal(18,2)")
    assert sizes == ["Small", "Small", "Medium", "Medium", "Large", "Large"]


@pytest.mark.parametrize("months", [1, 6, 13])
def test_exit_date_is_first_day_window_excludes_input_date(evaluate, months):
    days = [date(2023, 1, 1) + timedelta(n) for n in range(800)]
    for day, exit_day in zip(
        days, evaluate(lambda day: dates.window_exit_date(day, months), days, "date")
    ):
        assert (
            subtract_months(exit_day - timedelta(1), months)
            <= day
            < subtract_months(exit_day, months)
        )


def test_header_normalization_matches_in_python_and_spark(evaluate):
    names = [
        " Order Date ",
        "Sub-Category",
        "a  -b",
        "ROW_ID",
        "CAF\N{LATIN CAPITAL LETTER E WITH ACUTE}",
    ]
    expected = [
        "order_date",
        "sub_category",
        "a___b",
        "row_id",
        "caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    ]
    assert normalize_names(names) == evaluate(normalized_name, names) == expected
    with pytest.raises(SchemaError, match="order_id"):
        normalize_names(["Order ID", "order-id"])


def test_distinct_rows_have_distinct_fingerprints(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("a", "null"),
        ('a","y":"b', None),
        ("a", "b"),
    ]
    df = spark.createDataFrame(rows * 2, "x string, y string")
    assert df.select(fingerprint(["x", "y"])).distinct().count() == len(rows)


@pytest.mark.parametrize(
    "bad",
    [{"window_months": 0}, {"horizon_days": 10_001}, {"daily_growth": float("nan")}],
)
def test_invalid_settings_are_rejected(bad):
    with pytest.raises(SettingsError, match=next(iter(bad))):
        ForecastSettings(**bad)
