"""Test that models beat their baselines on held-out days without data leakage."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.datasets import make_dataframe, line
from tillcast.models.categories import CategoryModel
from tillcast.models.change_points import detect_revenue_change_points
from tillcast.models.segments import SegmentModel
from tillcast.plans import training
from tillcast.queries.catalog import load_sql_definitions
from tillcast.sources.tables import load

SQL = load_sql_definitions()

# Job -> (training function, reference SQL for all but the last column, max error ratio against the baseline).
JOBS = {
    "revenue": (training.train_revenue_model, "revenue_baseline", 0.92),
    "demand": (training.train_demand_model, "demand_baseline", 0.92),
    "shipping": (training.train_shipping_model, "shipping_baseline", 0.85),
    "amounts": (training.impute_missing_sales, "amount_baseline", 0.7),
}


@pytest.mark.parametrize("folder", ["large", "awkward"])
@pytest.mark.parametrize("job", JOBS)
def test_output_matches_baseline_sql_and_meets_accuracy_target(
    spark, folders, tmp_path, job, folder
):
    train, baseline_query, max_error_ratio = JOBS[job]
    predictions, metrics = train(
        load(spark, folders[folder], "order_lines"), str(tmp_path)
    )
    prediction_col = predictions.columns[-1]
    assert_matches_sql(
        predictions.drop(prediction_col), SQL[baseline_query], folders[folder]
    )
    values = predictions.toPandas()[prediction_col]
    assert np.isfinite(values).all() and (job == "amounts" or (values >= 0).all())
    if folder == "large":
        assert metrics["n_tested"] >= 1000 and metrics["error_ratio"] <= max_error_ratio


@pytest.mark.parametrize("start", ["2024-03-01", "2024-01-01", "2023-09-01"])
@pytest.mark.parametrize("job", ["revenue", "demand"])
def test_models_beat_baseline_with_six_to_twelve_months_of_history(
    spark, folders, tmp_path, job, start
):
    lines = load(spark, folders["large"], "order_lines").where(
        F.col("order_date") >= start
    )
    metrics = JOBS[job][0](lines, str(tmp_path)).quality
    assert (
        metrics["n_tested"] >= 1000
        and metrics.get("n_examples", 1) > 0
        and metrics["error_ratio"] <= 0.92
    )


def test_revenue_model_meets_stricter_target_with_100k_holdout_lines(spark, tmp_path):
    day = F.floor(F.col("id") / 4)
    category = F.col("id") % 4
    seasonality = 1 + 0.3 * F.sin(math.tau * day / 365.25 + category)
    n_lines = (
        520
        * seasonality
        * F.when(day % 7 > 4, 0.6).otherwise(1.1)
        * (1 + 0.1 * F.randn(1))
    )
    lines = (
        spark.range(4 * 500, numPartitions=2)
        .withColumn("n", n_lines.cast("int"))
        .select("id", F.explode(F.sequence(F.lit(1), "n")).alias("nth"))
        .select(
            F.date_add(F.lit(date(2023, 1, 2)), day.cast("int")).alias("order_date"),
            category.cast("string").alias("category"),
            (F.col("nth") % 3).cast("string").alias("region"),
            F.lit("order").alias("order_id"),
            F.exp(4 + F.randn(2)).cast("decimal(18,2)").alias("sales"),
        )
    )
    assert (
        lines.where(F.col("order_date") >= date(2023, 1, 2) + timedelta(440)).count()
        >= 100_000
    )
    assert (
        training.train_revenue_model(lines, str(tmp_path)).quality["error_ratio"] <= 0.8
    )


def test_demand_model_handles_product_skew(spark, folders, tmp_path):
    skewed_product_id = F.when(F.hash("line_id") % 3 == 0, 1).otherwise(
        F.col("product_id")
    )
    lines = load(spark, folders["large"], "order_lines").withColumn(
        "product_id", skewed_product_id
    )
    assert (
        training.train_demand_model(lines, str(tmp_path)).quality["error_ratio"] <= 0.92
    )


@pytest.mark.parametrize("job", JOBS)
def test_holdout_labels_do_not_leak_into_predictions(spark, folders, tmp_path, job):
    lines = load(spark, folders["medium"], "order_lines")
    is_holdout = F.col("order_date") > lines.agg(F.max("order_date")).first()[
        0
    ] - timedelta(60)
    overrides = {
        "sales": F.lit(123_456).cast("decimal(18,2)"),
        "ship_date": F.date_add("order_date", 99),
    }
    if job == "demand":
        overrides["product_id"] = F.lit(-1)
    altered_lines = lines.withColumns(
        {
            name: F.when(is_holdout, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )

    def train_and_predict(df, subdir):
        predictions = JOBS[job][0](df, str(tmp_path / subdir)).predictions
        return predictions.drop(
            "actual_revenue", "actual_lines", "shipping_days", "sales"
        )

    assert_same_rows(
        train_and_predict(altered_lines, "altered"),
        train_and_predict(lines, "original"),
        tolerance=1e-7,
    )


@pytest.mark.parametrize("job", JOBS)
def test_single_training_line_gives_finite_predictions(spark, tmp_path, job):
    training_line = line(1, "2024-01-01", product_id=1, ship_date=date(2024, 1, 3))
    lines = make_dataframe(
        spark, "order_lines", [training_line, line(2, "2024-03-15", category="New")]
    )
    rows = JOBS[job][0](lines, str(tmp_path)).predictions.collect()
    assert rows and all(0 <= row[-1] < 100 for row in rows)


@pytest.mark.parametrize("folder", ["large", "awkward"])
def test_predicts_categories_from_product_names(spark, folders, tmp_path, folder):
    raw_df = load(spark, folders[folder], "raw_lines")
    predictions, metrics = training.recover_categories(raw_df, str(tmp_path))
    assert_matches_sql(
        predictions.drop("predicted_category"), SQL["product_names"], folders[folder]
    )
    assert metrics["n_tested"] >= 100 and metrics["accuracy"] >= 0.75

    loaded_model = CategoryModel.load(spark, str(tmp_path / "model"))
    (prediction,) = loaded_model.predict(
        spark.createDataFrame([("Zzz",)], "product_name string")
    ).collect()
    assert prediction.predicted_category in {
        row.predicted_category for row in predictions.collect()
    } - {None}


@pytest.mark.parametrize("folder", ["small", "large"])
def test_segments_explain_most_of_the_variance(spark, folders, tmp_path, folder):
    segments, metrics = training.segment_customers(
        load(spark, folders[folder], "order_lines"), str(tmp_path)
    )
    assert_matches_sql(
        segments.drop("cluster"), SQL["customer_features"], folders[folder]
    )

    pdf = segments.toPandas()
    features = np.log1p(
        pdf[["recency_days", "n_days", "total_sales"]].astype(float).clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    unexplained_variance = (
        ((features - features.groupby(pdf["cluster"]).transform("mean")) ** 2)
        .to_numpy()
        .mean()
    )
    assert set(pdf["cluster"]) == {1, 2, 3, 4, 5}
    assert unexplained_variance <= 0.42 and metrics[
        "unexplained_variance"
    ] == pytest.approx(unexplained_variance)
    loaded_model = SegmentModel.load(spark, str(tmp_path / "model"))
    assert_same_rows(loaded_model.predict(segments.drop("cluster")), segments)


def test_identical_customers_share_a_segment(spark, tmp_path):
    lines = make_dataframe(
        spark,
        "order_lines",
        [line(n, "2024-01-01", -5, customer_id=n) for n in range(3)],
    )
    segments, _ = training.segment_customers(lines, str(tmp_path))
    assert [row.cluster for row in segments.collect()] == [1] * 3


def test_detects_level_shift_and_ignores_seasonality_trend_and_spikes(spark):
    rng = random.Random(3)
    start_date = date(2021, 1, 1)
    shift_date = date(2023, 9, 10)
    rows = []
    for n in range(3 * 365):
        day = start_date + timedelta(n)
        seasonality = 1 + 0.5 * math.sin(math.tau * n / 365.25)
        base_rate = 6 * (1 + n / 4000) * seasonality * (0.5 if day.weekday() > 4 else 1)
        base_rate *= rng.choices([1, 0, 5], [0.95, 0.03, 0.02])[0]
        for region in ("North", "South", "East", "West"):
            rate = base_rate * {
                "South": 0.5 if day >= shift_date else 1,
                "West": math.exp(1 - n / 500),
            }.get(region, 1)
            amounts = [
                round(rng.lognormvariate(4, 1), 2)
                for _ in range(100)
                if rng.random() < rate / 100
            ]
            rows += [line(0, day, sales, region=region) for sales in amounts]
    rows.append(line(0, "2022-05-05", 10**6))

    (change_point,) = detect_revenue_change_points(
        make_dataframe(spark, "order_lines", rows)
    ).collect()
    assert (
        change_point.region,
        change_point.direction,
        change_point.in_forecast_window,
    ) == ("South", "down", True)
    assert abs((change_point.change_date - shift_date).days) <= 10
    assert change_point.relative_change == pytest.approx(-0.5, abs=0.15)


@pytest.mark.parametrize("folder", ["medium", "large"])
def test_region_opening_and_closing_change_points_are_accurate_to_a_week(
    spark, folders, folder
):
    lines = load(spark, folders[folder], "order_lines")
    pdf = lines.select("region", "category", "order_date").toPandas()
    regions = (
        pdf.groupby("region")["order_date"]
        .agg(["min", "max", "size"])
        .nlargest(6, "size")
    )
    year = timedelta(365)
    opening_dates = regions["min"][regions["min"] > pdf["order_date"].min() + year]
    closing_dates = regions["max"][regions["max"] < pdf["order_date"].max() - year]
    assert len(opening_dates) == len(closing_dates) == 1

    change_points = detect_revenue_change_points(lines).collect()
    for direction, ((region, day),) in (
        ("up", opening_dates.items()),
        ("down", closing_dates.items()),
    ):
        matches = [
            row
            for row in change_points
            if row.region == region and abs((row.change_date - day).days) <= 7
        ]
        detected_categories = {
            row.category for row in matches if row.direction == direction
        }
        assert detected_categories >= set(pdf["category"].value_counts().index[:5])


def test_steady_growth_has_no_change_points(spark):
    rng, rows = np.random.default_rng(0), []
    for n in range(730):
        for region, rate in {
            "North": 8,
            "South": 3 * math.exp(n / 500),
            "West": 4 + n / 100,
        }.items():
            amounts = rng.lognormal(4, 1, rng.poisson(rate)).round(2)
            rows += [
                line(0, date(2022, 1, 1) + timedelta(n), sales, region=region)
                for sales in amounts
            ]
    assert (
        detect_revenue_change_points(
            make_dataframe(spark, "order_lines", rows)
        ).collect()
        == []
    )
