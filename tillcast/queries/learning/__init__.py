"""Queries that fit forecasting, prediction and clustering models."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.forecasting import backtest, seasonality, smoothing, trends
from tillcast.models import amount_bands, change_points
from tillcast.plans import training
from tillcast.sources.tables import load
from tillcast.sources.workspace import new_folder


def holt_winters_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each region and category using Holt-Winters smoothing with weekly seasonality."""
    return smoothing.holt_winters_forecast(_lines(spark, data_dir))


def intermittent_product_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product from smoothed demand sizes and intervals (Croston's method)."""
    return smoothing.croston_forecast(_lines(spark, data_dir))


def seasonal_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's daily revenue into year, month and weekday factors."""
    return seasonality.fit_seasonal_factors(_lines(spark, data_dir))


def robust_growth_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend per region and category that is robust to promotions and outages."""
    return trends.fit_robust_trend(_lines(spark, data_dir))


def fitted_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate each product's least-squares trend 60 days ahead."""
    return trends.least_squares_forecast(_lines(spark, data_dir))


def forecast_method_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best simple forecasting method per product, evaluated on the latest 60 days."""
    return backtest.select_methods(_lines(spark, data_dir))


def sales_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's typical sales amount range by iteratively removing outliers until none remain."""
    return amount_bands.clip_outliers(_lines(spark, data_dir))


def sale_size_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the small, medium and large bands to each category's sales amounts."""
    return amount_bands.fit_size_bands(_lines(spark, data_dir))


def revenue_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained revenue shifts per region and category, ignoring seasonality and promotions."""
    return change_points.detect_revenue_change_points(_lines(spark, data_dir))


def seasonal_revenue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit trend, seasonal and weekday effects and predict the latest 60 days of revenue."""
    return training.train_revenue_model(
        _lines(spark, data_dir), _output(spark)
    ).predictions


def product_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one model across all products and predict their demand for the latest 60 days."""
    return training.train_demand_model(
        _lines(spark, data_dir), _output(spark)
    ).predictions


def shipping_days_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict shipping days for the latest order lines from features available at order time."""
    return training.train_shipping_model(
        _lines(spark, data_dir), _output(spark)
    ).predictions


def missing_sales_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing sales amounts, also scoring the latest order lines as a test set."""
    return training.impute_missing_sales(
        _lines(spark, data_dir), _output(spark)
    ).predictions


def missing_category_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on product names to impute missing categories in raw rows."""
    return training.recover_categories(
        load(spark, data_dir, "raw_lines"), _output(spark)
    ).predictions


def customer_spend_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return training.segment_customers(
        _lines(spark, data_dir), _output(spark)
    ).predictions


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "order_lines")


def _output(spark: SparkSession) -> str:
    return new_folder(spark, "model")
