"""Training jobs that fit and save a model, then predict with the saved model and evaluate it.

Each job overwrites ``model``, ``predictions`` and ``quality`` in its output directory. Forecasting
models are trained only on lines up to a cutoff date and evaluated on the holdout period after it.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.columns import alias_columns
from tillcast.functions.dates import Period
from tillcast.functions.money import grown, safe_divide, total, total_count
from tillcast.models.categories import CategoryModel, count_name_labels
from tillcast.models.demand import PERIOD_DAYS, DemandModel, build_demand_examples
from tillcast.models.holdout import cutoff_date, compute_error_metrics
from tillcast.models.medians import LineAmountModel, ShippingDaysModel
from tillcast.models.revenue import RevenueModel
from tillcast.models.segments import SegmentModel, customer_features
from tillcast.operators.series import get_date_bounds, day_totals
from tillcast.operators.timeline import explode_future_dates
from tillcast.schemas import REGION_AND_CATEGORY
from tillcast.settings import DEFAULT_SETTINGS, ForecastSettings
from tillcast.sources.files import join_path
from tillcast.sources.tables import save_table
from tillcast.sources.workspace import materialize

log = logging.getLogger(__name__)

MODEL = "model"


class TrainingResult(NamedTuple):
    """A model's saved predictions and evaluation metrics."""

    predictions: DataFrame
    quality: dict[str, float | None]


def train_revenue_model(
    lines: DataFrame, output_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS
) -> TrainingResult:
    """Predict daily revenue per region and category, using the fixed-growth forecast as the baseline."""
    keys = list(REGION_AND_CATEGORY)
    totals = materialize(
        day_totals(lines, keys).select(*keys, "date", "n_lines", "revenue")
    )
    cutoff = F.date_sub(get_date_bounds(totals, "date").end, settings.horizon_days)
    trailing_window = Period.months_to(cutoff, settings.window_months)
    model = RevenueModel.fit(totals, trailing_window).save(join_path(output_dir, MODEL))

    avg_daily_revenue = safe_divide(total("revenue"), trailing_window.length())
    base_revenue = (
        totals.filter(trailing_window.holds("date"))
        .groupBy(*keys)
        .agg(avg_daily_revenue.alias("base"))
    )
    baseline = grown(F.col("base"), F.col("step"), settings.daily_growth)
    holdout = (
        explode_future_dates(base_revenue, settings.horizon_days, cutoff)
        .join(totals, [*keys, "date"], "left")
        .select(
            *keys,
            "date",
            *alias_columns(
                actual_revenue=F.zeroifnull("revenue"), baseline_revenue=baseline
            ),
        )
    )
    scored = _save_predictions(model.predict(holdout), output_dir)
    metrics = compute_error_metrics(
        scored, "actual_revenue", "baseline_revenue", "predicted_revenue"
    )
    return _report_metrics(scored, metrics, output_dir)


def train_demand_model(lines: DataFrame, output_dir: str) -> TrainingResult:
    """Predict each product's line count for the next period, using its latest period as the baseline.

    The metrics include ``n_examples``, the training set size. A history of 15 days or fewer yields no examples.
    """
    cutoff = cutoff_date(lines, PERIOD_DAYS)
    examples = materialize(build_demand_examples(lines, cutoff))
    model = DemandModel.fit(examples).save(join_path(output_dir, MODEL))

    actuals = lines.filter(F.col("order_date") > cutoff).groupBy("product_id").count()
    predictions = (
        model.predict(examples.filter(F.col("origin") == 0))
        .join(actuals, "product_id", "left")
        .select(
            "product_id",
            *alias_columns(
                baseline_lines=F.col("recent_lines"), actual_lines=F.zeroifnull("count")
            ),
            "predicted_lines",
        )
    )
    scored = _save_predictions(predictions, output_dir)
    metrics = compute_error_metrics(
        scored, "actual_lines", "baseline_lines", "predicted_lines"
    )
    n_examples = F.lit(model.parameters.first().n_examples)
    return _report_metrics(
        scored, metrics.withColumn("n_examples", n_examples), output_dir
    )


def train_shipping_model(lines: DataFrame, output_dir: str) -> TrainingResult:
    """Predict shipping days for the holdout lines, using the mean per ship mode as the baseline."""
    is_training = F.col("order_date") <= cutoff_date(lines)
    model = ShippingDaysModel.fit(lines.filter(is_training)).save(
        join_path(output_dir, MODEL)
    )
    predictions = model.predict(lines.filter(~is_training)).select(
        "line_id",
        model.target().alias("shipping_days"),
        *alias_columns(
            baseline_days=F.col("baseline"), predicted_days=F.col("predicted")
        ),
    )
    scored = _save_predictions(predictions, output_dir)
    metrics = compute_error_metrics(
        scored, "shipping_days", "baseline_days", "predicted_days"
    )
    return _report_metrics(scored, metrics, output_dir)


def impute_missing_sales(lines: DataFrame, output_dir: str) -> TrainingResult:
    """Predict missing sales amounts and evaluate on the holdout lines. Input lines are not modified."""
    is_training = (F.col("order_date") <= cutoff_date(lines)) & F.col(
        "sales"
    ).isNotNull()
    model = LineAmountModel.fit(lines.filter(is_training)).save(
        join_path(output_dir, MODEL)
    )
    predictions = model.predict(lines.filter(~is_training)).select(
        "line_id",
        "sales",
        *alias_columns(
            baseline_sales=F.col("baseline"), predicted_sales=F.col("predicted")
        ),
    )
    scored = _save_predictions(predictions, output_dir)
    metrics = compute_error_metrics(
        scored, "sales", "baseline_sales", "predicted_sales"
    )
    return _report_metrics(scored, metrics, output_dir)


def recover_categories(
    raw: DataFrame, output_dir: str, holdout_days: int = 365
) -> TrainingResult:
    """Predict a category for every product name and evaluate on names first seen in the holdout period."""
    labels = materialize(count_name_labels(raw, holdout_days))
    category = F.col("category")
    is_training = category.isNotNull() & (F.col("n_early") > 0)
    examples = labels.filter(is_training).withColumn("n_rows", F.col("n_early"))
    model = CategoryModel.fit(examples).save(join_path(output_dir, MODEL))

    product_names = labels.groupBy("product_name").agg(
        total_count(F.when(category.isNull(), F.col("n_rows"))).alias("n_missing"),
        (F.count_if(is_training) > 0).alias("in_training"),
    )
    scored = _save_predictions(
        product_names.join(model.predict(product_names), "product_name"), output_dir
    )
    accuracy = (
        scored.filter(~F.col("in_training"))
        .join(labels.dropna(subset="category"), "product_name")
        .groupBy("product_name")
        .agg(
            F.bool_or(category == F.col("predicted_category"))
            .cast("int")
            .alias("right")
        )
        .agg(F.count("*").alias("n_tested"), F.avg("right").alias("accuracy"))
    )
    return _report_metrics(scored, accuracy, output_dir)


def segment_customers(lines: DataFrame, output_dir: str) -> TrainingResult:
    """Assign every customer to one of five segments."""
    customers = materialize(customer_features(lines))
    model = SegmentModel.fit(customers).save(join_path(output_dir, MODEL))
    scored = _save_predictions(model.predict(customers), output_dir)
    return _report_metrics(scored, model.unexplained_variance(scored), output_dir)


def _save_predictions(predictions: DataFrame, output_dir: str) -> DataFrame:
    return save_table(predictions, join_path(output_dir, "predictions"))


def _report_metrics(
    predictions: DataFrame, metrics: DataFrame, output_dir: str
) -> TrainingResult:
    metric_values = (
        save_table(metrics, join_path(output_dir, "quality")).first().asDict()
    )
    log.info("model in %s: %s", output_dir, metric_values)
    return TrainingResult(predictions, metric_values)
