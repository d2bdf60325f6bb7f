"""A global demand model that forecasts each product's line count for the next period.

History is bucketed into time steps, indexed backwards from the cutoff. Forecast origins fall at the end
of every period and at each step of the latest period. Features use the data available at the origin,
and the label covers up to one period after it. A single Poisson regression is fitted across all
products and origins. Its exposure is the volume of the product's categories in the label window, so
the regression learns a product's market share and the calendar profile forecasts the market size.
"""

from itertools import combinations_with_replacement
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.arrays import array_sum, dot, let
from tillcast.functions.columns import alias_columns
from tillcast.functions.dates import Period
from tillcast.models.base import TableModel
from tillcast.models.calendar_profile import (
    fit_profiles,
    get_non_peak_days,
    relative_volume,
)
from tillcast.operators.series import day_totals
from tillcast.scaling.lookup import lookup
from tillcast.sources.workspace import materialize

PERIOD_DAYS = 60

_STEP_DAYS = 15
_PERIOD_STEPS = PERIOD_DAYS // _STEP_DAYS
_YEAR_STEPS = 6 * _PERIOD_STEPS
_PRIOR_LINES = 0.3
_MAX_NEWTON_STEPS = 50
# The median of a slightly overdispersed count with mean m is about floor(0.97 * m + 0.2).
_MEDIAN_SLOPE, _MEDIAN_SHIFT = 0.97, 0.2


def build_demand_examples(lines: DataFrame, cutoff: Column) -> DataFrame:
    """Build ``features``, ``exposure``, ``weight``, ``recent_lines`` and ``label`` per product and ``origin``.

    Only lines up to the cutoff are used. Origin 0 is the cutoff itself and has no label. Origins
    with less history than the cutoff are down-weighted.
    """
    history_df = lines.filter(
        F.col("product_id").isNotNull() & (F.col("order_date") <= cutoff)
    )
    daily_totals = materialize(
        day_totals(history_df, ["category"]).select("category", "date", "n_lines")
    )
    n_days = daily_totals.agg(F.datediff(cutoff, F.min("date")) + 1).first()[0] or 1
    products = _build_product_history(
        history_df, _build_category_trends(daily_totals, cutoff, n_days), cutoff, n_days
    )

    origin = F.col("origin")
    active_steps = F.sequence(F.lit(0), _step_index(F.col("oldest")))
    origins = F.filter(
        active_steps, lambda step: (step < _PERIOD_STEPS) | (step % _PERIOD_STEPS == 0)
    )
    history_days = n_days - origin * _STEP_DAYS
    latest_market = array_sum(F.slice("market", origin + 1, _PERIOD_STEPS))

    def sum_after_origin(name: str) -> Column:
        n_steps = F.least(origin, F.lit(_PERIOD_STEPS))
        return F.when(
            origin > 0, array_sum(F.slice(name, origin - n_steps + 1, n_steps))
        )

    return (
        products.withColumn("origin", F.explode(origins))
        .withColumn(
            "latest_market",
            latest_market * F.greatest(PERIOD_DAYS / history_days, F.lit(1.0)),
        )
        .select(
            "product_id",
            origin,
            *alias_columns(
                features=F.array(*_build_features().values()),
                exposure=F.coalesce(sum_after_origin("market"), "outlook")
                / F.col("latest_market"),
                weight=F.least(
                    history_days / min(n_days, _YEAR_STEPS * _STEP_DAYS), F.lit(1.0)
                )
                ** 2,
                recent_lines=array_sum(F.slice("sold", origin + 1, _PERIOD_STEPS)).cast(
                    "long"
                ),
                label=sum_after_origin("sold"),
            ),
        )
    )


class DemandModel(TableModel):
    """A Poisson regression stored as a single row of ``names``, ``weights`` and ``n_examples``."""

    @classmethod
    def fit(cls, examples: DataFrame) -> Self:
        """Fit on materialized examples, running one aggregation per Newton step.

        A ridge penalty shrinks the weights towards a naive forecast that repeats the latest rate,
        so the fit works with any number of examples.
        """
        feature_names = list(_build_features())
        labelled = examples.dropna(subset="label")
        prior = np.array([float(name == "latest_rate") for name in feature_names])
        weights, n = prior.copy(), len(feature_names)
        pairs = combinations_with_replacement(range(n), 2)
        agg_exprs = [f"sum(weight * (label - mean) * features[{i}])" for i in range(n)]
        agg_exprs += [
            f"sum(weight * mean * features[{i}] * features[{j}])" for i, j in pairs
        ]
        for _ in range(_MAX_NEWTON_STEPS):
            scored = labelled.withColumn("mean", _predict_mean(weights.tolist()))
            n_examples, *sums = (
                value or 0
                for value in scored.selectExpr("count(*)", *agg_exprs).first()
            )
            hessian = np.zeros((n, n))
            hessian[np.triu_indices(n)] = hessian.T[np.triu_indices(n)] = sums[n:]
            step = np.linalg.solve(hessian + np.eye(n), sums[:n] + (prior - weights))
            weights += step / max(1.0, np.abs(step).max())
            if np.abs(step).max() < 1e-4:
                break
        # Round away floating-point noise that depends on how the examples were partitioned.
        values = {
            "names": feature_names,
            "weights": weights.round(6).tolist(),
            "n_examples": n_examples,
        }
        parameters = [F.lit(value).alias(name) for name, value in values.items()]
        return cls(examples.sparkSession.range(1, numPartitions=1).select(*parameters))

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add ``predicted_lines``: the median count for the next period, which minimises mean absolute error."""
        mean = _predict_mean(self.parameters.first().weights)
        median = F.floor(_MEDIAN_SLOPE * mean + _MEDIAN_SHIFT)
        return examples.withColumn("predicted_lines", median.cast("double"))


def _predict_mean(weights: list[float]) -> Column:
    return F.col("exposure") * F.exp(dot(F.col("features"), F.lit(weights)))


def _step_index(age_days: Column) -> Column:
    return F.floor(age_days / _STEP_DAYS).cast("int")


def _aggregate_by_step(n_days: int, prior: float = 0.0) -> Column:
    """Aggregate rows of ``step`` and ``n`` into a dense array with one element per time step."""
    steps = F.sequence(F.lit(0), _step_index(F.lit(n_days - 1)))
    counts_by_step = F.map_from_entries(F.collect_list(F.struct("step", "n")))
    return let(
        counts_by_step,
        lambda counts: F.transform(
            steps, lambda step: F.zeroifnull(F.try_element_at(counts, step)) + prior
        ),
    )


def _build_category_trends(
    daily_totals: DataFrame, cutoff: Column, n_days: int
) -> DataFrame:
    """Compute each category's volume per step (``market``) and next-period forecast (``outlook``).

    Both are fractions of the category's total line count. The forecast uses the calendar profile,
    because the same period last year would be biased by that year's promotion days.
    """
    lookback_days = min(n_days, _YEAR_STEPS * _STEP_DAYS)
    dates = Period(
        F.date_sub(cutoff, lookback_days - 1), F.date_add(cutoff, PERIOD_DAYS)
    ).dates()
    is_future = F.col("date") > cutoff
    volume = F.col("volume")
    seasonality_df = (
        fit_profiles(daily_totals, materialize(get_non_peak_days(daily_totals)))
        .withColumn("date", F.explode(dates))
        .withColumn("volume", relative_volume(F.col("date")))
        .groupBy("category")
        .agg(
            F.try_divide(
                F.sum(F.when(is_future, volume)), F.sum(F.when(~is_future, volume))
            ).alias("season")
        )
    )
    seasonal_factor = F.coalesce("season", F.lit(PERIOD_DAYS / lookback_days))
    return (
        daily_totals.groupBy(
            "category", _step_index(F.datediff(cutoff, "date")).alias("step")
        )
        .agg(F.sum("n_lines").alias("n"))
        .groupBy("category")
        .agg(
            *alias_columns(lines=_aggregate_by_step(n_days, _PRIOR_LINES), n=F.sum("n"))
        )
        .join(seasonality_df, "category", "left")
        .withColumn(
            "market", F.transform("lines", lambda n_lines: n_lines / F.col("n"))
        )
        .select(
            "category",
            "market",
            (seasonal_factor * array_sum(F.slice("market", 1, _YEAR_STEPS))).alias(
                "outlook"
            ),
        )
    )


def _build_product_history(
    lines: DataFrame, category_trends: DataFrame, cutoff: Column, n_days: int
) -> DataFrame:
    """Compute each product's line counts per step (``sold``), sale ``ages`` and weighted category trends."""
    age_days = F.datediff(cutoff, "order_date")
    n = F.col("n")

    def sum_elementwise(arrays: Column) -> Column:
        def add_arrays(acc: Column, values: Column) -> Column:
            return F.zip_with(acc, values, lambda x, y: F.zeroifnull(x) + y)

        return F.aggregate(
            F.collect_list(arrays), F.array().cast("array<double>"), add_arrays
        )

    sales = (
        lines.groupBy("product_id", "category", _step_index(age_days).alias("step"))
        .agg(
            *alias_columns(
                n=F.count("*"), newest=F.min(age_days), oldest=F.max(age_days)
            )
        )
        .groupBy("product_id", "category")
        .agg(
            *alias_columns(
                sold=_aggregate_by_step(n_days),
                n=F.sum(n),
                ages=F.collect_list("newest"),
                oldest=F.max("oldest"),
            )
        )
    )
    agg_exprs = alias_columns(
        sold=sum_elementwise(F.col("sold")),
        market=sum_elementwise(F.transform("market", lambda share: n * share)),
        outlook=F.sum(n * F.col("outlook")),
        ages=F.flatten(F.collect_list("ages")),
        oldest=F.max("oldest"),
    )
    return (
        lookup(sales, category_trends, ["category"], spread_by="product_id")
        .groupBy("product_id")
        .agg(*agg_exprs)
    )


def _build_features() -> dict[str, Column]:
    origin = F.col("origin")
    sold = F.col("sold")
    market = F.col("market")

    def active_fraction(step: Column) -> Column:
        return _clamp((F.col("oldest") + 1) / _STEP_DAYS - step, 0, 1)

    def sales_rate(n_steps: int) -> Column:
        """Return the product's market share while active, scaled to the latest market volume."""
        steps = F.sequence(origin, F.least(origin + n_steps, F.size(sold)) - 1)
        n_lines = array_sum(steps, lambda step: sold[step])
        exposure = array_sum(steps, lambda step: market[step] * active_fraction(step))
        return (n_lines + _PRIOR_LINES) / (
            exposure / F.col("latest_market") + _PRIOR_LINES
        )

    last_sale_age = F.array_min(
        F.filter("ages", lambda age_days: age_days >= origin * _STEP_DAYS)
    )
    periods_since_sale = (last_sale_age - origin * _STEP_DAYS) / PERIOD_DAYS
    return {
        "constant": F.lit(1.0),
        "latest_rate": F.log(sales_rate(_PERIOD_STEPS)),
        "half_year_rate": F.log(sales_rate(_YEAR_STEPS // 2)),
        "year_rate": F.log(sales_rate(_YEAR_STEPS)),
        "silence": F.log1p(_clamp(periods_since_sale, 0, _YEAR_STEPS / _PERIOD_STEPS)),
        # Missing up to three expected sales is noise; missing nine indicates a discontinued product.
        "missed_sales": _clamp(sales_rate(_YEAR_STEPS) * periods_since_sale - 3, 0, 6),
    }


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
