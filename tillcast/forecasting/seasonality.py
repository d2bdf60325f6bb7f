"""Decompose daily revenue into multiplicative year, month and weekday factors."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.arrays import array_sum, let
from tillcast.functions.dates import iso_weekday
from tillcast.functions.money import total
from tillcast.operators.series import day_totals
from tillcast.sources.workspace import materialize

_PERIOD_EXTRACTORS = {"year": F.year, "month": F.month, "weekday": iso_weekday}


def fit_seasonal_factors(
    lines: DataFrame, key: str = "category", n_iterations: int = 25
) -> DataFrame:
    """Fit revenue as year x month x weekday using iterative proportional fitting (IPF).

    The fit needs only each series' marginal revenue by year, month and weekday, and the trading day
    count for each combination. These fit in one row per series, so all iterations run within it.
    """
    daily_df = materialize(day_totals(lines, [key]).select(key, "date", "revenue"))
    calendar_df = (
        daily_df.select("date")
        .distinct()
        .groupBy(
            *(
                extractor("date").alias(kind)
                for kind, extractor in _PERIOD_EXTRACTORS.items()
            )
        )
        .count()
        .agg(F.sort_array(F.collect_list(F.struct(*_PERIOD_EXTRACTORS, "count"))))
    )
    margin_keys = F.array(
        *(
            _margin_key(kind, extractor("date"))
            for kind, extractor in _PERIOD_EXTRACTORS.items()
        )
    )
    marginals_df = (
        daily_df.select(key, "revenue", F.explode(margin_keys).alias("margin"))
        .groupBy(key, "margin")
        .agg(total(F.greatest("revenue", F.lit(0))).cast("double").alias("revenue"))
        .groupBy(key)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("margin", "revenue"))).alias(
                "observed"
            )
        )
        .withColumn("calendar", calendar_df.scalar())
    )
    initial_factors = F.struct(
        *(_init_factors(kind).alias(kind) for kind in _PERIOD_EXTRACTORS)
    )
    fitted = F.aggregate(
        F.sequence(F.lit(1), F.lit(n_iterations)),
        initial_factors,
        lambda state, _: _run_ipf_iteration(state),
    )
    stack_args = [
        arg
        for kind in _PERIOD_EXTRACTORS
        for arg in (F.lit(kind), F.col("factors")[kind])
    ]
    return (
        marginals_df.select(key, fitted.alias("factors"))
        .select(
            key,
            F.stack(F.lit(len(_PERIOD_EXTRACTORS)), *stack_args).alias(
                "kind", "factors"
            ),
        )
        .select(key, "kind", F.explode("factors").alias("period", "factor"))
    )


def _margin_key(kind: str, period: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), period.alias("period"))


def _init_factors(kind: str) -> Column:
    periods = F.array_distinct(F.col("calendar")[kind])
    return F.map_from_arrays(periods, F.array_repeat(F.lit(1.0), F.size(periods)))


def _run_ipf_iteration(factors: Column) -> Column:
    for kind in _PERIOD_EXTRACTORS:
        factors = let(factors, partial(_rescale_factors, kind=kind))
    return factors


def _rescale_factors(factors: Column, kind: str) -> Column:
    """Rescale the factors for ``kind`` so that fitted revenue matches each period's observed total."""
    kind_a, kind_b = (other for other in _PERIOD_EXTRACTORS if other != kind)

    def compute_weight(cell: Column) -> Column:
        return (
            cell["count"]
            * factors[kind_a][cell[kind_a]]
            * factors[kind_b][cell[kind_b]]
        )

    def compute_factor(period: Column, _: Column) -> Column:
        cells = F.filter("calendar", lambda cell: cell[kind] == period)
        revenue = F.try_element_at("observed", _margin_key(kind, period))
        return F.zeroifnull(F.try_divide(revenue, array_sum(cells, compute_weight)))

    return factors.withField(kind, F.transform_values(factors[kind], compute_factor))
