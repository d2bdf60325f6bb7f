"""Line amount ranges fitted to the data: outlier bounds per product and size bands per category."""

import math
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.columns import record
from tillcast.functions.money import (
    SIZE_LABELS,
    SIZE_LIMITS,
    safe_divide,
    total,
    total_count,
)
from tillcast.scaling.lookup import lookup
from tillcast.scaling.refinement import IterativeMethod, fit_iteratively
from tillcast.sources.workspace import materialize

# An amount exactly on a boundary must stay in range despite floating-point error in the sums.
_CONVERGENCE_TOLERANCE = 1e-11
_MAX_CENTS = 10**18
_HALF_CENT = 0.005


@dataclass(frozen=True)
class SigmaClipping:
    """Narrow a range of cents to ``sigmas`` standard deviations around its mean until convergence.

    Squared deviations are summed around a pivot, the previous mean. Removing an extreme outlier can
    leave the pivot so far from the new mean that the variance suffers catastrophic cancellation.
    In that case the iteration only updates the pivot.
    """

    sigmas: float

    def initial(self) -> Column:
        return record(
            low=F.lit(-_MAX_CENTS),
            high=F.lit(_MAX_CENTS),
            pivot=F.lit(0).cast("long"),
            n=F.lit(0.0),
            removals=F.lit(0),
            done=F.lit(False),
        )

    def ranges(self, state: Column) -> list[tuple[Column, Column]]:
        return [(state["low"] - 1, state["high"])]

    def terms(
        self, state: Column, value: Column, frequency: Column
    ) -> dict[str, Column]:
        offset = (value - state["pivot"]).cast("double")
        return {
            "n": frequency,
            "offsets": frequency * offset,
            "squares": frequency * offset * offset,
        }

    def update(self, state: Column, sums: Column) -> Column:
        n = sums[0]["n"]
        sum_offsets = sums[0]["offsets"]
        sum_squares = sums[0]["squares"]
        pivot = state["pivot"]
        mean_offset = F.try_divide(sum_offsets, n)
        centred_squares = F.greatest(
            sum_squares - sum_offsets * mean_offset, F.lit(0.0)
        )
        margin = (
            self.sigmas
            * (1 + _CONVERGENCE_TOLERANCE)
            * F.sqrt(F.try_divide(centred_squares, n - 1))
        )
        converged = (n == state["n"]) | (n < 2)
        is_precise = centred_squares * 1000 >= sum_squares
        should_clip = is_precise & ~converged
        should_update_count = is_precise | converged
        return record(
            low=F.greatest(
                state["low"], F.when(should_clip, pivot + F.ceil(mean_offset - margin))
            ),
            high=F.least(
                state["high"],
                F.when(should_clip, pivot + F.floor(mean_offset + margin)),
            ),
            pivot=pivot + F.rint(mean_offset).cast("long"),
            n=F.when(should_update_count, n).otherwise(state["n"]),
            removals=state["removals"]
            + (should_update_count & (n < state["n"])).cast("int"),
            done=converged,
        )

    def max_passes(self, n_values: Column) -> Column:
        return 4 * (n_values + 1)


@dataclass(frozen=True)
class SizeBands:
    """One-dimensional k-means on log amounts, initialized from the standard size bands.

    In one dimension, the clusters are fully defined by their upper bounds.
    """

    max_moves: int

    def initial(self) -> Column:
        small, medium = (F.lit(math.log(limit - _HALF_CENT)) for limit in SIZE_LIMITS)
        sizes = F.array().cast("array<double>")
        return record(
            small=small, medium=medium, sizes=sizes, moves=F.lit(0), done=F.lit(False)
        )

    def ranges(self, state: Column) -> list[tuple[Column, Column]]:
        return list(
            pairwise(
                [F.lit(-math.inf), state["small"], state["medium"], F.lit(math.inf)]
            )
        )

    def terms(
        self, state: Column, value: Column, frequency: Column
    ) -> dict[str, Column]:
        return {"n": frequency, "logs": frequency * value}

    def update(self, state: Column, sums: Column) -> Column:
        sizes = sums["n"]
        small, medium, large = (
            F.try_divide(sums[band]["logs"], sums[band]["n"]) for band in range(3)
        )

        def upper_bound(centroid: Column, *higher_centroids: Column) -> Column:
            return (
                centroid + F.coalesce(*higher_centroids, F.lit(math.inf))
            ) / 2 + _CONVERGENCE_TOLERANCE

        # An empty band has a null centroid and inherits the upper bound of the band below, so it stays empty.
        small_bound = F.coalesce(upper_bound(small, medium, large), F.lit(-math.inf))
        n_iterations = state["moves"] + 1
        return record(
            small=small_bound,
            medium=F.coalesce(upper_bound(medium, large), small_bound),
            sizes=sizes,
            moves=n_iterations,
            done=(sizes == state["sizes"]) | (n_iterations >= self.max_moves),
        )

    def max_passes(self, n_values: Column) -> Column:
        return F.lit(self.max_moves)


def clip_outliers(
    lines: DataFrame, key: str = "product_id", sigmas: float = 3.0
) -> DataFrame:
    """Return each key's sigma-clipped amount range and its total outlier sales, which distort a baseline."""
    method = SigmaClipping(sigmas)
    cents = (F.col("sales") * 100).cast("long")
    fitted = _fit(lines.dropna(subset=[key, "sales"]), key, cents, method)
    is_inlier = F.col("value").between(F.col("state.low"), F.col("state.high"))
    sales, n = F.col("sales"), F.col("frequency")
    return fitted.groupBy(key).agg(
        total_count(n).alias("n_lines"),
        F.max("state.removals").alias("n_rounds"),
        total_count(F.when(is_inlier, n)).alias("n_kept"),
        F.min(F.when(is_inlier, sales)).alias("kept_min"),
        F.max(F.when(is_inlier, sales)).alias("kept_max"),
        safe_divide(
            total(F.when(is_inlier, sales * n)), F.sum(F.when(is_inlier, n))
        ).alias("kept_mean"),
        total(F.when(~is_inlier, sales * n)).alias("removed_sales"),
    )


def fit_size_bands(
    lines: DataFrame, key: str = "category", max_moves: int = 20
) -> DataFrame:
    """Cluster each key's positive amounts into small, medium and large bands."""
    method = SizeBands(max_moves)
    fitted = _fit(lines.filter(F.col("sales") > 0), key, F.log("sales"), method)
    bands = zip(SIZE_LABELS, method.ranges(F.col("state")))
    label = F.coalesce(
        *(F.when(F.col("value") <= high, name) for name, (_, high) in bands)
    )
    n = F.col("frequency")
    return fitted.groupBy(key, label.alias("sale_size")).agg(
        total_count(n).alias("n_lines"),
        F.min("sales").alias("min_sales"),
        F.max("sales").alias("max_sales"),
        F.exp(F.sum(F.col("value") * n) / F.sum(n)).alias("typical_sales"),
    )


def _fit(
    lines: DataFrame, key: str, value: Column, method: IterativeMethod
) -> DataFrame:
    """Fit ``method`` per key and return the distinct amounts with ``value``, ``frequency`` and the final ``state``."""
    counts = materialize(
        lines.groupBy(key, "sales")
        .agg(F.count("*").alias("frequency"))
        .withColumn("value", value)
    )
    return lookup(
        counts, fit_iteratively(counts, key, method), [key], spread_by="value"
    )
