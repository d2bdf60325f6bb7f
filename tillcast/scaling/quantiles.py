"""Exact quantiles that, unlike ``percentile``, avoid collecting a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.money import safe_divide, total_count
from tillcast.scaling.ordered import add_running_sums_and_leads

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def rank_values(
    value_counts: DataFrame, keys: Sequence[str], **sums: Column
) -> DataFrame:
    """Add the cumulative and total frequencies per group that :func:`quantile` needs.

    ``value_counts`` holds each group's distinct ``value`` and its ``frequency``.
    ``sums`` are additional expressions to accumulate, as in :func:`add_running_sums_and_leads`.
    """
    return add_running_sums_and_leads(
        value_counts, keys, ["value"], {"frequency": F.col("frequency"), **sums}
    )


def quantile(fraction: float) -> Column:
    """Return an aggregate over ranked values that interpolates the value at position ``(n - 1) * fraction``."""
    position = (F.col("overall_frequency") - 1) * fraction
    running_frequency = F.col("running_frequency")

    def get_value_at(rank: Column) -> Column:
        contains_rank = (running_frequency - F.col("frequency") <= rank) & (
            rank < running_frequency
        )
        return F.max(F.when(contains_rank, F.col("value").cast("double")))

    low = get_value_at(F.floor(position))
    high = get_value_at(F.ceil(position))
    return low + (high - low) * F.max(position - F.floor(position))


def describe(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Compute each group's ``n``, ``mean``, sample ``std``, ``min``, exact quartiles and ``max``.

    The input is scanned once. Nulls are ignored, but an all-null group still produces a row.
    """
    values = df.select(*keys, value.alias("value"))
    value_counts = values.groupBy(*keys, "value").agg(
        F.count("value").alias("frequency"), F.sum("value").alias("mass")
    )
    return describe_counts(value_counts, keys)


def describe_counts(value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute :func:`describe` from each distinct ``value``, its ``frequency`` and their product ``mass``."""
    ranked = rank_values(value_counts, keys, mass=F.zeroifnull("mass"))
    mean = safe_divide(F.col("overall_mass"), F.col("overall_frequency"))
    deviation = F.col("value").cast("double") - mean
    n = total_count("frequency")
    variance = safe_divide(F.sum(F.col("frequency") * deviation * deviation), n - 1)
    return ranked.groupBy(*keys).agg(
        n.alias("n"),
        F.max(mean).alias("mean"),
        F.when(F.count("value") > 1, F.sqrt(variance)).when(n > 1, 0.0).alias("std"),
        F.min("value").alias("min"),
        *(quantile(fraction).alias(name) for name, fraction in QUARTILES.items()),
        F.max("value").alias("max"),
    )
