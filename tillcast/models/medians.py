"""Predict a line-level target from hierarchical group medians.

The median minimises absolute error and is robust to heavy tails. Lines are grouped at several
levels of granularity, and each prediction uses the finest group with enough examples, so unseen and
null feature values fall back to a coarser group.
"""

from abc import ABC, abstractmethod
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.columns import alias_columns
from tillcast.functions.money import safe_divide
from tillcast.models.base import TableModel
from tillcast.scaling.lookup import lookup

_SIGNIFICANT_DIGITS = 3


class MedianModel(TableModel, ABC):
    """Medians and means of a target for every prefix of the ``features``, coarsest first."""

    min_examples: ClassVar[int]

    @staticmethod
    @abstractmethod
    def features() -> dict[str, Column]:
        """Return the grouping features, most predictive first."""

    @staticmethod
    @abstractmethod
    def target() -> Column:
        """Return the target expression, which is null for lines that can't be used for training."""

    @classmethod
    def fit(cls, lines: DataFrame) -> Self:
        """Fit on all lines with a non-null target in a single pass.

        Targets are binned to a few significant digits, which bounds the number of distinct values
        needed to compute a group's median, regardless of its row count.
        """
        feature_names = list(cls.features())
        target = F.col("target")
        histogram = (
            lines.select(
                *alias_columns(**cls.features(), target=cls.target().cast("double"))
            )
            .filter(target.isNotNull())
            .groupBy(*feature_names, _round_to_significant_digits(target).alias("bin"))
            .agg(F.count("*").alias("n"), F.sum(target).alias("sum"))
        )
        grouping_sets = [
            [*feature_names[:depth], "bin"] for depth in range(len(feature_names) + 1)
        ]
        cumulative_window = Window.partitionBy("depth", *feature_names).orderBy("bin")
        full_window = cumulative_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return cls(
            histogram.groupingSets(grouping_sets, *feature_names, "bin")
            .agg(
                *alias_columns(
                    depth=len(feature_names) - F.bit_count(F.grouping_id()),
                    n=F.sum("n"),
                    sum=F.sum("sum"),
                )
            )
            .withColumn(
                "in_upper_half",
                2 * F.sum("n").over(cumulative_window) >= F.sum("n").over(full_window),
            )
            .groupBy("depth", *feature_names)
            .agg(
                F.sum("n").alias("n_examples"),
                safe_divide(F.sum("sum"), F.sum("n")).alias("mean"),
                F.min(F.when(F.col("in_upper_half"), F.col("bin"))).alias("median"),
            )
        )

    def predict(self, lines: DataFrame) -> DataFrame:
        """Add ``predicted`` and ``baseline``, where the baseline is the mean grouped by the first feature only.

        Returns no rows if the model was fitted on empty data.
        """
        key_aliases = {name: f"_{name}" for name in self.features()}
        scored = lines.withColumns(
            {key_aliases[name]: value for name, value in self.features().items()}
        )
        group_stats = self.parameters.withColumnsRenamed(key_aliases)
        depths = range(len(key_aliases), 0, -1)
        for depth in depths:
            join_keys = list(key_aliases.values())[:depth]
            median = F.when(F.col("n_examples") >= self.min_examples, F.col("median"))
            level_stats = group_stats.filter(F.col("depth") == depth).select(
                *join_keys,
                median.alias(f"_median_{depth}"),
                F.col("mean").alias(f"_mean_{depth}"),
            )
            scored = lookup(
                scored,
                level_stats,
                join_keys,
                spread_by="line_id",
                how="left",
                stored=True,
            )

        def get_global_stat(statistic: str) -> Column:
            return (
                group_stats.filter(F.col("depth") == 0).agg(F.max(statistic)).scalar()
            )

        predicted = F.coalesce(
            *(f"_median_{depth}" for depth in depths), get_global_stat("median")
        )
        baseline = F.coalesce("_mean_1", get_global_stat("mean"))
        return scored.filter(get_global_stat("mean").isNotNull()).select(
            *lines.columns, *alias_columns(baseline=baseline, predicted=predicted)
        )


class ShippingDaysModel(MedianModel):
    """Predict days from order to shipment using ship mode, region and day of week."""

    min_examples = 5

    @staticmethod
    def features() -> dict[str, Column]:
        return {
            "ship_mode": F.col("ship_mode"),
            "region": F.col("region"),
            "weekday": F.weekday("order_date"),
        }

    @staticmethod
    def target() -> Column:
        days = F.datediff("ship_date", "order_date")
        return F.when(days >= 0, days)


class LineAmountModel(MedianModel):
    """Predict a line's amount from the product hierarchy and customer segment."""

    min_examples = 3

    @staticmethod
    def features() -> dict[str, Column]:
        return {
            name: F.col(name)
            for name in ("category", "sub_category", "product_id", "segment")
        }

    @staticmethod
    def target() -> Column:
        return F.col("sales")


def _round_to_significant_digits(value: Column) -> Column:
    scale = F.pow(10, _SIGNIFICANT_DIGITS - 1 - F.floor(F.log10(F.abs(value))))
    return F.zeroifnull(F.rint(value * scale) / scale)
