"""Approximate aggregations using fixed-size, mergeable sketches, for when exact results are too expensive."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions import raw_text
from tillcast.functions.columns import column
from tillcast.functions.dates import month_start
from tillcast.functions.money import total_count
from tillcast.operators.cleaning import nullify_missing
from tillcast.operators.profiling import cells, aggregate_per_column
from tillcast.settings import DEFAULT_SETTINGS
from tillcast.sources.workspace import materialize

# 2^14 registers give a standard error of 0.8%, so a 5% error is about six standard errors.
_HLL_PRECISION = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def approx_sales_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate sales quartiles and the 99th percentile per region, plus an overall row with a null region."""
    estimates = F.percentile_approx(
        F.col("sales").cast("double"), list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        lines.filter(F.col("sales").isNotNull())
        .rollup("region")
        .agg(
            F.count("*").alias("n"),
            F.min("sales").alias("min"),
            F.max("sales").alias("max"),
            *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def approx_column_cardinality(df: DataFrame) -> DataFrame:
    """Return the exact non-missing count and approximate distinct count of each column."""
    columns = [column(name) for name in df.columns]
    return aggregate_per_column(
        nullify_missing(df),
        n_present=[F.count(col) for col in columns],
        approx_distinct=[F.hll_sketch_estimate(_hll_sketch(col)) for col in columns],
    ).drop("position")


def approx_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.002
) -> DataFrame:
    """Find the frequent values (heavy hitters) of each column.

    Returns every value with a relative frequency of at least ``min_share``, and none below half of
    that. The sketch tracks enough values to keep each frequency error within ``min_share / 8``.
    """
    top_k = F.call_function(
        "approx_top_k",
        F.col("value"),
        F.lit(math.ceil(2 / min_share)),
        F.lit(math.ceil(24 / min_share)),
    )
    return (
        cells(df, columns)
        .filter(raw_text.present(F.col("value")).isNotNull())
        .groupBy("column_name")
        .agg(top_k.alias("top"), F.count("*").alias("n_present"))
        .select(
            "column_name", F.inline("top").alias("value", "approx_rows"), "n_present"
        )
        .filter(F.col("approx_rows") >= F.col("n_present") * (0.75 * min_share))
    )


def approx_trailing_orders(
    lines: DataFrame, months: int = DEFAULT_SETTINGS.window_months
) -> DataFrame:
    """Estimate distinct orders and customers in the trailing window of each region and trading day.

    HLL sketches are built once per region and day. Rather than merging every daily sketch, each
    window merges three partial aggregates: the end of its first month, the full months in between,
    and the month to date.
    """
    id_cols = {"orders": "order_id", "customers": "customer_id"}
    daily_sketches = materialize(
        lines.groupBy("region", F.col("order_date").alias("date"))
        .agg(
            F.count("*").alias("n_lines"),
            *(
                _hll_sketch(F.col(id_col)).alias(name)
                for name, id_col in id_cols.items()
            ),
        )
        .withColumn("month", month_start("date"))
    )
    merge_exprs = {"n_lines": F.sum("n_lines")} | {
        name: F.hll_union_agg(name) for name in id_cols
    }
    aliased_merge_exprs = [expr.alias(name) for name, expr in merge_exprs.items()]
    target_dates = daily_sketches.select("region", "date", "month")
    month_window = Window.partitionBy("region", "month")

    def accumulate_within_month(df: DataFrame, order_by: Column) -> DataFrame:
        window = month_window.orderBy(order_by)
        return df.select(
            "region",
            "date",
            *(expr.over(window).alias(name) for name, expr in merge_exprs.items()),
        )

    month_to_date = accumulate_within_month(daily_sketches, F.col("date"))

    window_starts = target_dates.withColumn("day", F.add_months("date", -months))
    sketches_with_starts = daily_sketches.withColumnRenamed("date", "day").unionByName(
        window_starts.withColumn("month", month_start("day")), allowMissingColumns=True
    )
    first_month = accumulate_within_month(sketches_with_starts, F.desc("day")).dropna(
        subset=["date", "n_lines"]
    )

    full_months = (
        daily_sketches.groupBy("region", "month")
        .agg(*aliased_merge_exprs)
        .withColumn(
            "ahead", F.explode(F.lit(list(range(1, months))).cast("array<int>"))
        )
        .groupBy("region", F.add_months("month", "ahead").alias("month"))
        .agg(*aliased_merge_exprs)
        .join(target_dates, ["region", "month"])
        .drop("month")
    )
    return (
        month_to_date.unionByName(first_month)
        .unionByName(full_months)
        .groupBy("region", "date")
        .agg(
            total_count("n_lines").alias("n_lines"),
            *(
                F.hll_sketch_estimate(merge_exprs[name]).alias(f"approx_{name}")
                for name in id_cols
            ),
        )
    )


def _hll_sketch(col: Column) -> Column:
    """Build an HLL sketch, hashing first to support any type and to count empty strings, which HLL skips."""
    return F.hll_sketch_agg(F.when(col.isNotNull(), F.xxhash64(col)), _HLL_PRECISION)
