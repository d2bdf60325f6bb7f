"""Ordered window functions over groups that are too large for one task.

A Spark window sorts each of its partitions in a single task. This module instead range-partitions
the rows into evenly sized slices. Each slice is processed independently, and one summary row per
group and slice supplies the preceding sums and following values across slice boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.columns import alias_columns
from tillcast.session import get_shuffle_partitions
from tillcast.sources.workspace import materialize, sized

_ORDER = "_order"
_SLICE = "_slice"


def add_running_sums_and_leads(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column],
    following: Sequence[str] = (),
    n_rows: int | None = None,
) -> DataFrame:
    """Add running sums and lead values within each group.

    Args:
        partition_by: Grouping columns. If empty, the whole table is one group.
        order_by: Ascending sort keys, nulls first, that are unique within a group.
        sums: Non-null expressions to sum, keyed by name. Each adds ``running_<name>``, the cumulative
            sum through the current row, and ``overall_<name>``, the group total.
        following: Columns to compute leads for. Each adds ``next_<column>`` with the next row's value.
        n_rows: Approximate row count, if known, so that small inputs use fewer tasks.
    """
    # Range boundaries are sampled. The checkpoint keeps them stable for both consumers and across retries.
    sliced = materialize(
        df.repartitionByRange(*partition_by, *order_by).withColumn(
            _SLICE, F.spark_partition_id()
        ),
        n_rows,
    ).withColumns(
        {_ORDER: F.struct(*order_by)} | {f"_amount_{name}": sums[name] for name in sums}
    )

    slice_offsets = _compute_slice_offsets(sliced, partition_by, list(sums), following)
    n_slices = get_shuffle_partitions(df.sparkSession)
    # An offset row has a null sort key, so it sorts first in its slice.
    slice_window = Window.partitionBy(_SLICE, *partition_by).orderBy(_ORDER)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    new_columns = {}
    for name in sums:
        new_columns[f"running_{name}"] = F.sum(f"_amount_{name}").over(running_window)
        new_columns[f"overall_{name}"] = F.first(f"_overall_{name}").over(
            running_window
        )
    for name in following:
        next_row = F.lead(F.struct(name)).over(slice_window)
        new_columns[f"next_{name}"] = F.coalesce(
            next_row, F.first(f"_after_{name}").over(running_window)
        )[name]
    return (
        sliced.unionByName(slice_offsets, allowMissingColumns=True)
        .repartitionById(n_slices, _SLICE)
        .withColumns(new_columns)
        .filter(F.col(_ORDER).isNotNull())
        .select(*df.columns, *new_columns)
        .transform(sized, n_rows)
    )


def add_row_numbers(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    n_rows: int | None = None,
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group, ordered by unique ascending sort keys."""
    numbered = add_running_sums_and_leads(
        df, partition_by, order_by, {"rows": F.lit(1)}, n_rows=n_rows
    )
    return numbered.select(*df.columns, F.col("running_rows").alias("position"))


def _compute_slice_offsets(
    sliced: DataFrame,
    partition_by: Sequence[str],
    sums: Sequence[str],
    following: Sequence[str],
) -> DataFrame:
    """Return one row per group and slice with the preceding sums, group totals and next slice's first values."""
    group_window = Window.partitionBy(*partition_by).orderBy(_SLICE)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    aggregations = {}
    for name in sums:
        slice_sum = F.sum(f"_amount_{name}")
        aggregations[f"_amount_{name}"] = F.sum(slice_sum).over(preceding_window)
        aggregations[f"_overall_{name}"] = F.sum(slice_sum).over(full_window)
    for name in following:
        aggregations[f"_after_{name}"] = F.lead(F.min_by(F.struct(name), _ORDER)).over(
            group_window
        )
    return sliced.groupBy(*partition_by, _SLICE).agg(*alias_columns(**aggregations))
