"""OLAP cube of sales and exact distinct counts for every combination of reporting dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.dates import month_start
from tillcast.functions.money import total, total_count
from tillcast.scaling.lookup import lookup
from tillcast.sources.workspace import materialize

DIMENSIONS = ("month", "region", "category", "segment")

_DISTINCT_COUNTS = {"n_orders": "order_id", "n_customers": "customer_id"}


def sales_cube(lines: DataFrame) -> DataFrame:
    """Return one row per grouping set and group. ``rolled_up`` is a bitmask of the omitted dimensions.

    ``cube`` with two distinct counts would shuffle every line 48 times. Instead, groups are assigned
    IDs first. Each order or customer is then shuffled once with the finest-grain cells it appears in,
    and counted in the groups containing those cells. The state per ID is bounded by the cube's size.
    """
    lines = lines.withColumn("month", month_start("order_date"))
    memberships = materialize(_build_group_memberships(lines))
    groups = memberships.groupBy("group", "rolled_up", "labels").agg(
        total("sales").alias("total_sales"), total_count("n_lines").alias("n_lines")
    )
    cells = materialize(
        memberships.groupBy("cell", *DIMENSIONS).agg(
            F.collect_list("group").alias("groups")
        )
    )
    lines_with_cell = lookup(
        lines, cells.drop("groups"), DIMENSIONS, spread_by="line_id", stored=True
    )
    for count_col, id_col in _DISTINCT_COUNTS.items():
        counts = _count_distinct_ids_per_group(
            lines_with_cell.dropna(subset=id_col), id_col, cells
        )
        groups = groups.join(
            counts.withColumnRenamed("count", count_col), "group", "left"
        ).fillna(0, count_col)
    return groups.select(
        "rolled_up", "labels.*", "total_sales", "n_lines", *_DISTINCT_COUNTS
    )


def _build_group_memberships(lines: DataFrame) -> DataFrame:
    """Return one row per finest-grain ``cell`` and grouping set, with its ``group`` ID and ``labels``."""
    n_grouping_sets = 2 ** len(DIMENSIONS)
    labels = [
        F.when(
            F.getbit("rolled_up", F.lit(len(DIMENSIONS) - 1 - index)) == 0, F.col(name)
        ).alias(name)
        for index, name in enumerate(DIMENSIONS)
    ]
    cells = materialize(
        lines.groupBy(*DIMENSIONS)
        .agg(total("sales").alias("sales"), F.count("*").alias("n_lines"))
        .withColumn("cell", F.monotonically_increasing_id())
    )
    exploded_cells = cells.withColumn(
        "rolled_up", F.explode(F.sequence(F.lit(0), F.lit(n_grouping_sets - 1)))
    )
    exploded_cells = exploded_cells.withColumn("labels", F.struct(*labels))
    # Every cell belongs to the grand total, so a window partitioned by group would send them all to one task.
    group_id = F.min("cell") * n_grouping_sets + F.col("rolled_up")
    group_ids = exploded_cells.groupBy("rolled_up", "labels").agg(
        group_id.alias("group")
    )
    return lookup(exploded_cells, group_ids, ["rolled_up", "labels"], spread_by="cell")


def _count_distinct_ids_per_group(
    lines: DataFrame, id_col: str, cells: DataFrame
) -> DataFrame:
    """Count distinct IDs per group, pre-aggregating IDs that share a set of cells, as most orders do."""
    cell_patterns = (
        lines.groupBy(id_col)
        .agg(F.sort_array(F.collect_set("cell")).alias("cells"))
        .groupBy("cells")
        .agg(F.min(id_col).alias("pattern"), F.count("*").alias("n_ids"))
        .select("pattern", "n_ids", F.explode("cells").alias("cell"))
    )
    return (
        lookup(
            cell_patterns,
            cells.select("cell", "groups"),
            ["cell"],
            spread_by="pattern",
            stored=True,
        )
        .groupBy("pattern", "n_ids")
        .agg(F.array_distinct(F.flatten(F.collect_list("groups"))).alias("groups"))
        .select(F.explode("groups").alias("group"), "n_ids")
        .groupBy("group")
        .agg(F.sum("n_ids").alias("count"))
    )
