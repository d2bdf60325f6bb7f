"""Reproducible samples of sales lines, small enough to open in a desktop tool."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.scaling.lookup import lookup
from tillcast.scaling.ordered import add_row_numbers
from tillcast.schemas import REGION_AND_CATEGORY
from tillcast.sources.workspace import materialize

_BUCKET_BITS = 10


def stratified_sample(
    lines: DataFrame,
    strata: Sequence[str] = REGION_AND_CATEGORY,
    downsample_factor: int = 100,
    min_rows: int = 30,
    seed: int = 0,
) -> DataFrame:
    """Sample one in ``downsample_factor`` lines per stratum, rounded up, and at least ``min_rows`` if available.

    Lines are ranked by a seeded hash of their id and the lowest hashes are selected, so the sample
    doesn't depend on input order. A first pass counts lines in coarse hash buckets to find the last
    bucket needed to fill each quota; only lines up to that bucket are shuffled and ranked.
    ``weight`` is the number of input lines that each sampled line represents.
    """
    hashed = lines.withColumn("_ticket", F.xxhash64("line_id", F.lit(seed))).withColumn(
        "_bucket", F.shiftright("_ticket", 64 - _BUCKET_BITS)
    )
    stratum_window = Window.partitionBy(*strata)
    size, quota = F.col("_size"), F.col("_quota")
    quotas = (
        hashed.groupBy(*strata, "_bucket")
        .count()
        .withColumn("_size", F.sum("count").over(stratum_window))
        .withColumn("_so_far", F.sum("count").over(stratum_window.orderBy("_bucket")))
        .withColumn(
            "_quota",
            F.least(
                size, F.greatest(F.ceil(size / downsample_factor), F.lit(min_rows))
            ),
        )
        .filter(F.col("_so_far") >= quota)
        .groupBy(*strata, size, quota)
        .agg(F.min("_bucket").alias("_last_bucket"))
    )
    candidates = materialize(
        lookup(hashed, quotas, strata, spread_by="line_id").filter(
            F.col("_bucket") <= F.col("_last_bucket")
        )
    )
    return (
        add_row_numbers(candidates, strata, ["_ticket", "line_id"])
        .filter(F.col("position") <= quota)
        .select(*lines.columns, (size / quota).alias("weight"))
    )
