"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillcast.errors import SettingsError
from tillcast.sources.files import join_path

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_NARROW_ROWS_PER_TASK = 500_000


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise SettingsError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillcast-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return join_path(get_checkpoint_dir(spark), "tillcast", f"{purpose}-{uuid4().hex}")


def sized(df: DataFrame, n_rows: int | None) -> DataFrame:
    """Coalesce a narrow DataFrame to one partition per core, or more if the estimated ``n_rows`` requires it.

    Shuffle partitions are sized for a job's widest table. Intermediate tables are much smaller, and
    each empty partition would cost a task and a checkpoint file per iteration.
    """
    if n_rows is None:
        return df
    return df.coalesce(
        max(
            df.sparkSession.sparkContext.defaultParallelism,
            n_rows // _NARROW_ROWS_PER_TASK,
        )
    )


def materialize(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint and truncate its lineage. See also :func:`sized`."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return sized(df, n_rows).checkpoint()


def spool(df: DataFrame, purpose: str) -> DataFrame:
    """Eagerly write ``df`` as Parquet under the checkpoint directory and read it back.

    Unlike a checkpoint, the output uses columnar compression and supports column pruning.
    """
    path = new_folder(df.sparkSession, purpose)
    renamed_df = df.toDF(*(f"c{index}" for index in range(len(df.columns))))
    renamed_df.write.option("parquet.compression.codec.zstd.level", 1).parquet(
        path, compression="zstd"
    )
    return (
        df.sparkSession.read.schema(renamed_df.schema).parquet(path).toDF(*df.columns)
    )
